"""The corpus pipeline as a whole: what each stage keeps, pending results, and going on after a stop."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline
from demandflow.llm import exact_dedup
from demandflow.llm.tables import documents


def test_stages_go_on_after_a_stop(spark, sf0001, monkeypatch):
    pending = exact_dedup.exact_duplicates(documents(spark, sf0001))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stages, calls = corpus_pipeline.STAGES, []

    def counted(name, stage, stop=False):
        def call(spark, docs, data_dir):
            calls.append(name)
            if stop:
                raise RuntimeError("stopped")
            return stage(spark, docs, data_dir)
        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s, stop=i == 3) for i, (n, s) in enumerate(stages)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, sf0001, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, s) for n, s in stages])
    pieces = corpus_pipeline.run(spark, sf0001, folder).collect()
    names = [n for n, _ in stages]
    assert calls == names[:4] + names[3:]

    docs = documents(spark, sf0001)
    kept = docs
    for _, stage in stages[:3]:
        kept = stage(spark, kept, sf0001)
    assert {p.doc_id for p in pieces} == {r.doc_id for r in kept.select("doc_id").collect()}
    filled = {}
    for p in pieces:
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert pending.count() == docs.count()
