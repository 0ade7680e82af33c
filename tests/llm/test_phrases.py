"""Phrase mining against a plain count of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from demandflow.llm import phrases
from demandflow.llm.phrase_trie import PhraseTrie

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, longest, least, covered, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = set()
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        within = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    within[p[i:i + size]] = max(within[p[i:i + size]], a)
        ranked = []
        for p, a in frequent.items():
            if not within[p] or 100 * within[p] < covered * a:
                score, k = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return out


def made_up_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)] + ["Ünder", "über", "É", "NEW"]
    fixed = ["new york city", "New York", "alpha beta gamma delta", "x x x x"]
    texts = []
    for _ in range(400):
        words = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocabulary) for _ in range(rng.randrange(25))]
        texts.append("".join(w + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "\x0b"]) for w in words))
    rows = [(rng.choice(["en", "de", None, ""]), t) for t in texts]
    return rows + rows[:20] + [("en", None), (None, None), ("en", ""), ("fr", " . "), ("en", "new york " * 30_000)]


def test_equals_plain_count(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, g, 7, 8) for g, t in rows], "text string, lang string, word int, n int").repartition(3)
    for longest, top in ((3, 2000), (4, 5)):
        monkeypatch.setattr(phrases, "TRIE_PHRASES", 1_000_000 if longest == 3 else 400)
        found = {tuple(r) for r in phrases.collocations(docs, longest=longest, least=4, top=top).collect()}
        assert found == plain_collocations(rows, longest, 4, 50, top)
        assert found
    assert phrases.collocations(docs.limit(0)).count() == 0
    assert phrases.collocations(docs.where("text is null")).count() == 0


def test_more_tries_do_not_read_the_texts_more_often(spark, monkeypatch):
    reads = []
    for size in (1_000_000, 50):
        read = spark.sparkContext.accumulator(0)

        def seen(text, read=read):
            read.add(1)
            return text

        docs = spark.createDataFrame([("en", f"a{i % 40} b{i % 40} c{i % 40}") for i in range(800)], "lang string, text string")
        monkeypatch.setattr(phrases, "TRIE_PHRASES", size)
        text = F.udf(seen, "string").asNondeterministic()("text")
        assert phrases.collocations(docs.select("lang", text.alias("text"))).count() == 40
        reads.append(read.value)
    assert reads == [2400, 2400]


def test_trie_counts_every_phrase():
    rng = np.random.default_rng(2)
    codes = rng.integers(1, 2000, 30_000).astype(np.uint64)
    codes[rng.random(len(codes)) < 0.4] = 5
    joined = rng.random(len(codes)) < 0.9
    joined[-2:] = False
    seen = Counter()
    for i in range(len(codes) - 2):
        if joined[i]:
            seen[(int(codes[i]), int(codes[i + 1]), 0)] += 1
            if joined[i + 1]:
                seen[tuple(int(c) for c in codes[i:i + 3])] += 1
    chosen = [p for p in seen if p[0] % 3 < 2]
    found = PhraseTrie(np.array(chosen, np.uint64)).count(codes, joined)
    assert dict(zip(chosen, found.tolist())) == {p: seen[p] for p in chosen}
