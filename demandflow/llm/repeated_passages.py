"""Removal of long passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of 200 bytes that also starts elsewhere. Most
text can be ruled out early. Each such string holds one anchor, the block of 48
bytes whose start has the least hash, and equal strings hold equal anchors.
Strings whose anchor occurs once are unique. The others are cut out with their
surroundings and brought together by anchor, in shards of a few megabytes. Each
shard is sorted as a suffix array, and common prefixes show what repeats.

An anchor in very many places is dealt to several shards. These also hand out
sorted runs of fingerprints of their distinct strings, one run for each range of
fingerprints, and the runs of a range are searched for strings they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandflow.llm.exact_dedup import exact_duplicates
from demandflow.llm.staging import keep_decided, small_batches, small_or_shuffled, split_by_key, staged
from demandflow.llm.suffix_arrays import common_prefixes, suffix_order, words
from demandflow.llm.tables import documents
from demandflow.llm.text import mix, powers, runs, text_bytes

PASSAGE = 200
_BLOCK = 48
#: Bytes sorted together, and places of one anchor that go to one shard.
SHARD_BYTES, TOGETHER = 2_000_000, 4000
_ANCHOR = T.StructType().add("anchor", "long").add("start", "integer").add("n", "integer").add("times", "integer")
_PLACE = (1 << 31) - 1
_RUN = np.dtype([("a", "<u8"), ("b", "<u8"), ("row", "<i8"), ("start", "<i8")])


def _hashes(data: np.ndarray, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[starts + length] - sums[starts]) * down[starts])


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all passages in consecutive texts: hash, first passage, passages in a row, anchors in a row."""
    size = len(data) - PASSAGE + 1
    if size <= 0:
        return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 3
    keys = words(data)
    least = (mix(keys) & ~np.uint64(_PLACE)) | np.arange(len(data), dtype=np.uint64)
    width, reach = 1, PASSAGE - _BLOCK + 1
    while 2 * width <= reach:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:size], least[reach - width:][:size])
    place = (least & np.uint64(_PLACE)).astype(np.int64)
    inside = np.zeros(size + 1, np.int64)
    begins, ends = offsets[:-1], offsets[1:] - PASSAGE + 1
    real = ends > begins
    inside[begins[real]] += 1
    np.subtract.at(inside, ends[real], 1)
    inside = np.cumsum(inside[:-1]) > 0
    begin = np.zeros(size, bool)
    begin[begins[real]] = True
    first = np.flatnonzero(inside & (begin | np.concatenate([[True], place[1:] != place[:-1]])))
    anchor = _hashes(data, place[first], _BLOCK)
    # In text that repeats within a block, neighbouring anchors are equal and form one stretch.
    new = np.concatenate([[True], anchor[1:] != anchor[:-1]])[:len(first)] | begin[first]
    last = np.flatnonzero(inside & ~np.concatenate([inside[1:] & ~begin[1:], [False]]))
    stop = np.minimum(np.append(first[1:], size), last[np.searchsorted(last, first)] + 1)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(first)) - 1 if len(heads) else heads
    return anchor[heads], first[heads], stop[tails] - first[heads], tails - heads + 1


@F.arrow_udf(T.ArrayType(_ANCHOR))
def _find_anchors(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    found, counts = [], []
    for first, last in runs(offsets):
        begin, own = offsets[first], offsets[first:last + 1] - offsets[first]
        anchor, start, n, times = _anchors(data[begin:offsets[last]], own)
        owner = np.searchsorted(own, start, "right") - 1
        found.append((anchor.view(np.int64), (start - own[owner]).astype(np.int32), n.astype(np.int32), times.astype(np.int32)))
        counts.append(np.bincount(owner, minlength=last - first))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, t) for t in (np.int64, *[np.int32] * 3)]
    ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c) for c in columns], names=_ANCHOR.names))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of each anchor, from a text and its anchors."""
    for batch in batches:
        for at in range(len(batch)):
            text = (batch.column("text")[at].as_py() or "").encode()
            places = pa.RecordBatch.from_struct_array(batch.column("places").slice(at, 1).flatten())
            starts, n = places.column("start").to_pylist(), places.column("n").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [places.column("shard"), places.column("part"), pa.array([batch.column("row")[at].as_py()] * len(n), pa.int64()),
                 places.column("start"), pa.array([text[a:a + m + PASSAGE - 1] for a, m in zip(starts, n)], pa.binary())],
                names=["shard", "part", "row", "start", "bytes"])


def _sort_shard(ranges: int):
    def sort_shard(table: pa.Table) -> pa.Table:
        """Stretches of repeated passages in a shard, and runs of fingerprints if its anchor was divided."""
        pieces = table.column("bytes").combine_chunks()
        row, start = table.column("row").to_numpy(), table.column("start").to_numpy().astype(np.int64)
        data, offsets = text_bytes(pieces.cast(pa.large_binary()).view(pa.large_string()))
        sizes = np.diff(offsets)
        _, example, same, copies = np.unique(_hashes(data, offsets[:-1], sizes) + sizes.astype(np.uint64),
                                             return_index=True, return_inverse=True, return_counts=True)
        text = np.concatenate([data[offsets[i]:offsets[i + 1]] for i in example])
        edges = np.concatenate([[0], np.cumsum(sizes[example])])
        owner = np.repeat(np.arange(len(example)), sizes[example])
        whole = np.arange(len(text)) + PASSAGE <= edges[owner + 1]
        keys = words(text)
        order = suffix_order(keys)
        shared = common_prefixes(keys, order, PASSAGE)
        use = np.flatnonzero(whole[order])
        passages = order[use]
        equal = np.empty(0, bool)
        if len(use) > 1:
            equal = np.minimum.reduceat(shared[:use[-1] + 1], use[:-1] + 1) >= PASSAGE
        repeated = copies[owner] > 1
        repeated[passages[1:][equal]] = True
        repeated[passages[:-1][equal]] = True
        repeated &= whole
        turn = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
        begins, ends = np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)
        first = np.searchsorted(begins, edges)
        spans = [np.arange(first[k], first[k + 1]) for k in same]
        piece = np.repeat(np.arange(len(same)), [len(s) for s in spans])
        span = np.concatenate([np.empty(0, np.int64), *spans]).astype(np.int64)
        shift = start[piece] - edges[same[piece]]
        out = [pa.table({"row": row[piece], "start": begins[span] + shift, "end": ends[span] + shift,
                         "range": pa.nulls(len(span), pa.int32()), "run": pa.nulls(len(span), pa.binary())})]
        if table.column("part")[0].as_py() >= 0:
            distinct = passages[np.concatenate([[True], ~equal])[:len(passages)]]
            run = np.zeros(len(distinct), _RUN)
            half = PASSAGE // 2
            run["a"], run["b"] = _hashes(text, distinct, half), _hashes(text, distinct + half, half)
            run["row"] = row[example][owner[distinct]]
            run["start"] = start[example][owner[distinct]] + distinct - edges[owner[distinct]]
            run.sort(order=["a", "b"])
            part = run["a"] // np.uint64(((1 << 64) - 1) // ranges)
            own, first = np.unique(part, return_index=True)
            out.append(pa.table({
                "row": pa.nulls(len(own), pa.int64()), "start": pa.nulls(len(own), pa.int64()), "end": pa.nulls(len(own), pa.int64()),
                "range": pa.array(own.astype(np.int32)),
                "run": pa.array([p.tobytes() for p in np.split(run, first[1:])][:len(own)], pa.binary())}))
        return pa.concat_tables(out)

    return sort_shard


def _search_runs(table: pa.Table) -> pa.Table:
    """Passages that several sorted runs of one range hold."""
    runs_ = [np.frombuffer(r, _RUN) for r in table.column("run").to_pylist()]
    every = np.sort(np.concatenate(runs_), order=["a", "b"])
    shared = []
    for run in runs_:
        first = np.searchsorted(every["a"], run["a"])
        last = np.searchsorted(every["a"], run["a"], "right")
        several = np.flatnonzero(last - first > 1)
        again = [i for i in several if (every["b"][first[i]:last[i]] == run["b"][i]).sum() > 1]
        shared.append(run[again])
    found = np.concatenate(shared)
    return pa.table({"row": found["row"], "start": found["start"], "end": found["start"] + 1})


@F.arrow_udf(T.StructType().add("n_removed", "long").add("n_spans", "long").add("kept", "binary"))
def _cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts, spans):
        if not text.is_valid:
            out.append(None)
            continue
        text, kept, at, removed, number = text.as_py().encode(), [], 0, 0, 0
        last = None
        for span in sorted(own.as_py(), key=lambda s: s["start"]):
            begin, end = span["start"], span["end"]
            if last is None or begin > last:
                kept.append(text[at:begin])
                number, removed = number + 1, removed + end - begin
            elif end > last:
                removed += end - last
            last = at = max(end, last or 0)
        out.append({"n_removed": removed, "n_spans": number, "kept": b"".join([*kept, text[at:]])})
    return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Where the repeated passages of distinct texts lie, from ``doc_id`` and ``text``.

    Returns ``doc_id``, ``text_key`` and ``spans`` (byte ranges, which may overlap).
    """
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    marked = staged(docs.select("doc_id", "text_key", _find_anchors("text").alias("anchors"))
                    .withColumn("row", F.monotonically_increasing_id()), "anchors")
    each = marked.select("row", F.explode("anchors").alias("x")).select("row", "x.*")
    often = each.groupBy("anchor").agg(F.sum("times").alias("places")).where("places > 1")
    again = staged(each.join(often, "anchor"), "again")
    size = again.agg(F.sum(F.col("n") + PASSAGE)).first()[0] or 0
    shards = max(1, size // SHARD_BYTES)
    divided = F.col("places") > TOGETHER
    parts = F.ceil(F.col("places") / TOGETHER)
    places = again.groupBy("row").agg(F.collect_list(F.struct(
        F.when(divided, F.col("anchor")).otherwise(F.pmod("anchor", F.lit(shards))).alias("shard"),
        F.when(divided, F.pmod(F.xxhash64("row"), parts)).otherwise(F.lit(-1)).cast("long").alias("part"),
        "start", "n")).alias("places"))
    wanted = staged(marked.select("row", "doc_id", "text_key").join(places, "row"), "places")
    texts, _ = split_by_key(docs, wanted, ["doc_id", "text_key"])
    texts, wanted = texts.alias("t"), small_or_shuffled(wanted).alias("w")
    same = F.expr("t.doc_id <=> w.doc_id and t.text_key = w.text_key")
    pieces = texts.join(wanted, same).select("w.row", "t.text", "w.places").mapInArrow(
        _cut, "shard long, part long, row long, start int, bytes binary")
    found = staged(pieces.groupBy("shard", "part").applyInArrow(
        _sort_shard(shards), "row long, start long, end long, range int, run binary"), "found")
    across = found.where("range is not null").groupBy("range").applyInArrow(
        _search_runs, "row long, start long, end long")
    spans = found.where("range is null").select("row", "start", "end").unionByName(across)
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("start", (F.col("end") + PASSAGE - 1).alias("end"))).alias("spans"))
    return staged(marked.select("row", "doc_id", "text_key").join(spans, "row").drop("row"), "spans")


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's UTF-8 bytes without the passages of 200 bytes or more that occur elsewhere.

    Every occurrence goes, also within one document; matches never run from one
    document into the next. Returns ``doc_id``, ``n_bytes`` (before),
    ``n_removed``, ``n_spans`` (removed stretches) and ``kept`` (binary: a
    stretch may begin or end within a character). Null counts as empty.
    Repeated rows are copies of each other and lose everything from 200 bytes on.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    digest = F.sha2("text", 256)
    copies = staged(exact_duplicates(docs, digest=lambda text: F.sha2(text, 256)), "copies")
    spans = repeated_spans(keep_decided(docs, copies, {"doc_id": F.col("doc_id"), "text_sha256": digest}))
    copied = staged(copies.where("group_size > 1").select("text_sha256").distinct(), "copied")
    cut, whole = split_by_key(docs.withColumns({"text_key": F.xxhash64("text"), "text_sha256": digest}), spans, ["doc_id", "text_key"])
    d, s = cut.alias("d"), small_or_shuffled(spans).alias("s")
    joined = d.join(s, F.expr("d.doc_id <=> s.doc_id and d.text_key = s.text_key"), "left").select("d.*", "s.spans")
    joined = joined.unionByName(whole, allowMissingColumns=True)
    joined = joined.join(small_or_shuffled(copied).withColumn("copied", F.lit(True)), "text_sha256", "left")
    length = F.octet_length("text").cast("long")
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("start"), length.alias("end")))
    spans = F.when(F.col("copied") & (length >= PASSAGE), all_of_it).otherwise(F.col("spans"))
    cut = joined.select("doc_id", "text", length.alias("n_bytes"), spans.alias("spans")).withColumn(
        "cut", _cut_out(F.when(F.col("spans").isNotNull(), F.col("text")), F.col("spans")))
    return cut.select("doc_id", "n_bytes", F.coalesce("cut.n_removed", F.lit(0)).alias("n_removed"),
                      F.coalesce("cut.n_spans", F.lit(0)).alias("n_spans"),
                      F.coalesce("cut.kept", F.encode("text", "UTF-8")).alias("kept"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    return without_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
