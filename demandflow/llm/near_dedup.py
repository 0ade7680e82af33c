"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on full shingle sets.

Each distinct shingle set gets 128 MinHash samples. Groups of four samples name
the buckets that bring similar sets together; folding all samples into a
512-bit parity map (an odd sketch) gives a cheap similarity estimate that is
sharpest for very similar sets. Within a bucket every set is compared with one
centre first, so a group of n near copies costs n comparisons, not n squared.
Only buckets that still hold unconnected sets are compared further.

Pages that share a template, but little else, fill buckets without being near
copies. Comparing all of them would take the square of their number, so large
buckets are split by the rare shingles of their members: two similar sets always
share one of each other's rarest, and the template is not among these. Pages that
are alike, but not alike enough, may share rare shingles, too. A parity map of
each full set tells them apart: two maps never differ in more bits than the sets
do in shingles.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandflow.llm.components import connected_components, with_smallest_id
from demandflow.llm.staging import keep_decided, small_batches, small_or_shuffled, split_by_key, staged
from demandflow.llm.tables import documents
from demandflow.llm.text import mix, shingle_sets

SAMPLES = 128
#: Samples per bucket name. At a similarity of 0.8 the chance to share no bucket is 5e-8.
BAND = 4
SKETCH_BITS = 512
#: How far an estimate may fall below the threshold: six standard deviations at 0.8.
MARGIN = 0.27
#: Comparisons within one bucket; one that needs more is split by rare shingles. Each may take two full sets.
BUCKET_PAIRS = 10_000
#: Bits of the parity map of a full set, and sets mapped at a time.
PARITY_BITS, _MAPPED_TOGETHER = 2048, 256
#: A map's words are columns of their own: in a join that compares millions of maps, lists take ten times as long.
_PARITIES = [f"parity_{i}" for i in range(PARITY_BITS // 64)]

_SIGNATURE = "n_shingles long, set_a long, set_b long, sketch array<long>, bands array<long>"
_SEEDS = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[:SAMPLES] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_SHIFTS = (_SEEDS[SAMPLES:] >> np.uint64(32)).astype(np.uint32)[:, None]


def _samples(shingles: np.ndarray) -> np.ndarray:
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(high), 2048):
        np.minimum(least, (high[at:at + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def _sketches(samples: np.ndarray) -> np.ndarray:
    """Parity of the number of samples that fall on each bit, as eight 64-bit words a row."""
    numbered = samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))
    bits = (mix(numbered) >> np.uint64(55)).astype(np.int64)
    bits += np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(bits.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _band_keys(samples: np.ndarray) -> np.ndarray:
    bands = samples.reshape(len(samples), -1, BAND).astype(np.uint64)
    keys = np.arange(bands.shape[1], dtype=np.uint64) * _SEEDS[BAND] + np.zeros((len(samples), 1), np.uint64)
    for j in range(BAND):
        keys = mix(keys + bands[:, :, j] * (_SEEDS[j] | np.uint64(1)))
    return keys.ravel().view(np.int64)


def _lists(values: np.ndarray, width: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, width, dtype=np.int32), values)


def _signatures(width: int):
    @F.arrow_udf(_SIGNATURE)
    def signatures(texts: pa.Array) -> pa.Array:
        samples = np.zeros((len(texts), SAMPLES), np.uint32)
        sizes, sums, others = (np.zeros(len(texts), np.uint64) for _ in range(3))
        for i, shingles in enumerate(shingle_sets(texts, width)):
            sizes[i], sums[i], others[i] = len(shingles), shingles.sum(), mix(shingles).sum()
            samples[i] = _samples(shingles)
        return pa.StructArray.from_arrays(
            [pa.array(x.view(np.int64)) for x in (sizes, sums, others)]
            + [_lists(_sketches(samples), SKETCH_BITS // 64), _lists(_band_keys(samples), SAMPLES // BAND)],
            names=["n_shingles", "set_a", "set_b", "sketch", "bands"])

    return signatures


def _full_sets(width: int):
    @F.arrow_udf("array<long>")
    def full_sets(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, width))
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64))

    return full_sets


def _parity_maps():
    @F.arrow_udf("array<long>")
    def parity_maps(sets: pa.Array) -> pa.Array:
        maps = [np.empty(0, np.int64)]
        for at in range(0, len(sets), _MAPPED_TOGETHER):
            some = sets.slice(at, _MAPPED_TOGETHER)
            owner = np.repeat(np.arange(len(some)), np.diff(some.offsets.to_numpy()))
            bits = (mix(some.flatten().to_numpy().view(np.uint64)) % np.uint64(PARITY_BITS)).astype(np.int64)
            odd = np.bincount(owner * PARITY_BITS + bits, minlength=len(some) * PARITY_BITS) & 1
            maps.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
        return _lists(np.concatenate(maps), PARITY_BITS // 64)

    return parity_maps


def _differing_bits(a: list[Column], b: list[Column]) -> Column:
    return reduce(lambda x, y: x + y, [F.bit_count(v.bitwiseXOR(w)) for v, w in zip(a, b)])


def _may_be_similar(a: str, b: str, threshold: float) -> Column:
    """Whether the parity maps of two sets of ``n`` shingles allow this similarity; true for all sets that have it."""
    percent = round(100 * threshold)
    differing = _differing_bits(*[[F.col(f"{side}.{word}") for word in _PARITIES] for side in (a, b)])
    return (100 + percent) * differing <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def sketch_similarity(a: Column, b: Column) -> Column:
    """Estimated share of common samples, from the number of bits in which two sketches differ."""
    words = range(SKETCH_BITS // 64)
    free = F.greatest(1 - 2 * _differing_bits([a[i] for i in words], [b[i] for i in words]) / SKETCH_BITS, F.lit(1e-9))
    return 1 + SKETCH_BITS / (4 * SAMPLES) * F.log(free)


def _as_similar(a: Column, b: Column, threshold: float) -> Column:
    """Whether two arrays of distinct shingles have at least this Jaccard similarity."""
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= round(100 * threshold) * (F.size(a) + F.size(b) - common)


def _sets_of(rows: DataFrame, signed: DataFrame, source: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of some rows, computed anew from their texts."""
    wanted = staged(signed.select("row", "doc_id", "text_key").join(rows.distinct(), "row"), "wanted")
    texts, _ = split_by_key(source, wanted, ["doc_id", "text_key"])
    texts, wanted = texts.alias("t"), small_or_shuffled(wanted).alias("w")
    same = F.expr("t.doc_id <=> w.doc_id and t.text_key = w.text_key")
    return staged(texts.join(wanted, same).select("w.row", _full_sets(width)("t.text").alias("shingles")), "shingles")


def _several_groups(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` brings several groups (``label``) together.

    Adds ``main``, whether a row belongs to the largest group of its key, and ``n_pairs``, an upper bound of
    the comparisons that leave out those within the largest group.
    """
    sizes = rows.groupBy(key, "label").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy(key).agg(F.max_by("label", "n").alias("largest"), F.max("n").alias("most"), F.sum("n").alias("n"))
    mixed = mixed.where("most < n").select(key, "largest", (F.col("n") * (F.col("n") - F.col("most"))).alias("n_pairs"))
    return rows.join(mixed, key).withColumn("main", F.col("label") == F.col("largest")).drop("largest")


def _seeking(rows: DataFrame) -> DataFrame:
    """Rows with the kinds of partner (``seeks``: main or not) they need: those of the main group skip each other."""
    kinds = F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    return rows.withColumn("seeks", F.explode(kinds))


def _rare_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles of each set: of two sets at least this similar, they hold a common one.

    It is among the longer set's ``1 - t`` rarest, and among the ``1 - 2t / (1 + t)`` rarest of the shorter one
    (``rarest``). Takes and returns ``row`` and ``label``; adds ``n``, the set's size. Shingles of one set are left out.
    """
    each = sets.select("row", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    own = Window.partitionBy("row")
    ranked = each.join(often, "shingle").withColumn(
        "rank", F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("sets", "shingle")))
    percent = round(100 * threshold)
    longer = F.expr(f"{100 - percent}L * n div 100 + 1")
    shorter = F.expr(f"{100 - percent}L * n div {100 + percent} + 1")
    return ranked.where(F.col("rank") <= longer).select(
        "shingle", "row", "label", "n", (F.col("rank") <= shorter).alias("rarest"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``threshold``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest id of the group), ``kept`` (one document of each group) and
    ``text_key``. A text of fewer words than a shingle is its own shingle; a
    text without words, or null, is linked with nothing. Null ids come last
    when a group's smallest id is chosen; repeated rows form a group.
    """
    small_batches(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
                         ).withColumn("text_key", F.xxhash64("text"))
    signed = staged(source.select("doc_id", "text_key", _signatures(shingle_words)("text").alias("s"))
                    .select("doc_id", "text_key", "s.*").withColumn("row", F.monotonically_increasing_id()), "signed")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(same_set).agg(F.min("row").alias("class"))
    members = staged(signed.select("row", "doc_id", "text_key", *same_set).join(classes, same_set, "left")
                     .select("row", "doc_id", "text_key", "n_shingles", F.coalesce("class", "row").alias("class")),
                     "members")
    sets = staged(signed.join(members.where("class = row and n_shingles > 0").select("row"), "row")
                  .select("row", "doc_id", "text_key", "sketch", "bands"), "sets")

    def sides(table: DataFrame, column: str) -> list[DataFrame]:
        return [table.select(F.col("row").alias(side), F.col(column).alias(f"{column}_{side}")) for side in "ab"]

    def maybe(a: str, b: str) -> Column:
        return sketch_similarity(F.col(a), F.col(b)) >= threshold - MARGIN

    buckets = sets.select("row", F.explode("bands").alias("bucket"))
    # Each bucket's name picks its own centre, so members of a large group meet many different ones.
    chosen = F.min(F.col("row").bitwiseXOR(F.col("bucket"))).bitwiseXOR(F.col("bucket"))
    centres = buckets.groupBy("bucket").agg(chosen.alias("centre"), F.count("*").alias("n")).where("n > 1")
    shared = staged(buckets.join(centres, "bucket").select("bucket", "row", "centre"), "shared")
    to_centre = shared.where("row <> centre").select(
        F.greatest("row", "centre").alias("a"), F.least("row", "centre").alias("b")).distinct()
    a, b = sides(sets, "sketch")
    pairs = staged(to_centre.join(a, "a").join(b, "b").where(maybe("sketch_a", "sketch_b")).select("a", "b"), "pairs")

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = sides(_sets_of(pairs.select(F.explode(F.array("a", "b")).alias("row")), sets, source, shingle_words), "shingles")
        similar = _as_similar(F.col("shingles_a"), F.col("shingles_b"), threshold)
        return staged(pairs.join(a, "a").join(b, "b").where(similar).select("a", "b"), "links")

    links = confirmed(pairs)
    groups = connected_components(links)

    # Buckets that hold more than one group: compare across groups, and return only real links.
    labelled = shared.join(groups, shared["row"] == groups["node"], "left").select(
        "bucket", "row", F.coalesce("component", "row").alias("label"))
    unsettled = staged(_several_groups(labelled, "bucket").join(sets.select("row", "sketch"), "row"), "unsettled")
    few = unsettled.where(F.col("n_pairs") <= BUCKET_PAIRS).drop("n_pairs")
    meet = F.expr("a.bucket = b.bucket and a.seeks = b.main and a.label <> b.label") & maybe("a.sketch", "b.sketch")
    likely = staged(_seeking(few).alias("a").join(few.alias("b"), meet, "left_semi").drop("seeks")
                    .dropDuplicates(["bucket", "row"]), "likely")
    full = likely.join(_sets_of(likely.select("row"), sets, source, shingle_words), "row")
    across = staged(_seeking(full).alias("a").join(
        full.alias("b"), meet & _as_similar(F.col("a.shingles"), F.col("b.shingles"), threshold))
        .select(F.col("a.row").alias("a"), F.col("b.row").alias("b")), "links")

    if not across.isEmpty():
        links = links.unionByName(across)
        groups = connected_components(links)

    # Links found in small buckets have joined many of the groups that large buckets hold.
    many = unsettled.where(F.col("n_pairs") > BUCKET_PAIRS).select("row").distinct()
    many = staged(many.join(groups, many["row"] == groups["node"], "left").select(
        "row", F.coalesce("component", "row").alias("label")), "many")
    if not many.isEmpty():
        full = _sets_of(many.select("row"), sets, source, shingle_words)
        rare = staged(_rare_shingles(full.join(many, "row"), threshold), "rare")
        maps = full.select("row", _parity_maps()("shingles").alias("map"))
        maps = staged(maps.select("row", *[F.col("map")[i].alias(word) for i, word in enumerate(_PARITIES)]), "parities")
        rare = staged(_several_groups(rare, "shingle").join(maps, "row"), "rare")
        meet = F.expr("a.shingle = b.shingle and a.seeks = b.main and a.label <> b.label and a.n <= b.n")
        found = _seeking(rare.where("rarest")).alias("a").join(rare.alias("b"), meet & _may_be_similar("a", "b", threshold))
        across = confirmed(staged(found.select(F.col("a.row").alias("a"), F.col("b.row").alias("b")).distinct(), "pairs"))
        if not across.isEmpty():
            groups = connected_components(links.unionByName(across))

    grouped = members.join(groups, members["class"] == groups["node"], "left").select(
        "row", "doc_id", "text_key", "n_shingles", F.coalesce("component", "class").alias("group"))
    return with_smallest_id(grouped, "doc_id").select("doc_id", "n_shingles", "component_id", "kept", "text_key")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay: one of each group of near duplicates, with all their columns."""
    return keep_decided(docs, near_duplicates(docs), {
        "doc_id": F.col("doc_id"), "text_key": F.xxhash64(F.coalesce(F.col("text"), F.lit("")))})


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents, by shingles of four words."""
    return near_duplicates(documents(spark, data_dir), shingle_words=4)
