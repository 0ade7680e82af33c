"""Phrases whose words occur together far more often than each on its own.

A phrase can only be frequent if all its parts are. So phrases are searched
level by level: tasks propose word sequences whose parts passed the level
before, as told by a bit filter of fixed size. Equal sequences go to the same
shard. There, those that may be frequent enough form a trie of bounded size,
and the trie counts the shard's sequences. So each level reads the texts once,
however many phrases there are.

Words are compared by codes of 64 bits that also hold the language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandflow.llm.phrase_trie import PhraseTrie
from demandflow.llm.staging import small_batches, small_or_shuffled, staged
from demandflow.llm.tables import documents
from demandflow.llm.text import mix, runs, span_hashes, spread, text_bytes

#: Word sequences that one trie counts, on average. More texts take more tries, of the same size.
TRIE_PHRASES = 1 << 18
#: Entries that a task collects before it adds up equal ones and passes them on.
_COLLECTED = 1 << 20
#: Bits of the filter for parts of phrases (16 MB). A fuller filter lets more candidates pass, and loses none.
_FILTER_BITS = 1 << 27
#: Phrases of a language that are ranked in one task before the best of all tasks are.
_RANKED_APART = 64

_BREAK, _GAP = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP[[0x20, 0x09, *np.flatnonzero(_BREAK)]] = True


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Codes of the words of some texts, whether each word and the next share a piece, and where they are.

    ``batch`` has a number for each text's language, and the texts.
    """
    data, offsets = text_bytes(batch.column(1))
    languages = mix(batch.column(0).to_numpy().astype(np.uint64))
    for first, last in runs(offsets):
        part, edges = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        edge = np.zeros(len(part) + 1, bool)
        edge[edges] = True
        word = np.zeros(len(part) + 2, bool)
        word[1:-1] = ~_GAP[part]
        starts = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
        ends = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
        if not len(starts):
            continue
        piece = np.cumsum(_BREAK[part] | edge[:-1])[starts]
        text = first + np.searchsorted(edges, starts, "right") - 1
        codes = np.maximum(mix(span_hashes(part, starts, ends) ^ languages[text]), np.uint64(1))
        yield codes, np.append(piece[1:] == piece[:-1], False), text, part, starts, ends


def _keys(codes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words."""
    keys = codes[:len(codes) - size + 1]
    for i in range(1, size):
        keys = mix(keys + np.uint64(i)) ^ codes[i:len(codes) - size + 1 + i]
    return mix(keys)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _collected(parts: Iterator[tuple], size: Callable[[tuple], int]) -> Iterator[list[tuple]]:
    """Lists of parts with about ``_COLLECTED`` entries in all."""
    held, entries = [], 0
    for part in parts:
        held.append(part)
        entries += size(part)
        if entries >= _COLLECTED:
            yield held
            held, entries = [], 0
    if entries:
        yield held


def word_counts(texts: DataFrame) -> DataFrame:
    """``code``, ``lang``, ``word`` and ``n`` of every word, in each language."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]]:
        for batch in batches:
            for codes, _, text, data, starts, ends in _words(batch):
                codes, at, n = np.unique(codes, return_index=True, return_counts=True)
                sizes = (ends - starts)[at]
                letters = data[spread(starts[at], sizes)]
                letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
                until = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                words = pa.StringArray.from_buffers(len(at), pa.py_buffer(until), pa.py_buffer(letters))
                yield codes, n, batch.column(2).take(pa.array(text[at])), words

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _collected(found(batches), lambda part: len(part[0])):
            codes, n, langs, words = zip(*held)
            codes, at, same = np.unique(np.concatenate(codes), return_index=True, return_inverse=True)
            at, n = pa.array(at), np.bincount(same, np.concatenate(n)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [_long(codes), pa.concat_arrays(langs).take(at), pa.concat_arrays(words).take(at), pa.array(n)],
                names=["code", "lang", "word", "n"])

    counted = texts.mapInArrow(count, "code long, lang string, word string, n long")
    return counted.groupBy("code", "lang", "word").agg(F.sum("n").alias("n"))


def _filter(phrases: DataFrame, size: int) -> np.ndarray:
    """A bit for the hash of each phrase of ``size`` words, as 64-bit numbers."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).flatten().to_numpy().view(np.uint64).reshape(-1, size)
            keys = _keys(codes.T, size)[0] % np.uint64(_FILTER_BITS)
            yield pa.RecordBatch.from_arrays(
                [_long(keys >> np.uint64(6)), _long(np.uint64(1) << (keys & np.uint64(63)))], names=["at", "bits"])

    found = phrases.select("phrase").mapInArrow(bits, "at long, bits long").groupBy("at").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(_FILTER_BITS >> 6, np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def _summed(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct row of ``codes`` with its hash and the sum of its ``n``."""
    keys, at, same = np.unique(_keys(codes.T, codes.shape[1])[0], return_index=True, return_inverse=True)
    return codes[at], keys, np.bincount(same, n, len(keys)).astype(np.int64)


def _sequences(texts: DataFrame, parts: DataFrame, size: int, shards: int) -> DataFrame:
    """Sequences of ``size`` words whose two parts of one word less are both among ``parts``, packed by shard."""
    shared = texts.sparkSession.sparkContext.broadcast(_filter(parts, size - 1))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray]]:
        known = shared.value
        for batch in batches:
            for codes, joined, *_ in _words(batch):
                if len(codes) < size:
                    continue
                keys = _keys(codes, size - 1) % np.uint64(_FILTER_BITS)
                passed = (known[keys >> np.uint64(6)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)
                passed = passed[:-1] & passed[1:]
                for i in range(size - 1):
                    passed &= joined[i:len(passed) + i]
                yield (codes[np.flatnonzero(passed)[:, None] + np.arange(size)],)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _collected(found(batches), lambda part: len(part[0])):
            codes = np.concatenate([part[0] for part in held])
            codes, keys, n = _summed(codes, np.ones(len(codes)))
            shard = (keys >> np.uint64(32)) % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            numbers, first = np.unique(shard[order], return_index=True)
            edges = [*first.tolist(), len(order)]
            codes, n = codes[order], n[order]
            yield pa.RecordBatch.from_arrays(
                [_long(numbers), *[pa.array([v[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
                                   for v in (codes, n)]], names=["shard", "codes", "n"])

    return texts.mapInArrow(pack, "shard long, codes binary, n binary")


def _frequent(sequences: DataFrame, size: int, least: int) -> DataFrame:
    """``phrase`` and ``n`` of the sequences that occur ``least`` times, counted by a trie for each shard."""

    def count(shard: pa.Table) -> pa.Table:
        codes, n = (np.frombuffer(b"".join(shard[c].to_pylist()), t) for c, t in (("codes", np.uint64), ("n", np.int64)))
        codes = codes.reshape(-1, size)
        # Sequences that share a bin with too few others cannot be frequent.
        bins = (_keys(codes.T, size)[0] & np.uint64((1 << len(codes).bit_length() + 1) - 1)).astype(np.int64)
        likely = np.bincount(bins, n)[bins] >= least
        codes, n = codes[likely], n[likely]
        phrases, total = codes[:0], n[:0]
        if len(codes):
            trie = PhraseTrie(_summed(codes, n)[0])
            joined = np.tile(np.arange(size) < size - 1, len(codes))
            total = trie.count(codes.ravel(), joined, np.repeat(n, size))
            phrases, total = trie.phrases[total >= least], total[total >= least]
        return pa.table([pa.ListArray.from_arrays(np.arange(len(total) + 1, dtype=np.int32) * size, _long(phrases.ravel())),
                         pa.array(total)], names=["phrase", "n"])

    return sequences.groupBy("shard").applyInArrow(count, "phrase array<long>, n long")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language that stand out most, of 2 to ``longest`` words.

    Columns: ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of its parts before and after the cut that explains it best),
    ``n`` (words of the language) and ``score``, a million times a * a / (l * r).
    A phrase must occur ``least`` times. It is left out where ``covered`` per
    cent of its occurrences lie within one longer phrase.

    Punctuation and line ends separate phrases; only the case of A-Z is
    ignored. Texts without language are those of ``und``; null and empty
    texts have no words. Repeated rows count each time, and further columns of
    ``docs`` are not used. No frequent phrases give no rows.
    """
    small_batches(docs.sparkSession)
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("language"), "text", lang.alias("lang"))
    words = staged(word_counts(texts), "words")
    frequent = words.where(F.col("n") >= least).select(F.array("code").alias("phrase"), "n")
    shards = -(-(words.agg(F.sum("n")).first()[0] or 1) // TRIE_PHRASES)
    parts, counts = frequent, None
    for size in range(2, longest + 1):
        parts = staged(_frequent(_sequences(texts, parts, size, shards), size, least), "phrases")
        counts = parts if counts is None else counts.unionByName(parts)
    return _ranked(_scored(counts, frequent, covered), words, top)


def _scored(phrases: DataFrame, words: DataFrame, covered: int) -> DataFrame:
    """Phrases with the figures of their lowest-scoring cut, without those that a longer one covers."""
    parts = small_or_shuffled(staged(phrases.unionByName(words), "parts"))
    cuts = phrases.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"),
                       F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select(F.col("phrase").alias(side), F.col("n").alias(name)), side)
    score = F.expr("1000000BD * cast(a as decimal(15)) * cast(a as decimal(15)) div "
                   "(cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = phrases.where(F.size("phrase") > 2).select("n", F.explode(F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), k -> "
        "transform(sequence(1, size(phrase) - k + 1), i -> slice(phrase, i, k))))")).alias("phrase"))
    covers = inner.groupBy("phrase").agg(F.max("n").alias("within"))
    return scored.join(covers, "phrase", "left").where(
        F.coalesce(100 * F.col("within") < covered * F.col("a"), F.lit(True))).select(
        "phrase", "a", "cut.l", "cut.r", "cut.score")


def _ranked(phrases: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """The best phrases of each language, spelt out."""
    spelt = phrases.select("*", F.posexplode("phrase").alias("at", "code")).join(
        words.select("code", "lang", "word"), "code").groupBy("phrase", "lang", "a", "l", "r", "score").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("words"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    best = [F.desc("score"), F.desc("a"), F.asc("words")]
    apart = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_APART))).orderBy(*best)
    chosen = spelt.withColumn("rank", F.row_number().over(apart)).where(F.col("rank") <= top)
    ranked = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(F.broadcast(totals), "lang").select(
        "lang", "rank", F.col("words").alias("phrase"), "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases that stand out most in each language of all documents."""
    return collocations(documents(spark, data_dir))
