"""Language of each text, from filters that name all languages containing a character sequence.

Every language is described by the four-byte sequences common in its texts.
All languages share one Bloom filter stored bit-sliced: a slot holds one bit
per language, so the slots of a sequence, and-ed together, give every language
that contains it in one look-up. A text goes to the language that contains the
largest share of its sequences, after taking off the hits that a filter of that
density gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.llm.staging import small_batches
from demandflow.llm.tables import documents
from demandflow.llm.text import mix, runs, text_bytes

UNKNOWN = "und"
#: About so many labelled documents are enough to learn from; of a larger corpus, the languages with
#: most documents are sampled, but never to fewer than LEAST_DOCUMENTS each.
FIT_DOCUMENTS, LEAST_DOCUMENTS = 20_000, 100
#: Sequences of a language: at least this often per million, and a fifth as often as in any other.
PER_MILLION, SHARE_OF_TOP = 2, 0.2
#: A text with a lower score is in no learned language. Chance hits of the filter leave a text of some
#: length within a few hundredths of 0; texts in a learned language score 0.4 and more.
MIN_SCORE = 0.1
SLOTS, HASHES = 1 << 20, 3

_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x61:0x7B] = _LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_WIDTH = 4
#: The eight bits of each byte value, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letter sequences of consecutive texts, and which text each belongs to.

    Everything in ASCII but letters counts as a space, and no sequence holds two spaces in a row.
    """
    data = _LETTERS[data]
    size = max(0, len(data) - _WIDTH + 1)
    packed = np.zeros(size, np.uint32)
    for i in range(_WIDTH):
        packed = (packed << np.uint32(8)) | data[i:i + size]
    space = data == 0x20
    pair = space[:-1] & space[1:]
    use = np.ones(size, bool)
    for i in range(_WIDTH - 1):
        use &= ~pair[i:i + size]
    for i in range(1, _WIDTH):
        ends = offsets[1:-1] - i
        use[ends[(ends >= 0) & (ends < size)]] = False
    at = np.flatnonzero(use)
    return packed[at], np.searchsorted(at, offsets)


def _slots(sequences: np.ndarray):
    spread = mix(sequences.astype(np.uint64) + np.uint64(1))
    for i in range(HASHES):
        yield ((spread >> np.uint64(20 * i)) & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """The learned languages in alphabetical order, their common filter and the most frequent one.

    A slot of the filter has a byte for every eight languages, so their number
    is not limited; ``by_chance`` is each language's rate of chance hits.
    """

    languages: list[str]
    masks: np.ndarray
    by_chance: np.ndarray
    usual: str | None

    @classmethod
    def of(cls, sequences: dict[str, np.ndarray], usual: str | None) -> LanguageFilters:
        languages = sorted(sequences)
        masks = np.zeros((SLOTS, -(-len(languages) // 8)), np.uint8)
        for i, language in enumerate(languages):
            for slots in _slots(sequences[language]):
                masks[slots, i // 8] |= np.uint8(1 << i % 8)
        filled = [np.bincount(column, minlength=256) @ _BITS / SLOTS for column in masks.T]
        return cls(languages, masks, np.concatenate([*filled, []])[:len(languages)] ** HASHES, usual)

    def shares(self, column: pa.Array) -> np.ndarray:
        """For each text and language, the share of sequences that the language contains."""
        data, offsets = text_bytes(column)
        out = np.zeros((len(column), 8 * self.masks.shape[1]))
        for first, last in runs(offsets):
            start = offsets[first]
            sequences, at = _sequences(data[start:offsets[last]], offsets[first:last + 1] - start)
            found = np.full((len(sequences), self.masks.shape[1]), 255, np.uint8)
            for slots in _slots(sequences):
                found &= self.masks.take(slots, axis=0)
            number = np.diff(at)
            text = np.repeat(np.arange(last - first) * 256, number)
            for i, byte in enumerate(found.T):
                # How often each text has each byte value gives the hits of eight languages at once.
                values = np.bincount(text + byte, minlength=256 * (last - first)).reshape(-1, 256)
                out[first:last, 8 * i:8 * i + 8] = values @ _BITS / np.maximum(number, 1)[:, None]
        return np.clip((out[:, :len(self.languages)] - self.by_chance) / (1 - self.by_chance), 0, 1)


def _most_of_each(sizes: list[int], documents: int) -> int:
    """How many documents to take of each language at most, so that all together are about ``documents``."""
    for i, size in enumerate(sorted(sizes)):
        share = documents // (len(sizes) - i)
        if size > share:
            return max(share, LEAST_DOCUMENTS)
        documents -= size
    return max(sizes)


def learn_languages(labelled: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> LanguageFilters:
    """Learn from the ``text`` and ``lang`` of labelled documents.

    ``fit_documents`` bounds about how many are read. Beyond it the larger
    languages are sampled by a hash of ``doc_id`` and ``text``; a language with
    few documents is read whole, so that every label is learned at any size.
    Rows without a label, or labelled ``und``, teach nothing.
    """
    spark = labelled.sparkSession
    small_batches(spark)
    labelled = labelled.where(F.col("lang") != UNKNOWN)
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.of({}, None)
    names, most, parts = sorted(sizes), _most_of_each(list(sizes.values()), fit_documents), 1_000_000_000
    taken = spark.createDataFrame([(lang, i, min(parts, -(-parts * most // sizes[lang]))) for i, lang in enumerate(names)],
                                  "lang string, language int, taken long")
    sample = labelled.select("doc_id", "text", "lang").join(F.broadcast(taken), "lang").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)) < F.col("taken"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            languages, found, numbers = batch.column(1).to_numpy().astype(np.int64), [], []
            for first, last in runs(offsets):
                start = offsets[first]
                sequences, at = _sequences(data[start:offsets[last]], offsets[first:last + 1] - start)
                keys, n = np.unique((np.repeat(languages[first:last], np.diff(at)) << 32) | sequences, return_counts=True)
                found.append(keys)
                numbers.append(n)
            if found:
                keys, at = np.unique(np.concatenate(found), return_inverse=True)
                total = np.bincount(at, np.concatenate(numbers)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys >> 32).astype(np.int32)), pa.array(keys & 0xFFFFFFFF), pa.array(total)],
                    names=["language", "sequence", "n"])

    counts = sample.select("text", "language").mapInArrow(count, "language int, sequence long, n long")
    counts = counts.groupBy("language", "sequence").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return LanguageFilters.of({}, None)
    n, totals = counts["n"], counts.groupby("language")["n"].transform("sum")
    # Less two standard deviations: a few words under a rare label must not take common sequences from other languages.
    sure = (n - 2 * n ** 0.5).clip(lower=0) / totals
    typical = (n / totals * 1e6 >= PER_MILLION) & (
        n / totals >= SHARE_OF_TOP * sure.groupby(counts["sequence"]).transform("max"))
    found = {names[i]: part["sequence"].to_numpy() for i, part in counts[typical].groupby("language")}
    return LanguageFilters.of(found, max(sorted(found), key=sizes.get))


def predicted_language(filters: LanguageFilters, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1, the share of the text that speaks for it).

    ``und`` and 0 for a text that is null or has no letter. Of equal languages
    the alphabetically first wins; a text too short to hold a sequence, or with
    none known, goes to the language with most labelled documents, with a score of 0.
    """
    if not filters.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    shared = SparkSession.getActiveSession().sparkContext.broadcast(filters)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        shares = known.shares(texts)
        best, score = shares.argmax(axis=1), shares.max(axis=1)
        names = np.where(score > 0, np.array(known.languages, object)[best], known.usual)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], names=["lang", "score"])

    undecided = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, predict(text)).otherwise(undecided)


def in_known_language(docs: DataFrame) -> DataFrame:
    """Documents written in some language; a missing ``lang`` is filled with the predicted one.

    Texts without a letter are rejected, and texts that score less than
    ``MIN_SCORE`` unless they are too short to judge. Without a single labelled row nothing can be judged
    but letters, and every text with a letter stays.
    """
    filters = learn_languages(docs)
    rated = docs.withColumn("_found", predicted_language(filters, F.col("text")))
    if filters.languages:
        rated = rated.where((F.col("_found.lang") != UNKNOWN) & (
            (F.col("_found.score") >= MIN_SCORE) | (F.length("text") < 2 * _WIDTH)))
        rated = rated.withColumn("lang", F.coalesce("lang", "_found.lang"))
    else:
        rated = rated.where(F.col("text").rlike(r"\p{L}"))
    return rated.drop("_found")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the ids and held out on the rest."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    filters = learn_languages(docs.where(~held_out))
    rated = docs.select("doc_id", held_out.alias("held_out"), predicted_language(filters, F.col("text")).alias("found"))
    return rated.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
