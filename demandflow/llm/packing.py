"""Packing token sequences: dominance reduction fixes perfect sets, best fit places the rest.

How pieces fit together depends on their lengths only, and there are at most as
many lengths as tokens in a sequence. So the plan is made once on the number of
pieces per length, a table whose size does not depend on the corpus, and then
joined to the pieces.

A set of lengths is fixed for good when no other choice for its longest member
can be better (Martello and Toth's dominance criterion): the member fits with
nothing else, the set fills a sequence exactly, or its partner is at least as
long as anything else that would fit in its place. What is left is placed
longest first, each piece in the sequence with the least sufficient room.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandflow.llm.staging import small_batches, small_or_shuffled, staged
from demandflow.llm.tables import documents
from demandflow.llm.word_tokens import tokenizer, vocabulary

CONTEXT = 2048
#: Token that ends each document.
END = 0
#: Pieces of one length that are numbered together in one task.
_NUMBERED_TOGETHER = 100_000

_PIECES = "piece int, start long, length long"


def token_pieces(docs: DataFrame, content: str, context: int = CONTEXT, checksum: bool = False) -> DataFrame:
    """Token ids of each document, cut into pieces of at most ``context`` tokens.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids`` (unsigned little-endian 32-bit numbers). Each
    document ends with the token 0; a null or empty text is that token alone.
    ``content`` is a vocabulary file's content. With ``checksum``, ``ids_crc32``
    (the CRC-32 of these numbers) takes the place of ``ids``.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(content)
    output = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(_PIECES)]).add(
        *(("ids_crc32", "long") if checksum else ("ids", "binary")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(shared.value)
        for batch in batches:
            for first, last, ids, counts in encoder.encode(batch.column(1)):
                sizes = counts + 1
                tokens = np.full(int(sizes.sum()), END, "<u4")
                tokens[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
                pieces = -(-sizes // context)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(sizes[owner] - number * context, context)
                ends = np.concatenate([[0], np.cumsum(length)]) * 4
                if checksum:
                    content = memoryview(tokens).cast("B")
                    ids = pa.array([zlib.crc32(content[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
                else:
                    ids = pa.Array.from_buffers(pa.binary(), len(length), [
                        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(first + owner)), pa.array(number.astype(np.int32)),
                    pa.array(number * context), pa.array(length), ids,
                ], names=["doc_id", "piece", "start", "length", output.names[-1]])
            pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(cut, output)


def reduce_by_dominance(left: dict[int, int], context: int) -> list[tuple[int, list[int]]]:
    """Take provably best sets out of ``left`` (pieces per length), longest member first.

    Returns how often each set of lengths is used.
    """
    fixed = []
    for longest in sorted(left, reverse=True):
        while left.get(longest):
            left[longest] -= 1
            if not left[longest]:
                del left[longest]
            others, room = sorted(left), context - longest
            at = bisect_right(others, room)
            if not at:
                partners = []
            else:
                best = others[at - 1]
                partners = [best] if best == room or _most_of_two(others[:at], left, room) <= best else None
            left[longest] = left.get(longest, 0) + 1
            if partners is None:
                break
            members = [longest, *partners]
            times = left[longest] // 2 if partners == [longest] else min(left[m] for m in members)
            for m in members:
                left[m] -= times
                if not left[m]:
                    del left[m]
            fixed.append((times, members))
    return fixed


def _most_of_two(lengths: list[int], left: dict[int, int], room: int) -> int:
    """Upper bound of what two or more pieces can fill of ``room``; 0 if no two fit."""
    least = lengths[0] + (lengths[0] if left[lengths[0]] > 1 else lengths[1] if len(lengths) > 1 else room)
    if least > room:
        return 0
    if least + lengths[0] <= room:
        return room
    low, high, most = 0, len(lengths) - 1, 0
    while low <= high:
        both = lengths[low] + lengths[high]
        if both > room or (low == high and left[lengths[low]] < 2):
            high -= 1
        else:
            most, low = max(most, both), low + 1
    return most


def best_fit(left: dict[int, int], context: int) -> list[tuple[int, list[int]]]:
    """Place pieces longest first where the least room is left over; equal sequences are kept as one."""
    rooms: dict[int, list[tuple[int, list[int]]]] = {}
    free = 0
    for length in sorted(left, reverse=True):
        pieces = left[length]
        while pieces:
            fitting = free >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                times, members = rooms[room].pop()
                if not rooms[room]:
                    free ^= 1 << room
            else:
                room, times, members = context, pieces, []
            each = room // length
            full = min(times, pieces // each)
            some = pieces - full * each if full < times else 0
            pieces -= full * each + some
            changed = [(full, each), (1 if some else 0, some), (times - full - bool(some) if members else 0, 0)]
            for number, added in changed:
                if number:
                    rest = room - added * length
                    rooms.setdefault(rest, []).append((number, members + [length] * added))
                    free |= 1 << rest
    return [sequence for same in rooms.values() for sequence in same]


def plan_sequences(lengths: dict[int, int], context: int = CONTEXT) -> list[tuple[int, list[int]]]:
    """Which lengths share a sequence, and how many such sequences there are."""
    left = dict(lengths)
    return reduce_by_dominance(left, context) + best_fit(left, context)


def _slots(plan: list[tuple[int, list[int]]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """For each length of each planned set: which pieces of that length it takes and where they go."""
    sequence, used = 0, {}
    for times, members in plan:
        offset = 0
        for length in sorted(set(members), reverse=True):
            each = members.count(length)
            first = used.get(length, 0)
            used[length] = first + each * times
            yield length, first, used[length], sequence, each, offset
            offset += each * length
        sequence += times


def packed(pieces: DataFrame, context: int = CONTEXT) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Pieces of one length are interchangeable, so they are numbered and take the
    places planned for that length in turn. A length that many pieces share is
    numbered in groups, one task each. No pieces give no sequences. Further
    columns, such as the token ids, stay out of the numbering and are joined to
    the places at the end.
    """
    stored = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, stored.count() // _NUMBERED_TOGETHER) * 4
    pieces = stored.select("_row", "doc_id", "piece", "length", F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("_group"))
    sizes = staged(pieces.groupBy("length", "_group").count(), "sizes")
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    lengths = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(
        list(_slots(plan_sequences(lengths, context))),
        "length long, _first long, _last long, _sequence long, _each long, _offset long")
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = pieces.withColumn("_number", F.row_number().over(order) - 1).join(
        small_or_shuffled(begins, sizes.count()), ["length", "_group"])
    numbered = numbered.withColumn("_number", F.col("_number") + F.col("_begin"))
    p, s = numbered.alias("p"), F.broadcast(slots).alias("s")
    placed = p.join(s, F.expr("p.length = s.length and p._number >= s._first and p._number < s._last"))
    at = F.col("_number") - F.col("_first")
    places = placed.select(
        "_row", (F.col("_sequence") + F.floor(at / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + at % F.col("_each") * F.col("p.length")).alias("offset"))
    return stored.join(places, "_row").drop("_row")


def packed_documents(docs: DataFrame, content: str | None = None) -> DataFrame:
    """The tokens of every document, with their places in sequences of 2048 tokens.

    The pieces of a sequence in the order of ``offset``, their ``ids`` put
    together, are that sequence's tokens. ``ids_crc32`` is a checksum of them.
    """
    return packed(token_pieces(docs, content or vocabulary())).withColumn("ids_crc32", F.crc32("ids"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of all documents go in sequences of 2048 tokens, with a checksum of each piece's ids."""
    return packed(token_pieces(documents(spark, data_dir), vocabulary(), checksum=True))
