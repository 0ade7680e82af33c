"""SentencePiece encoding and decoding by a Viterbi search that shares common prefixes.

Texts are cut into words, marked by the space before them, wherever no piece of
the model holds the two characters side by side. No piece can reach across such
a cut, so each distinct word is encoded once while a task remembers it. New words are walked in sorted
order, which is a depth-first walk of their trie: the search state after each
character stays valid for every word that begins the same way.

Unigram models take the path with the highest total score. Merge (BPE) models
admit exactly one path: the one on which merging any two neighbouring pieces'
characters afresh gives these two pieces again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_format

from demandflow.llm.staging import small_batches
from demandflow.llm.tables import documents
from demandflow.llm.text import spread, text_bytes

_MARK = "▁"
#: Pairs of neighbours whose merging is remembered in a task.
_REMEMBERED = 300_000
#: Encoded words that a task keeps from batch to batch (some 20 MB).
_KNOWN_WORDS = 100_000
_UNIGRAM, _NORMAL, _USER_DEFINED, _UNUSED, _BYTE = 1, 1, 4, 5, 6


def piece_model(path: str | None = None) -> bytes:
    """Content of a model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def shared_prefixes(words: pa.Array) -> np.ndarray:
    """Number of leading characters that each word shares with the one before it."""
    data, offsets = text_bytes(words)
    starts, sizes = offsets[:-1], np.diff(offsets)
    shared = np.zeros(len(words), np.int64)
    at, same = 0, np.arange(1, len(words))
    while len(same):
        same = same[np.minimum(sizes[same], sizes[same - 1]) > at]
        same = same[data[starts[same] + at] == data[starts[same - 1] + at]]
        at += 1
        shared[same] = at
    characters = np.cumsum(np.append((data & 0xC0) != 0x80, True))
    return characters[starts + shared] - characters[starts]


class PieceEncoder:
    """For models with a space before each text, unchanged characters and bytes for unknown ones."""

    def __init__(self, content: bytes):
        model = model_format.ModelProto.FromString(content)
        rule = model.normalizer_spec
        if rule.name != "identity" or not rule.add_dummy_prefix or rule.remove_extra_whitespaces:
            raise ValueError("the model must keep texts as they are")
        texts = [p.piece.replace(_MARK, " ") for p in model.pieces]
        known = [(i, t, p.score) for i, (t, p) in enumerate(zip(texts, model.pieces))
                 if p.type in (_NORMAL, _USER_DEFINED, _UNUSED)]
        self.ids = {t: i for i, t, _ in known}
        self.scores = {t: score for _, t, score in known}
        self.unigram = model.trainer_spec.model_type == _UNIGRAM
        self.unknown = min(self.scores.values()) - 10
        self.longest: dict[str, int] = {}
        for t in self.ids:
            self.longest[t[-3:]] = max(self.longest.get(t[-3:], 2), len(t))
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.encoded: dict[str, bytes] = {}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        parts = [bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE else t.encode() if t in self.ids else b""
                 for t, p in zip(texts, model.pieces)]
        self.sizes = np.array([len(p) for p in parts])
        self.begins, self.data = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(parts), np.uint8)
        inner = np.ones(len(self.data), bool)
        inner[self.begins[self.sizes > 0]] = False
        after = np.flatnonzero(inner)
        #: Whether two bytes may lie side by side within a piece or a character.
        self.joined = np.zeros((256, 256), bool)
        self.joined[self.data[after - 1], self.data[after]] = True
        self.joined[:, 0x80:0xC0] = True

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, before: str, piece: str) -> bool:
        allowed = self.neighbours.get((before, piece))
        if allowed is None:
            if len(self.neighbours) >= _REMEMBERED:
                self.neighbours.clear()
            allowed = self._merged(before + piece) == ([before, piece] if before else [piece])
            self.neighbours[before, piece] = allowed
        return allowed

    def _extend(self, word: str, end: int, last: list[str], total: list[float]) -> None:
        """Find the last piece of the best path over each longer prefix of a word, and that path's score."""
        known, neighbours, longest, unigram = self.scores, self.neighbours, self.longest, self.unigram
        for end in range(end, len(word) + 1):
            best, best_score = word[end - 1], total[-1] + self.unknown
            for start in range(max(0, end - longest.get(word[max(0, end - 3):end], 2)), end):
                piece = word[start:end]
                if piece not in known:
                    continue
                if unigram:
                    if total[start] + known[piece] > best_score:
                        best, best_score = piece, total[start] + known[piece]
                elif neighbours.get((last[start], piece)) or self._may_follow(last[start], piece):
                    best = piece
                    break
            last.append(best)
            total.append(best_score)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of sorted distinct words as one array, and the number of ids of each word."""
        if len(self.encoded) > _KNOWN_WORDS:
            self.encoded.clear()
        texts = words.to_pylist()
        ids = [self.encoded.get(word) for word in texts]
        new = np.flatnonzero([i is None for i in ids])
        for index, found in zip(new.tolist(), self._new_words(words.take(pa.array(new)))):
            ids[index] = found
            if len(found) < 64:
                self.encoded[texts[index]] = found
        return np.frombuffer(b"".join(ids), np.int32), np.array([len(i) // 4 for i in ids], np.int64)

    def _new_words(self, words: pa.Array) -> Iterator[bytes]:
        """Ids of each of some sorted distinct words, as 32-bit numbers."""
        last, total = [""], [0.0]
        for word, common in zip(words.to_pylist(), shared_prefixes(words).tolist()):
            del last[common + 1:], total[common + 1:]
            self._extend(word, common + 1, last, total)
            own, end, flat = [], len(word), []
            while end:
                own.append(last[end])
                end -= len(last[end])
            for piece in reversed(own):
                if piece in self.ids:
                    flat.append(self.ids[piece])
                else:
                    flat += [self.bytes[b] for b in piece.encode()]
            yield np.array(flat, np.int32).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of piece ids; empty for null and empty texts."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), _MARK, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = text_bytes(texts)
        start = np.zeros(len(data), bool)
        start[1:] = ~self.joined[data[:-1], data[1:]]
        start[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts, len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))
        words = words.dictionary_encode()
        order = pc.array_sort_indices(words.dictionary).to_numpy()
        ids, counts = self._words(words.dictionary.take(order))
        begins = np.cumsum(counts) - counts
        index = np.argsort(order)[words.indices.to_numpy()]
        upto = np.concatenate([[0], np.cumsum(counts[index])])[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(upto.astype(np.int32), ids[spread(begins[index], counts[index])])

    def decode(self, lists: pa.Array) -> pa.Array:
        """Texts of lists of piece ids; bytes that are no UTF-8 become replacement characters."""
        ids = lists.flatten().to_numpy()
        data = self.data[spread(self.begins[ids], self.sizes[ids])]
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        ends = ends[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])]
        use = np.ones(len(data), bool)
        first = ends[:-1][ends[:-1] < ends[1:]]
        use[first] = data[first] != 0x20
        ends = np.concatenate([[0], np.cumsum(use)])[ends].astype(np.int32)
        data = np.ascontiguousarray(data[use])
        texts = pa.StringArray.from_buffers(len(lists), pa.py_buffer(ends), pa.py_buffer(data))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.cast(pa.binary()).to_pylist()], pa.string())
        return texts


@lru_cache(maxsize=2)
def encoder(content: bytes) -> PieceEncoder:
    return PieceEncoder(content)


def encoded(text: Column, content: bytes) -> Column:
    """Piece ids of each text under a model (a model file's content)."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(content)
    encode = F.arrow_udf(lambda texts: encoder(shared.value).encode(texts), T.ArrayType(T.IntegerType()))
    return encode.asNondeterministic()(text)  # else Spark encodes again where the ids are decoded


def decoded(ids: Column, content: bytes) -> Column:
    """Text of each list of piece ids. A text comes back as it was, but for U+2581, which becomes a space."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(content)
    return F.arrow_udf(lambda lists: encoder(shared.value).decode(lists), T.StringType())(ids)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text (null counts as empty)."""
    small_batches(spark)
    content = piece_model()
    text = F.coalesce(F.col("text"), F.lit(""))
    pieces = documents(spark, data_dir).select("doc_id", text.alias("text"), encoded(text, content).alias("ids"))
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                         (decoded(F.col("ids"), content) == F.col("text")).alias("restored"))
