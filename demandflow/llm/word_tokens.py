"""Fast token ids from word-ending BPE vocabularies in the format of the ``tokenizers`` library.

Such vocabularies never join characters across white space, so a text's ids are
the ids of its words in a row. Each distinct word of a batch is encoded once,
unless an earlier batch had it, and all new words of one length are merged
together as NumPy rows. Words outside plain Latin text are left to the library
itself.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from demandflow.llm.text import runs, spread

#: Words of these characters only are split and merged here.
_PLAIN = "^[!-~¡-ɏ]*$"
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
_LONGEST = 64
#: Words whose ids are remembered from batch to batch.
_REMEMBERED = 1 << 17
_NONE = np.uint32(0xFFFFFFFF)
_PAD = 0xFFFF


def vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer file; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class _PairRanks:
    """Rank of each mergeable pair of ids, looked up for whole arrays of pairs."""

    def __init__(self, pairs: np.ndarray):
        slots = self._slots(pairs)
        order = np.argsort(slots, kind="stable")
        depth = np.arange(len(slots)) - np.searchsorted(slots[order], slots[order])
        self.layers = []
        for layer in range(int(depth.max(initial=0)) + 1):
            keys, ranks = np.full(1 << 18, _NONE), np.full(1 << 18, _NONE)
            at = order[depth == layer]
            keys[slots[at]], ranks[slots[at]] = pairs[at], at
            self.layers.append((keys, ranks))

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(14)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << np.uint32(16)) | right
        slots = self._slots(pairs)
        found = np.full(pairs.shape, _NONE)
        for keys, ranks in self.layers:
            np.copyto(found, ranks[slots], where=keys[slots] == pairs)
        return found


class WordTokenizer:
    def __init__(self, content: str):
        model = json.loads(content)["model"]
        ids, ending = model["vocab"], model["end_of_word_suffix"]
        if len(ids) >= _PAD or model.get("continuing_subword_prefix") or not ending:
            raise ValueError("a BPE vocabulary of under 65,535 entries with word endings is needed")
        self.library = Tokenizer.from_str(content)
        characters = _byte_characters()
        self.inner = np.array([ids[c] for c in characters], np.uint32)
        self.final = np.array([ids[c + ending] for c in characters], np.uint32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged = np.array([ids[a + b] for a, b in merges], np.uint32)
        self.ranks = _PairRanks(np.array([ids[a] << 16 | ids[b] for a, b in merges], np.uint32))
        self.known = pa.array([], pa.string()), np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _merge(self, tokens: np.ndarray) -> np.ndarray:
        """Merge the lowest-ranked, leftmost pair of each row until none is left; rows are padded."""
        done, rows = tokens.copy(), np.arange(len(tokens))
        ranks = self.ranks(tokens[:, :-1], tokens[:, 1:])
        width = tokens.shape[1]
        while width > 1:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(at)), at]
            go = best != _NONE
            done[rows[~go]] = tokens[~go]
            if not go.any():
                break
            rows, tokens, ranks, at, best = rows[go], tokens[go], ranks[go], at[go], best[go]
            each, column = np.arange(len(at)), np.arange(width)
            source = np.minimum(column + (column > at[:, None]), width - 1)
            tokens = np.take_along_axis(tokens, source, 1)
            tokens[each, at] = self.merged[best]
            tokens[:, -1] = np.where(at == width - 1, tokens[:, -1], _PAD)
            ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], width - 2), 1)
            ranks[:, -1] = _NONE
            ranks[each, at] = np.where(at + 1 < width, self.ranks(tokens[each, at], tokens[each, np.minimum(at + 1, width - 1)]), _NONE)[:]
            some = at > 0
            ranks[each[some], at[some] - 1] = self.ranks(tokens[each[some], at[some] - 1], tokens[each[some], at[some]])
        return done

    def _parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of word parts as one array, with each part's start and length."""
        _, offsets, data = parts.buffers()
        offsets = np.frombuffer(offsets, np.int32)[:len(parts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)
        out, sizes = np.zeros(len(data), np.uint32), np.diff(offsets)
        counts = np.zeros(len(parts), np.int64)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            if size > _LONGEST:
                for i in at:
                    ids = self.library.encode(parts[int(i)].as_py(), add_special_tokens=False).ids
                    counts[i] = len(ids)
                    out[offsets[i]:offsets[i] + len(ids)] = ids
                continue
            spans = offsets[at][:, None] + np.arange(size)
            tokens = self.inner[data[spans]]
            tokens[:, -1] = self.final[data[spans[:, -1]]]
            tokens = self._merge(tokens)
            out[spans] = tokens
            counts[at] = (tokens != _PAD).sum(axis=1)
        return out, offsets[:-1], counts

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words as one array, with each word's start and length."""
        plain = pc.match_substring_regex(words, _PLAIN).to_numpy(zero_copy_only=False)
        plain &= ~pc.match_substring(words, "<|").to_numpy(zero_copy_only=False)
        joined = "\n".join(words.filter(pa.array(plain)).to_pylist()).lower()
        found = pa.array(_PARTS.findall(joined), pa.string()).dictionary_encode()
        index = found.indices.to_numpy()
        breaks = index == found.dictionary.to_pylist().index("\n") if "\n" in joined else np.zeros(len(index), bool)
        ids, starts, counts = self._parts(found.dictionary)
        starts, counts = starts[index[~breaks]], counts[index[~breaks]]
        owner = np.flatnonzero(plain)[np.cumsum(breaks)[~breaks]]
        lengths = np.bincount(owner, counts, len(words)).astype(np.int64)
        flat = ids[spread(starts, counts)]
        others = np.flatnonzero(~plain)
        encoded = self.library.encode_batch([words[int(i)].as_py() for i in others], add_special_tokens=False)
        rest = [np.array(e.ids, np.uint32) for e in encoded]
        lengths[others] = [len(r) for r in rest]
        begins = np.zeros(len(words), np.int64)
        begins[plain] = np.cumsum(lengths[plain]) - lengths[plain]
        begins[others] = len(flat) + np.cumsum(lengths[others]) - lengths[others]
        return np.concatenate([flat, *rest]), begins, lengths

    def _remembered(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``_words``, but words of earlier batches are looked up. Too many of them give way to those of this batch."""
        known, ids, begins, lengths = self.known
        at = pc.index_in(words, value_set=known)
        new = words.filter(at.is_null())
        at = at.fill_null(-1).to_numpy().astype(np.int64)
        at[at < 0] = len(known) + np.arange(len(new))
        if len(new):
            new_ids, new_begins, new_lengths = self._words(new)
            begins = np.concatenate([begins, new_begins + len(ids)])
            ids, lengths = np.concatenate([ids, new_ids]), np.concatenate([lengths, new_lengths])
            if len(lengths) <= _REMEMBERED:
                self.known = pa.concat_arrays([known, new]), ids, begins, lengths
            else:
                own = lengths[at]
                self.known = words, ids[spread(begins[at], own)], np.cumsum(own) - own, own
        return ids, begins[at], lengths[at]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Ids of all texts, in runs: first and last text, their ids in a row, each text's id count.

        Null counts as an empty text, which has no ids.
        """
        words, at, (ids, begins, lengths) = self._distinct(texts)
        for first, last in runs(at, 1 << 17):
            own = words[at[first]:at[last]]
            ends = np.concatenate([[0], np.cumsum(lengths[own])])
            yield first, last, ids[spread(begins[own], lengths[own])], np.diff(ends[at[first:last + 1] - at[first]])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        words, at, (_, _, lengths) = self._distinct(texts)
        ends = np.concatenate([[0], np.cumsum(lengths[words])])
        return np.diff(ends[at])

    def _distinct(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        at = lists.offsets.to_numpy().astype(np.int64)
        return coded.indices.to_numpy(), at - at[0], self._remembered(coded.dictionary)


@lru_cache(maxsize=2)
def tokenizer(content: str) -> WordTokenizer:
    return WordTokenizer(content)
