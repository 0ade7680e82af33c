"""Texts of an Arrow batch as flat NumPy arrays, and hashes of their words.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes ignore the case of A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What separates words, as a Java regular expression class.
SPACES = r"[\x20\x09-\x0D]"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_RUN_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(_BASE))


_VALUES = _byte_values()


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        out = np.full(1 << bits, base, np.uint64)
        out[0] = 1
        both.append(np.cumprod(out, dtype=np.uint64))
    return both[0], both[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(18, int(size).bit_length()))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column, and the offsets of each text; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each range, in a row."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def runs(offsets: np.ndarray, size: int = _RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes each, so that work arrays stay small."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of consecutive texts, and the index of each text's first word."""
    size = len(data)
    word = np.zeros(size + 2, bool)
    word[1:-1] = ~_SPACE[data]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    up, down = powers(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the parts of ``data`` between each start and end."""
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    data, offsets = text_bytes(column)
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for first, last in runs(offsets):
        start = offsets[first]
        words, at = word_hashes(data[start:offsets[last]], offsets[first:last + 1] - start)
        for a, b in zip(at[:-1], at[1:]):
            k = min(width, b - a)
            if not k:
                yield np.empty(0, np.uint64)
                continue
            total = np.full(b - a - k + 1, k, np.uint64)
            for j in range(k):
                total += words[a + j:b - k + 1 + j] * weights[j]
            yield np.unique(mix(total))
