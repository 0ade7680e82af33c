"""Suffix arrays and common prefixes of byte strings, in NumPy."""

from __future__ import annotations

import numpy as np

_LANE = 64


def words(data: np.ndarray, width: int = 8) -> np.ndarray:
    """The ``width`` (1, 2, 4 or 8) bytes from each position on as one number; zeros follow the end."""
    out = np.concatenate([data, np.zeros(width - 1, np.uint8)]).astype(np.uint64)
    size = 1
    while size < width:
        out = (out[:-size] << np.uint64(8 * size)) | out[size:]
        size *= 2
    return out


def suffix_order(keys: np.ndarray) -> np.ndarray:
    """All positions in the order of the text that follows them (Larsson and Sadakane).

    ``keys`` holds the eight bytes from each position on. Each round doubles
    the sorted length, and only suffixes that still share a rank are moved.
    """
    size = len(keys)
    order = np.argsort(keys)
    head = np.ones(size + 1, bool)
    head[1:-1] = keys[order[1:]] != keys[order[:-1]]
    rank = np.zeros(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head[:-1], np.arange(size), 0))
    sorted_bytes = 8
    while sorted_bytes < size:
        open_ = np.flatnonzero(~(head[:-1] & head[1:]))
        if not len(open_):
            break
        at = order[open_]
        beyond = at + sorted_bytes
        after = np.where(beyond < size, rank[np.minimum(beyond, size - 1)] + 1, 0)
        pair = (rank[at] << 32) | after
        moved = np.argsort(pair)
        order[open_], pair = at[moved], pair[moved]
        head[open_[1:]] |= pair[1:] != pair[:-1]
        rank[order[open_]] = np.maximum.accumulate(np.where(head[open_], open_, 0))
        sorted_bytes *= 2
    return order


def common_prefixes(keys: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Bytes each suffix shares with the one before it in ``order``, up to about ``limit`` (Kasai).

    A suffix shares at most one byte less than the suffix one position earlier.
    The text is walked in many lanes at once, each carrying its count along.
    """
    size = len(order)
    keys = np.concatenate([keys, np.zeros(limit + 16, np.uint64)])
    before = np.full(size, size)  # the first in order is compared with the zeros after the end
    before[order[1:]] = order[:-1]
    shared = np.zeros(size, np.int64)
    lanes = np.arange(0, size, _LANE)
    count = np.zeros(len(lanes), np.int64)
    for step in range(min(_LANE, size)):
        here = lanes + step
        here = here[here < size]
        count = np.maximum(count[:len(here)] - 1, 0)
        there, going = before[here], np.flatnonzero(count < limit)
        while len(going):
            differ = keys[here[going] + count[going]] ^ keys[there[going] + count[going]]
            same = differ == 0
            equal = np.full(len(going), 8)
            equal[~same] = sum((differ[~same] < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
            count[going] += equal
            going = going[same & (count[going] < limit)]
        shared[here] = count
    shared = shared[order]
    shared[:1] = 0
    return shared
