"""Word sequences in a double-array trie, matched at all positions of a text at once."""

from __future__ import annotations

import numpy as np

#: A word is spelt by its number in the trie, one byte per level.
_LEVELS = 3
#: Nodes with more children look for room among free slots only.
_MANY = 8


class PhraseTrie:
    """Counts given phrases of two words or more in sequences of word codes.

    ``phrases`` has one row of codes per phrase, filled up with 0. A child of
    state s by byte c lies at ``base[s] + c``, and belongs to s if ``owner``
    there says so.
    """

    def __init__(self, phrases: np.ndarray):
        self.phrases = phrases
        self.words = np.unique(phrases[phrases > 0])
        numbers = np.searchsorted(self.words, phrases)
        sizes = (phrases > 0).sum(axis=1) * _LEVELS
        self.base, self.owner = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self._random = np.random.default_rng(0)
        state = np.zeros(len(phrases), np.int64)
        for level in range(phrases.shape[1] * _LEVELS):
            rows = np.flatnonzero(sizes > level)
            byte = numbers[rows, level // _LEVELS] >> 8 * (_LEVELS - 1 - level % _LEVELS) & 255
            edges, edge = np.unique(state[rows] << 8 | byte, return_inverse=True)
            state[rows] = self._place(edges >> 8, edges & 255)[edge]
        self.phrase = np.full(len(self.base), -1, np.int32)
        self.phrase[state] = np.arange(len(phrases))
        del self._random

    def _place(self, parents: np.ndarray, bytes_: np.ndarray) -> np.ndarray:
        """Find slots for all children of these states; those of one state keep their distances."""
        _, group, sizes = np.unique(parents, return_inverse=True, return_counts=True)
        slots = np.zeros(len(parents), np.int64)
        left = np.argsort(-sizes[group], kind="stable")
        while len(left):
            end = len(self.base)
            added = np.full(2 * len(left) + 256, -1, np.int32)
            self.owner = np.concatenate([self.owner, added])
            self.base = np.concatenate([self.base, np.zeros(len(added), np.int32)])
            begin = np.where(sizes > _MANY, end, 1)
            base = begin + (self._random.random(len(sizes)) * (len(self.base) - 255 - begin)).astype(np.int64)
            tried = base[group[left]] + bytes_[left]
            free = np.zeros(len(left), bool)
            free[np.unique(tried, return_index=True)[1]] = True
            free &= self.owner[tried] < 0
            fits = np.bincount(group[left], ~free, len(sizes))[group[left]] == 0
            done = left[fits]
            slots[done] = tried[fits]
            self.owner[tried[fits]] = parents[done]
            self.base[parents[done]] = base[group[done]]
            left = left[~fits]
        return slots

    def count(self, codes: np.ndarray, joined: np.ndarray, times: np.ndarray | None = None) -> np.ndarray:
        """Occurrences of each phrase. ``joined`` says whether a word and the next one may share a phrase.

        An occurrence counts as often as ``times`` says at its first word, or once.
        """
        number = np.searchsorted(self.words, codes)
        number[number == len(self.words)] = 0
        known = self.words[number] == codes
        at, counts = np.flatnonzero(known & joined), np.zeros(len(self.phrases), np.int64)
        state = np.zeros(len(at), np.int64)
        for word in range(self.phrases.shape[1]):
            if word:
                goes_on = joined[at]
                at, state = at[goes_on] + 1, state[goes_on]
                at, state = at[known[at]], state[known[at]]
            for level in reversed(range(_LEVELS)):
                child = self.base[state] + (number[at] >> 8 * level & 255)
                own = self.owner[child] == state
                at, state = at[own], child[own]
            found = self.phrase[state]
            ends = found >= 0
            each = None if times is None else times[at[ends] - word]
            counts += np.bincount(found[ends], each, len(counts)).astype(np.int64)
        return counts
