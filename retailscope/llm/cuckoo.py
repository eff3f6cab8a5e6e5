"""A cuckoo filter over numpy arrays: says whether a key may be present, and forgets keys again."""

from __future__ import annotations

import numpy as np

SLOTS = 4
_ROUNDS = 500


class CuckooFilter:
    """16-bit marks of 64-bit keys, each in one of two buckets of four slots; 0 is an empty slot.

    Keys must be hashed already. A key may be removed only if it was added.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray, room: int = 0) -> CuckooFilter:
        """A filter with ``keys`` and room for at least as many as ``room``, larger if they don't fit."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, len(keys), room) / SLOTS / 0.8))))
        while not (new := cls(np.zeros((buckets, SLOTS), np.uint16))).add(keys):
            buckets *= 2
        return new

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return (keys & np.uint64(len(self.table) - 1)).astype(np.int64), marks

    def _other(self, buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return buckets ^ ((marks.astype(np.int64) * 0x5BD1E995) >> 7 & (len(self.table) - 1))

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        buckets, marks = self._places(keys)
        return ((self.table[buckets] == marks[:, None]) | (self.table[self._other(buckets, marks)] == marks[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add distinct keys; False if the table is too full, and then it must be built anew."""
        if np.count_nonzero(self.table) + len(keys) > 0.95 * self.table.size:
            return False
        buckets, marks = self._places(keys)
        for turn in range(_ROUNDS):
            if not len(buckets):
                return True
            order = np.argsort(buckets, kind="stable")
            buckets, marks = buckets[order], marks[order]
            nth = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
            taken = self.table[buckets] != 0
            fits = nth < SLOTS - taken.sum(axis=1)
            slot = np.argsort(taken, axis=1, kind="stable")[np.arange(len(buckets)), np.minimum(nth, SLOTS - 1)]
            self.table[buckets[fits], slot[fits]] = marks[fits]
            buckets, marks, nth = buckets[~fits], marks[~fits], nth[~fits]
            if turn:  # both buckets were full: one mark per bucket takes the place of another, which moves on
                first = np.flatnonzero(np.diff(buckets, prepend=-1))
                place = (buckets[first], (marks[first] + turn) % SLOTS)
                marks[first], self.table[place] = self.table[place], marks[first]
            buckets = self._other(buckets, marks)
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Remove distinct keys that were added."""
        buckets, marks = self._places(keys)
        while len(buckets):
            # keys with the same mark and buckets take one slot each, so they go one at a time
            pair = np.minimum(buckets, self._other(buckets, marks))
            _, first = np.unique(pair << 16 | marks, return_index=True)
            place, mark = buckets[first], marks[first]
            here = (self.table[place] == mark[:, None]).any(axis=1)
            place = np.where(here, place, self._other(place, mark))
            self.table[place, (self.table[place] == mark[:, None]).argmax(axis=1)] = 0
            rest = np.ones(len(buckets), bool)
            rest[first] = False
            buckets, marks = buckets[rest], marks[rest]
