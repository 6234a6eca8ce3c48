"""Reversible line counts: sharded cuckoo filters in front of exact reference counts.

An index has one row for each shard: the keys of its lines, the number of
documents that hold each, and a cuckoo filter with the keys that at least
``min_docs`` documents hold. A line is looked up in the filter first; only where
that says "maybe" are the exact counts read, so the many lines that occur once
cost two filter buckets each. Adding documents raises counts, deleting them
lowers counts, and a key that crosses the threshold enters or leaves the filter.
"""

from __future__ import annotations

import numpy as np

from cellarflow.llm.words import mix

SLOTS = 4
MAX_LOAD = 0.9


class CuckooFilter:
    """A set of 64-bit keys as 16-bit fingerprints, each in one of two buckets; supports deletion."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter that holds ``keys``, with room to grow."""
        size = 1 << max(2, int(len(keys) * 1.5 / SLOTS)).bit_length()
        while True:
            new = cls(np.zeros((size, SLOTS), dtype=np.uint16))
            if new.add(keys):
                return new
            size *= 2

    @classmethod
    def load(cls, raw: bytes) -> CuckooFilter:
        return cls(np.frombuffer(raw, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.cells.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = mix(keys ^ np.uint64(0xA5A5A5A5))
        return (spread & np.uint64(0xFFFF)).astype(np.uint16) | np.uint16(1), (spread >> np.uint64(16)).astype(np.int64) & (len(self.cells) - 1)

    def _other(self, prints: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ (mix(prints.astype(np.uint64)).astype(np.int64) & (len(self.cells) - 1))

    def add(self, keys: np.ndarray) -> bool:
        """Add keys that aren't in yet; False, with the filter spoilt, if they don't fit."""
        if np.count_nonzero(self.cells) + len(keys) > MAX_LOAD * self.cells.size:
            return False
        prints, at = self._places(keys)
        for turn in range(500):
            if not len(prints):
                return True
            bucket, first = np.unique(at, return_index=True)
            free = self.cells[bucket] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
            out = self.cells[bucket, slot]
            self.cells[bucket, slot] = prints[first]
            waiting = np.ones(len(prints), dtype=bool)
            waiting[first] = False
            pushed = out > 0
            prints, at = np.r_[prints[waiting], out[pushed]], np.r_[at[waiting], self._other(out[pushed], bucket[pushed])]
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that are in."""
        prints, at = self._places(keys)
        for own, here, there in zip(prints, at, self._other(prints, at)):
            bucket = here if (self.cells[here] == own).any() else there
            self.cells[bucket, np.argmax(self.cells[bucket] == own)] = 0

    def maybe(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that aren't in."""
        prints, at = self._places(keys)
        return (self.cells[at] == prints[:, None]).any(axis=1) | (self.cells[self._other(prints, at)] == prints[:, None]).any(axis=1)


def changed(keys: np.ndarray, counts: np.ndarray, cells: CuckooFilter, more: np.ndarray, by: np.ndarray, min_docs: int) -> tuple[np.ndarray, np.ndarray, CuckooFilter]:
    """Exact counts and their filter after the counts of ``more`` changed ``by`` so many documents."""
    merged, where = np.unique(np.r_[keys, more], return_inverse=True)
    total = np.zeros(len(merged), dtype=np.int64)
    np.add.at(total, where, np.r_[counts, by])
    before = np.zeros(len(merged), dtype=np.int64)
    before[where[: len(keys)]] = counts
    cells.remove(merged[(before >= min_docs) & (total < min_docs)])
    if not cells.add(merged[(before < min_docs) & (total >= min_docs)]):
        cells = CuckooFilter.of(merged[total >= min_docs])
    return merged[total > 0], total[total > 0], cells
