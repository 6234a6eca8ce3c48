"""Values of words, computed once for each distinct word that a task meets."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from cellarflow.llm.words import Words, found

_MOST_WORDS = 1_000_000


class WordValues:
    """Rows of ``width`` numbers by word; ``compute`` gets a batch and the indexes of its new words."""

    def __init__(self, width: int, compute: Callable[[Words, np.ndarray], np.ndarray]):
        self.width, self.compute = width, compute
        self._clear()

    def _clear(self) -> None:
        self.keys, self.values = np.zeros(0, dtype=np.uint64), np.zeros((0, self.width))

    def of(self, words: Words) -> np.ndarray:
        """The values of every word of a batch, in order."""
        keys, first, where = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > _MOST_WORDS:
            self._clear()
        new = ~found(keys, self.keys)
        if new.any():
            merged = np.r_[self.keys, keys[new]]
            order = np.argsort(merged)
            self.values = np.r_[self.values, self.compute(words, first[new])][order]
            self.keys = merged[order]
        return self.values[np.searchsorted(self.keys, keys)][where]


def spelled(words: Words, chosen: np.ndarray, lead: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the ``chosen`` words in a row, each after ``lead``, with A-Z in lower case; and where each starts."""
    size = words.end[chosen] - words.start[chosen] + len(lead)
    at = np.r_[0, np.cumsum(size)]
    within = np.arange(at[-1]) - np.repeat(at[:-1], size)
    out = words.data[np.maximum(np.repeat(words.start[chosen] - len(lead), size) + within, 0)]
    out = np.where((out >= 65) & (out <= 90), out + 32, out).astype(np.uint8)
    for i, byte in enumerate(lead):
        out[at[:-1] + i] = byte
    return out, at
