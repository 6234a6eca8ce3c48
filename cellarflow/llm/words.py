"""Words of whole texts as arrays: one vectorised pass over a batch of documents.

A word is a run of characters other than blank, tab, newline, vertical tab, form
feed and carriage return. Those are single bytes that never occur inside another
UTF-8 character, so a batch is split and hashed on its bytes without a loop over
words. Hashes are 64-bit and depend on the word's bytes alone, hence they agree
between tasks, runs and documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


def _powers(base: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, for every position of a block."""
    out = np.full(_BLOCK, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64))


def text_bytes(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes, each followed by a newline, and where each text starts. A null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ended = pc.binary_join_element_wise(texts, pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
    if isinstance(ended, pa.ChunkedArray):
        ended = ended.combine_chunks()
    if isinstance(ended, pa.ChunkedArray):
        ended = pa.concat_arrays(ended.chunks) if ended.num_chunks else pa.array([], pa.large_string())
    if not len(ended):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(ended.buffers()[1], dtype=np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes of each of the ascending ranges data[start:end]; ``lower`` folds A-Z."""
    table = _BYTE_LOWER if lower else _BYTE
    out = np.zeros(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        at = start[i]
        j = int(np.searchsorted(end, at + _BLOCK, side="right"))
        if j <= i:  # one range longer than a block
            out[i] = _hash_long(table[data[at : end[i]]])
            i += 1
            continue
        size = end[j - 1] - at
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(table[data[at : at + size]] * _UP[:size], out=total[1:])
        first = start[i:j] - at
        out[i:j] = (total[end[i:j] - at] - total[first]) * _DOWN[np.minimum(first, _BLOCK - 1)]
        i = j
    return mix(out + (end - start).astype(np.uint64))


def _hash_long(values: np.ndarray) -> int:
    total, scale = 0, 1
    for at in range(0, len(values), _BLOCK):
        part = values[at : at + _BLOCK]
        total += int(np.sum(part * _UP[: len(part)], dtype=np.uint64)) * scale
        scale = scale * pow(_BASE, _BLOCK, 1 << 64) % (1 << 64)
    return total % (1 << 64)


@dataclass
class Words:
    """Words of a batch: their byte ranges in ``data``, their hashes, and each text's range of words."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(texts: pa.ChunkedArray | pa.Array, lower: bool = False) -> Words:
    """Split and hash every text of a batch; a null text has no words. ``lower`` folds A-Z in the hashes."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), hash_ranges(data, start, end, lower))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of words[i:i+size] for every i of a batch, also where a window runs from one text into the next."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, have, power = words, 1, _BASE
    for bit in bin(size)[3:]:  # a window of 2k words is two windows of k; one more word is added where the size is odd
        out = out[: len(out) - have] * np.uint64(power) + out[have:]
        power, have = power * power % (1 << 64), have * 2
        if bit == "1":
            out = out[: len(words) - have] * np.uint64(_BASE) + words[have:]
            power, have = power * _BASE % (1 << 64), have + 1
    return mix(out[:n])


def whole_windows(bounds: np.ndarray, size: int) -> np.ndarray:
    """For every i, whether words[i:i+size] lie in one text."""
    n = max(0, bounds[-1] - size + 1)
    steps = np.zeros(n + 1, dtype=np.int32)
    first, last = bounds[:-1], bounds[1:] - size + 1
    some = last > first
    steps[first[some]] += 1
    np.subtract.at(steps, last[some], 1)
    return np.cumsum(steps[:n]) > 0


def found(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Whether each value is in an ascending array."""
    if not len(ascending):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(ascending, values)
    at[at == len(ascending)] = 0
    return ascending[at] == values


def kept_texts(words: Words, kept: np.ndarray) -> list[str]:
    """Each text's ``kept`` words, joined by one blank."""
    # A kept word's bytes stay with the separator after it, which becomes the blank.
    edges = np.zeros(len(words.data) + 2, dtype=np.int8)
    edges[words.start[kept]] += 1
    edges[words.end[kept] + 1] -= 1
    chosen = np.cumsum(edges[: len(words.data)], dtype=np.int8) > 0
    ends = np.zeros(len(words.data), dtype=bool)
    ends[words.end] = True
    raw = np.where(ends, np.uint8(0x20), words.data)[chosen].tobytes()
    cuts = np.r_[0, np.cumsum(np.where(kept, words.end - words.start + 1, 0))][words.bounds]
    return [raw[a : max(a, b - 1)].decode() for a, b in zip(cuts, cuts[1:])]
