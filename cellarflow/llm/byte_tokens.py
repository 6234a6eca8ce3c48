"""Token ids of whole texts under a byte-level vocabulary that keeps white space.

The vocabulary splits every text before the blanks in front of a word, and
between a letter and the punctuation after it. Texts are cut into pieces there,
and each distinct piece is encoded once.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cellarflow.llm.words import SPACE, Words, found, hash_ranges, text_bytes

VOCABULARY = "byte_bpe_50k.json"
#: Distinct pieces that a Python worker remembers.
MOST_PIECES = 2_000_000

_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".,;:!?)\"")] = True


def _ahead(data: np.ndarray, n: int) -> np.ndarray:
    """The byte ``n`` places before each one, 0 at the start."""
    return np.r_[np.zeros(n, dtype=np.uint8), data][: len(data)]


def text_pieces(texts: pa.ChunkedArray | pa.Array) -> Words:
    """Whole texts in pieces that can be encoded one by one. A null text has none.

    Some white space takes two or three bytes. A text isn't cut after a
    character that starts like those, as blanks after it would belong to it.
    """
    data, offsets = text_bytes(texts)
    before, starts_like = _ahead(data, 1), _ahead(data, 3)
    blank = SPACE[data] & ~SPACE[before] & (_ahead(data, 2) != 0xC2) & ((starts_like < 0xE1) | (starts_like > 0xE3))
    cut = blank | (_PLAIN[before] & _STOP[data])
    after_text = np.zeros(len(data), dtype=bool)
    after_text[offsets[1:] - 1] = True
    cut[offsets[:-1]] = cut[after_text] = True
    at = np.flatnonzero(cut)
    own = ~after_text[at]
    start, end = at[own], np.r_[at[1:], len(data)][own]
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), hash_ranges(data, start, end))


class ByteIds:
    """Ids of pieces by their hash, kept from batch to batch."""

    def __init__(self, path: str, end: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        self.encoder, self.end = Tokenizer.from_file(path), end
        vocabulary = self.encoder.get_vocab()
        #: Bytes of each id; the vocabulary spells each byte with one character.
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(x) for x in vocabulary]
        self.kind = np.dtype("<u2") if len(self.n_bytes) <= 1 << 16 and end < 1 << 16 else np.dtype("<u4")
        self._clear()

    def _clear(self) -> None:
        self.keys, self.place, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.array([self.end], dtype=self.kind)

    def _encoded(self, pieces: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the chosen pieces in a row, and how many each has.

        Pieces that begin with a blank and end in a letter or common punctuation
        are split from each other in any order, so all of them are one text.
        """
        start, end = pieces.start[chosen], pieces.end[chosen]
        last = pieces.data[end - 1]
        joined = SPACE[pieces.data[start]] & (_PLAIN[last] | _STOP[last])
        size = (end - start)[joined]
        ends = np.cumsum(size)
        text = pieces.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start[joined] - ends + size, size)].tobytes().decode()
        ids = np.array(self.encoder.encode(text, add_special_tokens=False).ids, dtype=self.kind)
        counts = np.zeros(len(chosen), dtype=np.int64)
        counts[joined] = np.diff(np.r_[0, np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1])
        single = [pieces.data[a:b].tobytes().decode() for a, b in zip(start[~joined], end[~joined])]
        lists = [x.ids for x in self.encoder.encode_batch_fast(single, add_special_tokens=False)]
        counts[~joined] = [len(x) for x in lists]
        out, own = np.empty(counts.sum(), dtype=self.kind), np.repeat(joined, counts)
        out[own], out[~own] = ids, [i for x in lists for i in x]
        return out, counts

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text followed by the end mark, and where each text starts. A null text is empty."""
        pieces = text_pieces(texts)
        keys, first, where = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > MOST_PIECES:
            self._clear()
        new = ~found(keys, self.keys)
        if new.any():
            ids, size = self._encoded(pieces, first[new])
            merged = np.r_[self.keys, keys[new]]
            order = np.argsort(merged, kind="stable")
            self.place = np.r_[self.place, len(self.ids) + np.cumsum(size) - size][order]
            self.keys, self.size, self.ids = merged[order], np.r_[self.size, size][order], np.r_[self.ids, ids]
        known = np.searchsorted(self.keys, keys)
        # The first of all ids is the end mark; it follows each text like one more piece.
        row = np.insert(where, pieces.bounds[1:], len(keys))
        length, place = np.r_[self.size[known], 1][row], np.r_[self.place[known], 0][row]
        ends = np.cumsum(length)
        out = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(place - ends + length, length)]
        return out, np.r_[0, ends][pieces.bounds + np.arange(len(pieces.bounds))]


@cache
def byte_ids(path: str, end: int) -> ByteIds:
    """Ids under the vocabulary at ``path``, kept over all tasks of a Python worker."""
    return ByteIds(path, end)
