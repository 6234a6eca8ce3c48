"""Token ids of whole texts, with each distinct word encoded once for a task.

The vocabulary drops white space and never joins pieces over it, so a text's ids
are the ids of its words in a row.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cellarflow.llm.words import Words, hash_ranges, split_words

VOCABULARY = "word_bpe_49k.json"
END = 1
_MOST_WORDS = 400_000

_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
    return Tokenizer.from_file(path)


def _without_stops(words: Words) -> Words:
    """A full stop or comma right after a letter or digit becomes a word of its own.

    The vocabulary never joins the two, and far fewer distinct words are left to encode.
    """
    last, before = words.data[words.end - 1], words.data[np.maximum(words.end - 2, 0)]
    cut = (words.end - words.start > 1) & ((last == 0x2E) | (last == 0x2C)) & _PLAIN[before]
    more = np.r_[0, np.cumsum(cut)]
    at = np.arange(len(cut)) + more[:-1]
    start, end = np.empty((2, len(cut) + more[-1]), dtype=np.int64)
    start[at], end[at] = words.start, words.end - cut
    start[at[cut] + 1], end[at[cut] + 1] = words.end[cut] - 1, words.end[cut]
    return Words(words.data, words.offsets, start, end, words.bounds + more[words.bounds], hash_ranges(words.data, start, end, lower=True))


class WordIds:
    """Ids of words by their hash, kept from batch to batch."""

    def __init__(self, path: str):
        self.encode = _tokenizer(path).encode_batch_fast
        self.ids: dict[int, list[int]] = {}

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text followed by :data:`END`, and where each text starts. A null text is empty."""
        words = _without_stops(split_words(texts))
        keys, first, where = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = keys.tolist()
        if len(self.ids) > _MOST_WORDS:
            self.ids.clear()
        new = [i for i, key in enumerate(keys) if key not in self.ids]
        spelled = [words.data[words.start[i] : words.end[i]].tobytes().decode() for i in first[new]]
        for i, found in zip(new, self.encode(spelled, add_special_tokens=False)):
            self.ids[keys[i]] = found.ids
        lists = [self.ids[key] for key in keys]
        sizes = np.array([*map(len, lists), 1], dtype=np.int64)  # the last one is END
        flat = np.fromiter((x for ids in lists for x in ids), dtype=np.uint32, count=int(sizes[:-1].sum()))
        flat, at = np.append(flat, np.uint32(END)), np.r_[0, np.cumsum(sizes[:-1])]
        row = np.insert(where, words.bounds[1:], len(keys))
        length = sizes[row]
        ends = np.cumsum(length)
        ids = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(at[row] - ends + length, length)]
        return ids, np.r_[0, ends][words.bounds + np.arange(len(words.bounds))]
