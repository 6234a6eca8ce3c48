"""Repeated passages, found by exact windows behind an index of phrases.

Every block of documents is a reference for every document. Its index has the
phrases at which texts are synchronised: of the eight-word phrases in each
window of ``window`` words, the one with the least hash. Equal windows have
equal phrases, so only windows whose phrase is in the index more than once can
repeat. Those are counted over all blocks by their hash; runs of repeated windows
are the spans to remove, exact to the word at both ends. This is the result of
factoring each document against every block and joining the factors. Longest
matches with single blocks are not formed: one may hide a window that only another
block has. The first occurrence counts like any other, and a passage may repeat
inside one document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.llm import blocks
from cellarflow.llm.words import Words, found, kept_texts, split_words, whole_windows, window_hashes

WINDOW = 35
PHRASE = 8
PARSED = "doc_id long, n_words long, n_removed long, text string, factors array<struct<start:int,words:int>>"


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """Position of the least of values[i:i+span] for every i, the leftmost of equal ones."""
    at, have = np.arange(len(values), dtype=np.int64), 1
    while have < span:
        step = min(have, span - have)
        left, right = at[: len(at) - step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        have += step
    return at


def _phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each window lies in one text; the position of its phrase; the hashes of all phrases."""
    phrases = window_hashes(words.hashes, PHRASE)
    return whole_windows(words.bounds, window), _least(phrases, window - PHRASE + 1), phrases


def _index(docs: pa.Table, window: int, n_shards: int) -> pa.Table:
    words = split_words(docs["text"])
    whole, at, phrases = _phrases(words, window) if len(words.hashes) >= window else (np.zeros(0, bool), np.zeros(0, int), words.hashes)
    return blocks.parts(docs["block"][0].as_py(), phrases[np.unique(at[whole])], n_shards)


def _extend(docs: pa.Table, side: pa.Table, window: int, n_shards: int) -> pa.Table:
    indexed, _ = blocks.told(side)
    if not docs.num_rows or not len(indexed):
        return blocks.parts(0, np.zeros(0, dtype=np.uint64), n_shards)
    words = split_words(docs["text"])
    whole, at, phrases = _phrases(words, window)
    known = np.zeros(len(phrases), dtype=bool)
    own = np.unique(at[whole])
    known[own] = found(phrases[own], indexed)
    return blocks.parts(docs["block"][0].as_py(), window_hashes(words.hashes, window)[whole & known[at]], n_shards)


def _parse(docs: pa.Table, side: pa.Table, window: int) -> pa.Table:
    repeated, _ = blocks.told(side)
    words = split_words(docs["text"])
    steps = np.zeros(len(words.hashes) + 1, dtype=np.int32)
    if len(repeated):
        starts = np.flatnonzero(whole_windows(words.bounds, window) & found(window_hashes(words.hashes, window), repeated))
        steps[starts] += 1
        steps[starts + window] -= 1
    covered = np.cumsum(steps)[:-1] > 0
    texts = kept_texts(words, ~covered)

    inside = np.zeros(len(covered), dtype=bool)  # whether a word continues its predecessor's factor
    inside[1:] = covered[1:] & covered[:-1]
    inside[words.bounds[:-1][words.bounds[:-1] < len(inside)]] = False
    first = np.flatnonzero(covered & ~inside)
    after = np.append(covered, False)
    last = np.flatnonzero(covered & ~(after[1:] & np.append(inside[1:], False))) + 1
    owner = np.searchsorted(words.bounds, first, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(first - words.bounds[owner], pa.int32()), pa.array(last - first, pa.int32())], ["start", "words"])
    removed = np.r_[0, np.cumsum(covered)]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": pa.array(words.counts(), pa.int64()),
            "n_removed": pa.array(removed[words.bounds[1:]] - removed[words.bounds[:-1]], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "factors": pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.bounds), pa.int32()), spans),
        }
    )


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the passages that occur more than once, one row for each document.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``text`` has the
    kept words, joined by one blank; ``factors`` the removed spans, by word. A
    null or blank text has no words and gives an empty one. Repeated rows repeat
    each other's passages. An empty table gives an empty table.
    """
    n = blocks.block_count(docs)
    docs = blocks.dealt(docs.select(F.col("doc_id").cast("long"), "text"), n, "doc_id", "text")  # also spreads rows without an id
    phrases = blocks.shared(blocks.each_block(docs, partial(_index, window=window, n_shards=n), blocks.PARTS))
    windows = blocks.shared(blocks.each_block_with(docs, phrases, partial(_extend, window=window, n_shards=n), blocks.PARTS))
    return blocks.each_block_with(docs, windows, partial(_parse, window=window), PARSED)


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words without passages of 35 or more that also occur elsewhere, as counts and a digest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
