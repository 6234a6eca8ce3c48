"""Periodic runs of words, found by seeds that are extended along diagonals.

In a run of period q, words q apart are equal; q apart lies the diagonal or lag
of the run. A run of at least ``min_words`` and two periods has some number of
equal words in a row on its diagonal, the more, the greater its lag. So for lags
of each order of magnitude, phrases of half that number are indexed, and every
phrase that starts at a multiple of its length is a seed: some seed lies in each
run. A seed meets the equal phrases of its own text at these lags. Where the seed
before it met its equal at the same lag, it is covered already; the others are
extended to both sides as far as words agree. A text that is one long repetition
thus costs no more than a few steps for each word and order of magnitude.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.llm import blocks
from cellarflow.llm.words import kept_texts, split_words, whole_windows, window_hashes

MIN_WORDS = 12
#: Pairs of equal phrases that are looked at together.
MOST_PAIRS = 1 << 22

_BASE = 0x9E3779B97F4A7C15
RUNS = "array<struct<start:long,length:long,period:long>>"


class _Agreement:
    """How far two places of a row of words agree, by checksums of all words up to each place."""

    def __init__(self, words: np.ndarray):
        self.power = np.cumprod(np.r_[np.uint64(1), np.full(len(words), _BASE, dtype=np.uint64)], dtype=np.uint64)
        self.sums = np.r_[np.uint64(0), np.cumsum(words * self.power[:-1], dtype=np.uint64)]

    def _equal(self, i: np.ndarray, lag: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (self.sums[i + n] - self.sums[i]) * self.power[lag] == self.sums[i + lag + n] - self.sums[i + lag]

    def reach(self, i: np.ndarray, lag: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        """Equal words at ``i`` and ``i + lag``, from there on (``way`` 1) or before it (-1), at most ``most``."""
        out = np.zeros(len(i), dtype=np.int64)
        for bit in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
            step = 1 << bit
            fits = np.flatnonzero(out + step <= most)
            at = i[fits] + (out[fits] if way > 0 else -out[fits] - step)
            out[fits[self._equal(at, lag[fits], np.full(len(fits), step))]] += step
        return out


def _seeds_met(phrases: np.ndarray, whole: np.ndarray, last: np.ndarray, k: int, lags: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Seeds and lags at which the same text has the seed's ``k`` words again, without those that the seed before covers."""
    _, group = np.unique(phrases, return_inverse=True)
    n = len(phrases) + 1
    places = np.sort(group * n + np.arange(len(group)))
    seeds = np.arange(0, len(phrases), k)
    seeds = seeds[whole[seeds]]
    to = np.minimum(seeds + lags[1], last[seeds] - k + 1)
    low = np.searchsorted(places, group[seeds] * n + np.minimum(seeds + lags[0], to))
    met = np.searchsorted(places, group[seeds] * n + to) - low
    total = np.r_[0, np.cumsum(met)]
    at = 0
    while at < len(seeds):
        end = max(at + 1, int(np.searchsorted(total, total[at] + MOST_PAIRS, side="right")) - 1)
        i = np.repeat(seeds[at:end], met[at:end])
        j = places[np.arange(len(i)) + np.repeat(low[at:end] - total[at:end] + total[at], met[at:end])] % n
        before = np.maximum(i - k, 0)
        covered = (i >= k) & whole[before] & (last[before] == last[i]) & (phrases[before] == phrases[before + j - i])
        yield i[~covered], (j - i)[~covered]
        at = end


def periodic_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows of (start, length, smallest period) of all runs in the texts ``words[a:b]`` of each two ``bounds``, by start and period."""
    found = [np.zeros((0, 3), dtype=np.int64)]
    agree, k = _Agreement(words), max(1, -(-min_words // 2) // 2)
    first, last = (np.repeat(x, np.diff(bounds)) for x in (bounds[:-1], bounds[1:]))
    lags = (1, 4 * k)
    # Only texts that are long enough for two periods of the least lag go on.
    while len(own := np.flatnonzero(last - first >= max(min_words, 2 * lags[0]))):
        sizes = np.unique(first[own], return_counts=True)[1]
        own_bounds = np.r_[0, np.cumsum(sizes)]
        whole = np.r_[whole_windows(own_bounds, k), np.zeros(k - 1, dtype=bool)][: len(own)]
        phrases = np.r_[window_hashes(words[own], k), np.zeros(k - 1, dtype=np.uint64)][: len(own)]
        for i, lag in _seeds_met(phrases, whole, np.repeat(own_bounds[1:], sizes), k, lags):
            i = own[i]
            back = agree.reach(i, lag, i - first[i], -1)
            length = back + agree.reach(i, lag, last[i] - i - lag, 1) + lag
            long = length >= np.maximum(min_words, 2 * lag)
            found.append(np.stack([i - back, length, lag], axis=1)[long])
        k, lags = 2 * k, (lags[1], 2 * lags[1])
    runs = np.concatenate(found)
    # A run also agrees at multiples of its period, over the same words.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _with_repeats(words: np.ndarray, bounds: np.ndarray, min_words: int) -> np.ndarray:
    """Which texts have a phrase twice that is as long as the least agreement in a run; no other can have a run."""
    k = -(-min_words // 2)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(whole_windows(bounds, k))
    phrases = window_hashes(words, k)[at] + text[at].astype(np.uint64) * np.uint64(_BASE)
    order = np.argsort(phrases)
    twice = order[1:][phrases[order[1:]] == phrases[order[:-1]]]
    out = np.zeros(len(bounds) - 1, dtype=bool)
    out[text[at[twice]]] = True
    return out


def collapsed_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents with their periodic ``runs``, and the text with one period left of each.

    A run is a longest stretch of at least ``min_words`` words and two periods.
    One row for each document: ``rest`` (its other columns), ``text`` (kept words,
    joined by one blank), ``n_words`` before, and ``runs`` by start and period, in
    words counted from 0. A word goes if any run has it after its first period. A
    null or blank text has no words and no runs. Every row stands for itself, so
    repeated rows and ids give equal results. An empty table gives an empty one.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks.slices(batches):
            words = split_words(part["text"])
            own = np.repeat(_with_repeats(words.hashes, words.bounds, min_words), words.counts())
            place = np.flatnonzero(own)
            runs = periodic_runs(words.hashes[own], np.r_[0, np.cumsum(own)][words.bounds], min_words)
            runs[:, 0] = place[runs[:, 0]]
            text = np.searchsorted(words.bounds, runs[:, 0], side="right") - 1
            gone = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
            np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
            columns = [runs[:, 0] - words.bounds[text], runs[:, 1], runs[:, 2]]
            spans = pa.StructArray.from_arrays([pa.array(x) for x in columns], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], words.bounds), pa.int32()), spans)
            texts = pa.array(kept_texts(words, np.cumsum(gone)[:-1] == 0), pa.string())
            yield pa.RecordBatch.from_arrays([part["rest"], texts, pa.array(words.counts()), lists], names=["rest", "text", "n_words", "runs"])

    docs = blocks.carried(docs).select("rest", "text")
    return docs.mapInArrow(collapse, f"rest {docs.schema['rest'].dataType.simpleString()}, text string, n_words long, runs {RUNS}")


def run_report(collapsed: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    longest = F.array_max(order)  # null without runs
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.when(F.size("runs") > 0, F.concat(F.array_join(line, "\n"), F.lit("\n"))).otherwise("")
    out = collapsed.select(F.col("rest.doc_id").alias("doc_id"), "runs", "text", longest.alias("longest"), lines.alias("lines"))
    return out.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), F.sha2("lines", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
