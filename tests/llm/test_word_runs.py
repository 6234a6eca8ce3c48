"""Periodic runs against a brute-force search, on small invented texts."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from cellarflow.llm import word_runs
from cellarflow.llm.word_runs import collapsed_runs, periodic_runs, run_report


def plain_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Every longest stretch with a smallest period, by trying all lags."""
    longest: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - lag + 1):
            if i == len(words) - lag or words[i] != words[i + lag]:
                if i - start + lag >= max(min_words, 2 * lag):
                    longest.setdefault((start, i + lag - start), lag)
                start = i + 1
    return sorted(((start, n, lag) for (start, n), lag in longest.items()), key=lambda r: (r[0], r[2]))


def texts(seed: int, n: int) -> list[list[str]]:
    """Words from few letters, loops in loops, and a text of one word."""
    rng = random.Random(seed)
    out = [[], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 500, ["a"] * 40 + ["b"] + ["a"] * 40 + ["b"] + ["a"] * 7]
    for _ in range(n):
        words: list[str] = []
        while len(words) < rng.randint(5, 300):
            loop = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 60))
            words += (loop * 9)[: rng.randint(1, 4 * len(loop))]
        out.append(words)
    return out


@pytest.mark.parametrize("min_words", [2, 5, 12, 13])
def test_runs_match_brute_force(monkeypatch, min_words):
    monkeypatch.setattr(word_runs, "MOST_PAIRS", 100)
    rows = texts(min_words, 150)
    numbers = np.array([ord(w) * 0x9E3779B97F4A7C15 % (1 << 64) for t in rows for w in t], dtype=np.uint64)
    bounds = np.cumsum([0, *map(len, rows)])
    want = [(start + a, n, lag) for a, t in zip(bounds.tolist(), rows) for start, n, lag in plain_runs(t, min_words)]
    assert [tuple(r) for r in periodic_runs(numbers, bounds, min_words).tolist()] == want


def test_collapsed_texts_and_report(spark):
    """Null, blank and repeated rows, rows without an id, and columns with the operator's own names."""
    rows = [(i, " \n".join(t), "x", 1) for i, t in enumerate(texts(3, 60))] + [(90, None, "x", 1), (91, " \t ", None, 1), (None, "b c " * 20, "x", 1), (None, "b c " * 20, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {i for start, n, lag in runs for i in range(start + lag, start + n)}
        start, n, lag = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        want.append((doc_id, len(runs), start, n, lag, n and 1000 * n // lag, sha256(lines.encode()).hexdigest(), sha256(kept.encode()).hexdigest()))
    got = [tuple(r) for r in run_report(collapsed_runs(docs)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert collapsed_runs(docs.filter("doc_id < 0")).count() == 0
