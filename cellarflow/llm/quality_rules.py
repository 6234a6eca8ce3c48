"""Quality rules over a ledger: measure once, judge as often as policies change.

Every document is read once. The ledger keeps its measurements and one bit for
each rule that it fails. A policy is a version with the rules that it enforces;
verdicts, and what a policy would do without one of its rules, come from the
bits alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.llm import blocks
from cellarflow.llm.words import hash_ranges, split_words, whole_windows, window_hashes

WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: A document fails a rule where its condition holds. Bits follow this order; new rules go to the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}
BASE = ("too_few_words", "repeated_windows")


@dataclass(frozen=True)
class Policy:
    """A version of the rules to enforce."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


POLICIES = {1: Policy(1, BASE), 2: Policy(2, tuple(RULES))}

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[offsets])


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its text has it twice or more; and whether it is not the first of its kind there."""
    own = hashes ^ (owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, first, where, times = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    return times[where] > 1, first[where] != np.arange(len(own))


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The :data:`MEASURES` of each text; a null text is empty."""
    words = split_words(texts)
    whole = np.flatnonzero(whole_windows(words.bounds, WINDOW))
    owner = np.repeat(np.arange(len(texts)), words.counts())
    twice, _ = _repeated(owner[whole], window_hashes(words.hashes, WINDOW)[whole])
    steps = np.zeros(len(words.hashes) + 1, dtype=np.int32)
    steps[whole[twice]] += 1
    steps[whole[twice] + WINDOW] -= 1

    ends = np.flatnonzero(words.data == 0x0A)
    starts = np.r_[0, ends[:-1] + 1][: len(ends)]
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    lines = np.searchsorted(words.offsets, starts[filled], side="right") - 1
    _, again = _repeated(lines, hash_ranges(words.data, starts[filled], ends[filled]))

    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    in_word = np.cumsum(inside[:-1], dtype=np.int8) > 0
    return [
        words.counts(),
        _per_text(in_word & ((words.data & 0xC0) != 0x80), words.offsets),
        _per_text(_SYMBOL[words.data], words.offsets),
        np.bincount(lines, minlength=len(texts)),
        np.bincount(lines[again], minlength=len(texts)),
        _per_text(np.cumsum(steps[:-1]) > 0, words.bounds),
    ]


def ledger(docs: DataFrame) -> DataFrame:
    """``rest`` (all columns but the text), ``text``, the :data:`MEASURES` and ``failed``, one bit for each rule failed.

    A null or blank text has no words and fails ``too_few_words``. Repeated rows
    are judged alike. ``n_lines`` counts lines with a word.
    """
    docs = blocks.carried(docs).select("rest", "text")
    schema = docs.select("rest", "text").schema
    for name in MEASURES:
        schema = schema.add(name, "long")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks.slices(batches):
            values = [pa.array(x.astype(np.int64)) for x in measure(part["text"])]
            yield pa.RecordBatch.from_arrays([part["rest"], part["text"], *values], names=["rest", "text", *MEASURES])

    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(0) for i, condition in enumerate(RULES.values())]
    return docs.mapInArrow(measured, schema).withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablations(judged: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects."""
    marks = judged.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("marks")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in policy.rules)))
    each = marks.select("marks", "count", rules.alias("r")).select("marks", "count", "r.*")
    has = F.col("marks").bitwiseAND(F.col("bit")) != 0
    only = F.col("marks") == F.col("bit")
    zero = F.lit(0).cast("long")
    return each.groupBy("rule").agg(F.sum(F.when(has, F.col("count")).otherwise(zero)).alias("failing"), F.sum(F.when(only, F.col("count")).otherwise(zero)).alias("rejected_by_it_alone"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements and whether the current policy keeps it."""
    judged = ledger(spark.read.parquet(f"{root}/documents.parquet"))
    base = ~passes(POLICIES[1])
    return judged.select(F.col("rest.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), passes(POLICIES[2]).alias("kept"), "failed")
