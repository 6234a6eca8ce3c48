"""Merging invoice-line increments into a current-lines table.

Increments may be any split of the export, applied in any order, some of
them twice, with stops in between.  Each is merged by ``line_id``: the
latest ``modified_at`` wins, deletions stay as tombstones, and an applied
increment is recorded so a replay changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cellarflow.streaming.lines import CurrentLines


def upsert_invoice_lines(spark: SparkSession, table_path: str, increments: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Apply ``(increment_id, rows)`` pairs to the table at ``table_path``; returns its current lines."""
    table = CurrentLines(spark, table_path)
    for increment_id, rows in increments:
        table.merge(increment_id, rows)
    return CurrentLines(spark, table_path).current()
