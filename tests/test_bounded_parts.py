"""What one task holds doesn't grow with the tables: longer ones are dealt into more parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellarflow.functions.expressions import as_date
from cellarflow.operators.demand_ranges import demand_ranges, expectations
from cellarflow.operators.learned import origin_profiles
from cellarflow.operators.learned_backtest import learning_rows
from cellarflow.plans.snapshot import Snapshot
from cellarflow.sources import history
from cellarflow.sources.schemas import SOURCES


@pytest.fixture
def snap(spark, monkeypatch):
    """Forty history lines of ten families and forty versions of twenty invoice lines, in parts of about ten."""
    monkeypatch.setattr(history, "LINES_AT_ONCE", 10)
    own = {"size": "0.75", "warehouse": "SBC1", "is_sample": "N", "cases_sold": "2"}
    rows = [(i, *(({"product_family": f"family {i % 10}", "delivery_date": f"2026-0{i % 4 + 1}-05"} | own).get(c, "x") for c in history.SALES_HISTORY_TEXT_COLUMNS)) for i in range(40)]
    past = spark.createDataFrame(rows, ", ".join(["line_id long", *(f"{c} string" for c in history.SALES_HISTORY_TEXT_COLUMNS)]))
    versions = {"line_id": F.col("id") % 20, "modified_at": F.timestamp_seconds("id"), "is_deleted": F.lit(False), "cases_sold": F.col("id").cast("double")}
    lines = spark.range(40).select(*(versions.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SOURCES["invoice_lines"]))
    return Snapshot(None, lines, past, None, None, None)


def test_monthly_sums_are_added_up_in_parts(snap):
    assert snap.monthly_by_warehouse.rdd.getNumPartitions() == snap.site_monthly.rdd.getNumPartitions() == 5
    got = snap.site_monthly.groupBy("site").agg(F.count("*").alias("months"), F.sum("cases").alias("cases")).orderBy("site").collect()
    assert [tuple(r) for r in got] == [("Global", 20, 80.0), ("NJ", 20, 80.0)]


def test_ranges_of_demand_are_found_in_parts(snap):
    today = as_date("2026-11-18")
    rows = expectations(snap.site_monthly, today)
    assert rows.rdd.getNumPartitions() == demand_ranges(rows, today).rdd.getNumPartitions() == 5


def test_examples_to_learn_from_are_built_in_parts(snap):
    first, last = as_date("2026-02-01"), as_date("2026-10-01")
    assert origin_profiles(snap.site_monthly, first, last).rdd.getNumPartitions() == 5
    assert learning_rows(snap.demand_lines, first, last, snap.history_parts).rdd.getNumPartitions() == 5


def test_versions_of_invoice_lines_are_compared_in_parts(snap):
    assert snap.live_lines.rdd.getNumPartitions() == 5
    assert sorted((r.line_id, r.cases_sold) for r in snap.live_lines.collect()) == [(i, i + 20.0) for i in range(20)]
