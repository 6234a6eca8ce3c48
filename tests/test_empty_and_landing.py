"""Empty sources keep every schema, and the typed tables land and read back whole."""

from __future__ import annotations

import os

import pytest

from cellarflow import jobs
from cellarflow.sources.schemas import SOURCES

from compare import assert_same_rows


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SOURCES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize(
    "name",
    ["inventory_report_all_sites", "inventory_report_global", "cash_flow_report", "history_offsets",
     "trailing_sales_all_grains", "seasonal_forecast", "forecast_backtest", "ledger_exceptions", "trend_movers",
     "learned_demand_forecast", "reorder_quantities", "transfer_suggestions"],
)
def test_empty_sources_give_empty_results(spark, empty_root, name):
    df = getattr(jobs, name)(spark, empty_root)
    assert df.count() == 0
    assert len(df.columns) > 0


def test_reports_of_empty_sources_are_published_empty(spark, empty_root):
    counts = {r.report: r.rows for r in jobs.publish_all_reports(spark, empty_root).collect()}
    assert len(counts) == 6 and set(counts.values()) == {0}


def test_typed_tables_round_trip(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    paths = jobs.write_typed_tables(spark, root, str(tmp_path / "typed"))
    assert_same_rows(spark.read.parquet(paths["sales_history"]), jobs.load_sales_history(spark, root).toPandas())
    assert_same_rows(spark.read.parquet(paths["products"]), jobs.load_products(spark, root).toPandas())
    assert_same_rows(spark.read.parquet(paths["sales_history_quarantine"]), jobs.quarantine_sales_history(spark, root).toPandas())
