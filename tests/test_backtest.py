"""The forecast replay at every site, on hand-worked history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellarflow.operators.backtest import accuracy_by_method, forecast_backtest_by_site

SCHEMA = "line_id long, product_family string, size double, warehouse string, delivery_date date, cases_sold double"


def _replay(spark, lines, last):
    rows = [(i, "Chablis", 750.0, wh, dt.date.fromisoformat(day), cases) for i, (wh, day, cases) in enumerate(lines)]
    return forecast_backtest_by_site(spark.createDataFrame(rows, SCHEMA), None, F.lit(last).cast("date"))


def test_fallback_reaches_thirty_days_back_and_leaves_returns_out(spark):
    lines = [("SBC1", "2025-01-29", 1.0), ("SBC1", "2025-01-30", 2.0), ("SBC1", "2025-02-10", 4.0), ("SBC1", "2025-02-11", -3.0),
             ("SBC1", "2025-03-01", 8.0), ("XYZ1", "2025-02-12", 16.0)]
    got = {(r.site, r.replay_month.month): (r.method, r.forecast, r.actual, r.error) for r in _replay(spark, lines, "2025-03-01").collect()}
    assert got == {
        ("NJ", 2): ("fallback", 3.0, 1.0, 2.0),
        ("NJ", 3): ("fallback", 6.0, 8.0, -2.0),
        ("Global", 2): ("fallback", 3.0, 17.0, -14.0),
        ("Global", 3): ("fallback", 22.0, 8.0, 14.0),
    }


def test_seasonal_rule_where_last_year_has_sales(spark):
    lines = [("CAW1", "2024-02-05", 10.0), ("CAW1", "2024-03-05", 20.0), ("CAW1", "2025-02-05", 15.0), ("CAW1", "2025-03-05", 24.0)]
    result = _replay(spark, lines, "2025-03-01")
    march = result.where("site = 'CA' and replay_month = '2025-03-01'").first()
    assert (march.method, march.yoy_trend, march.forecast, march.error) == ("seasonal", 0.5, 30.0, 6.0)
    errors = {(r.site, r.method): r.mean_absolute_error for r in accuracy_by_method(result).collect()}
    assert errors["CA", "seasonal"] == errors["Global", "seasonal"]


def test_no_history_gives_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert forecast_backtest_by_site(empty, None, F.lit("2025-03-01").cast("date")).isEmpty()
