"""Restated sales, reconciled sources, changes by customer and learned forecasts, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cellarflow.functions.expressions import as_date
from cellarflow.operators.history import yoy_change_by_customer
from cellarflow.operators.learned_backtest import FEATURES, learned_forecast_backtest, weights_by_month
from cellarflow.operators.reconciliation import sales_source_reconciliation
from cellarflow.operators.restatement import trailing_sales_restatement
from cellarflow.sources.schemas import INVOICE_LINES

AS_OF = "2026-11-18"
PRODUCTS = "product_id bigint, product_code string, product_family string, size double"


def version(line, cases, day="2026-11-15", at="2026-11-16 08:00:00", deleted=False, product=1, warehouse="SBC1"):
    return (line, product, "x", warehouse, cases, dt.date.fromisoformat(day), dt.datetime.fromisoformat(at), deleted)


def test_late_corrected_and_deleted_lines_restate_sales(spark):
    rows = [
        version(1, 5.0), version(1, 8.0, at="2026-11-20 00:00:00"),  # corrected later
        version(2, 2.0), version(2, 2.0, at="2026-11-19 00:00:00", deleted=True),  # deleted at the midnight that ends the day
        version(3, 4.0, at="2026-11-25 00:00:00"),  # came late
        version(4, 7.0, product=2), version(4, 7.0, at="2026-12-01 00:00:00", product=2),  # exported again, unchanged
        version(5, 1.0, warehouse="CAW1"), version(5, 1.0, day="2026-10-25", at="2026-11-18 23:59:59", warehouse="CAW1"),  # moved while it was known
        version(6, 3.0, warehouse="ILL1", day="2026-11-30"), version(6, 3.0, warehouse="VAW1", day="2026-11-30", at="2026-12-02 00:00:00"),
        version(7, 9.0, at="2026-12-02 00:00:00", product=3),  # no product record
    ]
    products = spark.createDataFrame([(1, "A", "f", 0.75), (2, "B", "f", 0.75)], PRODUCTS)
    got = trailing_sales_restatement(spark.createDataFrame(rows, INVOICE_LINES), products, as_date(AS_OF)).collect()
    assert {tuple(r) for r in got} == {
        ("A", "SBC1", 7.0, 12.0, 7.0, 12.0, 7.0, 12.0),
        ("A", "ILL1", 0.0, 0.0, 0.0, 0.0, 3.0, 0.0),
        ("A", "VAW1", 0.0, 0.0, 0.0, 0.0, 0.0, 3.0),
    }


def test_both_sources_meet_in_the_months_they_share(spark):
    day = dt.date
    monthly = spark.createDataFrame(
        [("SBC1", "f", 0.75, day(2026, 5, 1), 10.0), ("CAW1", "g", 1.5, day(2026, 5, 1), -1.0), ("DSW", "f", 0.75, day(2026, 5, 1), 50.0), ("SBC1", "f", 0.75, day(2026, 4, 1), 3.0)],
        "warehouse string, product_family string, size double, month date, cases double",
    )
    rows = [version(1, 6.0, "2026-05-02"), version(2, -2.0, "2026-05-31"), version(3, None, "2026-05-31"), version(4, 5.0, "2026-05-03", product=9), version(5, 8.0, "2026-06-01")]
    products = spark.createDataFrame([(1, "A", "f", 0.75)], PRODUCTS)
    got = sales_source_reconciliation(monthly, spark.createDataFrame(rows, INVOICE_LINES), products).collect()
    assert {tuple(r) for r in got} == {
        (day(2026, 5, 1), "SBC1", "f", 0.75, 10.0, 4.0, -6.0),
        (day(2026, 5, 1), "CAW1", "g", 1.5, -1.0, 0.0, 1.0),
        (day(2026, 5, 1), "SBC1", None, None, 0.0, 5.0, 5.0),
    }


def test_customers_who_left_or_came_show_in_the_change(spark):
    rows = [("f", 0.75, c, dt.date.fromisoformat(d), n) for c, d, n in [
        ("old", "2025-08-01", 9.0), ("old", "2025-07-31", 5.0), ("new", "2026-10-31", 4.0), ("new", "2026-11-01", 5.0), ("both", "2025-10-31", 2.0), ("both", "2026-08-01", -1.0),
    ]]
    demand = spark.createDataFrame(rows, "product_family string, size double, customer_name string, delivery_date date, cases_sold double")
    got = {r.customer_name: (r.recent, r.prior, r.change) for r in yoy_change_by_customer(demand, as_date(AS_OF)).collect()}
    assert got == {"old": (0.0, 9.0, -9.0), "new": (4.0, 0.0, 4.0), "both": (-1.0, 2.0, -3.0)}


def test_learned_weights_use_earlier_months_only(spark):
    """Sales are twice last month's until the last month, which must not show in its own forecast."""
    months = [dt.date(2026, m, 1) for m in range(1, 7)]
    rows = [(m, "NJ", f"f{i}", 0.75, "seasonal", (2.0 if m < months[-1] else 50.0) * i, 1.0, 1.0, float(i), 1.0, 1.0) for m in months for i in range(1, 9)]
    schema = "replay_month date, site string, product_family string, size double, method string, actual double, " + ", ".join(f"{c} double" for c in FEATURES)
    rows = spark.createDataFrame(rows, schema)
    got = learned_forecast_backtest(rows, [months[0], months[-1]]).collect()
    assert all(r.learned_forecast == pytest.approx(2 * int(r.product_family[1:]), rel=0.05) for r in got if r.replay_month == months[-1])
    assert all(r.learned_forecast == 1.0 for r in got if r.replay_month == months[0])  # nothing to learn from: the year's mean
    assert weights_by_month(rows, [months[0]]) == {months[0]: None}
