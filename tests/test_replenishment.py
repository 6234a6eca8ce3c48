"""Orders and transfers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cellarflow.functions.expressions import as_date
from cellarflow.operators.ledger import aging_by_month
from cellarflow.operators.replenishment import reorder_quantities, transfer_suggestions

SCHEMA = "product_id bigint, product_code string, site string, available double, on_order double, " + ", ".join(
    f"{n}_{i} double" for n in ("opening", "forecast") for i in range(1, 7)
)


def row(product, site, openings, forecast, available=100.0):
    return (product, f"P{product}", site, available, 5.0, *openings, *[forecast] * 6)


def test_order_lifts_every_opening_to_its_cover(spark):
    rows = [
        row(1, "NJ", (50.0, 40.0, 30.0, 20.0, 10.0, 0.0), 10.0),  # below 30 from the fourth month, by 30 in the last
        row(2, "NJ", (90.0,) * 6, 10.0),
        row(3, "NJ", (50.0, None, None, None, None, None), 10.0),
        row(4, "NJ", (29.996,) * 6, 10.0),  # too small a shortfall to count
    ]
    got = {r.product_id: r for r in reorder_quantities(spark.createDataFrame(rows, SCHEMA), as_date("2026-11-18")).collect()}
    assert (got[1].order_cases, got[1].first_short_month, got[1].on_order) == (30.0, dt.date(2027, 3, 1), 5.0)
    assert (got[2].order_cases, got[2].first_short_month) == (0.0, None)
    assert (got[3].order_cases, got[3].first_short_month) == (None, None)
    assert (got[4].order_cases, got[4].first_short_month) == (0.0, None)


def test_spare_stock_goes_to_sites_that_run_out(spark):
    falling = (5.0, 0.0, -5.0, -10.0, -15.0, -20.0)
    rows = [
        row(1, "NJ", (60.0,) * 6, 10.0), row(1, "CA", falling, 5.0), row(1, "IL", (-10.0,) * 6, 0.0), row(1, "VA", (9.0,) * 6, 1.0),
        row(2, "NJ", (45.0,) * 6, 10.0), row(2, "CA", falling, 5.0), row(2, "IL", (-10.0,) * 6, 0.0),
        row(3, "NJ", (60.0,) * 6, 10.0, available=None), row(3, "CA", falling, 5.0),
        row(4, "NJ", (30.0,) * 6, 10.0), row(4, "CA", falling, 5.0),
    ]
    got = transfer_suggestions(spark.createDataFrame(rows, SCHEMA), as_date("2026-11-18")).collect()
    cases = {(r.product_id, r.site): (r.stockout_month, r.needed, r.spare, r.cases) for r in got}
    assert cases == {
        (1, "CA"): (dt.date(2027, 1, 1), 20.0, 30.0, 20.0),
        (1, "IL"): (dt.date(2026, 12, 1), 10.0, 30.0, 10.0),
        (2, "CA"): (dt.date(2027, 1, 1), 20.0, 15.0, pytest.approx(10.0)),
        (2, "IL"): (dt.date(2026, 12, 1), 10.0, 15.0, pytest.approx(5.0)),
    }


def test_far_months_follow_the_others_without_a_gap(spark):
    buckets = spark.createDataFrame([("Purchase Order", b, 1.0) for b in ("3+ Months Ago", "2026-12", "9999-12")], "type string, bucket string, balance double")
    assert {r.bucket: r.bucket_order for r in aging_by_month(buckets).collect()} == {"3+ Months Ago": 0, "2026-12": 1, "9999-12": 2}
