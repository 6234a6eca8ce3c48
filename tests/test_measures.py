"""Hand-worked cases for the report measures, on rows built here.

The report date is 2001-06-20 (20 of 30 days elapsed); the product figures
are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellarflow.functions.expressions import as_date, rnd
from cellarflow.operators import history, outlook



def as_of():
    return as_date("2001-06-20")



# h[-1..-3], h[-13..-15], h[-11..-6] of the base product
H = {1: 50.0, 2: 40.0, 3: 30.0, 13: 40.0, 14: 30.0, 15: 30.0, 11: 50.0, 10: 100.0, 9: 25.0, 8: 0.0, 7: 75.0, 6: 10.0}


def base_row(spark, next_drop_date=None, next_drop_cases=100.0, site="Global"):
    profile = {f"h_m{k}": H.get(k, 0.0) for k in range(1, 16)}
    row = dict(
        site=site, on_hand=500.0, committed=50.0, available=450.0,
        t7=21.0, t30=60.0, t60=100.0, t90=150.0, t120=180.0, mtd=40.0,
        next_drop_date=next_drop_date, next_drop_cases=next_drop_cases, **profile,
    )
    schema = (
        "site string, on_hand double, committed double, available double, t7 double, t30 double, t60 double, "
        "t90 double, t120 double, mtd double, next_drop_date date, next_drop_cases double, "
        + ", ".join(f"h_m{k} double" for k in range(1, 16))
    )
    return spark.createDataFrame([row], schema)


def measured(df, timing="month_number"):
    df = outlook.with_bands_and_trends(df)
    df = outlook.with_cover(df)
    df = outlook.with_run_rate(df, as_of())
    df = history.with_yoy(df)
    df = outlook.with_forecast(df)
    return outlook.with_projection(df, as_of(), F.col("site").isin("Global", "NJ"), timing)


def test_base_product(spark):
    r = measured(base_row(spark)).first()
    assert (r.band_120_90, r.band_90_60, r.band_60_30) == (30.0, 50.0, 40.0)
    assert r.months_of_cover == 7.5
    assert (r.trend_30d, r.trend_7d) == (0.5, 0.5)
    assert r.yoy_trend == 0.2
    assert r.current_month_forecast == pytest.approx(60.0)
    assert r.remaining == pytest.approx(20.0)
    assert [r[f"forecast_{i}"] for i in range(1, 7)] == [60.0, 120.0, 30.0, 0.0, 90.0, 12.0]
    assert [r[f"opening_{i}"] for i in range(1, 7)] == pytest.approx([480, 420, 300, 270, 270, 180])


D = dt.date
PROJECTIONS = [
    (None, 100.0, [480, 420, 300, 270, 270, 180], [480, 420, 300, 270, 270, 180]),
    (D(2001, 6, 25), 100.0, [580, 620, 500, 470, 470, 380], [580, 520, 400, 370, 370, 280]),
    (D(2001, 7, 10), 100.0, [480, 420, 400, 370, 370, 280], [480, 520, 400, 370, 370, 280]),
    (D(2000, 7, 10), 100.0, [480, 420, 400, 370, 370, 280], [480, 420, 300, 270, 270, 180]),
    (D(2001, 7, 10), None, [480, 420, None, None, None, None], [480, None, None, None, None, None]),
]


@pytest.mark.parametrize("drop_date, cases, month_number, calendar", PROJECTIONS)
def test_opening_stock_with_a_receipt(spark, drop_date, cases, month_number, calendar):
    for timing, expected in (("month_number", month_number), ("calendar", calendar)):
        r = measured(base_row(spark, drop_date, cases), timing).first()
        got = [r[f"opening_{i}"] for i in range(1, 7)]
        assert got == [pytest.approx(e) if e is not None else None for e in expected], timing


def test_transfer_site_ignores_receipts(spark):
    r = measured(base_row(spark, D(2001, 6, 25), 100.0, site="CA")).first()
    assert [r[f"opening_{i}"] for i in range(1, 7)] == pytest.approx([480, 420, 300, 270, 270, 180])


def test_no_sales_keeps_t120_null(spark):
    rows = spark.createDataFrame(
        [("Global", "P1", 10.0)], "site string, product_code string, available double"
    )
    velocity = spark.createDataFrame([], "site string, product_code string, t7 double, t30 double, t60 double, t90 double, t120 double, mtd double")
    r = outlook.with_cover(outlook.with_bands_and_trends(outlook.attach_velocity(rows, velocity))).first()
    assert r.t120 is None and r.band_120_90 is None
    assert (r.t7, r.t30, r.t60, r.t90, r.mtd) == (0.0, 0.0, 0.0, 0.0, 0.0)
    assert r.months_of_cover is None and r.trend_30d is None and r.trend_7d is None


def test_thirty_day_trend_rounds_half_to_even(spark):
    df = spark.createDataFrame([(50.0, 90.0, 0.0)], "t30 double, t60 double, t7 double").withColumns(
        {"t90": F.lit(90.0), "t120": F.lit(90.0)}
    )
    assert outlook.with_bands_and_trends(df).first().trend_30d == 0.2


def test_rounding_is_numpy_style(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (-0.04,), (0.125,)], "x double")
    got = [r[0] for r in df.select(rnd(F.col("x"), 2).alias("r")).collect()]
    assert got == [1.01, 2.5, -0.04, 0.12]
    assert str(df.select(rnd(F.lit(-0.004), 2)).first()[0]) == "0.0"


@pytest.mark.parametrize(
    "recent, prior, expected",
    [((120, 0, 0), (40, 30, 30), 0.2), ((350, 0, 0), (100, 0, 0), 1.0), ((0, 0, 0), (100, 0, 0), -1.0), ((5, 0, 0), (0, 0, 0), None)],
)
def test_year_over_year_trend(spark, recent, prior, expected):
    cols = {f"h_m{k}": 0.0 for k in range(1, 16)}
    cols.update({"h_m1": float(recent[0]), "h_m2": float(recent[1]), "h_m3": float(recent[2])})
    cols.update({"h_m13": float(prior[0]), "h_m14": float(prior[1]), "h_m15": float(prior[2])})
    df = spark.createDataFrame([cols], ", ".join(f"{k} double" for k in cols))
    assert history.with_yoy(df).first().yoy_trend == expected


def test_forecast_falls_back_to_thirty_day_rate(spark):
    df = base_row(spark).withColumn("yoy_trend", F.lit(None).cast("double"))
    r = outlook.with_forecast(df).first()
    assert [r[f"forecast_{i}"] for i in range(1, 7)] == [60.0] * 6


def test_history_profile_zero_fills_old_keys(spark):
    monthly = spark.createDataFrame(
        [("Global", "Old Family", 0.75, D(1998, 3, 1), 12.0), ("Global", "Live", 0.75, D(2001, 5, 1), 7.0)],
        "site string, product_family string, size double, month date, cases double",
    )
    rows = {r.product_family: r for r in history.history_profile(monthly, as_of()).collect()}
    assert all(rows["Old Family"][f"h_m{k}"] == 0.0 for k in range(1, 16))
    assert rows["Live"].h_m1 == 7.0 and rows["Live"].yoy_trend is None
    long = history.history_offsets(history.history_profile(monthly, as_of()), as_of())
    assert long.count() == 30
    assert long.where("offset = -1 AND product_family = 'Live'").first().month == D(2001, 5, 1)
