"""Supply gaps, sudden changes, demand ranges and likely brands, worked out by hand (all rows are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellarflow import jobs
from cellarflow.functions.expressions import as_date
from cellarflow.operators.demand_ranges import demand_ranges, expectations
from cellarflow.operators.families import likely_families, plain_name, with_plain_name
from cellarflow.operators.sudden import sudden_sales_changes
from cellarflow.operators.supply_gaps import supply_gaps
from cellarflow.sources.schemas import INVOICE_LINES, OPEN_RECEIPTS

D = dt.date
AS_OF = "2026-11-18"


def test_gaps_between_shipments(spark):
    """10 cases and one sold a day in December; 7 arrive on the 13th, 5 on the 20th and some in August."""
    schema = "site string, product_id bigint, product_code string, on_hand double, mtd double, current_month_forecast double, " + ", ".join(f"forecast_{i} double" for i in range(1, 7))
    stock = [("NJ", 1, "A", 10.0), ("CA", 1, "A", None), ("IL", 1, "A", 40.0), ("VA", 1, "A", -1.0)]
    measures = spark.createDataFrame([(*s, 3.0, 3.0, 31.0, 0.0, 0.0, 0.0, 0.0, 0.0) for s in stock], schema)
    days = [("SBC1", D(2026, 12, 13), 7.0), ("SBC1", D(2026, 12, 20), 3.0), ("SBC1", D(2026, 12, 20), 2.0), ("SBC1", D(2027, 8, 1), 9.0), ("SBC1", D(2026, 11, 18), 50.0), ("SBC1", None, 50.0), ("VAW1", D(2026, 12, 1), 0.0), (None, D(2026, 12, 1), 9.0)]
    receipts = spark.createDataFrame([(i, 1, w, d, c) for i, (w, d, c) in enumerate(days)], OPEN_RECEIPTS)
    got = sorted(map(tuple, supply_gaps(measures, receipts, as_date(AS_OF)).drop("product_id", "product_code").collect()), key=str)
    assert got == [
        ("NJ", D(2026, 12, 11), D(2026, 12, 12), pytest.approx(2.0), D(2026, 12, 13)),
        ("NJ", D(2026, 12, 18), D(2026, 12, 19), pytest.approx(2.0), D(2026, 12, 20)),
        ("NJ", D(2026, 12, 23), D(2027, 5, 31), pytest.approx(9.0), D(2027, 8, 1)),
        ("VA", D(2026, 11, 19), D(2027, 5, 31), pytest.approx(32.0), None),
    ]


def test_a_change_lasts_until_its_deliveries_leave_the_windows(spark):
    """4 cases on 1 September and 8 on 15 October: 8 against 4 from then until 31 October, when the first 4 leave."""
    changed = dt.datetime(2026, 11, 1)
    lines = [(1, 1, "x", "SBC1", 4.0, D(2026, 9, 1), changed, False), (2, 1, "x", "SBC1", 8.0, D(2026, 10, 15), changed, False), (3, 1, "x", "SBC1", -5.0, D(2026, 10, 20), changed, False)]
    products = spark.createDataFrame([(1, "A")], "product_id bigint, product_code string")
    got = sorted(map(tuple, sudden_sales_changes(spark.createDataFrame(lines, INVOICE_LINES), products, as_date(AS_OF)).collect()), key=str)
    assert got == [
        ("A", "SBC1", "decline", D(2026, 10, 2), D(2026, 10, 14), -1.0, False),
        ("A", "SBC1", "decline", D(2026, 11, 15), D(2026, 11, 18), -1.0, True),
        ("A", "SBC1", "growth", D(2026, 10, 15), D(2026, 10, 31), 1.0, False),
    ]


def test_the_nearest_brand_is_found_at_any_place_of_its_edits(spark):
    assert plain_name("  Château\t Élan ") == "chateau elan"
    names = lambda *x: with_plain_name(spark.createDataFrame([(n,) for n in x], "product_family string"))
    known = names("Château Élan", "Chateau Elen", "Bodega Rioja", "Zu", "Abc")
    unknown = names("CHATEAU  ELAN", "hateau Elan", "Chateau Elanxy", "Bodga Rijoa", "Bodeg Rio", "Z", "bodegarioja", "Chateau Elln")
    got = {r.product_family: (r.likely_family, r.edits) for r in likely_families(unknown, known).collect()}
    assert got == {
        "CHATEAU  ELAN": ("Château Élan", 0), "hateau Elan": ("Château Élan", 1), "Chateau Elanxy": ("Château Élan", 2), "Z": ("Zu", 1), "bodegarioja": ("Bodega Rioja", 1),
        "Chateau Elln": ("Chateau Elen", 1),
    }


def test_ranges_know_nothing_of_later_sales(spark):
    months = [D(2021 + i // 12, i % 12 + 1, 1) for i in range(70)]
    rows = [("NJ", f"f{k}", 0.75, m, float(10 + (7 * i * (k + 3)) % 11)) for k in range(12) for i, m in enumerate(months)]
    monthly = spark.createDataFrame(rows, "site string, product_family string, size double, month date, cases double")
    later = monthly.withColumn("cases", F.when(F.col("month") >= "2026-03-01", F.lit(900.0)).otherwise(F.col("cases")))
    ranges = lambda df: {(r.start_month, r.product_family): r for r in demand_ranges(expectations(df, as_date(AS_OF)), as_date(AS_OF)).collect()}
    before, after = ranges(monthly), ranges(later)
    assert len(before) == 13 * 12
    early = [k for k in before if k[0] <= D(2026, 3, 1)]
    assert early and all((before[k].low, before[k].high) == (after[k].low, after[k].high) for k in early)
    past = [r for r in before.values() if r.demand is not None]
    assert len(past) == 12 * 12 and sum(r.low <= r.demand <= r.high for r in past) >= 0.75 * len(past)


def test_open_receipts_reach_the_job(spark, odd):
    gaps = jobs.supply_gaps(spark, odd)
    assert gaps.count() > 0 and gaps.where("first_day > last_day or short_cases <= 0 or next_receipt <= first_day").count() == 0
