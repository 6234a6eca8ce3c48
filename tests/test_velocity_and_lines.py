"""Trailing sales and current lines on invoice lines built here (made-up rows)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from cellarflow.functions.expressions import as_date
from cellarflow.operators import lines, velocity



def as_of():
    return as_date("2001-06-20")


T = dt.datetime
D = dt.date
LINE_SCHEMA = (
    "line_id bigint, product_id bigint, item_name string, warehouse string, cases_sold double, "
    "delivery_date date, modified_at timestamp, is_deleted boolean"
)


def products(spark):
    return spark.createDataFrame(
        [(1, "P1"), (2, "P2"), (3, "P3")], "product_id bigint, product_code string"
    )


def export(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_windows_and_month_to_date(spark):
    rows = [
        (1, 1, "Wine", "SBC1", 1.0, D(2001, 6, 12), T(2001, 6, 12), False),
        (2, 1, "Wine", "SBC1", 2.0, D(2001, 6, 13), T(2001, 6, 13), False),
        (3, 1, "Wine", "SBC1", 4.0, D(2001, 6, 25), T(2001, 6, 25), False),
        (4, 1, "Wine", "SBC1", -3.0, D(2001, 6, 14), T(2001, 6, 14), False),  # a return is ignored
    ]
    coded = velocity.coded_partials(lines.live_lines(export(spark, rows)), products(spark), as_of())
    r = velocity.trailing_sales_global(coded).first()
    assert (r.t7, r.t30, r.mtd) == (2.0, 3.0, 7.0)
    assert r.t7 <= r.t30 <= r.t60 <= r.t90 <= r.t120


def test_sale_only_later_this_month_has_no_row(spark):
    rows = [(1, 2, "Solo", "SBC1", 5.0, D(2001, 6, 25), T(2001, 6, 25), False)]
    coded = velocity.coded_partials(lines.live_lines(export(spark, rows)), products(spark), as_of())
    assert velocity.trailing_sales_global(coded).count() == 0
    by_name = velocity.trailing_sales_by_item_name(coded).first()
    assert by_name.t120 is None and by_name.mtd == 5.0


def test_two_spellings_give_one_row_with_the_smallest_name(spark):
    rows = [
        (1, 3, "wine b", "CAW1", 1.0, D(2001, 6, 1), T(2001, 6, 1), False),
        (2, 3, "WINE B", None, 2.0, D(2001, 6, 2), T(2001, 6, 2), False),
    ]
    coded = velocity.coded_partials(lines.live_lines(export(spark, rows)), products(spark), as_of())
    g = velocity.trailing_sales_global(coded).collect()
    assert len(g) == 1 and g[0].item_name == "WINE B" and g[0].t30 == 3.0
    s = velocity.trailing_sales_by_site(coded).collect()
    assert [(r.warehouse, r.t30) for r in s] == [("CAW1", 1.0)]
    grains = {(r.grain, r.warehouse): r.t30 for r in velocity.trailing_sales_all_grains(coded).collect()}
    assert grains == {("all", None): 3.0, ("warehouse", "CAW1"): 1.0}


def test_latest_version_wins_and_deletion_sticks(spark):
    rows = [
        (1, 1, "A", "SBC1", 1.0, D(2001, 6, 1), T(2001, 6, 1), False),
        (1, 1, "A", "SBC1", 9.0, D(2001, 6, 1), T(2001, 6, 5), False),  # later version
        (1, 1, "A", "SBC1", 9.0, D(2001, 6, 1), T(2001, 6, 5), False),  # exported twice
        (2, 1, "A", "SBC1", 4.0, D(2001, 6, 2), T(2001, 6, 9), True),  # deleted last
        (2, 1, "A", "SBC1", 4.0, D(2001, 6, 2), T(2001, 6, 2), False),
        (3, 99, "Ghost", None, None, None, T(2001, 6, 3), False),  # no product record, nulls kept
    ]
    current = {r.line_id: r for r in lines.current_invoice_lines(export(spark, rows), products(spark)).collect()}
    assert set(current) == {1, 3}
    assert current[1].cases_sold == 9.0 and current[1].product_code == "P1"
    assert current[3].product_code is None and current[3].cases_sold is None
    orphans = lines.invoice_lines_orphans(lines.live_lines(export(spark, rows)), products(spark)).collect()
    assert orphans == [Row(product_id=99, lines=1, cases=0.0, first_delivery=None, last_delivery=None)]


def test_returns_summary(spark):
    rows = [
        (1, 1, "A", "SBC1", 10.0, D(2001, 6, 1), T(2001, 6, 1), False),
        (2, 1, "A", "DSW", -2.0, D(2001, 6, 2), T(2001, 6, 2), False),
        (3, 2, "B", "SBC1", -1.0, D(2001, 6, 2), T(2001, 6, 2), False),
    ]
    out = {r.product_code: r for r in velocity.returns_summary(lines.live_lines(export(spark, rows)), products(spark), as_of()).collect()}
    assert (out["P1"].return_lines, out["P1"].returned_cases, out["P1"].sold_cases, out["P1"].return_ratio) == (1, 2.0, 10.0, 0.2)
    assert out["P2"].sold_cases == 0.0 and out["P2"].return_ratio is None


def test_item_name_conflicts(spark):
    rows = [
        (1, 1, "A", "SBC1", 1.0, D(2001, 6, 1), T(2001, 6, 1), False),
        (2, 1, "a", "SBC1", 1.0, D(2001, 6, 1), T(2001, 6, 1), False),
        (3, 1, "a", "SBC1", 1.0, D(2001, 6, 1), T(2001, 6, 1), False),
        (4, 2, "B", "SBC1", 1.0, D(2001, 6, 1), T(2001, 6, 1), False),
    ]
    found = lines.item_name_conflicts(lines.live_lines(export(spark, rows)), products(spark))
    got = sorted((r.product_code, r.item_name, r.lines, r.names) for r in found.collect())
    assert got == [("P1", "A", 1, 2), ("P1", "a", 2, 2)]
