"""Sketch-based summaries against exact brute-force answers on the sf0.01 snapshot."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from cellarflow import jobs


def test_distinct_customers_within_ten_percent(spark, sf001):
    managed = jobs.managed_history(spark, sf001)
    exact = managed.groupBy("product_family").agg(F.countDistinct("customer_name").alias("exact"))
    got = jobs.approx_distinct_customers_by_family(spark, sf001).join(exact, "product_family").collect()
    assert got and all(abs(r.customers_est - r.exact) <= 0.1 * r.exact for r in got)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    managed = jobs.managed_history(spark, sf001)
    got = {r.warehouse: r for r in jobs.approx_cases_quantiles_by_site(spark, sf001).collect()}
    values = {}
    for r in managed.select("warehouse", "cases_sold").collect():
        values.setdefault(r.warehouse, []).append(r.cases_sold)
    for wh, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[wh].lines == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[wh][name]
            lo = sum(1 for x in vs if x < v) + 1
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (wh, name)


def test_top_families_are_the_exact_top_twenty(spark, sf001):
    managed = jobs.managed_history(spark, sf001)
    totals = managed.groupBy("product_family", "size").agg(F.sum("cases_sold").alias("total"))
    ranked = totals.withColumn("r", F.row_number().over(Window.orderBy(F.desc("total"), "product_family", "size")))
    exact = {(r.product_family, r.size): r.total for r in ranked.where("r <= 20").collect()}
    got = {(r.product_family, r.size): r.cases_est for r in jobs.approx_top_families(spark, sf001).collect()}
    assert len(got) == 20
    grand = totals.agg(F.sum("total")).first()[0]
    cut = min(exact.values())
    for r in totals.collect():
        if r.total > cut + 0.001 * grand:
            assert (r.product_family, r.size) in got
    assert all(abs(got[k] - exact.get(k, got[k])) <= 0.001 * grand for k in got)


def test_pivots_round_trip_to_their_long_forms(spark, sf001):
    long = jobs.cash_flow_report(spark, sf001)
    wide = jobs.cash_flow_pivot(spark, sf001)
    labels = [c for c in wide.columns if c != "type"]
    assert labels[0] == "3+ Months Ago" and labels[1:] == sorted(labels[1:])
    cells = {(r.type, b): r[b] for r in wide.collect() for b in labels if r[b] is not None}
    assert cells == {(r.type, r.bucket): r.balance for r in long.collect()}

    monthly = jobs.monthly_sales_global(spark, sf001)
    pivot = jobs.monthly_sales_pivot(spark, sf001)
    months = [c for c in pivot.columns if c not in ("product_family", "size")]
    got = {(r.product_family, r.size, m): r[m] for r in pivot.collect() for m in months if r[m] != 0}
    want = {(r.product_family, r.size, r.month.strftime("%Y-%m")): r.cases for r in monthly.collect() if r.cases != 0}
    assert got == want
