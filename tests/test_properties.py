"""Laws that hold on any snapshot, checked on sf0.01."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cellarflow import jobs


def test_windows_are_nested(spark, sf001):
    for name in ("trailing_sales_global", "trailing_sales_by_site"):
        df = getattr(jobs, name)(spark, sf001)
        broken = df.where(~((F.col("t7") <= F.col("t30")) & (F.col("t30") <= F.col("t60"))
                            & (F.col("t60") <= F.col("t90")) & (F.col("t90") <= F.col("t120"))))
        assert broken.count() == 0, name


def test_sites_never_exceed_the_global_figure(spark, sf001):
    by_site = jobs.trailing_sales_by_site(spark, sf001).groupBy("product_code").agg(
        *[F.sum(c).alias(c) for c in ("t7", "t30", "t60", "t90", "t120", "mtd")]
    )
    total = jobs.trailing_sales_global(spark, sf001)
    joined = by_site.alias("s").join(total.alias("g"), "product_code")
    over = joined.where(" OR ".join(f"s.{c} > g.{c} + 1e-9" for c in ("t7", "t30", "t60", "t90", "t120", "mtd")))
    assert over.count() == 0
    assert by_site.join(total, "product_code", "left_anti").count() == 0


def test_bands_add_up_to_t120(spark, sf001):
    df = jobs.sales_bands_and_trends(spark, sf001).where(F.col("t120").isNotNull())
    gap = F.abs(F.col("band_120_90") + F.col("band_90_60") + F.col("band_60_30") + F.col("t30") - F.col("t120"))
    assert df.where(gap > 1e-6).count() == 0


def test_year_over_year_trend_is_bounded(spark, sf001):
    df = jobs.trailing_quarters_yoy(spark, sf001)
    assert df.where((F.col("yoy_trend") < -1) | (F.col("yoy_trend") > 1)).count() == 0
    assert df.where((F.col("prior") == 0) & F.col("yoy_trend").isNotNull()).count() == 0


def test_buckets_add_up_to_each_ledger_total(spark, sf001):
    buckets = jobs.ledger_buckets(spark, sf001)
    totals = {
        r.type: r.total
        for r in buckets.groupBy("type").agg(F.sum(F.col("balance").cast("decimal(18,2)")).alias("total")).collect()
    }
    report = jobs.cash_flow_report(spark, sf001).groupBy("type").agg(F.sum("balance").alias("total")).collect()
    assert {r.type: r.total for r in report} == {t: v if v is not None else Decimal("0.00") for t, v in totals.items()}


def test_inventory_value_summary_matches_site_totals(spark, sf001):
    summary = jobs.inventory_value_summary(spark, sf001).groupBy("site").agg(F.sum("products").alias("n"))
    stock = jobs.site_stock(spark, sf001).groupBy("site").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(summary.collect()) == sorted(stock.collect())


def test_every_complete_line_is_clean_or_quarantined_once(spark, sf001):
    clean = jobs.load_sales_history(spark, sf001).select("line_id")
    bad = jobs.quarantine_sales_history(spark, sf001).select("line_id").distinct()
    assert clean.join(bad, "line_id").count() == 0
    assert clean.count() == clean.distinct().count()
