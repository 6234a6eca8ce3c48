"""Plan shape of the reports, independence from partitioning, and calendar edges."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from cellarflow import jobs
from cellarflow.functions.expressions import aging_bucket, as_date, in_last_days, in_this_month, month_at, month_elapsed

from compare import assert_same_rows

D = dt.date


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_reads_each_source_once_without_udfs(spark, sf001):
    plan = executed_plan(jobs.inventory_report_all_sites(spark, sf001))
    scans = re.findall(r"FileScan parquet .*?Location: InMemoryFileIndex[^\[]*\[[^\]]*/(\w+)\.parquet\]", plan)
    # products twice: the stock rows and the code lookup of the lines
    assert sorted(scans) == ["invoice_lines", "po_lines", "products", "products", "sales_history"], scans
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = executed_plan(jobs.open_payables(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(doc_type), EqualTo(status,O), EqualTo(doc_type,IN)]" in plan
    assert "ReadSchema: struct<ap_id:bigint,account:string,currency:string,doc_type:string,status:string,total:double," in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    expected = jobs.inventory_report_all_sites(spark, sf001).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert_same_rows(jobs.inventory_report_all_sites(spark, sf001), expected)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize(
    "as_of, elapsed, m_minus_2, window7",
    [
        ("2026-11-01", 1 / 30, D(2026, 9, 1), D(2026, 10, 25)),
        ("2026-12-31", 1.0, D(2026, 10, 1), D(2026, 12, 24)),
        ("2024-02-29", 1.0, D(2023, 12, 1), D(2024, 2, 22)),
        ("2027-01-15", 15 / 31, D(2026, 11, 1), D(2027, 1, 8)),
    ],
)
def test_calendar_edges(spark, as_of, elapsed, m_minus_2, window7):
    d = as_date(as_of)
    r = spark.range(1).select(
        month_elapsed(d).alias("e"),
        month_at(d, -2).alias("m2"),
        in_last_days(F.lit(window7), 7, d).alias("in7"),
        in_last_days(F.date_sub(F.lit(window7), 1), 7, d).alias("out7"),
        in_this_month(F.last_day(d), d).alias("month_end"),
        aging_bucket(F.date_sub(F.lit(m_minus_2), 1), d, 2).alias("overdue"),
    ).first()
    assert r.e == pytest.approx(elapsed)
    assert r.m2 == m_minus_2 and r.in7 and not r.out7 and r.month_end
    assert r.overdue == "3+ Months Ago"


def test_latest_terms_give_one_global_row_per_product(spark, sf001):
    from cellarflow.plans.reports import inventory_report_all_sites
    from cellarflow.plans.snapshot import Snapshot

    snap = Snapshot.read(spark, sf001)
    table = inventory_report_all_sites(snap, jobs.report_date(spark), terms_pick="latest")
    global_rows = table.where("site = 'Global'")
    assert global_rows.count() == snap.active.count() == global_rows.select("product_id").distinct().count()


def test_command_line_lists_and_runs_jobs(capsys, data_dir):
    import os

    from cellarflow.__main__ import job_names, main

    assert "inventory_report_global" in job_names() and "publish_all_reports" in job_names()
    main(["open_payables", os.path.join(data_dir, "sf0.001")])
    assert "balance" in capsys.readouterr().out


def test_for_site_slices_by_warehouse(spark):
    from cellarflow.operators.history import for_site

    df = spark.createDataFrame([("SBC1",), ("CAW1",), ("DSW",), (None,)], "warehouse string")
    assert [r.warehouse for r in for_site(df, "NJ").collect()] == ["SBC1"]
    assert for_site(df, "Global").count() == 4
    with pytest.raises(ValueError):
        for_site(df, "TX")
