"""Publishing and the incremental jobs, checked against the batch results.

Streams are fed by files written here, several batches with a restart in
between; every row comes from the sf0.001 snapshot.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellarflow import jobs
from cellarflow.plans.snapshot import Snapshot
from cellarflow.session import shared_dir
from cellarflow.sources.readers import read_entity
from cellarflow.sources.schemas import SOURCES
from cellarflow.sources.sinks import ReportStore
from cellarflow.streaming.lines import CurrentLines, LineChangeProcessor, daily_aggregate
from cellarflow.streaming.runners import CashFlowStream, HistoryIngest, LineStreams
from cellarflow.streaming.upsert import upsert_invoice_lines

from compare import assert_same_rows


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def fresh(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex}"


def _batches(lines, n=3):
    """The export cut into ``n`` batches in ``modified_at`` order (a test-only ranking over a small table)."""
    ranked = lines.withColumn("_r", F.percent_rank().over(Window.orderBy("modified_at", "line_id")))
    bounds = [(F.col("_r") >= k / n) & ((F.col("_r") < (k + 1) / n) if k < n - 1 else F.lit(True)) for k in range(n)]
    return ranked, bounds


def test_line_streams_equal_batch_results_across_restarts(spark, small):
    lines = read_entity(spark, small, "invoice_lines")
    ranked, parts = _batches(lines)
    landing, state = fresh(spark, "landing"), fresh(spark, "state")
    as_of = jobs.report_date(spark)
    reader = spark.readStream.schema(SOURCES["invoice_lines"]).option("maxFilesPerTrigger", 1)

    # first two batches land, the job runs and stops; then the rest lands, and a new job resumes
    for k, p in enumerate(parts[:2]):
        ranked.where(p).drop("_r").coalesce(1).write.parquet(f"{landing}/b{k}")
    LineStreams(spark, state).run(reader.parquet(f"{landing}/*"))
    ranked.where(parts[2]).drop("_r").coalesce(1).write.parquet(f"{landing}/b2")
    # the last batch landed again (a repeat of every row in it)
    ranked.where(parts[2]).drop("_r").coalesce(1).write.parquet(f"{landing}/b3")
    streams = LineStreams(spark, state, compact_after=3)
    streams.run(reader.parquet(f"{landing}/*"))
    assert streams.lines.table.pending() == [] and streams.daily.table.pending() == []  # four increments, folded

    products = Snapshot.read(spark, small).products
    assert_same_rows(streams.lines.current(), jobs.current_invoice_lines(spark, small).drop("product_code").toPandas())
    assert_same_rows(streams.trailing_sales(products, as_of), jobs.trailing_sales_by_site(spark, small).toPandas())
    batch_daily = (
        jobs.current_invoice_lines(spark, small)
        .where("product_code IS NOT NULL AND delivery_date IS NOT NULL AND cases_sold > 0")
        .groupBy("delivery_date", "warehouse", "product_code")
        .agg(F.sum("cases_sold").alias("cases"), F.count(F.lit(1)).alias("lines"))
    )
    assert_same_rows(streams.daily_sales(products), batch_daily.toPandas())

    later = "2026-12-05"
    expected = jobs.trailing_sales_by_site(spark, small, as_of=later).toPandas()
    assert_same_rows(streams.trailing_sales(products, jobs.report_date(spark, later)), expected)


def test_sales_streams_share_a_state_folder(spark, small):
    state = fresh(spark, "state")
    jobs.streaming_invoice_line_changes(spark, small, state_dir=state)
    got = jobs.streaming_trailing_sales(spark, small, state_dir=state)
    assert_same_rows(got, jobs.trailing_sales_by_site(spark, small).toPandas())


def test_an_aggregate_new_to_stored_lines_starts_from_them(spark, small):
    lines, state = read_entity(spark, small, "invoice_lines"), fresh(spark, "state")
    current, half = CurrentLines(spark, f"{state}/lines"), F.pmod("line_id", F.lit(2)) == 0
    current.merge("0", lines.where(half))
    daily = daily_aggregate(spark, f"{state}/daily")
    LineChangeProcessor(current, [daily]).apply("1", lines.where(~half))
    sold = current.current().where("cases_sold > 0 AND delivery_date IS NOT NULL").agg(F.sum("cases_sold"), F.count("*"))
    assert tuple(daily.totals().agg(F.sum("cases"), F.sum("lines")).first()) == pytest.approx(tuple(sold.first()))


def test_the_version_committed_last_is_current(spark):
    store = ReportStore(spark, fresh(spark, "reports"))
    slow, quick = store.new_run_id(), store.new_run_id()
    for run_id, n in ((quick, 1), (slow, 2)):
        store.write_version("NJ", run_id, spark.range(n))
        store.commit(run_id)
    assert store.read("NJ").count() == 2
    assert store.replace("NJ", spark.range(0)).count() == store.read("NJ").count() == 0


def test_upsert_in_any_order_with_replays(spark, small):
    lines = read_entity(spark, small, "invoice_lines")
    part = F.pmod(F.xxhash64("line_id"), F.lit(3))
    increments = [(f"i{k}", lines.where(part == k)) for k in (2, 1, 2, 0)]
    path = fresh(spark, "upsert")
    upsert_invoice_lines(spark, path, increments[:2])
    got = upsert_invoice_lines(spark, path, increments[2:])
    assert_same_rows(got, jobs.current_invoice_lines(spark, small).drop("product_code").toPandas())


def test_history_ingest_writes_each_line_once(spark, small):
    raw = read_entity(spark, small, "sales_history")
    landing, state = fresh(spark, "landing"), fresh(spark, "state")
    half = F.pmod(F.col("line_id"), F.lit(2)) == 0
    raw.where(half).write.parquet(f"{landing}/a")
    reader = spark.readStream.schema(SOURCES["sales_history"]).option("maxFilesPerTrigger", 1)
    HistoryIngest(spark, state).run(reader.parquet(f"{landing}/*"))
    raw.write.parquet(f"{landing}/b")  # everything again, so the first half repeats
    ingest = HistoryIngest(spark, state)
    ingest.run(reader.parquet(f"{landing}/*"))
    assert_same_rows(ingest.clean.rows(), jobs.load_sales_history(spark, small).toPandas())
    assert_same_rows(ingest.quarantine.rows(), jobs.quarantine_sales_history(spark, small).toPandas())


def test_cash_flow_stream_equals_report(spark, small):
    state = fresh(spark, "state")
    landing = fresh(spark, "landing")
    for name in ("ar_invoices", "ap_invoices", "po_lines"):
        df = read_entity(spark, small, name)
        key = df.columns[0]
        df.where(F.pmod(F.col(key), F.lit(2)) == 0).write.parquet(f"{landing}/{name}/a")
        df.where(F.pmod(F.col(key), F.lit(2)) == 1).write.parquet(f"{landing}/{name}/b")

    def streams():
        return [
            spark.readStream.schema(SOURCES[n]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/{n}/*")
            for n in ("ar_invoices", "ap_invoices", "po_lines")
        ]

    flow = CashFlowStream(spark, state)
    flow.run(*streams())
    assert_same_rows(flow.report(jobs.report_date(spark)), jobs.cash_flow_report(spark, small).toPandas())
    again, later = CashFlowStream(spark, state), "2027-01-10"
    again.run(*streams())
    assert_same_rows(again.report(jobs.report_date(spark, later)), jobs.cash_flow_report(spark, small, as_of=later).toPandas())


def test_a_batch_reads_only_the_parts_that_its_lines_are_in(spark, tmp_path):
    lines = CurrentLines(spark, str(tmp_path), part_lines=100)
    rows = spark.range(1000).selectExpr("id as line_id", "timestamp'2026-11-01' as modified_at", "false as is_deleted", "1L as product_id", "'x' as item_name", "'SBC1' as warehouse", "1D as cases_sold", "date'2026-11-01' as delivery_date")
    lines.merge("1", rows)
    lines.merge("2", rows.where("line_id >= 950"))
    stored = lines.stored(rows.where("line_id in (3, 7, 420)"))
    assert sorted(r.line_id for r in stored.collect()) == [3, 7, 420]
    assert {f.split("/part=")[1].split("/")[0] for f in lines.table.rows().where("part in (0, 4)").inputFiles()} >= {"0", "4"}
    assert "PartitionFilters: [part" in stored._jdf.queryExecution().executedPlan().toString()
    lines.compact()
    assert lines.versions().count() == 1000
