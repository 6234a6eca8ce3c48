"""Monthly sums from increments equal the sums over all rows, however these are split."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellarflow.sources.readers import read_entity
from cellarflow.sources.sinks import ReportStore
from cellarflow.streaming.monthly import MonthlySales


def sums(df):
    return sorted((r.site, r.product_family, r.size, str(r.month), round(r.cases, 6), r.lines) for r in df.collect())


def test_split_order_and_restarts_change_nothing(spark, odd, tmp_path):
    history = read_entity(spark, odd, "sales_history")
    whole = MonthlySales(spark, str(tmp_path / "whole"))
    whole.apply("all", history)
    half = F.col("line_id") % 2 == 0
    path = str(tmp_path / "parts")
    MonthlySales(spark, path, compact_after=1).apply("b", history.where(half))
    assert sums(MonthlySales(spark, path).totals())  # readable before the last increment
    for name, rows in (("a", history), ("b", history.where(half)), ("c", history.where(~half)), ("none", history.limit(0))):
        MonthlySales(spark, path, compact_after=1).apply(name, rows)
    assert sums(MonthlySales(spark, path).totals()) == sums(whole.totals())


def test_a_run_that_stops_half_way_is_repeated_without_double_sums(spark, odd, tmp_path):
    history = read_entity(spark, odd, "sales_history")
    sales = MonthlySales(spark, str(tmp_path))
    stop = sales.seen.apply
    sales.seen.apply = lambda *_: (_ for _ in ()).throw(InterruptedError)
    try:
        sales.apply("one", history)
    except InterruptedError:
        pass
    sales.seen.apply = stop
    before = sums(sales.totals())
    sales.apply("one", history)
    assert before == sums(sales.totals())


def test_two_runs_never_commit_under_one_number(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    assert store.fs.create_new(f"{tmp_path}/_numbers/000000000001")  # taken by a run that has not committed yet
    store.commit("later")
    assert not store.fs.create_new(f"{tmp_path}/_numbers/000000000002")
    assert store.fs.children(f"{tmp_path}/_commits") == ["000000000002-later"]
