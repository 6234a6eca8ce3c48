"""Display sheets: labels, and cells that survive the way through CSV."""

from __future__ import annotations

import datetime as dt

from cellarflow import jobs
from cellarflow.plans.sheets import sheet_label
from cellarflow.sources.readers import CSV_TEXT
from cellarflow.sources.sinks import write_table


def test_labels_name_the_months_of_the_report_date():
    day = dt.date(2026, 11, 18)
    labels = {c: sheet_label(c, "IL", day) for c in ("hist_m13", "hist_m10", "forecast_1", "forecast_2", "opening_1", "committed_il", "item_cost", "on_hand_il")}
    assert labels == {
        "hist_m13": "2025-10", "hist_m10": "2026-01", "forecast_1": "forecast: December 2026", "forecast_2": "forecast: January 2027",
        "opening_1": "Estimated Cases OH December 2026", "committed_il": "IL Cases Comitted", "item_cost": "Item Cost IL", "on_hand_il": "IL Cases OH",
    }
    assert sheet_label("committed_total", "Global", day) == "Total Cases Committed"
    assert sheet_label("item_cost", "Global", day) == "Item Cost NJ"


def test_csv_reports_keep_their_text(spark, tmp_path):
    rows = [(1, ' "Château", a\nb '), (2, "\\"), (3, None)]
    write_table(spark.createDataFrame(rows, "id int, name string"), str(tmp_path / "x"), "csv")
    got = spark.read.options(header=True, multiLine=True, **CSV_TEXT).csv(str(tmp_path / "x")).collect()
    assert sorted((int(r.id), r.name or None) for r in got) == rows


def test_sheets_hold_the_reports(spark, odd):
    sheets = jobs.publish_display_sheets(spark, odd).collect()
    for name, job in (("Global", jobs.inventory_report_global), ("VA", jobs.inventory_report_va)):
        report = job(spark, odd).toPandas()
        own = sorted((r for r in sheets if r.report == name), key=lambda r: r.position)
        filled = [int((report[c].notna() & (report[c].astype(str) != "")).sum()) for c in report.columns]
        assert [(r.position, r.rows, r.filled) for r in own] == [(i, len(report), n) for i, n in enumerate(filled, 1)]
    flow = [r.label for r in sorted((r for r in sheets if r.report == "Cash Flow"), key=lambda r: r.position)]
    assert flow[:2] == ["Type", "3+ Months Ago"] and flow[2:] == sorted(flow[2:])
