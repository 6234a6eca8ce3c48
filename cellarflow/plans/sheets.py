"""The six reports as their readers see them: headed sheets whose labels name the actual months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.config import LEDGER_ORDER, OVERDUE_LABEL, SITES
from cellarflow.functions.expressions import as_date
from cellarflow.operators import ledger
from cellarflow.plans import reports
from cellarflow.plans.snapshot import Snapshot
from cellarflow.sources.readers import CSV_TEXT
from cellarflow.sources.sinks import ReportStore

CASH_FLOW = "Cash Flow"
MONTHS = "January February March April May June July August September October November December".split()

# Column labels of the sheets. {s} is the site; the label for committed cases in Illinois is spelled as its readers know it.
LABELS = {
    "product_code": "ProductCode", "description": "Description", "vintage": "Current Vintage", "country": "Country", "size": "Size", "units_per_case": "Bottles/Case",
    "item_cost": "Item Cost {s}", "next_drop_cases": "Cases on Next Drop", "next_drop_date": "Next Drop Date",
    "band_120_90": "Cases Sold: T-120:90", "band_90_60": "Cases Sold: T-90:60", "band_60_30": "Cases Sold: T-60:30", "t30": "Cases Sold: T-30", "t7": "Cases Sold: T-7",
    "mtd": "Cases Sold This Month", "yoy_trend": "Trailing 3 Months YoY Trend", "trend_30d": "30 Day Trend", "trend_7d": "7 Day Trend", "months_of_cover": "Months Inv OH",
    "current_month_forecast": "Current Month Forecast", "terms": "Terms",
}
STOCK_LABELS = {"on_hand": "{s} Cases OH", "committed": "{s} Cases Committed", "inv_value": "{s} Inv Value", "on_order": "{s} Cases on Order"}
IL_COMMITTED = "IL Cases Comitted"


def sheet_label(column: str, site: str, as_of: dt.date) -> str:
    """The label of a report's ``column`` in the sheet of ``site``; months are named for the report date ``as_of``."""
    name, _, last = column.rpartition("_")
    if name in ("hist", "forecast", "opening"):
        ahead = -int(last[1:]) if name == "hist" else int(last)
        years, month = divmod(as_of.month - 1 + ahead, 12)
        year = as_of.year + years
        return {"hist": f"{year}-{month + 1:02d}", "forecast": f"forecast: {MONTHS[month]} {year}", "opening": f"Estimated Cases OH {MONTHS[month]} {year}"}[name]
    if name in STOCK_LABELS:
        label = STOCK_LABELS[name].format(s="Total" if last == "total" else last.upper())
        return IL_COMMITTED if column == "committed_il" else label
    return LABELS[column].format(s="NJ" if site == "Global" else site)


def cash_flow_sheet(report: DataFrame) -> DataFrame:
    """One row per ledger and one column per bucket, overdue first; ``report`` is small and read twice."""
    buckets = sorted((r.bucket for r in report.select("bucket").distinct().collect()), key=lambda b: (b != OVERDUE_LABEL, b))
    rank = F.array_position(F.array(*map(F.lit, LEDGER_ORDER)), F.col("type"))
    return ledger.cash_flow_pivot(report, buckets).orderBy(rank).withColumnRenamed("type", "Type")


def described(sheet: DataFrame, name: str) -> DataFrame:
    """A row for each column of a sheet: its place, label, the sheet's rows and the column's filled cells."""
    cells = [F.count(F.when(F.col(f"`{c}`") != "", 1)).alias(f"n{i}") for i, c in enumerate(sheet.columns)]
    items = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("label"), F.col("rows"), F.col(f"n{i}").alias("filled")) for i, c in enumerate(sheet.columns)]
    return sheet.agg(F.count(F.lit(1)).alias("rows"), *cells).select(F.lit(name).alias("report"), F.inline(F.array(*items)))


def publish_sheets(spark: SparkSession, snap: Snapshot, as_of: Column, store: ReportStore) -> DataFrame:
    """Write all six sheets as headed CSV and commit them together; returns what the written sheets hold.

    The inventory table of all sites is computed and stored once.
    """
    day = spark.range(1).select(as_date(as_of)).first()[0]
    run_id = store.new_run_id()
    rows = reports.inventory_rows(snap, as_of, [s.name for s in SITES])
    staged = store.write_version("All Sites", run_id, rows)
    all_sites = spark.read.schema(rows.schema).parquet(staged)
    sheets = {}
    for site in (s.name for s in SITES):
        report = reports.site_report(all_sites, site)
        sheets[site] = report.withColumnsRenamed({c: sheet_label(c, site, day) for c in report.columns})
    flow = reports.cash_flow_report(snap, as_of)
    sheets[CASH_FLOW] = cash_flow_sheet(spark.read.schema(flow.schema).parquet(store.write_version("Cash Flow Buckets", run_id, flow)))
    written = {name: store.write_version(f"{name} Sheet", run_id, sheet, "csv") for name, sheet in sheets.items()}
    store.commit(run_id)
    out = None
    for name, path in written.items():
        sheet = spark.read.schema(", ".join(f"`{c}` string" for c in sheets[name].columns)).options(header=True, multiLine=True, **CSV_TEXT).csv(path)
        out = described(sheet, name) if out is None else out.unionByName(described(sheet, name))
    return out
