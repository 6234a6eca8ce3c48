"""The six published reports: five inventory reports and the cash-flow report.

The inventory reports are one plan over all sites: listed stock rows (one
generator over the product records), velocity (one aggregation over the live
lines, both grains from grouping sets) and history (one aggregation over the
clean lines) meet in two left joins; every measure after that is column
arithmetic.  The per-site reports are projections of the all-sites table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.config import GLOBAL, SITES
from cellarflow.operators import ledger, outlook, terms
from cellarflow.operators.stock import site_rows
from cellarflow.operators.velocity import trailing_sales_all_grains
from cellarflow.plans.snapshot import Snapshot

RECEIVING_SITES = [s.name for s in SITES if s.takes_receipts]

ALL_SITES_COLUMNS = [
    "site", "product_id", "product_code", "description", "vintage", "country", "size", "units_per_case",
    "item_cost", "on_hand", "committed", "available", "inv_value", "on_order", "next_drop_cases",
    "next_drop_date", "on_hand_nj", "on_hand_ca", "hist_m13", "hist_m12", "hist_m11", "hist_m10",
    "band_120_90", "band_90_60", "band_60_30", "t30", "t7", "mtd", "yoy_trend", "trend_30d", "trend_7d",
    "months_of_cover", "current_month_forecast", "forecast_1", "forecast_2", "forecast_3", "forecast_4",
    "forecast_5", "forecast_6", "opening_1", "opening_2", "opening_3", "opening_4", "opening_5",
    "opening_6", "terms",
]

_HEAD = ["product_code", "description", "vintage", "country", "size", "units_per_case", "item_cost"]
_TAIL = [
    "hist_m13", "hist_m12", "hist_m11", "hist_m10", "band_120_90", "band_90_60", "band_60_30", "t30", "t7",
    "mtd", "yoy_trend", "trend_30d", "trend_7d", "months_of_cover", "current_month_forecast", "forecast_1",
    "forecast_2", "forecast_3", "opening_1", "opening_2", "opening_3", "opening_4",
]
# Stock columns of each site report: (output name, column of the all-sites table).
_STOCK = {
    "Global": [
        ("on_hand_total", "on_hand"), ("on_hand_nj", "on_hand_nj"), ("on_hand_ca", "on_hand_ca"),
        ("committed_total", "committed"), ("inv_value_total", "inv_value"), ("on_order_nj", "on_order"),
        ("next_drop_cases", "next_drop_cases"), ("next_drop_date", "next_drop_date"),
    ],
    "NJ": [
        ("on_hand_nj", "on_hand"), ("committed_nj", "committed"), ("inv_value_nj", "inv_value"),
        ("on_order_nj", "on_order"), ("next_drop_date", "next_drop_date"),
    ],
    "CA": [("on_hand_ca", "on_hand"), ("committed_ca", "committed"), ("inv_value_ca", "inv_value"), ("on_order_ca", "on_order")],
    "IL": [("on_hand_il", "on_hand"), ("committed_il", "committed"), ("inv_value_il", "inv_value")],
    "VA": [("on_hand_va", "on_hand"), ("committed_va", "committed"), ("inv_value_va", "inv_value")],
}


def site_velocity(snap: Snapshot, as_of: Column) -> DataFrame:
    """Velocity keyed by (site, product_code), both grains from one aggregation.

    The grain of each grouping-sets row maps straight to its site (all
    warehouses to Global, a site warehouse to its site), in one projection.
    """
    grains = trailing_sales_all_grains(snap.coded_partials(as_of))
    return outlook.velocity_by_report_site(grains)


def report_measures(snap: Snapshot, as_of: Column, timing: str = "month_number", sites=SITES, listed_only: bool = True) -> DataFrame:
    """Every (site, product) row, by default the listed ones, with stock, velocity, trends, cover, forecast and projection."""
    df = outlook.attach_velocity(site_rows(snap.active, sites, listed_only), site_velocity(snap, as_of))
    df = outlook.with_bands_and_trends(df)
    df = outlook.with_cover(df)
    df = outlook.with_run_rate(df, as_of)
    df = outlook.attach_history(df, snap.history_profile(as_of))
    df = outlook.with_forecast(df)
    receives = F.col("site").isin(RECEIVING_SITES)
    df = outlook.with_projection(df, as_of, receives, timing)
    return df.withColumns({f"hist_m{k}": F.col(f"h_m{k}") for k in (13, 12, 11, 10)})


def attach_terms(measures: DataFrame, pairs: DataFrame) -> DataFrame:
    """Global rows repeat once per payment-terms pair of their family (one null-terms row without any);
    the other sites carry null terms.

    One left join whose key is the family on Global rows, so the measures
    plan is not split into two filtered copies.  Other rows get a distinct key
    that no family can equal (it starts with a NUL character) rather than a
    null, so a shuffled join spreads them instead of hashing them all to the
    partition of null.
    """
    spread = F.concat(F.lit("\u0000"), F.col("site"), F.lit(":"), F.col("product_id").cast("string"))
    key = F.when(F.col("site") == GLOBAL, F.col("product_family")).otherwise(spread)
    right = pairs.select(F.col("product_family").alias("_terms_family"), "terms")
    joined = measures.withColumn("_terms_key", key).join(right, F.col("_terms_key") == F.col("_terms_family"), "left")
    return joined.drop("_terms_key", "_terms_family")


def inventory_rows(snap: Snapshot, as_of: Column, names: list[str], timing: str = "month_number", terms_pick: str = "all") -> DataFrame:
    """The inventory reports of the named sites as one table, in no order.

    Purchase orders are read only where Global, the one report with terms, is among them.

    ``terms_pick="all"`` repeats a Global row per distinct terms value of its
    family; ``"latest"`` attaches only the terms of the family's newest order.
    """
    measures = report_measures(snap, as_of, timing, [s for s in SITES if s.name in names])
    if GLOBAL not in names:
        return measures.withColumn("terms", F.lit(None).cast("string")).select(*ALL_SITES_COLUMNS)
    candidates = terms.terms_candidates(snap.po_lines)
    if terms_pick == "all":
        pairs = terms.payment_terms(candidates)
    elif terms_pick == "latest":
        pairs = terms.payment_terms_latest(candidates)
    else:
        raise ValueError(f"terms_pick must be 'all' or 'latest', not {terms_pick!r}")
    return attach_terms(measures, pairs).select(*ALL_SITES_COLUMNS)


def inventory_report_all_sites(snap: Snapshot, as_of: Column, timing: str = "month_number", terms_pick: str = "all") -> DataFrame:
    """All five inventory reports as one table, ordered by site then description (nulls last)."""
    table = inventory_rows(snap, as_of, [s.name for s in SITES], timing, terms_pick)
    return table.orderBy("site", F.asc_nulls_last("description"), "product_id", F.asc_nulls_last("terms"))


def site_report(all_sites: DataFrame, site: str) -> DataFrame:
    """One site's published report: its rows and columns, in description order (nulls last)."""
    stock = [F.col(src).alias(name) for name, src in _STOCK[site]]
    cols = [*_HEAD, *stock, *_TAIL] + (["terms"] if site == GLOBAL else [])
    rows = all_sites.where(F.col("site") == site)
    return rows.orderBy(F.asc_nulls_last("description"), "product_id", F.asc_nulls_last("terms")).select(*cols)


def ledger_tables(snap: Snapshot, as_of: Column) -> dict[str, DataFrame]:
    """The open ledgers, their stacked entries and the bucketed entries."""
    receivables = ledger.open_receivables(snap.ar_invoices)
    payables = ledger.open_payables(snap.ap_invoices)
    orders = ledger.open_purchase_orders(snap.po_lines)
    entries = ledger.ledger_entries(receivables, payables, orders)
    return {
        "receivables": receivables,
        "payables": payables,
        "orders": orders,
        "entries": entries,
        "buckets": ledger.ledger_buckets(entries, as_of),
    }


def cash_flow_report(snap: Snapshot, as_of: Column) -> DataFrame:
    """Open receivables, payables and purchase orders totalled per due-month bucket."""
    return ledger.ledger_order(ledger.aging_by_month(ledger_tables(snap, as_of)["buckets"]))


def aging_for(snap: Snapshot, as_of: Column, type_name: str) -> DataFrame:
    """One ledger's aging by month."""
    report = ledger.aging_by_month(ledger_tables(snap, as_of)["buckets"].where(F.col("type") == type_name))
    return report.orderBy("bucket_order").select("bucket", "bucket_order", "balance")

