"""Runnable jobs: one function per published table, taking ``(spark, root)``.

``root`` is a snapshot folder holding the six source tables.  Jobs that need
a report date take ``as_of``; when it is omitted they use the session conf
``spark.cellarflow.asOf``, else :data:`default_as_of`, else today.
Each job returns a DataFrame with the published columns; nothing is collected
to the driver. Jobs that load a source table or produce a report write it, whole,
to the report store and return the rows as stored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.config import AS_OF_CONF, PAYABLE, PURCHASE_ORDER, RECEIVABLE, SITES
from cellarflow.functions.expressions import as_date
from cellarflow.operators import backtest, estimates, families, history, learned_backtest, ledger, lines, outlook, reconciliation, replenishment, restatement, stock, sudden, terms, velocity
from cellarflow.operators import demand_ranges as ranges
from cellarflow.operators import supply_gaps as gaps
from cellarflow.plans import reports
from cellarflow.plans.sheets import cash_flow_sheet, publish_sheets
from cellarflow.plans.snapshot import Snapshot
from cellarflow.sources.history import demand_lines, quarantined_history
from cellarflow.sources.history import quarantine_sales_history as quarantine_rows
from cellarflow.sources.products import order_by_description
from cellarflow.sources.readers import read_entity
from cellarflow.sources.responses import LOADED, load_responses


#: Report date of this process's jobs where neither the caller nor the session names one.
default_as_of: str | None = None


def report_date(spark: SparkSession, as_of: str | dt.date | None = None) -> Column:
    """The report date as a literal DATE column."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or default_as_of or dt.date.today()
    return as_date(as_of)


def _snap(spark: SparkSession, root: str) -> Snapshot:
    return Snapshot.read(spark, root)


def _saved(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """``df`` written whole as the current version of the table or report ``name``."""
    return _store(spark).replace(name, df)


# ---------------------------------------------------------------- sources


def load_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed product records: metadata dropped, size a number, next receipt a date."""
    return _saved(spark, "products", _snap(spark, root).products)


def load_sales_history(spark: SparkSession, root: str) -> DataFrame:
    """Clean, typed history lines; complete lines that don't parse go to ``sales_history_quarantine`` in the same run."""
    snap = _snap(spark, root)
    _saved(spark, "sales_history_quarantine", quarantine_rows(snap.sales_history_raw))
    return _saved(spark, "sales_history", snap.history)


def quarantine_sales_history(spark: SparkSession, root: str) -> DataFrame:
    """Complete history rows whose date, size or case count does not parse, one row per bad field."""
    return _saved(spark, "sales_history_quarantine", quarantine_rows(_snap(spark, root).sales_history_raw))


def current_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each live invoice line with its product code."""
    return _saved(spark, "current_invoice_lines", _snap(spark, root).current_lines)


def active_products(spark: SparkSession, root: str) -> DataFrame:
    """Active product records in description order (nulls last)."""
    return order_by_description(_snap(spark, root).active)


def site_stock(spark: SparkSession, root: str) -> DataFrame:
    """One stock row per listed (site, active product)."""
    return stock.site_stock(stock.site_rows(_snap(spark, root).active))


def managed_history(spark: SparkSession, root: str) -> DataFrame:
    """Clean history lines that count towards demand (no samples, no drop-ship)."""
    return _snap(spark, root).managed_history


def terms_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Purchase-order lines eligible to supply payment terms."""
    return terms.terms_candidates(_snap(spark, root).po_lines)


def product_stock_validation(spark: SparkSession, root: str) -> DataFrame:
    """Product records whose stock figures contradict each other, are negative or share a code."""
    return _saved(spark, "product_stock_validation", stock.product_stock_validation(_snap(spark, root).products))


# ---------------------------------------------------------------- velocity


def trailing_sales_global(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Trailing 7..120-day and month-to-date cases per product code, all warehouses."""
    snap, d = _snap(spark, root), report_date(spark, as_of)
    return velocity.trailing_sales_global(snap.coded_partials(d))


def trailing_sales_by_site(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Trailing cases per (product code, warehouse)."""
    snap, d = _snap(spark, root), report_date(spark, as_of)
    return velocity.trailing_sales_by_site(snap.coded_partials(d))


def trailing_sales_all_grains(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Trailing cases at both grains from one aggregation."""
    snap, d = _snap(spark, root), report_date(spark, as_of)
    return velocity.trailing_sales_all_grains(snap.coded_partials(d))


def trailing_sales_by_item_name(spark: SparkSession, root: str, as_of=None, by_warehouse: bool = False) -> DataFrame:
    """Trailing cases per (product code, item name[, warehouse]), ordered by item name."""
    snap, d = _snap(spark, root), report_date(spark, as_of)
    return velocity.trailing_sales_by_item_name(snap.coded_partials(d), by_warehouse)


def returns_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Returned against sold cases per product code over the trailing 120 days."""
    snap, d = _snap(spark, root), report_date(spark, as_of)
    return velocity.returns_summary(snap.live_lines, snap.products, d)


def invoice_lines_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Live lines whose product reference matches no product record."""
    snap = _snap(spark, root)
    return lines.invoice_lines_orphans(snap.live_lines, snap.products)


def item_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Product codes carried under more than one item name."""
    snap = _snap(spark, root)
    return lines.item_name_conflicts(snap.live_lines, snap.products)


# ---------------------------------------------------------------- history


def monthly_sales_global(spark: SparkSession, root: str) -> DataFrame:
    """Net cases per (family, size, month) over the managed warehouses."""
    return history.monthly_sales_global(_snap(spark, root).monthly_by_warehouse)


def monthly_sales_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Net cases per (warehouse, family, size, month) for the four sites."""
    return history.monthly_sales_by_site(_snap(spark, root).monthly_by_warehouse)


def monthly_sales_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Wide display of monthly cases per (family, size), one column per month present."""
    return history.monthly_sales_pivot(_saved(spark, "monthly_sales_global", monthly_sales_global(spark, root)))


def history_offsets(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Cases per (site, family, size) for each of the 15 months before the report month."""
    snap, d = _snap(spark, root), report_date(spark, as_of)
    return history.history_offsets(snap.history_profile(d), d)


def trailing_quarters_yoy(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Year-over-year trend of the last three full months per (site, family, size)."""
    snap, d = _snap(spark, root), report_date(spark, as_of)
    return history.trailing_quarters_yoy(snap.history_profile(d))


# ---------------------------------------------------------------- measures


def yoy_change_by_customer(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The year-over-year change of each (family, size), by customer."""
    return history.yoy_change_by_customer(demand_lines(_snap(spark, root).sales_history_raw, "customer_name"), report_date(spark, as_of))


def sales_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The sales history against the invoice lines over the months both cover."""
    snap = _snap(spark, root)
    return reconciliation.sales_source_reconciliation(snap.monthly_by_warehouse, snap.live_lines, snap.products)


def trailing_sales_restatement(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How later changes to invoice lines alter the trailing sales reported on ``as_of``."""
    snap = _snap(spark, root)
    return restatement.trailing_sales_restatement(snap.invoice_lines, snap.products, report_date(spark, as_of))


def sudden_sales_changes(spark: SparkSession, root: str, as_of=None, threshold: float = sudden.THRESHOLD) -> DataFrame:
    """Runs of days with a 30-day trend of ``threshold`` or more, up or down, per (product code, warehouse)."""
    snap = _snap(spark, root)
    return sudden.sudden_sales_changes(snap.live_lines, snap.products, report_date(spark, as_of), threshold)


def history_family_matches(spark: SparkSession, root: str, max_edits: int = families.MAX_EDITS) -> DataFrame:
    """Brand names in the history that no product bears, with the brand that each probably means."""
    snap = _snap(spark, root)
    return families.history_family_matches(snap.demand_lines, snap.products, max_edits)


def demand_ranges(spark: SparkSession, root: str, as_of=None, months: int = ranges.MONTHS, level: float = ranges.LEVEL) -> DataFrame:
    """Where demand over the coming ``months`` lies with probability ``level``, and where past demand should have lain.

    How well past ranges held is written to ``demand_range_quality``.
    """
    d = report_date(spark, as_of)
    rows = _saved(spark, "demand_expectations", ranges.expectations(_snap(spark, root).site_monthly, d, months))
    out = ranges.demand_ranges(rows, d, months, level)
    _saved(spark, "demand_range_quality", ranges.range_quality(out))
    return out


def _measures(spark, root, as_of, timing="month_number") -> DataFrame:
    return reports.report_measures(_snap(spark, root), report_date(spark, as_of), timing)


def sales_bands_and_trends(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Disjoint 30-day bands and 30/7-day trends per (site, product)."""
    return _measures(spark, root, as_of).select(
        "site", "product_id", "product_code", "t7", "t30", "t60", "t90", "t120", "mtd",
        "band_120_90", "band_90_60", "band_60_30", "trend_30d", "trend_7d",
    )


def months_of_cover(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Months of stock at the trailing 30-day rate per (site, product)."""
    return _measures(spark, root, as_of).select("site", "product_id", "product_code", "available", "t30", "months_of_cover")


def month_run_rate(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Projected month sales from month to date, and what is left to sell."""
    return _measures(spark, root, as_of).select(
        "site", "product_id", "product_code", "mtd", "current_month_forecast", "remaining"
    )


def seasonal_forecast(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Six-month seasonal forecast per (site, product)."""
    return _measures(spark, root, as_of).select(
        "site", "product_id", "product_code", "yoy_trend", *[f"forecast_{i}" for i in range(1, 7)]
    )


_OPENINGS = [f"opening_{i}" for i in range(1, 7)]


def stock_projection_receiving(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Projected opening stock at Global and NJ with the next receipt, matching the month number only."""
    m = _measures(spark, root, as_of, "month_number")
    return m.where(F.col("site").isin(reports.RECEIVING_SITES)).select("site", "product_id", "product_code", *_OPENINGS)


def stock_projection_calendar(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Projected opening stock at Global and NJ with the receipt in its calendar month."""
    m = _measures(spark, root, as_of, "calendar")
    return m.where(F.col("site").isin(reports.RECEIVING_SITES)).select("site", "product_id", "product_code", *_OPENINGS)


def stock_projection_transfer(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Projected opening stock at the transfer-supplied sites, without receipts."""
    m = _measures(spark, root, as_of)
    return m.where(~F.col("site").isin(reports.RECEIVING_SITES)).select("site", "product_id", "product_code", *_OPENINGS)


def stockout_risk(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """(site, product) pairs whose projected stock runs out within six months, and when."""
    d = report_date(spark, as_of)
    m = reports.report_measures(_snap(spark, root), d)
    return outlook.stockout(m, d).select(
        "site", "product_id", "product_code", "stockout_offset", "stockout_month", "opening_stock", "months_of_cover"
    )


def unsold_stock(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Stock on hand that has not sold in 120 days at each site."""
    m = _measures(spark, root, as_of)
    return m.where((F.col("on_hand") > 0) & F.col("t120").isNull()).select(
        "site", "product_id", "product_code", "description", "on_hand", "inv_value"
    )


def products_without_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Listed rows whose (family, size) has no history at their site."""
    snap, d = _snap(spark, root), report_date(spark, as_of)
    keys = snap.history_profile(d).select("site", "product_family", "size")
    rows = stock.site_rows(snap.active)
    return rows.join(keys, ["site", "product_family", "size"], "left_anti").select(
        "site", "product_id", "product_code", "product_family", "size"
    )


def inventory_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stock on hand and value per (site, country) over listed rows."""
    return stock.inventory_value_summary(stock.site_rows(_snap(spark, root).active))


def inbound_receipts_by_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Expected inbound receipts per month of the outlook."""
    return stock.inbound_receipts_by_month(_snap(spark, root).active, report_date(spark, as_of))


# ---------------------------------------------------------------- terms


def payment_terms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (family, terms) pairs of eligible purchase-order lines."""
    return terms.payment_terms(terms.terms_candidates(_snap(spark, root).po_lines))


def payment_terms_latest(spark: SparkSession, root: str) -> DataFrame:
    """Terms of each family's newest eligible purchase order."""
    return terms.payment_terms_latest(terms.terms_candidates(_snap(spark, root).po_lines))


def terms_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many terms values the Global report attaches per active family."""
    snap = _snap(spark, root)
    return terms.terms_coverage(snap.active, terms.payment_terms(terms.terms_candidates(snap.po_lines)))


# ---------------------------------------------------------------- reports


def inventory_report_all_sites(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """All five inventory reports as one table."""
    return reports.inventory_report_all_sites(_snap(spark, root), report_date(spark, as_of))


def _site(spark, root, as_of, site) -> DataFrame:
    snap, d = _snap(spark, root), report_date(spark, as_of)
    report = _saved(spark, site, reports.site_report(reports.inventory_rows(snap, d, [site]), site))
    return report.orderBy(F.asc_nulls_last("description"), "product_code")


def inventory_report_global(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The Global inventory report (38 columns)."""
    return _site(spark, root, as_of, "Global")


def inventory_report_nj(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The NJ inventory report (34 columns)."""
    return _site(spark, root, as_of, "NJ")


def inventory_report_ca(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The CA inventory report (33 columns)."""
    return _site(spark, root, as_of, "CA")


def inventory_report_il(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The IL inventory report (32 columns)."""
    return _site(spark, root, as_of, "IL")


def inventory_report_va(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The VA inventory report (32 columns)."""
    return _site(spark, root, as_of, "VA")


# ---------------------------------------------------------------- replenishment


def _replenishment_measures(spark, root, as_of, names) -> DataFrame:
    sites = [s for s in SITES if s.name in names]
    return reports.report_measures(_snap(spark, root), report_date(spark, as_of), "calendar", sites, listed_only=False)


def reorder_quantities(spark: SparkSession, root: str, as_of=None, cover: float = replenishment.COVER_MONTHS) -> DataFrame:
    """Cases to order per active product so that NJ keeps ``cover`` months of stock over the outlook."""
    return replenishment.reorder_quantities(_replenishment_measures(spark, root, as_of, ["NJ"]), report_date(spark, as_of), cover)


def transfer_suggestions(spark: SparkSession, root: str, as_of=None, cover: float = replenishment.COVER_MONTHS) -> DataFrame:
    """Cases to move from NJ to CA, IL or VA where that site runs out and NJ can spare them."""
    measures = _replenishment_measures(spark, root, as_of, ["NJ", "CA", "IL", "VA"])
    return replenishment.transfer_suggestions(measures, report_date(spark, as_of), cover)


# ---------------------------------------------------------------- cash flow


def supply_gaps(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Days on which a warehouse is out of a product, with every shipment under way placed on its day."""
    snap, d = _snap(spark, root), report_date(spark, as_of)
    measures = reports.report_measures(snap, d, sites=[s for s in SITES if s.warehouse], listed_only=False)
    return gaps.supply_gaps(measures, read_entity(spark, root, "open_receipts"), d)


def _ledgers(spark, root, as_of):
    return reports.ledger_tables(_snap(spark, root), report_date(spark, as_of))


def open_payables(spark: SparkSession, root: str) -> DataFrame:
    """Open supplier invoices with their home-currency balance."""
    return ledger.open_payables(_snap(spark, root).ap_invoices).select(*ledger.OPEN_PAYABLE_COLUMNS)


def open_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Open purchase-order lines with their outstanding home-currency amount."""
    return ledger.open_purchase_orders(_snap(spark, root).po_lines).select(*ledger.OPEN_ORDER_COLUMNS)


def open_receivables(spark: SparkSession, root: str) -> DataFrame:
    """Open customer invoices of the current invoicing system, without samples or zero balances."""
    return ledger.open_receivables(_snap(spark, root).ar_invoices)


def receivables_quarter_slices(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Open receivables labelled before, in or after the report quarter."""
    return ledger.receivables_quarter_slices(
        ledger.open_receivables(_snap(spark, root).ar_invoices), report_date(spark, as_of)
    )


def ledger_buckets(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every open ledger entry with its aging bucket."""
    return _ledgers(spark, root, as_of)["buckets"]


def aging_by_month_receivables(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Receivables per due-month bucket."""
    return reports.aging_for(_snap(spark, root), report_date(spark, as_of), RECEIVABLE)


def aging_by_month_payables(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Payables per due-month bucket."""
    return reports.aging_for(_snap(spark, root), report_date(spark, as_of), PAYABLE)


def aging_by_month_purchase_orders(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Purchase-order commitments per due-month bucket."""
    return reports.aging_for(_snap(spark, root), report_date(spark, as_of), PURCHASE_ORDER)


def aging_by_account(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Balance per ledger, account and due month with a three-month overdue cutoff."""
    t = _ledgers(spark, root, as_of)
    return ledger.aging_by_account(t["entries"], report_date(spark, as_of))


def cash_flow_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The cash-flow report in long form, written as the current Cash Flow report."""
    report = reports.cash_flow_report(_snap(spark, root), report_date(spark, as_of))
    return ledger.ledger_order(_saved(spark, "Cash Flow", report))


def cash_flow_pivot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The cash-flow sheet as displayed: a row per ledger, a column per bucket, overdue first.

    The report is stored first, so the list of its buckets costs no second run.
    """
    return cash_flow_sheet(cash_flow_report(spark, root, as_of)).withColumnRenamed("Type", "type")


def ledger_exceptions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Open entries whose balance cannot be computed, with the reason."""
    t = _ledgers(spark, root, as_of)
    return ledger.ledger_exceptions(t["receivables"], t["payables"], t["orders"])


def payables_currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Open payables and purchase orders per document currency."""
    snap = _snap(spark, root)
    return ledger.payables_currency_exposure(
        ledger.open_payables(snap.ap_invoices), ledger.open_purchase_orders(snap.po_lines)
    )


def overdue_receivables_by_account(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Overdue open receivables per account."""
    return ledger.overdue_receivables_by_account(
        ledger.open_receivables(_snap(spark, root).ar_invoices), report_date(spark, as_of)
    )


def cash_position_by_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Net expected cash per due-month bucket."""
    return ledger.cash_position_by_month(reports.cash_flow_report(_snap(spark, root), report_date(spark, as_of)))


# ---------------------------------------------------------------- estimates


def approx_distinct_customers_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per family over managed history."""
    return estimates.distinct_customers_by_family(_snap(spark, root).managed_rows)


def approx_cases_quantiles_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of cases per line per warehouse."""
    once = _snap(spark, root).managed_rows.select("line_id", "warehouse", "cases_sold").distinct()
    return estimates.cases_quantiles_by_warehouse(once)


def approx_top_families(spark: SparkSession, root: str) -> DataFrame:
    """The twenty (family, size) pairs with the most cases sold."""
    return estimates.top_families(_snap(spark, root).monthly_by_warehouse)


def forecast_backtest(spark: SparkSession, root: str, first_month=None, last_month=None, as_of=None) -> DataFrame:
    """Seasonal forecast replayed at past month starts against the sales that followed.

    By default the twelve months before the report month are replayed.
    """
    d = report_date(spark, as_of)
    first = as_date(first_month) if first_month else F.add_months(F.trunc(d, "MM"), -12)
    last = as_date(last_month) if last_month else F.add_months(F.trunc(d, "MM"), -1)
    monthly = history.monthly_sales_global(_snap(spark, root).monthly_by_warehouse)
    return backtest.forecast_backtest(monthly, first, last)


def forecast_backtest_by_site(spark: SparkSession, root: str, first_month=None, last_month=None, as_of=None) -> DataFrame:
    """The seasonal forecast replayed for every site, the 30-day fallback scored separately.

    By default every month with earlier history is replayed, up to the one
    before the report month. The mean errors per site and method are written
    as the table ``forecast_accuracy``.
    """
    snap, first = _snap(spark, root), as_date(first_month) if first_month else None
    last = as_date(last_month) if last_month else F.add_months(F.trunc(report_date(spark, as_of), "MM"), -1)
    rows = backtest.forecast_backtest_by_site(snap.demand_lines, first, last, snap.history_parts)
    rows = _saved(spark, "forecast_backtest_by_site", rows)
    _saved(spark, "forecast_accuracy", backtest.accuracy_by_method(rows))
    return rows


def learned_forecast_backtest(spark: SparkSession, root: str, as_of=None, months: int = 12, training_months: int = 24) -> DataFrame:
    """Errors of a learned forecast and of the seasonal rule over the ``months`` before the report month.

    Each month's forecast is learned from the months before it, at most
    ``training_months`` before the first one. The errors per site go to
    ``learned_forecast_errors``.
    """
    snap, this_month = _snap(spark, root), F.trunc(report_date(spark, as_of), "MM")
    replayed = [r[0] for r in spark.range(months).select(F.add_months(this_month, -F.col("id").cast("int") - 1)).collect()]
    inputs = learned_backtest.learning_rows(snap.demand_lines, F.add_months(this_month, -months - training_months), F.add_months(this_month, -1), snap.history_parts)
    rows = _saved(spark, "learned_forecast_inputs", inputs)
    out = learned_backtest.learned_forecast_backtest(rows, replayed)
    _saved(spark, "learned_forecast_errors", learned_backtest.errors_by_site(out))
    return out


# ---------------------------------------------------------------- publishing


def _store(spark: SparkSession):
    from cellarflow.sources.sinks import ReportStore, default_report_root

    return ReportStore(spark, default_report_root(spark))


def publish_all_reports(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Write all six reports from one snapshot and commit them together; returns (report, rows)."""
    from cellarflow.plans.publish import publish_all_reports as run

    return run(spark, _snap(spark, root), report_date(spark, as_of), _store(spark))


def publish_core_reports(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Write Global, NJ, CA and Cash Flow, leaving IL and VA as they are; returns (report, rows)."""
    from cellarflow.plans.publish import publish_core_reports as run

    return run(spark, _snap(spark, root), report_date(spark, as_of), _store(spark))


def write_named_report(spark: SparkSession, root: str, as_of=None, name: str = "Global") -> DataFrame:
    """Recompute and replace one report by its exact name; an unknown name writes nothing."""
    from cellarflow.plans.publish import write_named_report as run

    return run(spark, _snap(spark, root), report_date(spark, as_of), _store(spark), name)


def publish_display_sheets(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Write all six reports as headed CSV sheets; returns a row for each column of the written sheets."""
    return publish_sheets(spark, _snap(spark, root), report_date(spark, as_of), _store(spark))


#: The amount of a ledger's entries, by table.
LEDGER_AMOUNTS = {"ar_invoices": "balance", "ap_invoices": "total", "po_lines": "total"}


def load_query_responses(spark: SparkSession, root: str) -> DataFrame:
    """Load the ledgers' JSON query responses in ``root`` and tell what became of each record.

    The loaded rows are written as typed tables, all others with their text as
    ``unreadable_records``.
    """
    read = load_responses(spark, root, LEDGER_AMOUNTS, lambda name, df: _saved(spark, name, df))
    for name, found in read.items():
        _saved(spark, f"loaded_{name}", found.rows())
    amounts = (
        found.records.select(F.lit(name).alias("source"), "record_id", "status", F.when(F.col("status") == LOADED, F.col(f"row.{LEDGER_AMOUNTS[name]}")).alias("amount"))
        for name, found in read.items()
    )
    return reduce(DataFrame.unionByName, amounts)


def reports_from_source_exports(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Publish all six reports from the source systems' own exports; returns the inventory reports as one table.

    ``root`` holds ``sales_history.csv`` and a folder or file of JSON query
    responses for each other source, such as ``products.json``.
    """
    from cellarflow.plans.publish import publish_all_reports

    snap, d = Snapshot.from_exports(spark, root, lambda name, df: _saved(spark, name, df)), report_date(spark, as_of)
    publish_all_reports(spark, snap, d, _store(spark))
    return reports.inventory_report_all_sites(snap, d)


def write_typed_tables(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Land the typed tables of a snapshot under ``out``: products, history, its quarantine,
    current lines and the product validation.  Returns the path of each."""
    from cellarflow.sources.sinks import write_table

    snap = _snap(spark, root)
    tables = {
        "products": snap.products,
        "sales_history": snap.history,
        "sales_history_quarantine": quarantined_history(snap.complete_history),
        "current_invoice_lines": snap.current_lines,
        "product_stock_validation": stock.product_stock_validation(snap.products),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out.rstrip('/')}/{name}"
        write_table(df, paths[name])
    return paths


# ---------------------------------------------------------------- streaming


def _streams_dir(spark: SparkSession, purpose: str) -> str:
    from cellarflow.session import run_dir

    return run_dir(spark, purpose)


def streaming_invoice_line_changes(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stream invoice-line changes into the current-lines table; returns the current lines."""
    from cellarflow.streaming.runners import LineStreams, stream_source

    streams = LineStreams(spark, state_dir or _streams_dir(spark, "invoice_line_changes"))
    streams.run(stream_source(spark, root, "invoice_lines"))
    return streams.lines.current()


def streaming_trailing_sales(spark: SparkSession, root: str, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Stream invoice-line changes and keep trailing sales per (code, warehouse) by retraction."""
    from cellarflow.streaming.runners import LineStreams, stream_source

    streams = LineStreams(spark, state_dir or _streams_dir(spark, "trailing_sales"))
    streams.run(stream_source(spark, root, "invoice_lines"))
    return streams.trailing_sales(_snap(spark, root).products, report_date(spark, as_of))


def streaming_daily_sales(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stream invoice-line changes and keep cases per (delivery day, warehouse, code)."""
    from cellarflow.streaming.runners import LineStreams, stream_source

    streams = LineStreams(spark, state_dir or _streams_dir(spark, "daily_sales"))
    streams.run(stream_source(spark, root, "invoice_lines"))
    return streams.daily_sales(_snap(spark, root).products)


def streaming_history_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stream landed history rows into the typed history table (and its quarantine)."""
    from cellarflow.streaming.runners import HistoryIngest, stream_source

    ingest = HistoryIngest(spark, state_dir or _streams_dir(spark, "history_ingest"))
    ingest.run(stream_source(spark, root, "sales_history"))
    return ingest.clean.rows()


def streaming_cash_flow(spark: SparkSession, root: str, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Stream the three ledgers into running cash-flow buckets; returns the report."""
    from cellarflow.streaming.runners import CashFlowStream, stream_source

    flow = CashFlowStream(spark, state_dir or _streams_dir(spark, "cash_flow"))
    flow.run(
        stream_source(spark, root, "ar_invoices"),
        stream_source(spark, root, "ap_invoices"),
        stream_source(spark, root, "po_lines"),
    )
    return flow.report(report_date(spark, as_of))


def learned_demand_forecast(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Six-month forecast per (site, product) from a model trained on monthly history.

    Products whose (family, size) has no history at their site fall back to
    the 30-day rate, as the seasonal rule does; ``method`` tells which applied.
    """
    from cellarflow.operators.learned import attach_learned, learned_forecast

    snap, d = _snap(spark, root), report_date(spark, as_of)
    rows = outlook.attach_velocity(stock.site_rows(snap.active), reports.site_velocity(snap, d))
    forecast = learned_forecast(snap.site_monthly, d)
    return attach_learned(rows, forecast).select(
        "site", "product_id", "product_code", "method", *[f"forecast_{i}" for i in range(1, 7)]
    )


def trend_movers(spark: SparkSession, root: str, as_of=None, k: int = 10) -> DataFrame:
    """The k fastest rising and falling products per site by 30-day trend."""
    from cellarflow.operators.movers import trend_movers as movers

    return movers(_measures(spark, root, as_of), k)
