"""Receivables, payables and purchase-order commitments aged by due month.

A ledger is a long table of entries ``(type, entry_id, account, due_date,
balance)``; every summary is one aggregation over it, so the three sources
are read once each and meet in a single union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.config import FX_RATE, HOME_CURRENCY, LEDGER_ORDER, OVERDUE_LABEL, PAYABLE, PURCHASE_ORDER, RECEIVABLE
from cellarflow.functions.expressions import aging_bucket, not_like_ci, quarter_position, rnd, sum_money

LEDGER_COLUMNS = ["type", "entry_id", "account", "due_date", "balance"]
OPEN_PAYABLE_COLUMNS = ["ap_id", "account", "currency", "due_date", "balance"]
OPEN_ORDER_COLUMNS = ["po_line_id", "po_number", "account", "currency", "due_date", "balance"]


def home_balance(home: str = HOME_CURRENCY, fx: float = FX_RATE) -> Column:
    """Open amount in the home currency, rounded to cents.

    ``total - amount_paid`` in the home currency; any other currency, null
    included, is converted as ``((total - amount_paid) / doc_rate) * fx``.
    A zero rate gives null.
    """
    open_amount = F.col("total") - F.col("amount_paid")
    converted = F.try_divide(open_amount, F.col("doc_rate")) * F.lit(float(fx))
    return F.when(F.col("currency") == home, rnd(open_amount, 2)).otherwise(rnd(converted, 2))


def open_payables(ap: DataFrame, home: str = HOME_CURRENCY, fx: float = FX_RATE) -> DataFrame:
    """Open supplier invoices (status ``O``, document type ``IN``) with their home-currency ``balance``.

    Source columns are kept, so exception and exposure reports can explain
    the balance; :data:`OPEN_PAYABLE_COLUMNS` is the published projection.
    """
    return ap.where((F.col("status") == "O") & (F.col("doc_type") == "IN")).withColumn(
        "balance", home_balance(home, fx)
    )


def open_purchase_orders(po: DataFrame, home: str = HOME_CURRENCY, fx: float = FX_RATE) -> DataFrame:
    """Open purchase-order lines with a positive price and their outstanding home-currency ``balance``.

    Source columns are kept; :data:`OPEN_ORDER_COLUMNS` is the published projection.
    """
    return po.where((F.col("status") == "O") & (F.col("total") > 0)).withColumn(
        "balance", home_balance(home, fx)
    )


def open_receivables(ar: DataFrame) -> DataFrame:
    """Open customer invoices of the current invoicing system with a non-zero balance.

    Excludes trade names containing ``sample`` in any case (a null name is
    kept), external ids not starting with ``FQZ`` in any case (null excluded)
    and undated invoices; credits and null balances stay.  No conversion.
    """
    keep = (
        (F.col("status") == "O")
        & not_like_ci(F.col("dba"), "sample")
        & F.coalesce(F.lower(F.col("external_id")).startswith("fqz"), F.lit(False))
        & F.col("due_date").isNotNull()
        & ~F.col("balance").eqNullSafe(0.0)
    )
    return ar.where(keep).select("ar_id", "account", "dba", "due_date", "balance")


def receivables_quarter_slices(receivables: DataFrame, as_of: Column) -> DataFrame:
    """Label each open receivable as due before, in or after the quarter of ``as_of``."""
    return receivables.select("ar_id", quarter_position(F.col("due_date"), as_of).alias("slice"), "due_date", "balance")


def ledger_entries(receivables: DataFrame, payables: DataFrame, orders: DataFrame) -> DataFrame:
    """The three open ledgers stacked into one long table of entries."""
    ar = receivables.select(F.lit(RECEIVABLE).alias("type"), F.col("ar_id").alias("entry_id"), "account", "due_date", "balance")
    ap = payables.select(F.lit(PAYABLE).alias("type"), F.col("ap_id").alias("entry_id"), "account", "due_date", "balance")
    po = orders.select(F.lit(PURCHASE_ORDER).alias("type"), F.col("po_line_id").alias("entry_id"), "account", "due_date", "balance")
    return ar.unionByName(ap).unionByName(po)


def ledger_buckets(entries: DataFrame, as_of: Column, months_back: int = 2) -> DataFrame:
    """Each entry with its due-month bucket; months before ``-months_back`` fold into the overdue label."""
    return entries.select("type", "entry_id", "account", "due_date", aging_bucket(F.col("due_date"), as_of, months_back).alias("bucket"), "balance")


def aging_by_month(buckets: DataFrame) -> DataFrame:
    """Total balance per (type, bucket) with ``bucket_order``; a bucket of null balances is 0.

    The window that numbers the buckets runs over the aggregate, a few dozen
    rows per ledger, never over entries.
    """
    totals = buckets.groupBy("type", "bucket").agg(sum_money(F.col("balance")).alias("balance"))
    # Months rank 1, 2, ... ahead of the overdue bucket, which is set to 0.
    is_month = F.col("bucket") != OVERDUE_LABEL
    months = Window.partitionBy("type").orderBy(~is_month, "bucket")
    ordered = totals.withColumn(
        "bucket_order",
        F.when(is_month, F.dense_rank().over(months)).otherwise(F.lit(0)).cast("int"),
    )
    return ordered.select("type", "bucket", "bucket_order", "balance")


def ledger_order(df: DataFrame) -> DataFrame:
    """Report order: ledgers as listed, then by bucket order."""
    type_rank = F.create_map(*[x for i, t in enumerate(LEDGER_ORDER) for x in (F.lit(t), F.lit(i))])
    return df.orderBy(type_rank[F.col("type")], "bucket_order")


def aging_by_account(entries: DataFrame, as_of: Column, months_back: int = 3) -> DataFrame:
    """Balance per (type, account, bucket) with the one-month-earlier cutoff; null when all balances are."""
    return (
        ledger_buckets(entries, as_of, months_back)
        .groupBy("type", "account", "bucket")
        .agg(sum_money(F.col("balance"), zero_when_empty=False).alias("balance"))
    )


def cash_flow_pivot(report: DataFrame, buckets: list[str]) -> DataFrame:
    """Display form: one row per ledger, one column per bucket in the order given (overdue first)."""
    return report.groupBy("type").pivot("bucket", buckets).agg(F.first("balance"))


def ledger_exceptions(receivables: DataFrame, payables: DataFrame, orders: DataFrame, home: str = HOME_CURRENCY) -> DataFrame:
    """Open entries whose balance is null, with the first reason that applies; each ledger is read once."""
    foreign = ~F.col("currency").eqNullSafe(home)
    reason = (
        F.when(F.col("total").isNull(), "null_total")
        .when(F.col("amount_paid").isNull(), "null_amount_paid")
        .when(foreign & F.col("doc_rate").isNull(), "null_doc_rate")
        .when(foreign & (F.col("doc_rate") == 0), "zero_doc_rate")
    )
    ledgers = [(receivables, RECEIVABLE, "ar_id", F.lit("null_balance")), (payables, PAYABLE, "ap_id", reason), (orders, PURCHASE_ORDER, "po_line_id", reason)]
    ar, ap, po = (
        df.where(F.col("balance").isNull()).select(F.lit(type_name).alias("type"), F.col(key).alias("entry_id"), "account", "due_date", why.alias("reason"))
        for df, type_name, key, why in ledgers
    )
    return ar.unionByName(ap).unionByName(po)


def payables_currency_exposure(payables: DataFrame, orders: DataFrame) -> DataFrame:
    """Open payables and purchase orders per document currency, in document and home currency."""
    cols = ["currency", (F.col("total") - F.col("amount_paid")).alias("doc_amount"), "balance"]
    both = payables.select(F.lit(PAYABLE).alias("type"), *cols).unionByName(
        orders.select(F.lit(PURCHASE_ORDER).alias("type"), *cols)
    )
    return both.groupBy("type", "currency").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("doc_amount").alias("doc_amount"),
        sum_money(F.col("balance")).alias("balance"),
    )


def overdue_receivables_by_account(receivables: DataFrame, as_of: Column) -> DataFrame:
    """Overdue open receivables per account: amount, count, oldest due date and its age in days."""
    return (
        receivables.where(F.col("due_date") < as_of)
        .groupBy("account")
        .agg(
            sum_money(F.col("balance"), zero_when_empty=False).alias("overdue_balance"),
            F.count(F.lit(1)).alias("invoices"),
            F.min("due_date").alias("oldest_due"),
        )
        .withColumn("max_days_overdue", F.datediff(as_of, F.col("oldest_due")))
    )


def cash_position_by_month(report: DataFrame) -> DataFrame:
    """Net expected cash per bucket: receivables in, payables and purchase orders out."""
    zero = F.lit(0).cast("decimal(18,2)")

    def part(t: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("type") == t, F.col("balance"))), zero).cast("decimal(18,2)")

    per_bucket = report.groupBy("bucket").agg(
        part(RECEIVABLE).alias("receivable"), part(PAYABLE).alias("payable"), part(PURCHASE_ORDER).alias("purchase_order")
    )
    net = (F.col("receivable") - F.col("payable") - F.col("purchase_order")).cast("decimal(18,2)")
    is_month = F.col("bucket") != OVERDUE_LABEL
    order = F.when(is_month, F.dense_rank().over(Window.orderBy(~is_month, "bucket"))).otherwise(F.lit(0)).cast("int")
    return per_bucket.withColumns({"net": net, "bucket_order": order}).select(
        "bucket", "bucket_order", "receivable", "payable", "purchase_order", "net"
    )
