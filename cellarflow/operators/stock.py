"""Stock per site, from the product records.

Each product record carries the stock of every site in its own columns; the
site table in :mod:`cellarflow.config` turns them into one row per (site,
product) with a single generator, so no copied per-site branches and no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.config import SITES
from cellarflow.functions.expressions import month_at, month_start, sum_money

STOCK_COLUMNS = ["item_cost", "on_hand", "committed", "available", "inv_value", "on_order"]
SITE_STOCK_COLUMNS = ["site", "product_id", "product_code", *STOCK_COLUMNS]
# Product attributes carried along for the reports.
ATTRIBUTES = [
    "product_family",
    "description",
    "vintage",
    "country",
    "size",
    "units_per_case",
    "next_drop_cases",
    "next_drop_date",
    "on_hand_nj",
    "on_hand_ca",
]


def _site_struct(site) -> Column:
    s = site.suffix
    if site.warehouse is None:
        available = F.col("on_hand_total") - F.col("committed_total")
        cost, on_order = F.col("cost_nj"), F.col("on_order_nj")
    else:
        available = F.col(f"available_{s}")
        cost = F.col(f"cost_{s}")
        on_order = F.col(f"on_order_{s}") if s in ("nj", "ca") else F.lit(None).cast("double")
    on_hand = F.col(f"on_hand_{s}")
    if site.warehouse is None:
        listed = F.lit(True)
    elif site.listed_by_on_order:
        listed = F.coalesce(on_hand > 0, F.lit(False)) | F.coalesce(on_order > 0, F.lit(False))
    else:
        listed = F.coalesce(on_hand > 0, F.lit(False))
    return F.struct(
        F.lit(site.name).alias("site"),
        cost.alias("item_cost"),
        on_hand.alias("on_hand"),
        F.col(f"committed_{s}").alias("committed"),
        available.alias("available"),
        F.col(f"inv_value_{s}").alias("inv_value"),
        on_order.alias("on_order"),
        listed.alias("listed"),
    )


def site_rows(active: DataFrame, sites=SITES, listed_only: bool = True) -> DataFrame:
    """(site, product) rows with stock figures and the product attributes; by default those that the site's report lists."""
    rows = active.select("product_id", "product_code", *ATTRIBUTES, F.inline(F.array(*[_site_struct(s) for s in sites])))
    return (rows.where("listed") if listed_only else rows).drop("listed")


def site_stock(rows: DataFrame) -> DataFrame:
    """One stock row per listed (site, product)."""
    return rows.select(*SITE_STOCK_COLUMNS)


def inventory_value_summary(rows: DataFrame) -> DataFrame:
    """Stock on hand and value per (site, country) over listed rows; a null country is its own group."""
    return rows.groupBy("site", "country").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("on_hand"), F.lit(0.0)).alias("on_hand"),
        sum_money(F.col("inv_value")).alias("inv_value"),
    )


def inbound_receipts_by_month(active: DataFrame, as_of: Column, horizon: int = 6) -> DataFrame:
    """Expected inbound receipts per month 0..horizon from each product's next receipt.

    Receipts dated before the report month form one group with a null
    month; later than the horizon they are left out.
    """
    d = F.col("next_drop_date")
    bucket = F.when(d < month_at(as_of, 0), F.lit(None).cast("date")).otherwise(month_start(d))
    q, cost = F.col("next_drop_cases"), F.col("cost_nj")
    return (
        active.where(d.isNotNull() & (d < month_at(as_of, horizon + 1)))
        .groupBy(bucket.alias("bucket_month"))
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.coalesce(F.sum(q), F.lit(0.0)).alias("cases"),
            F.sum(q * cost).alias("value"),
        )
    )


def product_stock_validation(products: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Product records whose stock figures contradict each other, are negative, or share a code.

    Arithmetic checks apply when all their inputs are present and fail beyond
    ``tolerance``.  The shared-code check counts records per code in one
    aggregation joined back on the code.
    """
    sites = ("nj", "ca", "il", "va")

    def arith(name: str, expected: Column, actual: Column) -> Column:
        failed = F.coalesce(F.abs(expected - actual) > tolerance, F.lit(False))
        return F.when(failed, F.struct(F.lit(name).alias("check"), expected.alias("expected"), actual.alias("actual")))

    def flag(name: str, failed: Column) -> Column:
        none = F.lit(None).cast("double")
        return F.when(failed, F.struct(F.lit(name).alias("check"), none.alias("expected"), none.alias("actual")))

    checks = [
        arith("total_on_hand", sum((F.col(f"on_hand_{s}") for s in sites[1:]), F.col("on_hand_nj")), F.col("on_hand_total")),
        arith(
            "total_committed", sum((F.col(f"committed_{s}") for s in sites[1:]), F.col("committed_nj")), F.col("committed_total")
        ),
        *[arith(f"available_{s}", F.col(f"on_hand_{s}") - F.col(f"committed_{s}"), F.col(f"available_{s}")) for s in sites],
    ]
    negative = F.lit(False)
    for c in [*(f"on_hand_{s}" for s in sites), "on_hand_total"]:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    checks.append(flag("negative_on_hand", negative))
    checks.append(flag("duplicate_code", F.col("code_records") > 1))

    shared = products.groupBy("product_code").agg(F.count(F.lit(1)).alias("code_records"))
    with_counts = products.join(shared, "product_code", "left")
    return with_counts.select(
        "product_id", "product_code", F.inline(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    ).select("product_id", "product_code", "check", "expected", "actual")
