"""Days on which a warehouse is out of a product before its next shipments arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.config import HORIZON, SITE_WAREHOUSES
from cellarflow.functions.expressions import month_at

#: Stock above this is not short; it leaves room for rounding.
LEAST_SHORT = 0.005


def counted_receipts(receipts: DataFrame, as_of: Column) -> DataFrame:
    """Per (site, product): the cases expected on each later day, in order of days.

    Overdue, undated and empty shipments don't count. Shipments are summed by day
    first, so a list has one entry for a day, however many arrive on it.
    """
    site = F.create_map(*(x for name, warehouse in SITE_WAREHOUSES.items() for x in (F.lit(warehouse), F.lit(name))))[F.col("warehouse")]
    ahead = (F.col("expected_date") > as_of) & (F.col("cases") > 0)
    daily = receipts.where(ahead).groupBy(site.alias("site"), "product_id", F.col("expected_date").alias("day")).agg(F.sum("cases").alias("cases"))
    return daily.where(F.col("site").isNotNull()).groupBy("site", "product_id").agg(F.array_sort(F.collect_list(F.struct("day", "cases"))).alias("receipts"))


def demand_until(day: Column, as_of: Column) -> Column:
    """Cases needed after ``as_of`` up to ``day``: the rest of this month evenly over its days, then each month's forecast."""
    left = F.datediff(F.last_day(as_of), as_of)
    this_month = (F.col("current_month_forecast") - F.col("mtd")) * F.least(F.datediff(day, as_of), left) / F.nullif(left, F.lit(0))
    total = F.coalesce(this_month, F.lit(0.0))
    for i in range(1, HORIZON + 1):
        first = month_at(as_of, i)
        gone = F.greatest(F.lit(0), F.least(F.datediff(day, first) + 1, F.dayofmonth(F.last_day(first))))
        total = total + F.col(f"forecast_{i}") * gone / F.dayofmonth(F.last_day(first))
    return total


def supply_gaps(measures: DataFrame, receipts: DataFrame, as_of: Column) -> DataFrame:
    """One row per longest run of days that close below zero, with the deepest shortfall and the next shipment.

    ``measures`` has every (site, product) with its stock and forecasts. Each
    row works out its own days; only the short ones become rows. Consecutive days
    have the same number less their place among the short ones.
    """
    stock = measures.where(F.col("on_hand").isNotNull()).join(counted_receipts(receipts, as_of), ["site", "product_id"], "left")
    arrived = lambda day: F.aggregate(F.filter(F.coalesce("receipts", F.array()), lambda r: r["day"] <= day), F.lit(0.0), lambda total, r: total + r["cases"])
    days = F.sequence(F.date_add(as_of, 1), F.last_day(month_at(as_of, HORIZON)))
    closing = F.transform(days, lambda day: F.struct(day.alias("day"), (F.col("on_hand") + arrived(day) - demand_until(day, as_of)).alias("stock")))
    short = stock.select("site", "product_id", "product_code", "receipts", F.posexplode(F.filter(closing, lambda d: d["stock"] < -LEAST_SHORT)).alias("place", "d"))
    gaps = short.groupBy("site", "product_id", "product_code", F.date_sub("d.day", F.col("place")).alias("run")).agg(
        F.min("d.day").alias("first_day"), F.max("d.day").alias("last_day"), (-F.min("d.stock")).alias("short_cases"), F.first("receipts").alias("receipts")
    )
    later = F.filter("receipts", lambda r: r["day"] > F.col("first_day"))
    return gaps.select("site", "product_id", "product_code", "first_day", "last_day", "short_cases", F.get(later, F.lit(0))["day"].alias("next_receipt"))
