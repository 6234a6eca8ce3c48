"""The sales-history export against the invoice lines, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.config import SITE_WAREHOUSES
from cellarflow.functions.expressions import month_start

KEY = ["month", "warehouse", "product_family", "size"]


def sales_source_reconciliation(monthly: DataFrame, live: DataFrame, products: DataFrame) -> DataFrame:
    """Net cases of both sources per month, site warehouse, family and size, over the months that both cover.

    ``monthly`` has the history's sums by warehouse, ``live`` the current invoice
    lines. Lines are summed per product before they meet the product records;
    without a record, family and size are null. What only one side has counts as 0
    on the other, so both sides are stacked and summed instead of joined.
    """
    sites = F.col("warehouse").isin(list(SITE_WAREHOUSES.values()))
    sold = live.where(sites & F.col("delivery_date").isNotNull())
    per_product = sold.groupBy("product_id", "warehouse", month_start(F.col("delivery_date")).alias("month")).agg(F.coalesce(F.sum("cases_sold"), F.lit(0.0)).alias("line_cases"))
    lines = per_product.join(products.select("product_id", "product_family", "size"), "product_id", "left").select(*KEY, F.lit(None).cast("double").alias("history_cases"), "line_cases")
    history = monthly.where(sites).select(*KEY, F.col("cases").alias("history_cases"), F.lit(None).cast("double").alias("line_cases"))
    both = history.unionByName(lines).groupBy(*KEY).agg(F.sum("history_cases").alias("history_cases"), F.sum("line_cases").alias("line_cases"))
    covered = both.groupBy("month").agg(F.count("history_cases").alias("h"), F.count("line_cases").alias("l")).where("h > 0 and l > 0").select("month")
    rows = both.join(covered, "month").na.fill(0.0, subset=["history_cases", "line_cases"])
    return rows.select(*KEY, "history_cases", "line_cases", (F.col("line_cases") - F.col("history_cases")).alias("difference"))
