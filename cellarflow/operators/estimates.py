"""Sketch-based summaries of the managed history.

Each is one aggregation with a mergeable sketch (HyperLogLog++ for distinct
counts, the Greenwald-Khanna summary behind ``percentile_approx`` for
quantiles), combined map-side, so a hot family or warehouse never gathers
its raw lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; well inside a 10% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error about n / accuracy.
QUANTILE_ACCURACY = 10000


def distinct_customers_by_family(managed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct customer names (exact text) per product family."""
    return managed.groupBy("product_family").agg(
        F.approx_count_distinct("customer_name", rsd).cast("double").alias("customers_est")
    )


def cases_quantiles_by_warehouse(managed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Line count and estimated median, 90th and 99th percentile of cases per line, per warehouse."""
    q = F.percentile_approx("cases_sold", [0.5, 0.9, 0.99], accuracy)
    return (
        managed.groupBy("warehouse")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select("warehouse", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def top_families(monthly_by_warehouse: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (family, size) pairs with the most net cases.

    Totals come from the monthly aggregate, so they are exact; the top-k is
    a bounded ``TakeOrderedAndProject`` that keeps only ``k`` rows per task.
    """
    totals = monthly_by_warehouse.groupBy("product_family", "size").agg(F.sum("cases").alias("cases_est"))
    return totals.orderBy(F.desc("cases_est"), "product_family", "size").limit(k)
