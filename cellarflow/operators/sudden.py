"""When sales of a product at a warehouse suddenly grew or declined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.functions.expressions import rnd, safe_ratio
from cellarflow.operators.lines import product_codes

KEY = ["product_code", "warehouse"]
THRESHOLD = 0.5


def sudden_sales_changes(live: DataFrame, products: DataFrame, as_of: Column, threshold: float = THRESHOLD) -> DataFrame:
    """One row per run of days on which the 30-day trend is at least ``threshold`` up or down.

    The trend only changes when a delivery enters or leaves one of its two 30-day
    windows: on its day and 31 and 61 days later. So it is worked out for these
    days alone and holds until the next of them. Deliveries are summed by day
    first, so a best-seller has a few rows for each day, not for each line.
    """
    sold = live.where((F.col("cases_sold") > 0) & F.col("warehouse").isNotNull() & (F.col("delivery_date") <= as_of))
    daily = sold.groupBy("product_id", "warehouse", "delivery_date").agg(F.sum("cases_sold").alias("cases"))
    daily = daily.join(product_codes(products), "product_id").where(F.col("product_code").isNotNull())
    steps = F.array(*(F.struct(F.lit(days).alias("later"), (F.col("cases") if not days else F.lit(0.0)).alias("own")) for days in (0, 31, 61)))
    turns = daily.select(*KEY, "delivery_date", F.inline(steps)).withColumn("day", F.date_add("delivery_date", F.col("later")))
    turns = turns.where(F.col("day") <= as_of).groupBy(*KEY, "day").agg(F.sum("own").alias("cases"))

    by_day = Window.partitionBy(*KEY).orderBy("n")
    within = lambda first, last: F.coalesce(F.sum("cases").over(by_day.rangeBetween(first, last)), F.lit(0.0))
    turns = turns.withColumn("n", F.unix_date("day")).select("*", within(-30, 0).alias("t30"), within(-60, -31).alias("b"))
    trend = rnd(safe_ratio(F.col("t30") - F.col("b"), F.when(F.col("b") != 0, F.col("b"))), 1)
    kind = F.when(F.col("trend") >= threshold, "growth").when(F.col("trend") <= -threshold, "decline").otherwise("")
    turns = turns.withColumn("trend", trend).withColumn("direction", kind)
    last_day = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), as_of)
    begins = (F.col("direction") != F.lag("direction", 1, "").over(by_day)).cast("int")
    runs = turns.withColumns({"last_day": last_day, "begins": begins}).withColumn("run", F.sum("begins").over(by_day))
    peak = F.max_by("trend", F.abs("trend"))
    out = runs.where(F.col("direction") != "").groupBy(*KEY, "run", "direction").agg(F.min("day").alias("first_day"), F.max("last_day").alias("last_day"), peak.alias("peak_trend"))
    return out.select(*KEY, "direction", "first_day", "last_day", "peak_trend", (F.col("last_day") == as_of).alias("ongoing"))
