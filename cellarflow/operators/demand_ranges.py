"""The range in which demand over the coming months will probably lie.

Past demand is compared with what was expected of it: its distance from the
expected figure, measured by what the series usually sells. How large these
distances were, over all series and start months that lay in the past by then,
gives the range for a start month. So no sale in or after it plays a part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.functions.expressions import month_start
from cellarflow.operators.history import by_month, in_month

SERIES = ["site", "product_family", "size"]
MONTHS = 3
LEVEL = 0.8
#: Start months back to which ranges are returned, and how many months of starts they are learned from.
REPLAYED = 12
LEARNED = 36
#: Series are told apart by their usual sales when distances are ranked.
GROUPS = (1.0, 4.0, 16.0, 64.0)


def expectations(site_monthly: DataFrame, as_of: Column, months: int = MONTHS) -> DataFrame:
    """Per series and start month: ``demand`` from then on, ``expected`` before it, and the ``scale`` of its sales."""
    this_month = month_start(as_of)
    recent = site_monthly.where(F.col("month") < this_month)
    series = by_month(recent, SERIES, "cases")
    start = F.greatest(F.add_months("first_month", 1), F.add_months(this_month, -REPLAYED - LEARNED - months))
    starts = series.where(start <= this_month).select(*SERIES, "by_month", F.explode(F.sequence(start, this_month, F.expr("interval 1 month"))).alias("start_month"))
    total = lambda first, last: sum((in_month("start_month", k) for k in range(first, last + 1)), F.lit(0.0))
    rows = starts.select(*SERIES, "start_month", total(0, months - 1).alias("demand"), total(-12, -1).alias("year"), total(-12, months - 13).alias("year_ago"))
    usual = F.greatest(F.col("year"), F.lit(0.0)) * months / 12
    rows = rows.withColumns({"expected": 0.7 * usual + 0.3 * F.greatest(F.col("year_ago"), F.lit(0.0)), "scale": F.sqrt(usual + 1)})
    group = sum((usual > x).cast("int") for x in GROUPS)
    return rows.withColumn("group", group).withColumn("distance", (F.col("demand") - F.col("expected")) / F.col("scale"))


def demand_ranges(rows: DataFrame, as_of: Column, months: int = MONTHS, level: float = LEVEL) -> DataFrame:
    """``low`` and ``high`` of demand for every series with history before a start month, and the ``demand`` that came.

    Start months are this month, whose demand is still unknown, and the latest
    twelve whose months are all over. ``rows`` comes from :func:`expectations`.
    """
    this_month = month_start(as_of)
    targets = F.sequence(F.add_months(this_month, -REPLAYED - months + 1), this_month, F.expr("interval 1 month"))
    known = rows.select("group", "distance", "start_month", F.explode(targets).alias("target"))
    known = known.where(F.add_months("start_month", months) <= F.col("target"))
    tails = [(1 - level) / 2, (1 + level) / 2]
    learned = known.groupBy(F.col("target").alias("start_month"), "group").agg(F.percentile_approx("distance", tails, 10_000).alias("tail"))
    ended = F.add_months("start_month", months) <= this_month
    asked = rows.where((F.col("start_month") == this_month) | (ended & (F.col("start_month") > F.add_months(this_month, -REPLAYED - months))))
    tail = lambda i: F.coalesce(F.col("tail")[i], F.lit((-1.0, 1.0)[i]))  # without any past to learn from
    bound = lambda i: F.col("expected") + tail(i) * F.col("scale")
    return asked.join(F.broadcast(learned), ["start_month", "group"], "left").select("start_month", *SERIES, bound(0).alias("low"), bound(1).alias("high"), F.when(ended, F.col("demand")).alias("demand"))


def range_quality(ranges: DataFrame) -> DataFrame:
    """Per site: the share of past demand that lay in its range, and the mean width of ranges."""
    inside = F.col("demand").between(F.col("low"), F.col("high")).cast("int")
    return ranges.where(F.col("demand").isNotNull()).groupBy("site").agg(F.avg(inside).alias("share_in_range"), F.avg(F.col("high") - F.col("low")).alias("mean_width"))
