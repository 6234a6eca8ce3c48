"""Replay of the seasonal forecast at past month starts.

For a replay month ``p`` the forecast uses only history before ``p``:
``yoy`` from the three months before ``p`` against the same months a year
earlier, applied to month ``p - 12``.  Each key keeps its months in one row, in
which every replay month looks up the few that it needs; no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.functions.expressions import clip, rnd
from cellarflow.operators.history import by_month, in_month, monthly_sums, site_of_warehouse

KEY = ["product_family", "size"]
# Offsets from the replay month of the history months that feed each sum.
_ROLES = {"recent": (-1, -2, -3), "prior": (-13, -14, -15), "h12": (-12,), "actual": (0,)}


def _replayed(monthly: DataFrame, keys: list[str], first: Column | None, last: Column, late: tuple[str, ...] = (), **more: Column) -> DataFrame:
    """Per (replay month, key) with history before that month: the sums of ``_ROLES``, ``yoy_trend`` and ``forecast``.

    ``more`` adds further columns; they may look up ``cases`` and the sums named
    in ``late`` with :func:`in_month`. Without ``first``, a key is replayed from the
    month after its first one.
    """
    series = by_month(monthly, keys, "cases", *late)
    # Replay months of each key: from the month after its first history month (and from `first`) to `last`.
    start = F.add_months(F.col("first_month"), 1)
    if first is not None:
        start = F.greatest(start, first)
    months = series.where(start <= last).select(
        *keys, "by_month", F.explode(F.sequence(start, last, F.expr("INTERVAL 1 MONTH"))).alias("replay_month")
    )
    sums = {name: sum((in_month("replay_month", k) for k in offsets), F.lit(0.0)) for name, offsets in _ROLES.items()} | more
    replayed = months.select(*keys, "replay_month", *(c.alias(name) for name, c in sums.items()))
    yoy = clip(rnd(F.try_divide(F.col("recent") - F.col("prior"), F.col("prior")), 2), -1, 1)
    forecast = rnd(F.col("yoy_trend") * F.col("h12") + F.col("h12"), 2)
    return replayed.withColumn("yoy_trend", yoy).withColumn("forecast", forecast)


def forecast_backtest(monthly_global: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row per (replay month, family, size) with history before the replay month."""
    return (
        _replayed(monthly_global, KEY, first, last)
        .withColumn("error", F.col("forecast") - F.col("actual"))
        .select("replay_month", *KEY, "yoy_trend", "forecast", "actual", "error")
    )


def forecast_backtest_by_site(demand: DataFrame, first: Column | None, last: Column, parts: int | None = None, **more: Column) -> DataFrame:
    """The replay for every site, with the 30-day fallback where the seasonal rule has no trend.

    ``demand`` holds history lines that count towards demand. The fallback is
    what the site sold, returns left out, in the 30 days before the replay
    month. Those days reach into the last two months before it (January's end
    is 30 days before March), so each monthly row carries its part of either sum.
    ``more`` adds columns that look up the site's monthly ``cases`` with :func:`in_month`.
    The lines are added up in ``parts`` parts.
    """

    def late(months: int) -> Column:
        in_reach = F.col("delivery_date") >= F.date_sub(F.add_months("month", months), 30)
        return F.sum(F.when(in_reach & (F.col("cases_sold") > 0), F.col("cases_sold")))

    monthly = monthly_sums(demand, parts, cases=F.sum("cases_sold"), late_1=late(1), late_2=late(2))
    monthly = monthly.select(F.explode(site_of_warehouse()).alias("site"), *KEY, "month", "cases", "late_1", "late_2")
    monthly = monthly.where(F.col("site").isNotNull())
    last_30 = in_month("replay_month", -1, "late_1") + in_month("replay_month", -2, "late_2")
    seasonal = F.col("yoy_trend").isNotNull()
    return (
        _replayed(monthly, ["site", *KEY], first, last, ("late_1", "late_2"), last_30=last_30, **more)
        .withColumn("method", F.when(seasonal, F.lit("seasonal")).otherwise(F.lit("fallback")))
        .withColumn("forecast", F.when(seasonal, F.col("forecast")).otherwise(F.col("last_30")))
        .withColumn("error", F.col("forecast") - F.col("actual"))
        .select("replay_month", "site", *KEY, "method", "yoy_trend", "forecast", "actual", "error", *more)
    )


def accuracy_by_method(backtest: DataFrame) -> DataFrame:
    """Mean absolute error and mean error per (site, method)."""
    return backtest.groupBy("site", "method").agg(
        F.avg(F.abs("error")).alias("mean_absolute_error"), F.avg("error").alias("mean_error")
    )
