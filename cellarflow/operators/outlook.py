"""Per-site measures of the inventory reports: bands, trends, cover, run rate,
the seasonal six-month forecast and the projected opening stock.

All measures are column arithmetic on one row per (site, product), so they
add no shuffle.  Division uses ``try_divide`` (null on a zero divisor) and
rounding uses :func:`cellarflow.functions.expressions.rnd`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.config import GLOBAL, HORIZON, SITE_WAREHOUSES
from cellarflow.functions.expressions import month_at, month_elapsed, month_start, rnd

FILLED_MEASURES = ["t7", "t30", "t60", "t90", "mtd"]
RECEIPT_TIMINGS = ("month_number", "calendar")


def velocity_by_report_site(grains: DataFrame) -> DataFrame:
    """Rows of the all-grains velocity keyed by report site; warehouses without a site report drop out."""
    site_of = F.create_map(*[x for name, wh in SITE_WAREHOUSES.items() for x in (F.lit(wh), F.lit(name))])
    site = F.when(F.col("grain") == "all", F.lit(GLOBAL)).otherwise(site_of[F.col("warehouse")])
    measures = ["t7", "t30", "t60", "t90", "t120", "mtd"]
    return grains.select(site.alias("site"), "product_code", *measures).where(F.col("site").isNotNull())


def attach_velocity(rows: DataFrame, velocity: DataFrame) -> DataFrame:
    """Recent sales for each listed row; without sales the windows are 0 but ``t120`` stays null."""
    joined = rows.join(velocity, ["site", "product_code"], "left")
    return joined.na.fill(0.0, subset=FILLED_MEASURES)


def with_bands_and_trends(df: DataFrame) -> DataFrame:
    """Disjoint 30-day bands and the 30-day and 7-day trends."""
    t7, t30, t60, t90, t120 = (F.col(c) for c in ("t7", "t30", "t60", "t90", "t120"))
    df = df.withColumns({"band_120_90": t120 - t90, "band_90_60": t90 - t60, "band_60_30": t60 - t30})
    b = F.col("band_60_30")
    e = t30 * F.lit(7 / 30)
    return df.withColumns(
        {
            "trend_30d": rnd(F.try_divide(t30 - b, b), 1),
            "trend_7d": rnd(F.try_divide(t7 - e, e), 1),
        }
    )


def with_cover(df: DataFrame) -> DataFrame:
    """Months of stock at the 30-day rate: ``rnd(available / t30, 1)``."""
    return df.withColumn("months_of_cover", rnd(F.try_divide(F.col("available"), F.col("t30")), 1))


def with_run_rate(df: DataFrame, as_of: Column) -> DataFrame:
    """Month forecast from month-to-date sales, and what is left to sell this month (not rounded)."""
    cmf = F.col("mtd") / month_elapsed(as_of)
    return df.withColumn("current_month_forecast", cmf).withColumn(
        "remaining", F.col("current_month_forecast") - F.col("mtd")
    )


def attach_history(df: DataFrame, profile: DataFrame) -> DataFrame:
    """The site's history of the product's (family, size); nulls without a match.

    Many products share a (family, size) and each gets its whole history, so
    forecasts must not be added across products.
    """
    return df.join(profile, ["site", "product_family", "size"], "left")


def with_forecast(df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Seasonal forecast: last year's same month scaled by the trend, else the 30-day rate."""
    yoy = F.col("yoy_trend")
    cols = {}
    for i in range(1, horizon + 1):
        h = F.col(f"h_m{12 - i}")
        cols[f"forecast_{i}"] = F.when(yoy.isNotNull(), rnd(yoy * h + h, 2)).otherwise(F.col("t30"))
    return df.withColumns(cols)


def receipt(as_of: Column, k: int, timing: str) -> Column:
    """Cases of the next inbound receipt that land in month ``k``, else 0.

    ``month_number`` matches the month number only, the year ignored;
    ``calendar`` matches year and month, so a stale receipt never lands.
    A null receipt date means no receipt; a null quantity in a matching
    month is null.
    """
    d, q = F.col("next_drop_date"), F.col("next_drop_cases")
    if timing == "month_number":
        hit = F.month(d) == F.month(F.add_months(as_of, k))
    elif timing == "calendar":
        hit = month_start(d) == month_at(as_of, k)
    else:
        raise ValueError(f"receipt timing must be one of {RECEIPT_TIMINGS}, not {timing!r}")
    return F.when(hit, q).otherwise(F.lit(0.0))


def with_projection(df: DataFrame, as_of: Column, receives: Column, timing: str = "month_number", horizon: int = HORIZON) -> DataFrame:
    """Projected opening stock of months 1..horizon (not rounded; may be negative).

    ``opening_1 = on_hand + r(0) - remaining`` and
    ``opening_i = opening_(i-1) + r(j) - forecast_(i-1)``, with ``j = i - 2``
    under the ``month_number`` timing (a receipt due this month counts twice and
    a later one a month late) and ``j = i - 1`` under ``calendar``.  Rows
    where ``receives`` is false (transfer-supplied sites) get no receipts.
    A null anywhere nulls that figure and all later ones.
    """
    shift = 2 if timing == "month_number" else 1

    def r(k: int) -> Column:
        return F.when(receives, receipt(as_of, k, timing)).otherwise(F.lit(0.0))

    opening = F.col("on_hand") + r(0) - F.col("remaining")
    cols = {"opening_1": opening}
    for i in range(2, horizon + 1):
        opening = opening + r(i - shift) - F.col(f"forecast_{i - 1}")
        cols[f"opening_{i}"] = opening
    return df.withColumns(cols)


def stockout(df: DataFrame, as_of: Column, horizon: int = HORIZON) -> DataFrame:
    """First month whose projected opening stock is at or below zero; rows that never run out drop.

    A null figure is not a stockout, and every later figure is null too.
    """
    offset = F.lit(None).cast("int")
    stock = F.lit(None).cast("double")
    for i in range(horizon, 0, -1):
        hit = F.col(f"opening_{i}") <= 0
        offset = F.when(hit, F.lit(i)).otherwise(offset)
        stock = F.when(hit, F.col(f"opening_{i}")).otherwise(stock)
    out = df.withColumns({"stockout_offset": offset, "opening_stock": stock})
    return out.where(F.col("stockout_offset").isNotNull()).withColumn(
        "stockout_month", F.add_months(month_start(as_of), F.col("stockout_offset"))
    )
