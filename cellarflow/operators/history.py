"""Monthly sales history per site, family and bottle size.

History counts towards demand only when it is not a sample and not
drop-shipped; returns are netted.  A product is matched to the history of
its (family, size), so products sharing both share the whole history.

Plan shape: the clean lines are dealt by (warehouse, family, size, month) and
added up once -- the hot (family, size) is spread over its months and
warehouses.  The sums are then dealt by (family, size), from which every
site-level table follows without another shuffle.  Both are dealt into more
parts the longer the history is, so what a task holds stays bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.config import DROP_SHIP_HISTORY, GLOBAL, SITE_WAREHOUSES
from cellarflow.functions.expressions import clip, month_at, month_start, rnd

KEY = ["product_family", "size"]
# History offsets read by the reports: -15..-1 months from the report month.
OFFSETS = list(range(-15, 0))


def managed_history(history: DataFrame) -> DataFrame:
    """Clean lines that count towards demand: sample flag exactly ``N``, warehouse not exactly ``DSW``."""
    return history.where((F.col("is_sample") == "N") & (F.col("warehouse") != DROP_SHIP_HISTORY))


def for_site(df: DataFrame, site: str) -> DataFrame:
    """Rows of one report site: its warehouse's rows, or every row for Global."""
    if site == GLOBAL:
        return df
    if site not in SITE_WAREHOUSES:
        raise ValueError(f"unknown site {site!r}; expected Global or one of {sorted(SITE_WAREHOUSES)}")
    return df.where(F.col("warehouse") == SITE_WAREHOUSES[site])


def monthly_sums(managed: DataFrame, parts: int | None = None, **sums: Column) -> DataFrame:
    """``sums`` over the lines of each (warehouse, family, size, first day of month), dealt by (family, size).

    ``parts`` is the number of parts for the lines and their sums; without it the session decides.
    """
    parts = [parts] if parts else []
    keys = ["warehouse", *KEY, "month"]
    lines = managed.withColumn("month", month_start(F.col("delivery_date"))).repartition(*parts, *keys)
    return lines.groupBy(*keys).agg(*(c.alias(name) for name, c in sums.items())).repartition(*parts, *KEY)


def monthly_by_warehouse(managed: DataFrame, parts: int | None = None) -> DataFrame:
    """Net cases per (warehouse, family, size, first day of month)."""
    return monthly_sums(managed, parts, cases=F.sum("cases_sold"))


def monthly_sales_global(by_warehouse: DataFrame) -> DataFrame:
    """Net cases per (family, size, month) over every managed warehouse."""
    return by_warehouse.groupBy(*KEY, "month").agg(F.sum("cases").alias("cases"))


def monthly_sales_by_site(by_warehouse: DataFrame) -> DataFrame:
    """Net cases per (warehouse, family, size, month) for the four site warehouses."""
    return by_warehouse.where(F.col("warehouse").isin(list(SITE_WAREHOUSES.values()))).select(
        "warehouse", *KEY, "month", "cases"
    )


def site_of_warehouse() -> Column:
    """The report sites a row's ``warehouse`` counts for: Global and its own, null where it has none."""
    site_of = F.create_map(*[x for name, wh in SITE_WAREHOUSES.items() for x in (F.lit(wh), F.lit(name))])
    return F.array(F.lit(GLOBAL), site_of[F.col("warehouse")])


def site_monthly(by_warehouse: DataFrame) -> DataFrame:
    """Monthly history keyed by report site: Global over all managed warehouses, plus each site.

    Each (warehouse, family, size, month) row is sent to Global and to its
    own site by one generator, then summed once, so the history branch is a
    single plan (no union of two differently filtered copies).
    """
    return (
        by_warehouse.select(F.explode(site_of_warehouse()).alias("site"), *KEY, "month", "cases")
        .where(F.col("site").isNotNull())
        .groupBy("site", *KEY, "month")
        .agg(F.sum("cases").alias("cases"))
    )


def by_month(monthly: DataFrame, keys: list[str], *sums: str) -> DataFrame:
    """One row per series of ``keys``: its ``first_month`` and the map ``by_month`` from a month to the ``sums`` of its rows.

    What was known at a month start is looked up in it by :func:`in_month`. So no
    monthly row is sent to every month start that it informs, which would
    multiply what tasks hold and shuffle.
    """
    months = monthly.groupBy(*keys, "month").agg(*(F.sum(c).alias(c) for c in sums))
    entry = F.when(F.col("month").isNotNull(), F.struct("month", F.struct(*sums)))
    return months.groupBy(*keys).agg(F.min("month").alias("first_month"), F.map_from_entries(F.collect_list(entry)).alias("by_month"))


def in_month(start: str, offset: int, name: str = "cases") -> Column:
    """The sum ``name`` of the month ``offset`` months from the month in column ``start``, 0 if the series has no such month."""
    return F.coalesce(F.col("by_month")[F.add_months(start, offset)][name], F.lit(0.0))


def history_profile(monthly: DataFrame, as_of: Column) -> DataFrame:
    """One wide row per (site, family, size) with history: ``h_m15`` .. ``h_m1``, zero-filled.

    Conditional sums over every monthly row of the key, whatever its date,
    so a key whose history is all old still gets zeros (not nulls), and a
    month absent from all history is 0.  Adds the year-over-year figures.
    """
    aggs = [
        F.coalesce(F.sum(F.when(F.col("month") == month_at(as_of, k), F.col("cases"))), F.lit(0.0)).alias(f"h_m{-k}")
        for k in OFFSETS
    ]
    profile = monthly.groupBy("site", *KEY).agg(*aggs)
    return with_yoy(profile)


def with_yoy(profile: DataFrame) -> DataFrame:
    """Add ``recent`` (last three full months), ``prior`` (the same months a year before) and ``yoy_trend``.

    ``yoy_trend = rnd((recent - prior) / prior, 2)`` bounded to [-1, 1]; null
    when ``prior`` is 0, never -1 or 1 then.
    """
    recent = F.col("h_m1") + F.col("h_m2") + F.col("h_m3")
    prior = F.col("h_m13") + F.col("h_m14") + F.col("h_m15")
    profile = profile.withColumns({"recent": recent, "prior": prior})
    trend = clip(rnd(F.try_divide(F.col("recent") - F.col("prior"), F.col("prior")), 2), -1, 1)
    return profile.withColumn("yoy_trend", trend)


def history_offsets(profile: DataFrame, as_of: Column) -> DataFrame:
    """Long form of the profile: one row per (site, family, size, offset -15..-1)."""
    items = F.array(
        *[F.struct(F.lit(k).alias("offset"), month_at(as_of, k).alias("month"), F.col(f"h_m{-k}").alias("cases")) for k in OFFSETS]
    )
    return profile.select("site", *KEY, F.inline(items))


def trailing_quarters_yoy(profile: DataFrame) -> DataFrame:
    """Year-over-year trend per (site, family, size)."""
    return profile.select("site", *KEY, "recent", "prior", "yoy_trend")


def yoy_change_by_customer(demand: DataFrame, as_of: Column) -> DataFrame:
    """What each customer adds to ``recent``, ``prior`` and their difference, per (family, size) over all warehouses.

    ``demand`` has history lines that count towards demand, with ``customer_name``.
    """
    month, cases = month_start(F.col("delivery_date")), F.col("cases_sold")
    recent = month.between(month_at(as_of, -3), month_at(as_of, -1))
    prior = month.between(month_at(as_of, -15), month_at(as_of, -13))
    total = lambda period: F.coalesce(F.sum(F.when(period, cases)), F.lit(0.0))
    sums = demand.where(recent | prior).groupBy(*KEY, "customer_name").agg(total(recent).alias("recent"), total(prior).alias("prior"))
    return sums.withColumn("change", F.col("recent") - F.col("prior"))


def monthly_sales_pivot(monthly_global: DataFrame, months: list | None = None) -> DataFrame:
    """Display form: one row per (family, size), one zero-filled column per month.

    ``months`` lists the columns (first-of-month dates); without it Spark
    finds the months present, which costs one extra pass over the aggregate.
    Column names are ``yyyy-MM``.
    """
    labelled = monthly_global.withColumn("label", F.date_format("month", "yyyy-MM"))
    grouped = labelled.groupBy(*KEY)
    if months is not None:
        labels = [m.strftime("%Y-%m") if hasattr(m, "strftime") else str(m)[:7] for m in months]
        wide = grouped.pivot("label", labels).agg(F.sum("cases"))
    else:
        wide = grouped.pivot("label").agg(F.sum("cases"))
    value_cols = [c for c in wide.columns if c not in KEY]
    return wide.na.fill(0.0, subset=value_cols)
