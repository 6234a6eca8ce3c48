"""Trailing sales ("velocity") of live invoice lines.

Only positive quantities count, so returns are ignored rather than netted.
``tN`` sums cases delivered from ``as_of - N`` days to ``as_of`` inclusive;
``mtd`` sums the calendar month of ``as_of``, later days included.

Plan shape: live lines are reduced once to partial sums per
``(product_id, warehouse, item_name)`` -- a map-side-combined aggregation, so
the best-selling product never reaches one task as raw lines -- and only that
small result is joined to the product codes and re-aggregated to each grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.config import WINDOWS
from cellarflow.functions.expressions import in_last_days, in_this_month
from cellarflow.operators.lines import product_codes

MEASURES = [f"t{n}" for n in WINDOWS] + ["mtd"]


def _window_flags(as_of: Column) -> dict[str, Column]:
    d = F.col("delivery_date")
    flags = {f"t{n}": in_last_days(d, n, as_of) for n in WINDOWS}
    flags["mtd"] = in_this_month(d, as_of)
    return flags


def velocity_partials(live: DataFrame, as_of: Column) -> DataFrame:
    """Partial sums per (product_id, warehouse, item_name) of counted lines.

    A counted line has ``cases_sold > 0`` and a delivery in
    ``[as_of - 120 days, last day of the month]``, the union of all windows.
    ``n120`` and ``n_mtd`` count the counted lines in the 120-day window and
    in the month; a window without lines has a null sum.
    """
    flags = _window_flags(as_of)
    counted = live.where(
        (F.col("cases_sold") > 0)
        & F.col("delivery_date").between(F.date_sub(as_of, max(WINDOWS)), F.last_day(as_of))
    )
    aggs = [F.sum(F.when(flag, F.col("cases_sold"))).alias(name) for name, flag in flags.items()]
    aggs += [
        F.count(F.when(flags[f"t{max(WINDOWS)}"], F.lit(1))).alias("n120"),
        F.count(F.when(flags["mtd"], F.lit(1))).alias("n_mtd"),
    ]
    return counted.groupBy("product_id", "warehouse", "item_name").agg(*aggs)


def coded_partials(live: DataFrame, products: DataFrame, as_of: Column) -> DataFrame:
    """Velocity partials with the product code attached; lines without a product record drop out."""
    return velocity_partials(live, as_of).join(product_codes(products), "product_id", "inner")


def _grain_aggs() -> list[Column]:
    # t120 stays null here; _finish keeps only keys where it is not.
    aggs = [(F.sum(m) if m == "t120" else F.coalesce(F.sum(m), F.lit(0.0))).alias(m) for m in MEASURES]
    aggs.append(F.min(F.when(F.col("n120") > 0, F.col("item_name"))).alias("item_name"))
    aggs.append(F.sum("n120").alias("n120"))
    return aggs


def _finish(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep keys with a counted line in the 120-day window; empty windows are 0."""
    return (
        df.where(F.col("n120") > 0)
        .withColumn("t120", F.coalesce("t120", F.lit(0.0)))
        .select(*keys, "item_name", *MEASURES)
    )


def trailing_sales_global(coded: DataFrame) -> DataFrame:
    """Trailing sales per product code, all warehouses (a null warehouse included)."""
    return _finish(coded.groupBy("product_code").agg(*_grain_aggs()), ["product_code"])


def trailing_sales_by_site(coded: DataFrame) -> DataFrame:
    """Trailing sales per (product code, warehouse); lines with a null warehouse are left out."""
    grouped = coded.where(F.col("warehouse").isNotNull()).groupBy("product_code", "warehouse").agg(*_grain_aggs())
    return _finish(grouped, ["product_code", "warehouse"])


def trailing_sales_all_grains(coded: DataFrame) -> DataFrame:
    """Both grains from one reading of the lines, told apart by ``grain`` (``all`` or ``warehouse``).

    One grouping-sets aggregation; ``grouping(warehouse)`` separates the
    total row of a code from a warehouse row, never a null warehouse.
    """
    grouped = coded.groupingSets([["product_code"], ["product_code", "warehouse"]], "product_code", "warehouse").agg(
        *_grain_aggs(), F.grouping("warehouse").alias("_total")
    )
    grain = F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.lit("warehouse"))
    kept = grouped.where((F.col("_total") == 1) | F.col("warehouse").isNotNull())
    return _finish(kept.withColumn("grain", grain), ["grain", "product_code", "warehouse"]).drop("item_name")


def trailing_sales_by_item_name(coded: DataFrame, by_warehouse: bool = False) -> DataFrame:
    """Trailing sales at the source system's own grain: code with item name (case matters).

    A group exists with a counted line in the 120-day window or in the month;
    a measure is null where its window has no counted line.  ``warehouse`` is
    null unless ``by_warehouse``.  Ordered by item name.
    """
    src = coded.where(F.col("warehouse").isNotNull()) if by_warehouse else coded.withColumn(
        "warehouse", F.lit(None).cast("string")
    )
    grouped = src.groupBy("product_code", "item_name", "warehouse").agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.sum("n120").alias("n120"), F.sum("n_mtd").alias("n_mtd")
    )
    return (
        grouped.where((F.col("n120") > 0) | (F.col("n_mtd") > 0))
        .select("product_code", "item_name", "warehouse", *MEASURES)
        .orderBy("item_name", "product_code", "warehouse")
    )


def returns_summary(live: DataFrame, products: DataFrame, as_of: Column) -> DataFrame:
    """Returned cases per product code in the trailing 120 days, next to cases sold.

    Summed per product id first, then per code after the join, like the velocity.
    """
    window = in_last_days(F.col("delivery_date"), max(WINDOWS), as_of)
    q = F.col("cases_sold")
    per_product = (
        live.where(window & (q != 0))
        .groupBy("product_id")
        .agg(
            F.count(F.when(q < 0, F.lit(1))).alias("return_lines"),
            F.sum(F.when(q < 0, q)).alias("returns"),
            F.sum(F.when(q > 0, q)).alias("sold"),
        )
    )
    grouped = (
        per_product.join(product_codes(products), "product_id", "inner")
        .groupBy("product_code")
        .agg(
            F.sum("return_lines").alias("return_lines"),
            (-F.sum("returns")).alias("returned_cases"),
            F.coalesce(F.sum("sold"), F.lit(0.0)).alias("sold_cases"),
        )
    )
    return grouped.where(F.col("return_lines") > 0).withColumn(
        "return_ratio", F.try_divide(F.col("returned_cases"), F.col("sold_cases"))
    )
