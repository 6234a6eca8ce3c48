"""Current state of invoice lines.

The export holds one row per version of a line: a line changed after its
first export appears again with a later ``modified_at``, and some rows are
exported twice.  The current state of a line is its latest version; a
latest version flagged deleted removes the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_VALUE_COLUMNS = ["product_id", "item_name", "warehouse", "cases_sold", "delivery_date"]
CURRENT_LINE_COLUMNS = ["line_id", "product_id", "item_name", "warehouse", "cases_sold", "delivery_date", "modified_at"]


def latest_versions(lines: DataFrame) -> DataFrame:
    """Latest version of every line, deleted ones included (as tombstones).

    One aggregation keyed on ``line_id``: ``max`` over a struct led by
    ``modified_at`` picks the newest version and is combined map-side, so
    repeated exports shrink before the shuffle.  Versions tied on
    ``(line_id, modified_at)`` are identical, so the pick among them is free.
    """
    newest = F.max(F.struct("modified_at", "is_deleted", *LINE_VALUE_COLUMNS)).alias("v")
    return lines.groupBy("line_id").agg(newest).select("line_id", "v.*")


def live_lines(lines: DataFrame) -> DataFrame:
    """Current lines without the deleted ones; an older undeleted version never revives a line."""
    return latest_versions(lines).where(~F.col("is_deleted")).select(*CURRENT_LINE_COLUMNS)


def product_codes(products: DataFrame) -> DataFrame:
    """``product_id`` to ``product_code`` for every record, active or not."""
    return products.select("product_id", "product_code")


def current_invoice_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Live lines with the product code of their product record (null when there is none)."""
    return (
        live_lines(lines)
        .join(product_codes(products), "product_id", "left")
        .select("line_id", "product_id", "product_code", "item_name", "warehouse", "cases_sold", "delivery_date", "modified_at")
    )


def invoice_lines_orphans(live: DataFrame, products: DataFrame) -> DataFrame:
    """Live lines whose product reference matches no product record, per product id.

    Lines are summed per product id before the anti-join, so a best-selling
    product meets the product records as one row.
    """
    per_product = live.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("cases_sold"), F.lit(0.0)).alias("cases"),
        F.min("delivery_date").alias("first_delivery"),
        F.max("delivery_date").alias("last_delivery"),
    )
    return per_product.join(product_codes(products), "product_id", "left_anti")


def item_name_conflicts(live: DataFrame, products: DataFrame) -> DataFrame:
    """Product codes carried under two or more item names, one row per (code, name).

    Lines are counted per (product id, name) first; codes and the number of
    names are attached to that small result.
    """
    per_name = (
        live.groupBy("product_id", "item_name")
        .agg(F.count(F.lit(1)).alias("lines"))
        .join(product_codes(products), "product_id")
        .groupBy("product_code", "item_name")
        .agg(F.sum("lines").alias("lines"))
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("product_code"))
    return per_name.withColumn("names", names).where(F.col("names") >= 2).select("product_code", "item_name", "lines", "names")
