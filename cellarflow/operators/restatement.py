"""How later versions of invoice lines have changed the sales reported on an earlier date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.functions.expressions import in_last_days, in_this_month
from cellarflow.operators.lines import LINE_VALUE_COLUMNS, product_codes

#: Smaller differences than this are rounding.
LEAST_CHANGE = 0.005
MEASURES = ("t7", "t30", "mtd")


def two_states(lines: DataFrame, as_of: Column) -> DataFrame:
    """Every line as it stood at the end of ``as_of`` (``state`` known) and as it stands (now), deleted ones left out.

    One aggregation picks both versions of a line, so the export is read and
    shuffled once. The day ends at midnight UTC, whatever the session's zone.
    """
    ends = F.unix_date(F.date_add(as_of, 1)).cast("long") * 86_400_000_000
    version = F.struct("modified_at", "is_deleted", *LINE_VALUE_COLUMNS)
    known = F.max(F.when(F.unix_micros("modified_at") < ends, version))
    picked = lines.groupBy("line_id").agg(known.alias("known"), F.max(version).alias("now"))
    both = F.array(*(F.struct(F.lit(s).alias("state"), F.col(s).alias("v")) for s in ("known", "now")))
    return picked.select("line_id", F.inline(both)).where(~F.col("v.is_deleted")).select("line_id", "state", "v.*")


def trailing_sales_restatement(lines: DataFrame, products: DataFrame, as_of: Column) -> DataFrame:
    """Codes and warehouses whose trailing sales for ``as_of`` have changed since then, with both figures."""
    d, cases = F.col("delivery_date"), F.col("cases_sold")
    flags = {"t7": in_last_days(d, 7, as_of), "t30": in_last_days(d, 30, as_of), "mtd": in_this_month(d, as_of)}
    sold = two_states(lines, as_of).where((cases > 0) & F.col("warehouse").isNotNull() & (flags["t30"] | flags["mtd"]))
    names = {f"{m}_{s}": (flags[m] & (F.col("state") == s)) for m in MEASURES for s in ("known", "now")}
    per_product = sold.groupBy("product_id", "warehouse").agg(*(F.sum(F.when(flag, cases)).alias(name) for name, flag in names.items()))
    coded = per_product.join(product_codes(products), "product_id").where(F.col("product_code").isNotNull())
    sums = coded.groupBy("product_code", "warehouse").agg(*(F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in names))
    changed = F.greatest(*(F.abs(F.col(f"{m}_known") - F.col(f"{m}_now")) for m in MEASURES)) > LEAST_CHANGE
    return sums.where(changed).select("product_code", "warehouse", *names)
