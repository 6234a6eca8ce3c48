"""Fastest rising and falling products per site by their 30-day trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups a site's rows are hashed into before ranking; each keeps only its own top k.
SALTS = 64


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, salt_by: list[str], salts: int = SALTS) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with ``rank`` 1..k.

    Exact in two steps: rows are ranked within hash sub-groups of a group and
    only their top ``k`` go on, so the final ranking of a group sees at most
    ``salts * k`` rows however large (or skewed) the group is.
    """
    salt = F.pmod(F.xxhash64(*salt_by), F.lit(salts))
    first = df.withColumn("_salt", salt).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    )
    candidates = first.where(F.col("_r") <= k).drop("_salt", "_r")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def trend_movers(bands: DataFrame, k: int = 10) -> DataFrame:
    """Per site, the ``k`` highest (``up``) and ``k`` lowest (``down``) 30-day trends; ties by code then id."""
    rows = bands.where(F.col("trend_30d").isNotNull()).select("site", "product_id", "product_code", "trend_30d", "t30")
    both = rows.withColumn("direction", F.explode(F.array(F.lit("up"), F.lit("down"))))
    lead = F.when(F.col("direction") == "up", -F.col("trend_30d")).otherwise(F.col("trend_30d"))
    ranked = top_k(both, ["site", "direction"], [lead.asc(), F.asc("product_code"), F.asc("product_id")], k, ["product_id"])
    return ranked.select("site", "direction", F.col("rank").cast("int").alias("rank"), "product_id", "product_code", "trend_30d", "t30")
