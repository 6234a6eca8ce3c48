"""Brand names in the sales history that no product bears, and the brands they may mean."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def plain_name(name: str) -> str:
    """Lower case, without accents, each run of white space one blank and none at the ends."""
    letters = (c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).split())


def with_plain_name(names: DataFrame) -> DataFrame:
    """``product_family`` and its ``name`` for comparison; only distinct names get here."""

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(name=rows["product_family"].map(plain_name))

    return names.mapInPandas(named, "product_family string, name string")


def _parts(length: Column, max_edits: int) -> list[tuple[Column, Column]]:
    """Start (from 1) and size of the pieces that a name of ``length`` is cut into."""
    n = max_edits + 1
    border = lambda i: F.floor(length * i / n).cast("int")
    return [(border(i) + 1, border(i + 1) - border(i)) for i in range(n)]


def likely_families(unknown: DataFrame, known: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each unknown family the known one within ``max_edits`` edits: the nearest, of several the first by code point.

    A known name is cut into one piece more than there may be edits. One piece
    then stands unchanged in the unknown name, moved by no more places than there
    are edits. So names meet at equal pieces, and only those that do are compared.
    """
    pieces = F.array(*(F.struct(F.lit(i).alias("i"), F.substring("name", start, size).alias("piece")) for i, (start, size) in enumerate(_parts(F.length("name"), max_edits))))
    kept = known.select("product_family", "name", F.length("name").alias("length"), F.inline(pieces))
    shifts = range(-max_edits, max_edits + 1)
    probes = unknown.select("product_family", "name", F.explode(F.array(*(F.length("name") + s for s in shifts))).alias("length")).where(F.col("length") >= 0)
    cuts = [(i, start + s, size) for i, (start, size) in enumerate(_parts(F.col("length"), max_edits)) for s in shifts]
    probe = F.array(*(F.when(start >= 1, F.struct(F.lit(i).alias("i"), F.substring("name", start, size).alias("piece"))) for i, start, size in cuts))
    probes = probes.select(F.col("product_family").alias("own"), F.col("name").alias("own_name"), "length", F.explode(F.array_distinct(F.filter(probe, lambda x: x.isNotNull()))).alias("p"))
    met = probes.select("own", "own_name", "length", "p.*").join(kept, ["length", "i", "piece"]).select("own", "own_name", "product_family", "name").distinct()
    near = met.withColumn("edits", F.levenshtein("own_name", "name")).where(F.col("edits") <= max_edits)
    best = near.groupBy("own").agg(F.min(F.struct("edits", "product_family")).alias("best"))
    return best.select(F.col("own").alias("product_family"), F.col("best.product_family").alias("likely_family"), F.col("best.edits").alias("edits"))


def history_family_matches(demand: DataFrame, products: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """History families that no product record bears, with their lines, cases and last delivery, and the family meant."""
    per_family = demand.groupBy("product_family").agg(F.count("*").alias("lines"), F.sum("cases_sold").alias("cases"), F.max("delivery_date").alias("last_delivery"))
    families = products.select("product_family").where(F.col("product_family").isNotNull()).distinct()
    unmatched = per_family.join(families, "product_family", "left_anti")
    likely = likely_families(with_plain_name(unmatched.select("product_family")), with_plain_name(families), max_edits)
    return unmatched.join(likely, "product_family", "left").select("product_family", "lines", "cases", "last_delivery", "likely_family", "edits")
