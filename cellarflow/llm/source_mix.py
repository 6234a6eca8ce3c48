"""Source mixing by Sainte-Laguë apportionment.

Each source has a target number of words. Targets are dealt out in equal blocks
of words: the next block always goes to the source with the highest quotient
``target / (2 * blocks so far + 1)``, and in the same way from a source to its
shards. A shard lays its documents end to end in a seeded order and takes its
quota of blocks from there, starting over where the quota exceeds the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarflow.llm import blocks
from cellarflow.llm.tables import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Words of a block: at most so many, and so few that the smallest target has this many blocks.
BLOCK_WORDS = 32
LEAST_BLOCKS = 16
SHARD_DOCS = 1_000
SEED = 17
_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    inner = F.btrim(text, F.lit(_SPACE))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, "[ \\t\\n\\x0B\\f\\r]+"))).otherwise(0).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``key``, ``source_size`` and ``target`` of each source.

    Sources in order of their code points, null last, take the weights in turn.
    A target stops at ``most_repeats`` times its source's size; what it leaves is
    shared by the others' weights, again and again until none is above.
    """
    by_source = sizes.groupBy("key").agg(F.min("source").alias("source"), F.sum("size").alias("source_size"))
    in_order, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    ranked = by_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most_repeats)
    # Sources reach their limits in the order of limit / weight, as the common level rises.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0))
    still = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    full = ranked.withColumns({"total": total, "full": F.col("limit") < F.col("weight") * left / still})
    level = (F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything)) / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return full.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level).cast("double")).select("key", "source_size", "target")


def apportioned(claims: DataFrame, votes: str, seats: str, *within: str) -> DataFrame:
    """``claims`` with the number of ``seats`` that each gets by its ``votes`` among those with the same ``within``.

    The highest quotients ``votes / (2 * s + 1)`` get the seats. A claim's result
    is near its exact share, so only the quotients around that are compared.
    """
    group = Window.partitionBy(*within)
    share = F.coalesce(F.col(votes) * F.col(seats) / F.nullif(F.sum(votes).over(group), F.lit(0)), F.lit(0.0))
    room = F.ceil(share * F.count("*").over(group) / (2 * F.greatest(F.col(seats), F.lit(1)))) + 1
    ranged = claims.withColumns({"_low": F.greatest(F.floor(share) - room, F.lit(0)).cast("long"), "_high": (F.floor(share) + room).cast("long")})
    ranged = ranged.withColumn("_open", F.col(seats) - F.sum("_low").over(group))
    quotients = ranged.withColumn("_s", F.explode(F.sequence("_low", "_high"))).withColumn("_q", F.col(votes) / (2 * F.col("_s") + 1))
    best = F.row_number().over(group.orderBy(F.col("_q").desc(), "key", *(["shard"] if "shard" in claims.columns else []), "_s"))
    won = quotients.withColumn("_won", (best <= F.col("_open")).cast("long"))
    return won.groupBy(*claims.columns).agg((F.first("_low") + F.sum("_won")).alias("quota"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = SEED, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` for every document.

    ``taken`` counts the words that the mix takes from a document, repeats
    included; it is at most three times ``size``. All targets together are as
    large as all documents. A null text has no words; null is a source. Rows
    with equal ``doc_id`` are documents of their own; columns to ``carry`` along
    tell them apart in the result.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sizes = docs.select("doc_id", F.col("source").cast("string").alias("source"), key.alias("key"), word_count(F.col("text")).alias("size"), *carry)
    sizes = stored(sizes.withColumn("place", F.xxhash64("doc_id", F.lit(seed))), "sizes")
    shards = sizes.groupBy("key").agg(F.ceil(F.count("*") / SHARD_DOCS).alias("shards"))
    goals, everything = targets(sizes, weights), Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(smallest / LEAST_BLOCKS)))
    goals = goals.withColumn("block", block.cast("long")).withColumn("blocks", F.round(F.sum("target").over(everything) / F.col("block")).cast("long"))
    by_source = apportioned(goals, "target", "blocks").withColumnRenamed("quota", "source_quota").join(shards, "key")
    dealt = sizes.join(F.broadcast(shards) if shards.count() < 10_000 else shards, "key").withColumn("shard", F.pmod("place", "shards")).drop("shards")
    by_shard = dealt.groupBy("key", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = apportioned(by_shard.join(by_source.select("key", "source_size", "target", "block", "source_quota"), "key"), "shard_size", "source_quota", "key")
    quotas = quotas.withColumn("words", F.least(F.col("quota") * F.col("block"), F.col("shard_size") * MOST_REPEATS))
    line = Window.partitionBy("key", "shard").orderBy("place", "doc_id", "size", *carry).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumn("end", F.sum("size").over(line)).join(quotas.select("key", "shard", "shard_size", "source_size", "target", "words"), ["key", "shard"])
    rounds = F.coalesce(F.floor(F.col("words") / F.nullif("shard_size", F.lit(0))), F.lit(0))
    rest = F.col("words") - rounds * F.col("shard_size") - (F.col("end") - F.col("size"))
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), *carry)


def resampled(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix of sources takes it, to the nearest whole number.

    Rows are told apart by id, source and text, as ids may be missing or
    repeated; equal rows share what the mix takes of them. All columns are kept,
    whatever their names.
    """
    own = blocks.carried(docs).withColumn("source", F.col("rest.source").cast("string"))
    own = own.withColumn("content", F.xxhash64("source", "text"))
    share = F.sum("taken") / F.nullif(F.sum("size"), F.lit(0))
    taken = mixed(own, carry=("content",)).groupBy(F.col("doc_id").alias("id"), F.col("content").alias("of")).agg(share.alias("share"))
    copies = taken.select("id", "of", F.round("share").cast("int").alias("copies")).filter("copies > 0")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("of"))
    again = own.join(copies, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return blocks.restored(again, docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources by weights takes from every document."""
    return mixed(spark.read.parquet(f"{root}/documents.parquet")).drop("source")
