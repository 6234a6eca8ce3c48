"""From raw documents to packed training sequences.

Each stage takes and returns the columns of ``documents``, but for the last,
which returns the places of token pieces in sequences. :func:`run` writes each
result to the cluster's shared folder, goes on from there, and removes what else
the stage has written.

Null texts count as empty and are dropped by the quality rules, like all texts of
a few words. Repeated rows are near duplicates of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.llm import blocks
from cellarflow.llm.line_dedup import without_repeated_lines
from cellarflow.llm.ngram_join import without_near_duplicates
from cellarflow.llm.packing import packed, pieces
from cellarflow.llm.quality_rules import POLICIES, ledger, passes
from cellarflow.llm.source_mix import resampled
from cellarflow.llm.tables import scratch
from cellarflow.session import run_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the current quality policy, unchanged."""
    return blocks.restored(ledger(docs).filter(passes(POLICIES[2])), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that many share; one with no text left is dropped."""
    cleaned = blocks.restored(without_repeated_lines(docs).filter("n_dropped = 0 or length(text) > 0"), docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the least id of each group of near duplicates; those without an id stay."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, to the nearest whole number."""
    return resampled(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents in sequences of 4096 tokens."""
    return packed(pieces(docs))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in the folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        with scratch(spark):
            out = stage(spark, docs, root)
            out.write.parquet(path)
        docs = spark.read.schema(out.schema).parquet(path)
    return docs
