"""Connected components by repeated joins; no task or driver holds a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node it is linked with, for every node of the edges ``a``, ``b``.

    Each round takes the least label among a node's neighbours, then the label
    of that label, so chains shorten by half or more. Loops and repeated edges
    do no harm.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, labels.node == near.a).select("node", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = stored(closer.join(hop, "label", "left").select("node", "was", F.least("label", "next").alias("label")), "labels")
        labels = new.select("node", "label")
        if new.filter("label != was").isEmpty():
            return labels
