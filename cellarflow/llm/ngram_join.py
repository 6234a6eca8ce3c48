"""Near-duplicate documents: a Jaccard join on word shingles with prefix trees.

Equal texts are one node. Of each node's shingles, a share with the least hashes
is counted over the corpus. Two linked sets miss at most a fifth of each other,
so this sample must have a known number of shingles in common; a node whose
sample is hardly shared can't have a link and goes no further. All shingles of
the rest are counted; a node with links shares four fifths of them, and meets its
partners at one of its rarest. Each group that meets is searched through a prefix
tree. No step drops a link between different texts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.llm import blocks
from cellarflow.llm.components import components
from cellarflow.llm.prefix_tree import linked_groups
from cellarflow.llm.tables import stored
from cellarflow.llm.words import found, split_words, window_hashes

SHINGLE = 5
PERCENT = 80
#: Shingles and texts that one search of a prefix tree holds.
GROUP_SHINGLES = 4_000_000
GROUP_TEXTS = 1_000

SETS = "node string, n_shingles long, n_common long, shingles binary, meets array<long>"


def shingle_sets(texts: pa.ChunkedArray) -> list[np.ndarray]:
    """Each text's distinct shingles in ascending order; a shorter text is one shingle, one without words has none."""
    words = split_words(texts, lower=True)
    shingles = window_hashes(words.hashes, SHINGLE)
    out = []
    for a, b in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if b - a >= SHINGLE:
            out.append(np.unique(shingles[a : b - SHINGLE + 1]))
        else:
            out.append(window_hashes(words.hashes[a:b], b - a) ^ np.uint64(b - a) if b > a else shingles[:0])
    return out


def _sample(shingles: np.ndarray) -> np.ndarray:
    """The least hashes: a fifth, which a linked set may miss, and a twentieth, of which it has as many as there are."""
    n = len(shingles)
    return shingles[: n // 5 + -(-n // 20)]


def _own(docs: pa.Table, side: pa.Table) -> pa.Table:
    """The block's first document of each node listed for it."""
    listed, rows = {x for x in side["node"].to_pylist() if x is not None}, []
    for row, node in enumerate(docs["node"].to_pylist()):
        if node in listed:
            listed.remove(node)
            rows.append(row)
    return docs.take(pa.array(rows, pa.int64()))


def _count(docs: pa.Table, side: pa.Table, n_shards: int) -> pa.Table:
    own = _own(docs, side)
    sets = shingle_sets(own["text"]) if own.num_rows else []
    block = own["block"][0].as_py() if own.num_rows else 0
    return blocks.parts(block, np.concatenate([np.zeros(0, dtype=np.uint64), *map(_sample, sets)]), n_shards)


def _narrow(docs: pa.Table, side: pa.Table, n_shards: int) -> pa.Table:
    """All shingles of the nodes whose sample is shared enough for a link."""
    own = _own(docs, side)
    shared, _ = blocks.told(side.filter(pa.compute.is_valid(side["hashes"])))
    # A linked set has at least 4/5 of this size, so at least so many common shingles are in both samples.
    sets = [x for x in (shingle_sets(own["text"]) if own.num_rows else []) if np.count_nonzero(found(_sample(x), shared)) >= max(1, -(-len(x) // 25))]
    block = own["block"][0].as_py() if own.num_rows else 0
    return blocks.parts(block, np.concatenate([np.zeros(0, dtype=np.uint64), *sets]), n_shards)


def _choose(docs: pa.Table, side: pa.Table) -> pa.Table:
    """All nodes of a block; those that may have a link with their shingles and the rarest of them, at which they meet others."""
    own = _own(docs, side)
    shared, times = blocks.told(side.filter(pa.compute.is_valid(side["hashes"])))
    rows = []
    for node, shingles in zip(own["node"].to_pylist(), shingle_sets(own["text"]) if own.num_rows else []):
        n = len(shingles)
        common = shingles[found(shingles, shared)]
        if not n or 100 * len(common) < PERCENT * n:
            rows.append((node, n, len(common), None, None))
            continue
        # Linked sets have one of their n - ceil(0.8 n) + 1 rarest in common; those that nobody shares come first.
        rarest = np.lexsort((common, times[np.searchsorted(shared, common)]))[: len(common) - -(-PERCENT * n // 100) + 1]
        rows.append((node, n, len(common), shingles.tobytes(), common[rarest].astype(np.int64)))
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["node", "n_shingles", "n_common", "shingles", "meets"])


def _search(group: pa.Table) -> pa.Table:
    nodes = group["node"].to_pylist()
    first: dict[int, str] = {}
    groups = linked_groups([np.frombuffer(x.as_py(), dtype=np.uint64) for x in group["shingles"]], PERCENT)
    links = [(node, first.setdefault(g, node)) for node, g in zip(nodes, groups.tolist())]
    links = [x for x in links if x[0] != x[1]]
    return pa.table({"a": pa.array([x[0] for x in links], pa.string()), "b": pa.array([x[1] for x in links], pa.string())})


def _searched(rows: DataFrame, *keys: str) -> DataFrame:
    def of_group(group: pa.Table) -> pa.Table:
        return _search(group)

    return rows.groupBy(*keys).applyInArrow(of_group, "a string, b string")


def _meetings(sets: DataFrame) -> DataFrame:
    """Groups of nodes that meet at a rare shingle, directly or through others: ``node`` and ``label``."""
    at = sets.select("node", F.explode("meets").alias("hash"))
    hubs = at.groupBy("hash").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    return components(at.join(hubs, "hash").filter("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())


def _links(sets: DataFrame) -> DataFrame:
    """Enough links ``a``, ``b`` to join all nodes that links join.

    A group that is too large for one search is split into parts, each with the
    group's hub, the text with the fewest shingles of its own, which joins most of
    them. Nodes that this leaves apart from the hub then meet every part of their
    group, again in parts. A node that shares too few shingles for a link with even
    the smallest text of its group is left out before.
    """
    groups = _meetings(sets)
    in_group = sets.select("node", "n_shingles", "n_common", "shingles").join(groups, "node")
    hub = F.min(F.struct(F.col("n_shingles") - F.col("n_common"), "node"))["node"]
    parts = F.greatest(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES), F.ceil(F.count("*") / GROUP_TEXTS)).cast("int")
    sizes = in_group.groupBy("label").agg(parts.alias("parts"), hub.alias("hub"), F.min("n_shingles").alias("least"))
    # Sets of n and m items with a link have PERCENT / (100 + PERCENT) of n + m in common, or more.
    may_link = (100 + PERCENT) * F.col("n_common") >= PERCENT * (F.col("n_shingles") + F.col("least"))
    members = stored(in_group.join(sizes, "label").where(may_link | (F.col("node") == F.col("hub"))).select("node", "shingles", "label", "parts", "hub"), "groups")
    own_part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    everywhere = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rest = members.filter("parts = 1 or node != hub").withColumn("part", own_part)
    first = members.filter("parts > 1 and node = hub").withColumn("part", everywhere)
    links = stored(_searched(rest.unionByName(first), "label", "part"), "links")
    large = members.filter("parts > 1")
    if large.isEmpty():
        return links
    joined = components(links)
    large = large.join(joined.withColumnRenamed("label", "joined"), "node", "left").withColumn("joined", F.coalesce("joined", "node"))
    hubs = large.filter("node = hub").select("label", F.col("joined").alias("main"))
    large = stored(large.join(hubs, "label").withColumn("apart", F.col("joined") != F.col("main")), "apart")
    chunks = large.filter("apart").groupBy("label").agg(F.ceil(F.count("*") / GROUP_TEXTS).cast("int").alias("chunks"))
    apart = large.filter("apart").join(chunks, "label").withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(1)), F.col("chunks")).cast("int")).withColumn("part", everywhere)
    others = large.join(chunks, "label").withColumn("part", own_part).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    pairs = apart.select("label", "part", "chunk", "node", "shingles").unionByName(others.select("label", "part", "chunk", "node", "shingles")).dropDuplicates(["label", "part", "chunk", "node"])
    return links.unionByName(_searched(pairs, "label", "part", "chunk"))


def _told(nodes: DataFrame, shared: DataFrame) -> DataFrame:
    return nodes.unionByName(shared.withColumn("node", F.lit(None).cast("string")))


def text_node(text: Column) -> Column:
    """The node of a text; equal texts have the same one."""
    return F.md5(F.coalesce(text, F.lit("")))


def text_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node``, ``n_shingles`` and ``label`` for every document; links of similarity 0.8 or more lead to equal labels."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("node", text_node(F.col("text")))
    n = blocks.block_count(docs)
    ids = stored(docs.select("doc_id", "node"), "documents")
    dealt = blocks.dealt(docs, n, "doc_id", "node").select("text", "node", "block")
    nodes = blocks.dealt(ids.groupBy("node").agg(F.min("doc_id").alias("doc_id")), n, "doc_id", "node").select("block", "node")
    side = nodes.withColumns({"hashes": F.lit(None).cast("binary"), "times": F.lit(None).cast("binary")})
    shared = blocks.shared(blocks.each_block_with(dealt, side, partial(_count, n_shards=n), blocks.PARTS))
    shared = blocks.shared(blocks.each_block_with(dealt, _told(side, shared), partial(_narrow, n_shards=n), blocks.PARTS))
    told = _told(side, shared)
    sets = stored(blocks.each_block_with(dealt, told, _choose, SETS), "shingles")
    labels = components(_links(sets.filter("shingles is not null")))
    groups = sets.select("node", "n_shingles").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    return stored(ids.join(groups, "node"), "grouped")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the least ``doc_id`` of each group of near duplicates; rows without one stay.

    Different texts with the same id are documents of their own, and repeated
    rows are duplicates of each other. Texts without words are no duplicates, so
    all of them stay. All columns are kept, whatever their names.
    """
    named = text_groups(docs).filter("doc_id is not null").groupBy("doc_id", "node", "label").agg(F.count("*").alias("n"), F.min("n_shingles").alias("n_shingles"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    first = stored(named.groupBy("label", alone).agg(F.min(F.struct("doc_id", "node", "n")).alias("first")).select("first.*"), "first")
    own = blocks.carried(docs)
    kept = own.withColumn("node", text_node(F.col("text"))).join(first, ["doc_id", "node"], "left_semi").select(own.columns)
    if not first.filter("n > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text"])
    return blocks.restored(kept.unionByName(own.filter("doc_id is null")), docs.columns)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    ``component_id`` is the least ``doc_id`` that links of Jaccard similarity 0.8
    or more lead to. Texts are compared with A-Z in lower case. Texts with fewer
    than five words link with equal ones; a null or blank text links with
    nothing. Repeated rows are copies of each other. Rows without ``doc_id`` link
    like others but never name a group, so it may be null.
    """
    grouped = text_groups(docs)
    least = grouped.groupBy("label").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("least"))
    return grouped.join(least, "label").select("doc_id", "n_shingles", component.alias("component_id"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the least id of its near-duplicate group."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
