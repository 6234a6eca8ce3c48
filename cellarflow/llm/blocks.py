"""Corpus-wide counts of hashes without a row for each hash.

Documents are dealt into blocks of a few megabytes of text. A block lists each
of its hashes once, cut into shards by the hash's value; a shard adds up what
all blocks list and tells each block about its own hashes. A hash that most
documents hold thus costs one entry for each block, never one for each
document, and every task holds one block or one shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
PARTS = "shard int, block int, hashes binary, times binary"
TOLD = "block int, hashes binary, times binary"
_PARTS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary()), ("times", pa.binary())])
_TOLD = pa.schema([("block", pa.int32()), ("hashes", pa.binary()), ("times", pa.binary())])


def block_count(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Blocks for all texts of ``docs``, from their measured size."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return total // block_bytes + 1


def dealt(docs: DataFrame, n_blocks: int, *keys: str) -> DataFrame:
    """``docs`` with their ``block``, a function of the ``keys`` alone."""
    return docs.withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(n_blocks)).cast("int"))


def by_shard(hashes: np.ndarray, n_shards: int) -> list[tuple[int, int, int]]:
    """For each shard that has some of the ascending ``hashes``: its number and its range of them."""
    shard = (hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]][: len(shard)])
    return list(zip(shard[first].tolist(), first.tolist(), [*first[1:].tolist(), len(shard)]))


def parts(block: int, values: np.ndarray, n_shards: int) -> pa.Table:
    """The distinct ``values`` of one block and how often each occurs, one row for each shard that has some."""
    hashes, times = np.unique(values, return_counts=True)
    times = times.astype(np.uint32)
    rows = by_shard(hashes, n_shards)
    return pa.table(
        [
            pa.array([i for i, _, _ in rows], pa.int32()),
            pa.array([block] * len(rows), pa.int32()),
            pa.array([hashes[a:b].tobytes() for _, a, b in rows], pa.binary()),
            pa.array([times[a:b].tobytes() for _, a, b in rows], pa.binary()),
        ],
        schema=_PARTS,
    )


def _shared(shard: pa.Table, least: int) -> pa.Table:
    lists = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in shard["hashes"]]
    times = np.concatenate([np.frombuffer(x.as_py(), dtype=np.uint32) for x in shard["times"]]).astype(np.int64)
    values = np.concatenate(lists)
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    total = np.add.reduceat(times[order], first)
    of_value = np.empty(len(values), dtype=np.int64)
    of_value[order] = np.repeat(total, np.diff(np.r_[first, len(values)]))
    out, at = [], 0
    for block, hashes in zip(shard["block"].to_pylist(), lists):
        n = of_value[at : at + len(hashes)]
        at += len(hashes)
        often = n >= least
        if often.any():
            out.append((block, hashes[often].tobytes(), np.minimum(n[often], 0xFFFFFFFF).astype(np.uint32).tobytes()))
    return pa.table([pa.array([x[i] for x in out], t.type) for i, t in enumerate(_TOLD)], schema=_TOLD)


def shared(listed: DataFrame, least: int = 2) -> DataFrame:
    """For each block, those of its hashes that occur ``least`` times or more over all blocks, and how often."""

    def of_shard(shard: pa.Table) -> pa.Table:
        return _shared(shard, least)

    return listed.groupBy("shard").applyInArrow(of_shard, TOLD)


def told(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's hashes from :func:`shared` in ascending order, and their counts."""
    if not side.num_rows:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint32)
    hashes = np.concatenate([np.frombuffer(x.as_py() or b"", dtype=np.uint64) for x in side["hashes"]])
    times = np.concatenate([np.frombuffer(x.as_py() or b"", dtype=np.uint32) for x in side["times"]])
    order = np.argsort(hashes)
    return hashes[order], times[order]


def each_block(docs: DataFrame, f: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``f`` over each block's documents."""

    def of_block(table: pa.Table) -> pa.Table:
        return f(table)

    return docs.groupBy("block").applyInArrow(of_block, schema)


def each_block_with(docs: DataFrame, side: DataFrame, f: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``f`` over each block's documents and its rows of ``side``."""

    def of_block(table: pa.Table, told: pa.Table) -> pa.Table:
        return f(table, told)

    return docs.groupBy("block").cogroup(side.groupBy("block")).applyInArrow(of_block, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut into runs of rows of about ``limit`` bytes of text, so that a task's arrays stay small."""
    for batch in batches:
        sizes = np.cumsum([0, *(pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_pylist())])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def carried(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and all other columns in one struct ``rest``, so that no name can clash."""
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), rest.alias("rest"))


def restored(out: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of the documents that :func:`carried` took apart, with their new text."""
    return out.select(*(F.col("text") if c == "text" else F.col(f"rest.`{c}`").alias(c) for c in columns))
