"""Token sequences packed by hierarchical best fit.

Documents are cut into pieces of at most ``capacity`` tokens. Groups of pieces are packed on
their own, each piece into the fullest sequence that still takes it. Sequences
with hardly any room are done; the others become items of fewer, merged groups
and are packed again, until one group is left or nothing merges any more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarflow.llm import blocks
from cellarflow.llm.tables import stored
from cellarflow.llm.tokens import WordIds, vocabulary_path

CAPACITY = 4096
GROUP_ITEMS = 20_000
#: A sequence with less room than this share of the capacity is done.
ROOM = 0.005

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
BINS = "size long, members array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long>>"


def pieces(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every document's token ids and an end mark, cut at ``capacity``: place, length and checksum of each piece."""
    path = path or vocabulary_path()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(path)
        for part in blocks.slices(batches):
            ids, bounds = words.of(part["text"])
            raw, sizes = memoryview(ids.astype("<u4").tobytes()), np.diff(bounds)
            n = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            at = (bounds[row] + start) * 4
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist())]
            columns = [part["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECES)


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item, taken from the largest to the smallest: the fullest bin with room, else a new one."""
    with_room: dict[int, list[int]] = {}
    rooms, n_bins, out = 0, 0, [0] * len(sizes)  # bit r of rooms: some bin has room for exactly r
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        enough = rooms >> sizes[i]
        if enough:
            room = sizes[i] + (enough & -enough).bit_length() - 1
            bin_ = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_, n_bins = capacity, n_bins, n_bins + 1
        room -= sizes[i]
        if not with_room.setdefault(room, []):
            rooms |= 1 << room
        with_room[room].append(bin_)
        out[i] = bin_
    return out


def _pack(bins: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    def packed(group: pa.Table) -> pa.Table:
        place = np.array(best_fit(group["size"].to_pylist(), capacity))
        order = np.argsort(place, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(place[order]) > 0])
        lists = group["members"].take(pa.array(order)).combine_chunks()
        within = np.r_[0, np.cumsum(pa.compute.list_value_length(lists).to_numpy())]
        members = pa.ListArray.from_arrays(pa.array(within[np.r_[first, len(order)]], pa.int32()), lists.flatten())
        return pa.table({"size": np.add.reduceat(group["size"].to_numpy()[order], first), "members": members})

    lead = F.col("members")[0]
    group = F.pmod(F.xxhash64(lead["doc_id"], lead["piece"], F.lit(turn)), F.lit(groups))
    return bins.withColumn("group", group).groupBy("group").applyInArrow(packed, BINS)


def packed(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in a sequence of at most ``capacity`` tokens.

    Works on sizes alone; ids stay where they are. No piece is lost, repeated
    rows are packed like others, and an empty table gives an empty one.
    """
    member = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    bins = stored(cut.select(F.col("length").alias("size"), F.array(member).alias("members")), "pieces")
    full = F.col("size") > capacity * (1 - ROOM)
    done, left = bins.filter(full), bins.filter(~full)
    n, turn = left.count(), 0
    while n:
        groups = -(-n // GROUP_ITEMS)
        merged = stored(_pack(left, groups, turn, capacity), "sequences")
        left = merged.filter(~full)
        before, n, turn = n, left.count(), turn + 1
        if groups == 1 or merged.count() == before:
            done = done.unionByName(merged)
            break
        done = done.unionByName(merged.filter(full))
    done = stored(done.withColumn("sequence_id", F.monotonically_increasing_id()), "packed")
    each = done.select("sequence_id", F.posexplode("members").alias("place", "member")).select("sequence_id", "place", "member.*")
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0))
    return each.withColumn("offset", offset).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents' token pieces with their places in sequences of 4096 tokens."""
    return packed(pieces(spark.read.parquet(f"{root}/documents.parquet")))
