"""Lines that many documents share stay in one document only.

A line's key is the line without white space at its ends, with A-Z in lower
case. The counts are kept in an index (:mod:`cellarflow.llm.line_index`) that
follows both new and deleted documents, so the result over what is left is the
same as if a deleted document had never been there.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.llm import blocks
from cellarflow.llm.line_index import CuckooFilter, changed
from cellarflow.llm.words import SPACE, found, hash_ranges, text_bytes

MIN_DOCS = 5
MIN_CHARS = 40
LISTED = "shard int, block int, hashes binary, n_docs binary, last binary"
INDEX = "shard int, hashes binary, n_docs binary, filter binary"
REPEATED = "block int, hashes binary, last binary"
NO_ID = np.iinfo(np.int64).min


def _long_lines(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts; the end of each line; lines before each text; which lines have a long key; those keys."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = np.r_[edges[::2], len(data)], np.r_[0, edges[1::2]]
    line_ends = np.flatnonzero(data == 0x0A)
    after = np.searchsorted(starts[:-1], line_ends)  # words before each line's end
    before = np.r_[0, after[:-1]] if len(after) else after
    start, end = starts[before], np.where(after > before, ends[after], starts[before])
    chars = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    long = np.flatnonzero(chars[end] - chars[start] >= MIN_CHARS)
    return data, line_ends, np.searchsorted(line_ends, offsets), long, hash_ranges(data, start[long], end[long], lower=True)


def _owners(docs: pa.Table, of_text: np.ndarray, lines: np.ndarray) -> np.ndarray:
    ids = docs["doc_id"].fill_null(NO_ID).to_numpy()
    return ids[np.searchsorted(of_text, lines, side="right") - 1]


def _list(docs: pa.Table, n_shards: int) -> pa.Table:
    """A block's distinct keys, with the number of its documents that hold each and the largest of their ids."""
    _, _, of_text, long, keys = _long_lines(docs["text"])
    owner = _owners(docs, of_text, long)
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    new_key = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    new_doc = (new_key | np.r_[True, owner[1:] != owner[:-1]][: len(keys)]).astype(np.int64)
    first = np.flatnonzero(new_key)
    hashes, n_docs = keys[first], (np.add.reduceat(new_doc, first) if len(first) else new_doc).astype(np.uint32)
    last = owner[np.r_[first[1:], len(keys)] - 1] if len(first) else owner
    rows = blocks.by_shard(hashes, n_shards)
    columns = [[i for i, _, _ in rows], [docs["block"][0].as_py()] * len(rows)] + [[x[a:b].tobytes() for _, a, b in rows] for x in (hashes, n_docs, last)]
    return pa.table([pa.array(x, pa.int32() if i < 2 else pa.binary()) for i, x in enumerate(columns)], names=["shard", "block", "hashes", "n_docs", "last"])


def _join(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=kind), *(np.frombuffer(x.as_py(), dtype=kind) for x in column)])


def _state(index: pa.Table) -> tuple[np.ndarray, np.ndarray, CuckooFilter]:
    cells = CuckooFilter.load(index["filter"][0].as_py()) if index.num_rows else CuckooFilter.of(np.zeros(0, dtype=np.uint64))
    return _join(index["hashes"], np.uint64), _join(index["n_docs"], np.int64), cells


def _change(listed: pa.Table, index: pa.Table, sign: int, min_docs: int) -> pa.Table:
    by = sign * _join(listed["n_docs"], np.uint32).astype(np.int64)
    keys, counts, cells = changed(*_state(index), _join(listed["hashes"], np.uint64), by, min_docs)
    shard = (listed if listed.num_rows else index)["shard"][0].as_py()
    return pa.table({"shard": pa.array([shard], pa.int32()), "hashes": [keys.tobytes()], "n_docs": [counts.tobytes()], "filter": [cells.dump()]})


def _repeat(listed: pa.Table, index: pa.Table, min_docs: int) -> pa.Table:
    """For each block, its keys that enough documents hold, and the largest id that holds each."""
    lists = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in listed["hashes"]]
    keys, last = _join(listed["hashes"], np.uint64), _join(listed["last"], np.int64)
    known, counts, cells = _state(index)
    often = cells.maybe(keys)
    at = np.searchsorted(known, keys[often])
    at[at == len(known)] = 0
    often[often] = (known[at] == keys[often]) & (counts[at] >= min_docs) if len(known) else False
    names, where = np.unique(keys[often], return_inverse=True)
    largest = np.full(len(names), NO_ID)
    np.maximum.at(largest, where, last[often])
    last = last.copy()
    last[often] = largest[where]
    rows, at = [], 0
    for block, hashes in zip(listed["block"].to_pylist(), lists):
        own = often[at : at + len(hashes)]
        if own.any():
            rows.append((block, hashes[own].tobytes(), last[at : at + len(hashes)][own].tobytes()))
        at += len(hashes)
    return pa.table([pa.array([x[i] for x in rows], pa.binary() if i else pa.int32()) for i in range(3)], names=["block", "hashes", "last"])


def _drop(docs: pa.Table, side: pa.Table) -> pa.Table:
    keys, last = _join(side["hashes"], np.uint64), _join(side["last"], np.int64)
    order = np.argsort(keys)
    keys, last = keys[order], last[order]
    data, ends, of_text, long, own = _long_lines(docs["text"])
    dropped = np.zeros(len(ends), dtype=bool)
    if len(keys):
        hit = found(own, keys)
        dropped[long[hit]] = last[np.searchsorted(keys, own[hit])] != _owners(docs, of_text, long[hit])
    sizes = np.diff(np.r_[-1, ends])
    raw = data[np.repeat(~dropped, sizes)].tobytes()
    cuts = np.r_[0, np.cumsum(np.where(dropped, 0, sizes))][of_text]
    n_dropped = np.r_[0, np.cumsum(dropped)][of_text]
    return pa.table(
        {
            "rest": docs["rest"],
            "text": pa.array([raw[a : max(a, b - 1)].decode() for a, b in zip(cuts, cuts[1:])], pa.string()),
            "n_lines": pa.array(np.diff(of_text), pa.int64()),
            "n_dropped": pa.array(np.diff(n_dropped), pa.int64()),
        }
    )


def _listed(docs: DataFrame, n_shards: int) -> DataFrame:
    return blocks.each_block(docs.select("doc_id", "text", "rest", "block"), partial(_list, n_shards=n_shards), LISTED)


def _by_shard(listed: DataFrame, index: DataFrame, f, schema: str) -> DataFrame:
    def of_shard(part: pa.Table, state: pa.Table) -> pa.Table:
        return f(part, state)

    return listed.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(of_shard, schema)


class LineIndex:
    """Reference counts of lines in ``n_shards`` shards; ``rows`` has one row for each shard."""

    def __init__(self, rows: DataFrame, n_shards: int, min_docs: int = MIN_DOCS):
        self.rows, self.n_shards, self.min_docs = rows, n_shards, min_docs

    @classmethod
    def empty(cls, spark: SparkSession, n_shards: int, min_docs: int = MIN_DOCS) -> LineIndex:
        return cls(spark.createDataFrame([], INDEX), n_shards, min_docs)

    def _changed(self, docs: DataFrame, sign: int) -> LineIndex:
        listed = _listed(_dealt(docs, self.n_shards), self.n_shards)
        return LineIndex(_by_shard(listed, self.rows, partial(_change, sign=sign, min_docs=self.min_docs), INDEX), self.n_shards, self.min_docs)

    def add(self, docs: DataFrame) -> LineIndex:
        """The index after new documents came in."""
        return self._changed(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """The index after documents, given as they were added, are gone."""
        return self._changed(docs, -1)

    def clean(self, docs: DataFrame) -> DataFrame:
        """``rest``, ``text``, ``n_lines`` and ``n_dropped`` of documents without the lines that the index has too often."""
        docs = _dealt(docs, self.n_shards)
        repeated = _by_shard(_listed(docs, self.n_shards), self.rows, partial(_repeat, min_docs=self.min_docs), REPEATED)
        schema = docs.select("rest", "text").schema.add("n_lines", "long").add("n_dropped", "long")
        return blocks.each_block_with(docs.select("doc_id", "text", "rest", "block"), repeated, _drop, schema)


def _dealt(docs: DataFrame, n: int) -> DataFrame:
    return blocks.dealt(blocks.carried(docs), n, "doc_id")


def without_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Documents without lines that ``min_docs`` or more documents hold, but for the largest ``doc_id`` with the line.

    One row for each document: ``rest`` (its other columns), the new ``text``,
    ``n_lines`` before and ``n_dropped``. Only keys of at least 40 characters
    count. A null text is one empty line. Rows with equal ``doc_id`` count as
    one document; so do all rows without one, which rank below any other.
    """
    n = blocks.block_count(docs)
    return LineIndex.empty(docs.sparkSession, n, min_docs).add(docs).clean(docs)


def repeated_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines of 40 or more characters that five or more documents share, as counts and a digest."""
    out = without_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select(F.col("rest.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
