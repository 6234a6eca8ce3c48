"""Token ids in length-delimited binary records, with an index for reads in any order.

A file is a run of records: the length of the ids in bytes as an unsigned 64-bit
integer, its masked CRC-32C, the ids, and their masked CRC-32C, all
little-endian. That is the framing of TFRecord files. Ids take two bytes where
the vocabulary has at most 65,536, else four. The index is a table with one row for each record; a reader may take its rows in any
order. A file belongs to the data only if the index names it, so what a lost or
repeated task leaves behind does no harm.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarflow.llm import blocks
from cellarflow.llm.byte_tokens import VOCABULARY, byte_ids
from cellarflow.llm.tables import stored
from cellarflow.llm.tokens import vocabulary_path
from cellarflow.session import run_dir

END = 2
#: Pairs of bytes in front of and behind the ids of a record.
HEAD, TAIL = 6, 2
#: Bytes of ids that one read takes from a file.
READ_BYTES = 4 << 20
INDEX = "doc_id long, file string, part int, place long, size long, before long, n_tokens long"
RECORDS = "doc_id long, start long, ids binary"

_BLOCK = 512


@cache
def _crc_tables() -> np.ndarray:
    """What each byte value adds to a CRC-32C; row i + 2 is for a byte with i more after it."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(0x82F63B78), np.uint32(0))
    out = np.empty((2 * _BLOCK + 2, 256), dtype=np.uint32)
    out[0] = np.arange(256) << 8  # a byte of the checksum so far that the data doesn't reach
    for i in range(1, len(out)):
        out[i] = (out[i - 1] >> 8) ^ step[out[i - 1] & 0xFF]
    return out


def masked_checksums(pairs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The masked CRC-32C of each run of ``sizes`` (1 or more) pairs of bytes."""
    tables = _crc_tables()
    n_blocks = -(-sizes // _BLOCK)
    first = np.cumsum(n_blocks) - n_blocks
    length = np.full(n_blocks.sum(), _BLOCK, dtype=np.int64)
    length[first] = sizes - (n_blocks - 1) * _BLOCK  # the first block is the short one
    ends = np.cumsum(length)
    left = 2 * (np.repeat(ends, length) - np.arange(len(pairs)))  # bytes from each pair to the end of its block
    of_block = np.bitwise_xor.reduceat(tables[left + 1, pairs & 0xFF] ^ tables[left, pairs >> 8], ends - length)
    crc, turn, going = np.full(len(sizes), 0xFFFFFFFF, dtype=np.uint32), 0, np.arange(len(sizes))
    while len(going):
        at, own = first[going] + turn, crc[going]
        n = 2 * length[at]
        crc[going] = of_block[at] ^ tables[n + 1, own & 0xFF] ^ tables[n, own >> 8 & 0xFF] ^ tables[n - 1, own >> 16 & 0xFF] ^ tables[n - 2, own >> 24]
        turn += 1
        going = going[n_blocks[going] > turn]
    crc = ~crc
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def _borders(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each record starts, and which pairs of bytes of all records belong to ids."""
    start = np.cumsum(sizes + HEAD + TAIL) - sizes - HEAD - TAIL
    own = np.ones(int((sizes + HEAD + TAIL).sum()), dtype=bool)
    for at in (*(start + i for i in range(HEAD)), *(start + HEAD + sizes + i for i in range(TAIL))):
        own[at] = False
    return start, own


def framed(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Records of so many pairs of bytes of ``ids`` each."""
    start, own = _borders(sizes)
    out = np.empty(len(own), dtype="<u2")
    out[own] = ids
    length = (2 * sizes).astype("<u8").view("<u2")
    head = np.concatenate([length.reshape(-1, 4), masked_checksums(length, np.full(len(sizes), 4)).astype("<u4").view("<u2").reshape(-1, 2)], axis=1)
    out[start[:, None] + np.arange(HEAD)] = head
    out[(start + HEAD + sizes)[:, None] + np.arange(TAIL)] = masked_checksums(ids, sizes).astype("<u4").view("<u2").reshape(-1, 2)
    return out


def unframed(records: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of records of so many pairs of bytes each; an error if a length or checksum is wrong."""
    ids = records[_borders(sizes)[1]]
    if not np.array_equal(framed(ids, sizes), records):
        raise ValueError("a record's length or checksum is wrong")
    return ids


def write_records(docs: DataFrame, folder: str, vocabulary: str | None = None, end: int = END) -> DataFrame:
    """Write all documents' token ids and an end mark in ascending ``doc_id`` order, and return the index.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null text is
    empty and has the end mark alone. Rows without ``doc_id`` come first, and
    rows that share one follow each other by text. An empty table gives an
    empty index. Files go to ``folder``, which all executors must reach.
    """
    path = vocabulary or vocabulary_path(name=VOCABULARY)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        part, encoder = TaskContext.get().partitionId(), byte_ids(path, end)
        name, place, before = f"{part:06d}-{uuid.uuid4().hex}.records", 0, 0
        with files.open_output_stream(f"{root}/{name}") as out:
            for docs in blocks.slices(batches):
                ids, bounds = encoder.of(docs["text"])
                n, n_tokens = docs.num_rows, np.diff(bounds)
                size = n_tokens * ids.itemsize
                out.write(framed(ids.view("<u2"), size // 2).tobytes())
                ends = place + np.cumsum(size + 2 * (HEAD + TAIL))
                columns = [pa.array(x) for x in (ends - size - 2 * (HEAD + TAIL), size, before + bounds[:-1], n_tokens)]
                place, before = int(ends[-1]), before + len(ids)
                yield pa.RecordBatch.from_arrays([docs["doc_id"], pa.array([name] * n), pa.array([part] * n, pa.int32()), *columns], names=["doc_id", "file", "part", "place", "size", "before", "n_tokens"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Hashes of texts spread rows without an id, or with the same one, over several files.
    ordered = ordered.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    return stored(ordered.mapInArrow(write, INDEX), "record-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (unsigned 32-bit integers) of the records that the ``index`` of ``folder`` lists."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        open_name, source = None, None
        for rows in batches:
            names, (place, size, n) = rows["file"].to_pylist(), (rows[c].to_numpy() for c in ("place", "size", "n_tokens"))
            ends = place + size + 2 * (HEAD + TAIL)
            at = 0
            while at < len(names):
                to = at + 1  # records in a row are one read
                while to < len(names) and names[to] == names[at] and place[to] == ends[to - 1] and ends[to] - place[at] <= READ_BYTES:
                    to += 1
                if names[at] != open_name:
                    open_name, source = names[at], files.open_input_file(f"{root}/{names[at]}")
                raw = source.read_at(int(ends[to - 1] - place[at]), int(place[at]))
                ids = unframed(np.frombuffer(raw, dtype="<u2"), size[at:to] // 2)
                ids = ids.view("<u4") if size[at] == 4 * n[at] else ids.astype("<u4")
                places = np.r_[0, np.cumsum(n[at:to] * 4)].astype(np.int32)
                lists = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(places), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([*(rows[c].slice(at, to - at) for c in ("doc_id", "start")), lists], names=["doc_id", "start", "ids"])
                at = to

    sizes = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))  # a row for each file
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = index.join(sizes.select("file", earlier.alias("earlier")), "file").select("doc_id", "file", "place", "size", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens")
    return placed.sortWithinPartitions("file", "place").mapInArrow(read, RECORDS)


def recorded_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids as read back from binary records: their place, number and checksum."""
    folder = run_dir(spark, "records")
    records = read_records(write_records(spark.read.parquet(f"{root}/documents.parquet"), folder), folder)
    return records.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
