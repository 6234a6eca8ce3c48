"""Binary token records against the tokenizer itself, on small invented rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellarflow.llm.byte_tokens import VOCABULARY
from cellarflow.llm.token_records import framed, masked_checksums, read_records, recorded_tokens, unframed, write_records
from cellarflow.llm.tokens import vocabulary_path

SIGNS = [*"aB1 .,;:!?)\"'\n\t\r\x0b\x0c\x1c\x85\xa0é—“€ 　漢か한😀​<|>sT", "<|endoftext|>", "'s ", " the", "   "]


def plain_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def test_checksums_match_the_plain_algorithm():
    assert plain_crc32c(b"123456789") == 0xE3069283
    rng = np.random.default_rng(1)
    sizes = np.array([1, 2, 3, 511, 512, 513, 1400, 2048])
    words = rng.integers(0, 1 << 16, sizes.sum(), dtype=np.uint16)
    want = [plain_crc32c(part.tobytes()) for part in np.split(words, np.cumsum(sizes)[:-1])]
    assert masked_checksums(words, sizes).tolist() == [((c >> 15 | c << 17) + 0xA282EAD8) % (1 << 32) for c in want]


def test_a_changed_byte_is_found():
    records = framed(np.arange(10, dtype=np.uint16), np.array([4, 6]))
    assert unframed(records, np.array([4, 6])).tolist() == list(range(10))
    for at in range(len(records)):
        broken = records.copy()
        broken[at] ^= 1
        with pytest.raises(ValueError):
            unframed(broken, np.array([4, 6]))


def test_records_hold_what_the_tokenizer_gives(spark, tmp_path):
    """Odd texts are made up for the test; ``file`` and ``ids`` clash with the operator's own columns."""
    rng = random.Random(2)
    texts = [None, "", " ", "x" * 90_000] + ["".join(rng.choices(SIGNS, k=rng.randint(1, 60))) for _ in range(400)]
    rows = [(i * 7 % 409, t, "f", i) for i, t in enumerate(texts)] + [(None, "no id", "f", 0), (3, "again", "f", 0), (3, "again", "f", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, file string, ids int").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    encoder = Tokenizer.from_file(vocabulary_path(name=VOCABULARY))
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0])):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
    got = sorted(recorded_tokens(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == sorted((str(a), b, c) for a, b, c in want)
    assert [r.doc_id for r in got] == [x[0] for x in want]
    for r in got:
        assert r.start == start
        start += r.n_tokens


def test_index_rows_in_any_order_and_empty_tables(spark, tmp_path):
    docs = spark.range(50).selectExpr("id as doc_id", "concat('text ', id, ' ', repeat('more ', int(id))) as text")
    index = write_records(docs, str(tmp_path))
    shuffled = index.repartition(3, "n_tokens")
    assert sorted(read_records(shuffled, str(tmp_path)).collect()) == sorted(read_records(index, str(tmp_path)).collect())
    none = write_records(docs.filter("doc_id < 0"), str(tmp_path))
    assert read_records(none, str(tmp_path)).count() == 0
