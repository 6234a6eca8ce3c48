"""The whole way from documents to sequences, on invented rows with clashing column names."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from cellarflow.llm import ngram_join, source_mix, tables
from cellarflow.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, node string, content int, copy int, id string, `of` string, copies int, n_chars long"
MORE = ("n", 1, 2, "i", "o", 3)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(n))


def documents(spark):
    line = "one line of more than forty characters that all of them share"
    rows = [(i, f"{prose(i, 60)}\n{line}") for i in range(12)]
    rows += [(20, rows[3][1]), (21, rows[4][1] + " end"), (22, None), (23, ""), (24, "too short"), (None, prose(50, 60)), (None, prose(51, 60)), (5, rows[5][1]), (25, prose(52, 9000))]
    return spark.createDataFrame([(i, t, "en", None if i == 7 else "ab"[(i or 0) % 2], *MORE, len(t or "")) for i, t in rows], SCHEMA)


def test_columns_of_any_name_come_through(spark):
    docs = documents(spark)
    for out in (ngram_join.without_near_duplicates(docs), source_mix.resampled(docs)):
        assert out.columns == docs.columns
        assert {tuple(r)[4:10] for r in out.collect()} == {MORE}
    left = sorted(str(r.doc_id) for r in ngram_join.without_near_duplicates(docs).collect())
    assert left == sorted(map(str, [*range(12), 22, 23, 24, None, None, 25]))


def test_every_stage_works_on_what_is_left(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    docs = documents(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = tables.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert out.columns == docs.columns and 0 < out.count()
        docs = out
    texts = [r.text for r in docs.collect()]
    assert sum("forty characters" in t for t in texts) <= 3 and "too short" not in texts
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {str(r.doc_id) for r in packed} == {str(r.doc_id) for r in docs.collect()}
    fill: dict[int, int] = {}
    for r in packed:
        fill[r.sequence_id] = fill.get(r.sequence_id, 0) + r.length
    assert max(fill.values()) <= 4096 and len(fill) <= sum(fill.values()) // 4096 + 2


def test_scratch_tables_go_and_others_stay(spark):
    kept = tables.stored(spark.range(3), "kept-for-test")
    with tables.scratch(spark):
        out = tables.stored(tables.stored(kept, "gone-for-test"), "gone-for-test").count()
    folder = f"{shared_dir(spark)}/cellarflow".removeprefix("file:")
    assert (out, kept.count()) == (3, 3) and os.listdir(f"{folder}/gone-for-test") == []
