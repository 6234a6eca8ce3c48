"""Which labelled texts a toxicity model learns from, and what it finds in disguised ones (all texts are made up)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cellarflow.llm.toxicity import ToxicityModel, labelled_texts


def test_labelled_texts_are_bounded_and_different(spark):
    docs = spark.createDataFrame([(i, f"text {i % 300}") for i in range(900)] + [(1000, None), (None, "text 1")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(900)] + [(1000, 1), (None, 1), (2000, 1)], "doc_id long, toxic int")
    every = labelled_texts(docs, labels).collect()
    assert sorted(map(tuple, every)) == sorted({(f"text {i % 300}", i % 2) for i in range(900)})
    some = labelled_texts(docs, labels, most=100).collect()
    assert 50 < len(some) < 160 and set(some) <= set(every)


def test_disguised_words_score_like_plain_ones(spark):
    """The toxic word is an invented one."""
    rng = random.Random(1)
    words = ["".join(rng.choices("bdfglmnprst", k=1)[0] + rng.choice("aeiou") for _ in range(3)) for _ in range(80)]
    prose = lambda: " ".join(rng.choices(words, k=40))
    labelled = [(f"{prose()} zargolit {prose()}", 1) for _ in range(12)] + [(prose(), 0) for _ in range(60)]
    known = spark.createDataFrame(labelled, "text string, toxic int")
    model = ToxicityModel.fit(known, known)
    texts = {1: "zargolit", 2: "z4rg0l1t", 3: "Z a r g o l i t", 4: "zzzargoooolit!", 5: "z.a.r.g.o.l.i.t", 6: prose(), 7: None, 8: ""}
    docs = spark.createDataFrame([(i, None if t is None else f"{words[0]} {t} {words[1]}" if t else "") for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.score for r in model.score(docs).select(F.col("rest.doc_id").alias("doc_id"), "score").collect()}
    assert all(got[i] >= 0.5 for i in range(1, 6)) and all(got[i] < 0.5 for i in (6, 7, 8))
