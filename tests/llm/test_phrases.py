"""Phrases against a brute-force count, on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cellarflow.llm.phrases import collocations


def plain_collocations(rows: list[tuple], top: int, least: int, most_words: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + most_words, len(words)) + 1))
    out = []
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        own = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(b >= a and len(q) > len(p) and inside(q) for q, b in f.items() if b >= least):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            own.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(own)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Null, blank and repeated rows; words of several bytes, in capitals and at punctuation."""
    rng = random.Random(4)
    words = ["the", "The", "über", "a", "b", "c", "dd", "É", "é", "x-y", "of", "of", "the"]
    joins = [" "] * 12 + ["\t", ". ", ",", "\n", "  "]
    texts = ["".join(rng.choice(words) + rng.choice(joins) for _ in range(rng.randint(0, 60))) for _ in range(250)]
    return [(t, rng.choice(["en", "de", None])) for t in texts] + [(None, "en"), ("", None), (" \n", "de")] + [("one and the same line", "en")] * 9


@pytest.mark.parametrize("most_sorted", [1 << 20, 60])
def test_collocations_match_brute_force(spark, rows, most_sorted):
    """With a low limit, the commonest pairs are added up by phrase instead of sorted."""
    docs = spark.createDataFrame([(None if i % 7 == 0 else i, t, lang, "x") for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, word string")
    got = [tuple(r) for r in collocations(docs, top=40, min_count=8, most_sorted=most_sorted).collect()]
    assert sorted(got) == plain_collocations(rows, 40, 8, 5)


def test_no_frequent_phrase_gives_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c", "en")], "doc_id long, text string, lang string")
    assert collocations(docs).count() == 0
    assert collocations(docs.filter("doc_id > 1")).count() == 0
