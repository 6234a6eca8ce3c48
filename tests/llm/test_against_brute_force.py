"""Line removal, quality measures, near duplicates, packing and fingerprints against plain Python, on small invented rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellarflow.llm.fingerprints import fingerprints, lexicon
from cellarflow.llm.line_dedup import without_repeated_lines
from cellarflow.llm.ngram_join import near_duplicate_groups
from cellarflow.llm.packing import CAPACITY, packed, pieces
from cellarflow.llm.quality_rules import ledger
from cellarflow.llm.tokens import END, vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\x0c\r"


def lowered(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def rows():
    """Null, blank and repeated texts, near copies, lines that differ in case and blanks, and ties at the limits."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("aeiouÄßnrstX#.", k=rng.randint(1, 8)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared = [line(12), line(15), "x" * 39, "y" * 40, "ü" * 40]
    texts = [None, "", " \n\t", "one two three", "One TWO three", "\n\n"]
    for i in range(70):
        own = [line(rng.randint(1, 20)) for _ in range(rng.randint(1, 6))] + rng.sample(shared, rng.randint(0, 4))
        own = [rng.choice(["", "  ", "\t"]) + (x.upper() if x.isascii() and rng.random() < 0.3 else x) + rng.choice(["", " "]) for x in own]
        rng.shuffle(own)
        texts.append(rng.choice(["\n", "\r\n"]).join(own))
    texts += [t + " " + word() for t in texts[10:30]] + texts[30:34] + [" ".join(t.split()[3:]) for t in texts[40:50]]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def test_lines_that_many_documents_share(docs, rows):
    holders = defaultdict(set)
    key = lambda x: lowered(x.strip(BLANKS))
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert any(n for _, n, _ in want.values())
    got = without_repeated_lines(docs).select("rest.doc_id", "n_lines", "n_dropped", "text").collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == want


def test_quality_measures(docs, rows):
    want = {}
    for i, text in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[a : a + 8]) for a in range(len(words) - 7))
        repeated = {b for a in range(len(words) - 7) if windows[tuple(words[a : a + 8])] > 1 for b in range(a, a + 8)}
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    got = ledger(docs).select("rest.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_near_duplicate_groups(docs, rows):
    sets = {}
    for i, text in rows:
        words = WORD.findall(lowered(text or ""))
        sets[i] = {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    assert len(set(group.values())) < len(group)
    got = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_packed_pieces_hold_the_tokenizers_ids(spark, rows):
    long = " ".join(t or "" for _, t in rows)
    docs = spark.createDataFrame([*rows, (1000, long), (1001, long)], "doc_id long, text string")
    encoder, want = Tokenizer.from_file(vocabulary_path()), {}
    for i, text in [*rows, (1000, long), (1001, long)]:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [END]
        for piece, start in enumerate(range(0, len(ids), CAPACITY)):
            own = np.array(ids[start : start + CAPACITY], dtype="<u4")
            want[i, piece] = (start, len(own), zlib.crc32(own.tobytes()))
    got = packed(pieces(docs)).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want and len(got) == len(want)
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= CAPACITY
    assert len(places) <= -(-sum(n for _, n, _ in want.values()) // CAPACITY) + 1


def test_fingerprints_are_equal_where_texts_are(docs, rows):
    twice = docs.unionAll(docs.withColumn("doc_id", F.col("doc_id") + 5000))
    got = {r.doc_id: r.fingerprint for r in fingerprints(twice, lexicon(docs), "doc_id").collect()}
    assert len(got) == 2 * len(rows) and all(got[i] == got[i + 5000] for i, _ in rows)
    by_text = defaultdict(set)
    for i, text in rows:
        by_text[text or ""].add(got[i])
    assert all(len(own) == 1 for own in by_text.values())
