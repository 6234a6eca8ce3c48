"""Corpus operators against plain Python versions, on small invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellarflow.llm import chat, ngram_join, packing, prefix_tree
from cellarflow.llm.fingerprints import fingerprints, lexicon, likeness
from cellarflow.llm.language_id import VOCABULARY, LanguageModel
from cellarflow.llm.line_dedup import LineIndex, without_repeated_lines
from cellarflow.llm.line_index import CuckooFilter
from cellarflow.llm.packing import best_fit, packed, pieces
from cellarflow.llm.prefix_tree import linked_groups
from cellarflow.llm.quality_rules import POLICIES, ablations, ledger, passes
from cellarflow.llm.source_mix import mixed
from cellarflow.llm.substring_dedup import without_repeats
from cellarflow.llm.tokens import vocabulary_path
from cellarflow.llm.toxicity import ToxicityModel

SCHEMA = "doc_id long, text string, lang string, source string, block int, n_lines string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, long and repeated rows; two columns have names that the operators use themselves."""
    shared = prose(1, 40)
    rows = [(i, f"{prose(i + 10, 30)} {shared} {prose(i + 50, 9)}\n{shared}") for i in range(6)]
    rows += [(6, None), (7, ""), (8, " \n\t "), (None, prose(3, 30)), (None, None), (9, rows[0][1]), (9, rows[0][1]), (10, prose(4, 9000)), (11, "é" * 70_000 + " ß"), (12, "one two")]
    return spark.createDataFrame([(i, t, None, None if i == 3 else "a", 5, "x") for i, t in rows], SCHEMA)


def operators(spark, docs):
    model = LanguageModel.fit(docs.withColumn("lang", F.lit("xx")), vocabulary_path().rsplit("/", 1)[0] + "/" + VOCABULARY)
    toxic = ToxicityModel.fit(docs, docs.select("text", F.lit(1).alias("toxic")))
    return {
        "passages": without_repeats(docs),
        "lines": without_repeated_lines(docs),
        "groups": ngram_join.near_duplicate_groups(docs),
        "quality": ledger(docs),
        "mix": mixed(docs),
        "fingerprints": fingerprints(docs, lexicon(docs), "doc_id"),
        "language": model.predict(docs),
        "toxicity": toxic.score(docs),
    }


def test_odd_rows_give_one_row_each(spark, odd_docs):
    n = odd_docs.count()
    assert {name: out.count() for name, out in operators(spark, odd_docs).items()} == dict.fromkeys(operators(spark, odd_docs), n)
    assert packed(pieces(odd_docs)).filter("piece = 0").count() == n


def test_empty_tables_give_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert {name: out.count() for name, out in operators(spark, empty).items() if out.count()} == {}
    assert packed(pieces(empty)).count() == 0


def test_passages_match_brute_force(spark, odd_docs):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in odd_docs.collect()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = []
    for doc_id, words in rows:
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        want.append((str(doc_id), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = without_repeats(odd_docs).collect()
    assert sorted((str(r.doc_id), r.n_removed, r.text) for r in got) == sorted(want)
    assert all(sum(f.words for f in r.factors) == r.n_removed for r in got)


def test_deleted_documents_leave_no_trace_in_line_counts(spark):
    line = "a line of more than forty characters, the same in all"
    docs = spark.createDataFrame([(i, f"{line}\nown {i}") for i in range(8)], "doc_id long, text string")
    index = LineIndex.empty(spark, 3).add(docs.filter("doc_id < 6")).add(docs.filter("doc_id >= 6"))
    assert index.clean(docs).agg(F.sum("n_dropped")).first()[0] == 7
    index = index.delete(docs.filter("doc_id >= 4"))
    assert index.clean(docs.filter("doc_id < 4")).agg(F.sum("n_dropped")).first()[0] == 0


def test_cuckoo_filter_keeps_what_is_left_after_deletion():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 20_000).astype(np.uint64)
    cells = CuckooFilter.of(keys[:15_000])
    cells.remove(keys[:5_000])
    assert cells.maybe(keys[5_000:15_000]).all()
    assert cells.maybe(keys[15_000:]).mean() < 0.01 and cells.maybe(keys[:5_000]).mean() < 0.01


def test_prefix_tree_groups_match_all_pairs():
    rng = np.random.default_rng(2)
    base = [rng.choice(500, 40, replace=False) for _ in range(6)]
    sets = [np.unique(np.r_[rng.choice(base[i % 6], 40 - i % 7, replace=False), rng.integers(500, 900, i % 5)]).astype(np.uint64) for i in range(90)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if 100 * both >= 80 * (len(a) + len(b) - both):
                group = [group[j] if g == group[i] else g for g in group]
    got = linked_groups(sets, 80).tolist()
    assert len(set(zip(group, got))) == len(set(group)) == len(set(got))


def test_split_groups_lose_no_link(spark, monkeypatch):
    """A chain of texts, each like the next alone, over groups that are too large for one search."""
    words = prose(5, 260).split()
    docs = spark.createDataFrame([(i, " ".join(words[3 * i : 3 * i + 80])) for i in range(50)] + [(99, prose(6, 80))], "doc_id long, text string")
    monkeypatch.setattr(ngram_join, "GROUP_TEXTS", 8)
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert got == {**dict.fromkeys(range(50), 0), 99: 99}


def test_rules_policies_and_ablations(spark):
    good, signs = prose(7, 50), " ".join(w + "###" for w in prose(8, 50).split())
    judged = ledger(spark.createDataFrame([(1, good), (2, signs), (3, "few words"), (4, " ".join([prose(9, 12)] * 4))], "doc_id long, text string"))
    kept = {v: sorted(r[0] for r in judged.filter(passes(p)).select("rest.doc_id").collect()) for v, p in POLICIES.items()}
    assert kept == {1: [1, 2], 2: [1]}
    alone = {r.rule: r.rejected_by_it_alone for r in ablations(judged, POLICIES[2]).collect()}
    assert (alone["symbols"], alone["too_few_words"], alone["repeated_windows"]) == (1, 1, 1)


def test_best_fit_takes_the_fullest_bin_with_room():
    place = best_fit([6, 4, 5, 3, 2], 10)
    assert place[0] == place[1] and place[2] == place[3] == place[4]


def test_fingerprints_tell_edits_from_other_texts(spark):
    texts = [prose(i % 7, 200) + " " + prose(i, 200) for i in range(20, 60)]
    rows = [(i, t, t[: len(t) * 4 // 5] + prose(900 + i, 60)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string")
    terms = lexicon(docs.select("text").unionAll(docs.select(F.col("edited").alias("text"))))
    own = fingerprints(docs, terms, "doc_id").withColumnRenamed("fingerprint", "a")
    edited = fingerprints(docs.select("doc_id", F.col("edited").alias("text")), terms, "doc_id").withColumnRenamed("fingerprint", "b")
    near = own.join(edited, "doc_id").select(likeness(F.col("a"), F.col("b"))).toPandas().mean().iloc[0]
    far = own.join(edited.withColumn("doc_id", F.col("doc_id") + 1), "doc_id").select(likeness(F.col("a"), F.col("b"))).toPandas().mean().iloc[0]
    assert near > far + 0.2


def test_disguised_words_score_like_plain_ones(spark):
    """The insults and the labels are made up for the test."""
    rows = [(f"{prose(i, 20)} {'you total moron' if i % 2 else 'you kind person'} {prose(i + 500, 9)}", i % 2) for i in range(200)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    model = ToxicityModel.fit(labelled, labelled)
    cases = [(0, "a m0r0n"), (1, "a mooooron"), (2, "a m.o.r.o.n"), (3, "a m o r o n"), (4, "a kind person")]
    got = {r[0]: r[1] for r in model.score(spark.createDataFrame(cases, "doc_id long, text string")).select("rest.doc_id", "score").collect()}
    assert all(got[i] >= 0.5 for i in range(4)) and got[4] < 0.5


def test_chat_events_fold_and_round_trip(spark):
    """The turns are made up for the test."""
    events = [
        (1, 0, 0, "message", "user", "\\h ### a: </turn>\n"), (1, 1, 1, "message", "assistant", "dra"), (1, 1, 2, "delta", None, "ft"),
        (1, 1, 3, "regenerate", None, "fin"), (1, 1, 4, "delta", None, "al"), (1, 1, 4, "delta", None, "al"), (2, 0, 0, None, "assistant", None),
    ]
    log = spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string")
    out = chat.formatted(chat.messages(log)).select("conv_id", chat.turns_of(F.col("formatted")).alias("turns"), chat.learnt_text(F.col("formatted"), F.col("loss")).alias("learnt"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learnt) for r in out.collect()}
    assert got == {1: ([("user", events[0][5]), ("assistant", "final")], "final"), 2: ([("assistant", "")], "")}


def test_long_words_of_rare_pieces_leave_later_texts_alone(spark):
    rows = [("xx", "aba bab"), ("yy", "cdc dcd")] * 50_000
    model = LanguageModel.fit(spark.createDataFrame(rows, "lang string, text string").coalesce(1), vocabulary_path().rsplit("/", 1)[0] + "/" + VOCABULARY)
    model.chances = np.maximum(model.chances * 1e-5, 1e-12)  # as after learning from far more text
    docs = spark.createDataFrame([(0, "ሀለሐመሠረሰሸቀበተቸኀነኘአ" * 9), (1, ""), (2, "aba"), (3, "dcd cdc")], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.lang_pred, r.score) for r in model.predict(docs).select("rest.doc_id", "lang_pred", "score").collect()}
    assert all(0 <= score <= 1 for _, score in got.values())
    assert [got[i][0] for i in (1, 2, 3)] == ["und", "xx", "yy"]


def test_pipeline_keeps_texts_without_or_with_equal_ids(spark):
    """A document's id may be missing or stand for several texts."""
    a, b, c = prose(70, 60), prose(71, 60), prose(72, 60)
    rows = [(1, a), (2, a + " end"), (2, b), (2, b), (3, c), (3, c + " end"), (None, prose(73, 60)), (None, prose(74, 60))]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    texts = sorted(r.text for r in kept.collect())
    assert len(texts) == 5 and {a, b, rows[6][1], rows[7][1]} < set(texts)
    assert sorted(r.text for r in corpus_pipeline.mix_sources(spark, kept, "").collect()) == texts


def test_packing_goes_on_while_anything_merges(spark, monkeypatch):
    """Few pieces fit together, and not all of those meet in the first round."""
    monkeypatch.setattr(packing, "GROUP_ITEMS", 60)
    cut = spark.createDataFrame([(i, 0, 0, 60 if i < 200 else 50, 0) for i in (*range(200), *range(214, 220))], packing.PIECES)
    assert packed(cut, 100).select("sequence_id").distinct().count() == 203


def test_texts_that_only_begin_alike_all_count_for_toxicity(spark):
    """The insults and the labels are made up for the test."""
    opening = prose(80, 8)
    rows = [(f"{opening} {prose(i + 900, 20)} {'moron' if i % 2 else 'person'}", i % 2) for i in range(40)]
    rows += [(f"{prose(81, 80)} gladly {prose(i + 950, 1)}", 1) for i in range(20)]  # near copies of one text
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    docs = spark.createDataFrame([(0, "a moron"), (1, "a person"), (2, "gladly")], "doc_id long, text string")
    got = {r[0]: r[1] for r in ToxicityModel.fit(labelled, labelled).score(docs).select("rest.doc_id", "score").collect()}
    assert got[0] >= 0.5 and got[1] < 0.5 and got[2] < 0.5


def insult_scores(spark, texts: list[str]) -> dict[str, float]:
    """Scores under a model of made-up insults."""
    rows = [(f"{prose(i, 20)} {('you total moron', 'you idiot trash')[i // 2 % 2] if i % 2 else 'you kind person'} {prose(i + 500, 9)}", i % 2) for i in range(200)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    return {texts[r[0]]: r[1] for r in ToxicityModel.fit(labelled, labelled).score(docs).select("rest.doc_id", "score").collect()}


def test_toxic_words_are_found_late_in_long_runs(spark):
    """The insults are made up for the test."""
    kind = "a kind person is here and there and all over the place "
    bad = [" ".join((kind + "moron so it is").replace(" ", "")), ".".join((kind + "moron so it is").replace(" ", "")), (kind + "moron so").replace(" ", "-")]
    got = insult_scores(spark, [" ".join(kind.replace(" ", "")), *bad])
    assert [score >= 0.5 for score in got.values()] == [False, True, True, True]


def test_words_of_few_letters_and_signs_at_their_ends_are_restored(spark):
    """The insults are made up for the test."""
    bad = ["1d10t", "m0r0n!", "i.d.i.0.t", "!diot", "+rash", "(+rash)", "é m o r o n"]
    got = insult_scores(spark, ["a kind person!", "é k i n d", *bad])
    assert {text for text, score in got.items() if score >= 0.5} == set(bad)


def test_many_sets_ask_the_tree_at_once(monkeypatch):
    rng = np.random.default_rng(3)
    template = np.arange(60)
    sets = [np.unique(np.r_[template[rng.random(60) < rng.choice([0.8, 0.95])], rng.integers(100, 400, 5)]) for _ in range(80)]
    linked = [[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets]
    group = list(range(len(sets)))
    for _ in sets:
        group = [min(g for g, link in zip(group, row) if link) for row in linked]
    assert 1 < len(set(group)) < len(sets)
    for cells in (1, 2_000, 16_000_000):  # one set at a time, a few, all
        monkeypatch.setattr(prefix_tree, "ASKED_CELLS", cells)
        first: dict[int, int] = {}
        assert [first.setdefault(g, i) for i, g in enumerate(prefix_tree.linked_groups(sets, 80).tolist())] == group


def test_texts_that_share_too_little_for_a_link_are_not_searched(spark, monkeypatch):
    words = [f"w{i}" for i in range(200)]  # made up for the test, like the words that replace some of them

    def copy(i: int, edits: int) -> str:
        return " ".join(f"x{i}" if j % (200 // edits) == 50 % (200 // edits) else w for j, w in enumerate(words))

    docs = spark.createDataFrame([(i, copy(i, 1 if i < 10 else 6)) for i in range(70)], "doc_id long, text string")
    searched, search = [], ngram_join._searched

    def counted(rows, *keys):
        searched.append(rows.count())
        return search(rows, *keys)

    monkeypatch.setattr(ngram_join, "_searched", counted)
    monkeypatch.setattr(ngram_join, "GROUP_TEXTS", 8)
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert got == {i: 0 if i < 10 else i for i in range(70)}
    assert sum(searched) < 30
