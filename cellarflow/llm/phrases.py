"""Phrases whose words stand together more often than chance would have it.

Every place where a phrase may start is a suffix: its next words, as far as they
stay in one piece of text. First the pairs of leading words are counted over the
corpus, and only suffixes with a frequent pair go on, each as far as all its pairs
are frequent. They are routed by their leading pair, so that all suffixes of a
phrase meet, and sorted word by word in three ways: less than a pivot, equal,
greater. The number of suffixes that are equal so far is the count of a phrase,
and a part with too few of them is abandoned unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarflow.llm import blocks
from cellarflow.llm.tables import stored
from cellarflow.llm.word_values import spelled
from cellarflow.llm.words import Words, found, hash_ranges, mix, text_bytes, window_hashes

MIN_COUNT = 100
MOST_WORDS = 5
TOP = 2000
#: A phrase gives way to a longer one that has at least this share of its occurrences, in percent.
ABSORBED = 100
#: Suffixes of one leading pair that are sorted in one task; those of commoner pairs are added up by phrase.
MOST_SORTED = 1 << 20
UNKNOWN = "und"

SUFFIXES = "shard int, suffixes binary, times binary"
COUNTED = "words array<long>, a long"
_NO_SHARD = -1

_BLANK, _BREAK = np.zeros((2, 256), dtype=bool)
_BLANK[[0x20, 0x09]] = True
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


def phrase_words(docs: pa.Table | pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Words with their hashes, which depend on the text's language, and the piece of text that each is in."""
    data, offsets = text_bytes(docs["text"])
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_BLANK[data] | _BREAK[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    bounds = np.searchsorted(start, offsets)
    names, at = text_bytes(docs["lang"])
    language = hash_ranges(names, at[:-1], at[1:])
    hashes = mix(hash_ranges(data, start, end, lower=True) ^ np.repeat(language, np.diff(bounds)))
    return Words(data, offsets, start, end, bounds, hashes), np.cumsum(_BREAK[data])[start]


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, its ``hash`` and ``n`` for every word in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks.slices(batches):
            words, _ = phrase_words(part)
            hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            data, at = spelled(words, first)
            names = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
            rows = np.searchsorted(words.bounds, first, side="right") - 1
            yield pa.RecordBatch.from_arrays([part["lang"].take(pa.array(rows)), names, pa.array(hashes.view(np.int64)), pa.array(n)], names=["lang", "word", "hash", "n"])

    return docs.select("text", "lang").mapInArrow(count, "lang string, word string, hash long, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def _pairs(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of a block's words, those of each word with the next one, and whether both are in one piece."""
    words, piece = phrase_words(docs)
    return words.hashes, window_hashes(words.hashes, 2), piece[1:] == piece[:-1]


def _count_pairs(docs: pa.Table, n_shards: int) -> pa.Table:
    _, pairs, joined = _pairs(docs)
    return blocks.parts(docs["block"][0].as_py(), pairs[joined[: len(pairs)]], n_shards)


def _suffixes(docs: pa.Table, side: pa.Table, most_words: int, n_shards: int, most_sorted: int) -> pa.Table:
    """A block's distinct suffixes and how often each occurs, by the shard of their leading pair."""
    frequent, times = blocks.told(side)
    rows: list[tuple[int, bytes, bytes]] = []
    if docs.num_rows and len(frequent):
        hashes, pairs, joined = _pairs(docs)
        often = joined & found(pairs, frequent)
        at = np.flatnonzero(often)
        often = np.r_[often, np.zeros(most_words, dtype=bool)]
        hashes = np.r_[hashes, np.zeros(most_words, dtype=np.uint64)]
        columns, going = [hashes[at], hashes[at + 1]], np.ones(len(at), dtype=bool)
        for i in range(1, most_words - 1):
            going = going & often[at + i]
            columns.append(np.where(going, hashes[at + i + 1], 0).astype(np.uint64))
        whole = columns[0]
        for column in columns[1:]:
            whole = mix(whole) + column
        _, first, n = np.unique(whole, return_index=True, return_counts=True)
        leading = pairs[at[first]]
        order = np.lexsort((whole[first], leading))
        common = times[np.searchsorted(frequent, leading[order])] > most_sorted
        table = np.stack(columns)[:, first]
        for own, in_shards in ((order[~common], True), (order[common], False)):
            cuts = blocks.by_shard(leading[own], n_shards) if in_shards else [(_NO_SHARD, 0, len(own))][: len(own)]
            rows += [(shard, table[:, own[a:b]].tobytes(), n[own[a:b]].astype(np.uint32).tobytes()) for shard, a, b in cuts]
    return pa.table([pa.array([x[i] for x in rows], pa.binary() if i else pa.int32()) for i in range(3)], names=["shard", "suffixes", "times"])


def equal_suffixes(suffixes: np.ndarray, times: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Every run of 2 or more words that at least ``least`` of the suffixes start with, and how many do.

    ``suffixes`` has a row for each word place; 0 is no word.
    """
    parts = [(np.arange(suffixes.shape[1]), 0)]
    while parts:
        at, depth = parts.pop()
        if not len(at) or times[at].sum() < least:
            continue
        words = suffixes[depth, at]
        pivot = words[len(words) // 2]
        equal = at[words == pivot]
        parts += [(at[words < pivot], depth), (at[words > pivot], depth)]
        total = int(times[equal].sum())
        if pivot and total >= least:
            if depth:
                yield suffixes[: depth + 1, equal[0]], total
            if depth + 1 < len(suffixes):
                parts.append((equal, depth + 1))


def _unpacked(rows: pa.Table | pa.RecordBatch, most_words: int) -> tuple[np.ndarray, np.ndarray]:
    tables = [np.frombuffer(x.as_py(), dtype=np.uint64).reshape(most_words, -1) for x in rows["suffixes"]]
    return np.concatenate(tables, axis=1), np.concatenate([np.frombuffer(x.as_py(), dtype=np.uint32) for x in rows["times"]]).astype(np.int64)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, most_words: int = MOST_WORDS, most_sorted: int = MOST_SORTED) -> DataFrame:
    """``words`` (hashes) and ``a``, the count, of all phrases of 2 to ``most_words`` words with ``min_count`` occurrences."""
    n = blocks.block_count(docs)
    dealt = blocks.dealt(docs, n, "doc_id", "text").select("text", "lang", "block")
    pairs = blocks.shared(blocks.each_block(dealt, partial(_count_pairs, n_shards=n), blocks.PARTS), min_count)
    listed = stored(blocks.each_block_with(dealt, pairs, partial(_suffixes, most_words=most_words, n_shards=n, most_sorted=most_sorted), SUFFIXES), "suffixes")

    def sort(shard: pa.Table) -> pa.Table:
        counted = list(equal_suffixes(*_unpacked(shard, most_words), min_count))
        return pa.table({"words": pa.array([x.view(np.int64).tolist() for x, _ in counted], pa.list_(pa.int64())), "a": pa.array([a for _, a in counted], pa.int64())})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                suffixes, times = _unpacked(batch.slice(i, 1), most_words)
                words = pa.ListArray.from_arrays(pa.array(np.arange(len(times) + 1) * most_words, pa.int32()), pa.array(suffixes.T.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([words, pa.array(times)], names=["words", "a"])

    sorted_ = listed.filter(F.col("shard") != _NO_SHARD).groupBy("shard").applyInArrow(sort, COUNTED)
    common = listed.filter(F.col("shard") == _NO_SHARD).select("suffixes", "times").mapInArrow(unpack, COUNTED)
    starts = F.explode(F.expr(f"transform(sequence(2, {most_words}), n -> slice(words, 1, n))"))
    common = common.groupBy("words").agg(F.sum("a").alias("a")).select(starts.alias("words"), "a").filter("element_at(words, -1) != 0")
    return sorted_.unionByName(common.groupBy("words").agg(F.sum("a").alias("a")).filter(F.col("a") >= min_count))


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, most_words: int = MOST_WORDS, absorbed: int = ABSORBED, most_sorted: int = MOST_SORTED) -> DataFrame:
    """Each language's ``top`` phrases by ``score``, from 1 on by ``rank``.

    Texts are lower-cased (A-Z) and split into pieces at punctuation and line
    breaks; a phrase lies in one piece. ``a`` counts the phrase, ``n`` all words of
    its language. Cut in two, its parts occur ``l`` and ``r`` times, and it scores
    1000 a n / (l r), rounded down, at the cut where that is least (the first of
    equal ones). Phrases inside a longer one that has ``absorbed`` percent of their
    count are left out. Needs ``doc_id``, ``text`` and ``lang``; other columns are
    ignored. A null text is empty, a null language is ``und``. Repeated rows
    count like others. A table without frequent phrases gives an empty one.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    words = stored(word_counts(docs), "words")
    common = words.filter(F.col("n") >= min_count)
    counted = frequent_phrases(docs, min_count, most_words, most_sorted)
    each = counted.select("words", "a", F.posexplode("words").alias("place", "hash")).join(common.select("hash", "word", "lang"), "hash")
    named = each.groupBy("words", "a", "lang").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("own"))
    phrases = stored(named.select("lang", F.col("own.word").alias("own"), F.array_join("own.word", " ").alias("phrase"), "a"), "phrases")

    joined = lambda start, n: F.array_join(F.slice("own", start, n), " ")
    size = F.size("own")
    inner = phrases.filter(size > 2).select("lang", F.explode(F.array(joined(1, size - 1), joined(2, size - 1))).alias("phrase"), F.col("a").alias("longer"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))

    parts = phrases.select("lang", "phrase", "a").unionByName(common.select("lang", F.col("word").alias("phrase"), F.col("n").alias("a")))
    cut = kept.select("lang", "phrase", "a", "own", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", joined(1, F.col("k")).alias("first"), joined(F.col("k") + 1, size - F.col("k")).alias("rest"))
    cut = cut.join(parts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    cut = cut.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
    score = F.expr("cast((cast(a as decimal(18,0)) * cast(n as decimal(18,0)) * 1000) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0))) as long)")
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    # The best of each part first, so that no task sorts all phrases of a language.
    near = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("place") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
