"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for each piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, each the
product of its pieces; a forward pass over the word adds them up. A text has the
language under which its words are likeliest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cellarflow.llm import blocks
from cellarflow.llm.word_values import WordValues, spelled
from cellarflow.llm.words import Words, mix, split_words

VOCABULARY = "piece_bpe_32k.model"
#: Bytes after which the forward sums are scaled up again; they would get too small for a float.
RESCALED = 10
SMOOTHING = 0.5
UNKNOWN = "und"
_BASE = np.uint64(0x100000001B3)


def _grown(hashes: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return hashes * _BASE + byte.astype(np.uint64) + np.uint64(1)


@cache
def _pieces(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Hashes of the vocabulary's pieces in ascending order, their numbers, which leading bits they have, and the bytes of the longest.

    All single bytes are pieces, so every word has a segmentation.
    """
    model = SentencePieceProcessor(model_file=path)
    spelled = {bytes([i]) for i in range(256)}
    spelled |= {model.id_to_piece(i).replace("▁", " ").lower().encode() for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_byte(i)}
    hashes = []
    for piece in sorted(spelled):
        value = np.zeros(1, dtype=np.uint64)
        for byte in piece:
            value = _grown(value, np.array([byte]))
        hashes.append(mix(value)[0])
    hashes = np.array(hashes, dtype=np.uint64)
    order = np.argsort(hashes)
    leading = np.zeros(1 << 22, dtype=bool)
    leading[hashes >> np.uint64(42)] = True
    return hashes[order], order, leading, max(map(len, spelled))


def _lattice(data: np.ndarray, starts: np.ndarray, path: str) -> dict[int, np.ndarray]:
    """By number of bytes: the piece that starts at each byte and ends in the same word, or -1."""
    hashes, numbers, leading, longest = _pieces(path)
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(data))
    out, value, inside = {}, np.zeros(len(data), dtype=np.uint64), np.arange(len(data))
    for n in range(longest):
        inside = inside[left[inside] > n]
        if not len(inside):
            break
        value[inside] = _grown(value[inside], data[inside + n])
        own = mix(value[inside])
        some = np.flatnonzero(leading[own >> np.uint64(42)])
        at = np.minimum(np.searchsorted(hashes, own[some]), len(hashes) - 1)
        hit = hashes[at] == own[some]
        if hit.any():
            out[n + 1] = np.full(len(data), -1, dtype=np.int32)
            out[n + 1][inside[some[hit]]] = numbers[at[hit]]
    return out


def piece_counts(docs: DataFrame, path: str) -> DataFrame:
    """``lang``, ``piece`` and ``n``: in how many words of a language's texts each piece occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_pieces, totals = len(_pieces(path)[0]), {}
        for batch in blocks.slices(batches):
            table = pa.Table.from_batches([batch])
            for lang in pa.compute.unique(table["lang"]).to_pylist():
                words = split_words(table.filter(pa.compute.equal(table["lang"], lang))["text"], lower=True)
                _, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
                data, starts = spelled(words, first, b" ")
                lattice = _lattice(data, starts, path)
                weight = np.repeat(times, np.diff(starts))
                for row in lattice.values():
                    totals.setdefault(lang, np.zeros(n_pieces))
                    totals[lang] += np.bincount(row[row >= 0], weights=weight[row >= 0], minlength=n_pieces)
        for lang, total in totals.items():
            piece = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(piece), pa.string()), pa.array(piece, pa.int32()), pa.array(total[piece].astype(np.int64))], names=["lang", "piece", "n"])

    counts = docs.select("lang", "text").mapInArrow(counted, "lang string, piece int, n long")
    return counts.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Piece probabilities by language."""

    def __init__(self, langs: list[str], chances: np.ndarray, path: str):
        self.langs, self.chances, self.path = langs, chances, path

    @classmethod
    def fit(cls, docs: DataFrame, path: str) -> LanguageModel:
        """Learn from ``text`` and ``lang``; rows without either are left out. The model is as large as the vocabulary, for each language."""
        rows = piece_counts(docs.filter("lang is not null and text is not null"), path).toPandas()
        langs = sorted(rows["lang"].unique())
        counts = np.full((len(_pieces(path)[0]), len(langs)), SMOOTHING)
        counts[rows["piece"], np.searchsorted(langs, rows["lang"])] += rows["n"]
        return cls(langs, counts / counts.sum(axis=0), path)

    def word_scores(self, words: Words, chosen: np.ndarray) -> np.ndarray:
        """Log probability of each chosen word in each language, over all its segmentations.

        The pass goes over all words at once, byte by byte, and keeps the sums of as many bytes back as the longest piece has.
        """
        data, starts = spelled(words, chosen, b" ")
        lattice = _lattice(data, starts, self.path)
        kept = max(lattice, default=0) + 1
        size = np.diff(starts)
        order = np.argsort(-size, kind="stable")
        first = starts[:-1][order]
        sums = np.zeros((kept, len(order), len(self.langs)))
        sums[0] = 1
        scale, total = np.zeros((2, len(order), len(self.langs)))
        longer = len(order) - np.searchsorted(np.sort(size), np.arange(size.max(initial=0) + 2))  # words of at least so many bytes
        for end in range(1, len(longer) - 1):
            n, latest = longer[end], sums[end % kept]
            latest[:n] = 0
            for length, pieces in lattice.items():
                if length > end:
                    break
                piece = pieces[first[:n] + end - length]
                some = np.flatnonzero(piece >= 0)
                latest[some] += sums[(end - length) % kept, some] * self.chances[piece[some]]
            done = slice(longer[end + 1], n)
            total[done] = np.log(latest[done]) + scale[done]
            if end % RESCALED == 0:
                by = latest[:n].copy()
                sums[:, :n] = np.minimum(sums[:, :n] / by, 1e250)
                scale[:n] += np.log(by)
        out = np.empty_like(total)
        out[order] = total
        return out

    def predict(self, docs: DataFrame) -> DataFrame:
        """``rest`` (all columns but the text), ``text``, ``lang_pred`` and ``score``, the language's share of the probability.

        A text that is null or has no letter is ``und`` with score 0, as is every text where nothing was learnt.
        """
        docs = blocks.carried(docs).select("rest", "text", F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("letters"))
        model, names = self, np.array([*self.langs, UNKNOWN], dtype=object)

        def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            values = WordValues(len(model.langs), model.word_scores)
            for part in blocks.slices(batches):
                best, score = np.full(part.num_rows, len(model.langs)), np.zeros(part.num_rows)
                if model.langs:
                    words = split_words(part["text"], lower=True)
                    total, some = np.zeros((part.num_rows, len(model.langs))), words.counts() > 0
                    if some.any():
                        total[some] = np.add.reduceat(values.of(words), words.bounds[:-1][some])
                    share = np.exp(total - total.max(axis=1, keepdims=True))
                    known = part["letters"].to_numpy(zero_copy_only=False)
                    best, score = np.where(known, total.argmax(axis=1), best), np.where(known, 1 / share.sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([part["rest"], part["text"], pa.array(names[best], pa.string()), pa.array(score)], names=["rest", "text", "lang_pred", "score"])

        return docs.mapInArrow(predicted, docs.select("rest", "text").schema.add("lang_pred", "string").add("score", "double"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = LanguageModel.fit(docs.filter(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    out = model.predict(docs.select("doc_id", "text")).select(F.col("rest.doc_id").alias("doc_id"), "lang_pred", "score")
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
