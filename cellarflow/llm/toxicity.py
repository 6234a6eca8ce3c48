"""Toxicity of texts that may hide their words.

Words with digits or signs for letters, stretched letters or letters set apart
go through a noisy channel in reverse: each character may stand for several
letters or for none, and Viterbi decoding picks the likeliest word under a
character model of the corpus. The restored words are then scored. What makes a
word toxic is learnt from labelled texts: words and word beginnings that toxic
texts have and others don't.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.llm import blocks
from cellarflow.llm.ngram_join import text_groups
from cellarflow.llm.tables import stored
from cellarflow.llm.word_values import WordValues, spelled
from cellarflow.llm.words import Words, found, hash_ranges, split_words

#: Different labelled texts that a model is fitted on, about, where there are more; chosen by a hash of their text.
MOST_LABELLED = 50_000
#: Toxic texts that must share a word or beginning, and how many unseen ordinary texts are held against it.
LEAST_TOXIC = 5
DOUBT = 8
BEGINNINGS = (4, 5, 6, 8)

#: Letters that a sign may stand for in disguised text.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "¡": "i",
}
SILENT = ".-_*~'`^,:;/\\"

_EDGE = np.zeros(256, dtype=bool)
_EDGE[list(b".,;:!?\"'()[]{}<>#%&*+-=/\\|_~`^")] = True
#: Signs that stand for no letter; at the ends of a word they change nothing.
_IDLE = _EDGE.copy()
_IDLE[[ord(x) for x in STANDS_FOR if x.isascii()]] = False
_MARKS = "".join(x for x in map(chr, np.flatnonzero(_EDGE & ~_IDLE)))
#: Bytes that letters consist of; 0xC2 and 0xE2 begin signs such as the pound, the euro and curly quotes.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True
_LETTER[[0xC2, 0xE2]] = False
#: Bytes of a character, by its first one.
_BYTES = np.repeat([1, 2, 3, 4], [192, 32, 16, 16])
N_CODES = 27


def _codes(data: np.ndarray) -> np.ndarray:
    """1-26 for a-z and 0 for all else, among that the edge of a word."""
    return np.where((data >= 97) & (data <= 122), data.astype(np.int64) - 96, 0)


def letter_counts(docs: DataFrame) -> DataFrame:
    """``triple`` and ``n``: three letters in a row, counted over the distinct words of all batches."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_CODES**3, dtype=np.int64)
        for part in blocks.slices(batches):
            words = split_words(part["text"], lower=True)
            _, first = np.unique(words.hashes, return_index=True)
            codes = _codes(spelled(words, first, b"  ")[0])
            total += np.bincount(codes[:-2] * N_CODES**2 + codes[1:-1] * N_CODES + codes[2:], minlength=N_CODES**3) if len(codes) > 2 else 0
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total), pa.int32()), pa.array(total[total > 0])], names=["triple", "n"])

    return docs.select("text").mapInArrow(counted, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n"))


class Restorer:
    """Viterbi decoding of disguised words under a model of letter triples."""

    def __init__(self, counts: np.ndarray):
        smooth = counts.reshape(N_CODES, N_CODES, N_CODES) + 0.1
        self.cost = (-np.log(smooth / smooth.sum(axis=2, keepdims=True))).tolist()

    def restore(self, word: str) -> list[str]:
        """What each character of ``word`` most likely stands for: a letter in lower case, or nothing."""
        best = {(0, 0): (0.0, None)}  # by the last two letters; a reading is a chain of (reading before, letter)
        before = ""
        for char in word:
            options = [(c, 0.0 if c == char else 0.5) for c in ([char] if char.isalpha() else []) + list(STANDS_FOR.get(char, ""))]
            # A sign may be noise, and so may a letter that only repeats the one before it.
            silent = 0.3 if char in SILENT else 0.7 if char == before else 12.0 if not char.isalpha() else None
            new: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, read) in best.items():
                if silent is not None:
                    self._keep(new, (a, b), cost + silent, (read, ""))
                for letter, extra in options:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                    self._keep(new, (b, code), cost + extra + self.cost[a][b][code], (read, letter))
            best, before = new, char
        read, out = min(((cost + self.cost[a][b][0], read) for (a, b), (cost, read) in best.items()), key=lambda x: x[0])[1], []
        while read:
            read, letter = read
            out.append(letter)
        return out[::-1]

    @staticmethod
    def _keep(states: dict, state: tuple[int, int], cost: float, read: tuple) -> None:
        if state not in states or states[state][0] > cost:
            states[state] = (cost, read)


def _trimmed(data: np.ndarray, at: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's range without ``signs`` at its ends."""
    core = np.flatnonzero(~signs[data])
    low, high = np.searchsorted(core, at[:-1]), np.searchsorted(core, at[1:])
    some = high > low
    start, end = at[:-1].copy(), at[:-1].copy()
    start[some], end[some] = core[low[some]], core[high[some] - 1] + 1
    return start, end


def _cores(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen words' bytes in lower case, and each one's range without signs at its ends."""
    data, at = spelled(words, chosen)
    return data, *_trimmed(data, at, _EDGE)


def _features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Hashes of words and of their beginnings; a shorter word stands for its own beginning."""
    return [hash_ranges(data, start, end), *(hash_ranges(data, start, np.minimum(end, start + n)) for n in BEGINNINGS)]


def _disguised(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Words that may read otherwise than they are written: with a sign or digit, or with a letter twice in a row."""
    letter = np.r_[0, np.cumsum(_LETTER[data])]
    same = np.r_[0, 0, np.cumsum((data[1:] == data[:-1]) & (data[1:] < 128))][: len(data) + 1]
    twice = (end > start) & (same[end] > same[np.minimum(start + 1, end)])
    return np.flatnonzero((letter[end] - letter[start] < end - start) | twice)


def _starts(word: str) -> list[int]:
    """Where words may start: at the first character, after marks at the beginning, and after each sign that sets letters apart."""
    marks = len(word) - len(word.lstrip(_MARKS))
    return [i for i in range(len(word)) if i <= marks or word[i - 1] in SILENT]


def _spaced(words: Words) -> list[tuple[int, str]]:
    """Runs of four or more single characters in one text, as (first word, joined characters)."""
    single = words.end - words.start == _BYTES[words.data[words.start]]
    text = np.repeat(np.arange(len(words.bounds) - 1), words.counts())
    edges = np.r_[0, np.flatnonzero((single[1:] != single[:-1]) | (text[1:] != text[:-1])) + 1, len(single)]
    runs = [(a, b) for a, b in zip(edges[:-1], edges[1:]) if b - a >= 4 and single[a]]
    return [(a, "".join(words.data[words.start[a] : words.end[b - 1]].tobytes().decode().split()).lower()) for a, b in runs]


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """``text`` and ``toxic`` of about ``most`` different texts of ``docs`` with a label, or of all if there are fewer.

    Texts are chosen by their hash, from ids and hashes alone; only the chosen
    ones are then fetched, by a list of their ids that is as short as the bound.
    """
    hashed = docs.filter("text is not null").withColumn("hash", F.xxhash64("text"))
    known = hashed.select("doc_id", "hash").join(labels.filter("toxic is not null").select("doc_id", "toxic"), "doc_id")
    known = stored(known.groupBy("hash", "toxic").agg(F.min("doc_id").alias("doc_id")), "labelled-ids")
    share = int(min(1.0, most / max(1, known.count())) * (1 << 20))
    chosen = known.filter(F.pmod(F.xxhash64("hash"), F.lit(1 << 20)) < share)
    return hashed.join(F.broadcast(chosen), ["doc_id", "hash"]).select("text", "toxic")


class ToxicityModel:
    """Toxic words and beginnings with their weights, and the letter model that restores disguised ones."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, letters: np.ndarray, longest: int):
        order = np.argsort(hashes)
        self.hashes, self.weights, self.letters, self.longest = hashes[order], weights[order], letters, longest

    @classmethod
    def fit(cls, docs: DataFrame, labelled: DataFrame) -> ToxicityModel:
        """Learn letters from all ``docs`` and words from ``labelled`` rows of ``text`` and ``toxic``.

        Near duplicates with the same label count once, or all words of a text that was often copied would weigh like its own.
        """
        triples = letter_counts(docs).toPandas()
        letters = np.zeros(N_CODES**3)
        letters[triples["triple"]] = triples["n"]
        known = labelled.filter("toxic is not null and text is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
        known = stored(known.withColumn("hash", F.xxhash64("text")).dropDuplicates(["hash", "toxic"]), "labelled")
        groups = text_groups(known.select(F.col("hash").alias("doc_id"), "text")).select(F.col("doc_id").alias("hash"), "label")
        first = known.select("hash", "toxic").join(groups, "hash").groupBy("label", "toxic").agg(F.min("hash").alias("hash"))
        known = known.join(first, ["hash", "toxic"], "left_semi")

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in blocks.slices(batches):
                words = split_words(part["text"], lower=True)
                text = np.repeat(np.arange(part.num_rows), words.counts())
                _, first = np.unique(words.hashes ^ (text.astype(np.uint64) << np.uint64(40)), return_index=True)
                first.sort()
                data, start, end = _cores(words, first)
                sizes = [end - start, *(np.minimum(end - start, n) for n in BEGINNINGS)]
                rows = np.unique(np.concatenate([np.stack([f, text[first].astype(np.uint64), n.astype(np.uint64)], axis=1) for f, n in zip(_features(data, start, end), sizes)]), axis=0)
                hashes, one, where = np.unique(rows[:, 0], return_index=True, return_inverse=True)
                toxic = part["toxic"].to_numpy()[rows[:, 1].astype(np.int64)]
                n_toxic = np.bincount(where, weights=toxic, minlength=len(hashes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.astype(np.int64)), pa.array(n_toxic), pa.array(np.bincount(where) - n_toxic), pa.array(rows[one, 2].astype(np.int64))], names=["feature", "n_toxic", "n_other", "size"])

        seen = known.select("text", "toxic").mapInArrow(counted, "feature long, n_toxic long, n_other long, size long").groupBy("feature").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_other").alias("n_other"), F.max("size").alias("size"))
        toxic = seen.filter((F.col("n_toxic") >= LEAST_TOXIC) & (F.col("n_toxic") > F.col("n_other"))).toPandas()
        weights = toxic["n_toxic"] / (toxic["n_toxic"] + toxic["n_other"] + DOUBT)
        return cls(toxic["feature"].to_numpy(np.int64).astype(np.uint64), weights.to_numpy(float), letters, int(toxic["size"].max()) if len(toxic) else 0)

    def _weigh(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = np.zeros(len(start))
        for own in _features(data, start, end) if len(self.hashes) else []:
            hit = found(own, self.hashes)
            out[hit] = np.maximum(out[hit], self.weights[np.searchsorted(self.hashes, own[hit])])
        return out

    def _weigh_read(self, read: list[tuple[list[str], list[int], int]]) -> np.ndarray:
        """The greatest weight in each reading: its characters' letters, where words may start, and where marks at its end begin."""
        parts, spans, at = [], [], 0
        for i, (letters, starts, marks) in enumerate(read):
            raw = [x.encode() for x in letters]
            place = list(accumulate(map(len, raw), initial=at))
            parts.append(b"".join(raw))
            spans += [(i, place[s], place[-1], place[marks]) for s in starts]
            at = place[-1]
        out, data = np.zeros(len(read)), np.frombuffer(b"".join(parts), dtype=np.uint8)
        of, start, end, before_marks = np.array(spans, dtype=np.int64).reshape(-1, 4).T
        for stop in (end, before_marks):
            some = stop > start
            # What is longer than any toxic word is none, so one more byte than that is enough.
            np.maximum.at(out, of[some], self._weigh(data, start[some], np.minimum(stop, start + max(self.longest, *BEGINNINGS) + 1)[some]))
        return out

    def score(self, docs: DataFrame) -> DataFrame:
        """``rest`` (all columns but the text), ``text`` and ``score``, 0 to 1; a text without words has 0."""
        docs = blocks.carried(docs).select("rest", "text")
        model = self

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            restorer = Restorer(model.letters)

            def weigh(words: Words, chosen: np.ndarray) -> np.ndarray:
                data, at = spelled(words, chosen)
                out = model._weigh(data, *_trimmed(data, at, _EDGE))
                start, end = _trimmed(data, at, _IDLE)
                odd = _disguised(data, start, end)
                written = [data[a:b].tobytes().decode(errors="ignore") for a, b in zip(start[odd], end[odd])]
                out[odd] = np.maximum(out[odd], model._weigh_read([(restorer.restore(x), _starts(x), len(x.rstrip(_MARKS))) for x in written]))
                return out[:, None]

            values = WordValues(1, weigh)
            for part in blocks.slices(batches):
                words = split_words(part["text"], lower=True)
                weight = values.of(words)[:, 0]
                runs = _spaced(words)
                # A toxic word may start anywhere in letters set apart.
                first = [x for x, _ in runs]
                weight[first] = np.maximum(weight[first], model._weigh_read([(restorer.restore(x), range(len(x)), len(x)) for _, x in runs])) if runs else 0
                out, some = np.zeros(part.num_rows), words.counts() > 0
                if some.any():
                    out[some] = np.maximum.reduceat(weight, words.bounds[:-1][some])
                yield pa.RecordBatch.from_arrays([part["rest"], part["text"], pa.array(out)], names=["rest", "text", "score"])

        return docs.mapInArrow(scored, docs.select("rest", "text").schema.add("score", "double"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = ToxicityModel.fit(docs, labelled_texts(docs, labels.filter(~held_out)))
    out = model.score(docs).select(F.col("rest.doc_id").alias("doc_id"), "score")
    return out.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
