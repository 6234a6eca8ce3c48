"""I-Match fingerprints: hashes of a document's terms in randomised lexicons.

The lexicon has the terms within a band of inverse document frequency; common
words say little, and rare ones are often typing errors. It is dealt at random
into :data:`PARTS` smaller lexicons. A document's sorted distinct terms in each of
them are hashed to one part of its fingerprint, so an edit changes only the parts
whose lexicon has an edited term. So that long documents keep parts with few
terms, their lexicons are thinned at random, by half for each doubling of the
number of terms. Fingerprints have two neighbouring thinnings, to be comparable
where a document grew or shrank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.llm.tables import stored

PART_BITS = 5
PARTS = 1 << PART_BITS
#: Terms that at least one in 1000 documents has, and at most one in 4. No more than
#: 1000 times the mean number of distinct terms of a document can be in this band.
RAREST, COMMONEST = 1 / 1000, 1 / 4
TERMS = 32
#: A lexicon of up to so many terms (16 MB) goes to every executor; a larger one is joined by shuffling.
MOST_SENT = 1_000_000
_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def _terms(text: Column) -> Column:
    """Distinct hashed terms: words in lower case without punctuation at their ends."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\p{Punct}]*" + _SPACE + "[\\p{Punct}]*")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame) -> DataFrame:
    """The terms (``term``, a hash) within the band, counted over all documents."""
    n = docs.count()
    terms = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    return stored(terms.filter((F.col("count") >= max(2, n * RAREST)) & (F.col("count") <= max(2, n * COMMONEST))).select("term"), "lexicon")


def _thinned(terms: Column | str, level: Column) -> Column:
    """The terms that stay in lexicons halved ``level`` times: those whose hash ends in so many zero bits."""
    return F.filter(terms, lambda t: F.pmod(t, F.call_function("shiftleft", F.lit(1).cast("long"), level)) == 0)


def _parts(terms: Column) -> Column:
    """One mark for each lexicon with some of the sorted ``terms``: its number and a hash of its terms.

    The first bits of a term's hash tell its lexicon, so sorting brings the terms of a lexicon together.
    """

    def marked(s: Column) -> Column:
        mark = F.concat(F.lit("."), F.lpad(s["part"].cast("string"), 2, "0"), F.lpad(F.hex(s["hash"]), 16, "0").substr(11, 6))
        return F.concat(s["marks"], F.when(s["part"] >= 0, mark).otherwise(""))

    def with_term(s: Column, t: Column) -> Column:
        part = F.shiftrightunsigned(t, 64 - PART_BITS)
        same = part == s["part"]
        return F.struct(
            part.alias("part"),
            F.xxhash64(F.when(same, s["hash"]).otherwise(F.lit(0).cast("long")), t).alias("hash"),
            F.when(same, s["marks"]).otherwise(marked(s)).alias("marks"),
        )

    none = F.struct(F.lit(-1).cast("long").alias("part"), F.lit(0).cast("long").alias("hash"), F.lit("").alias("marks"))
    return F.aggregate(terms, none, with_term, marked)


def fingerprints(docs: DataFrame, terms: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``fingerprint`` of every row of ``docs``.

    Equal texts have equal fingerprints. A text without a term in the lexicon is
    known by the hash of all its terms. A null text is empty. Repeated rows stay
    apart.
    """
    own = docs.select(F.struct(*keep).alias("keep"), _terms(F.col("text")).alias("terms"), F.monotonically_increasing_id().alias("row"))
    level = F.greatest(F.lit(0), F.floor(F.log2(F.size("terms") / TERMS))).cast("int")
    whole = F.hex(F.xxhash64(F.sort_array("terms")))
    own = own.select("row", "keep", level.alias("level"), whole.alias("whole"), "terms")
    rows = own.select("row", "keep", "level", "whole", F.explode_outer(_thinned("terms", F.col("level"))).alias("term"))
    known = terms.withColumn("known", F.col("term"))
    if terms.count() <= MOST_SENT:
        known = F.broadcast(known)
    lists = rows.join(known, "term", "left").groupBy("row").agg(F.first("keep").alias("keep"), F.first("level").alias("level"), F.first("whole").alias("whole"), F.sort_array(F.collect_list("known")).alias("terms"))

    def parts(level: Column) -> Column:
        return F.concat(level.cast("string"), F.lit(":"), _parts(_thinned("terms", level)))

    found = F.concat(parts(F.col("level")), F.lit("|"), parts(F.col("level") + 1))
    return lists.select("keep.*", F.when(F.size("terms") > 0, found).otherwise(F.concat(F.lit("="), F.col("whole"))).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts among those that either fingerprint has, at a thinning that both have; 0 to 1."""

    def at(fingerprint: Column, i: int) -> Column:
        return F.split_part(fingerprint, F.lit("|"), F.lit(i))

    def share(x: Column, y: Column) -> Column:
        ours, theirs = (F.filter(F.split(F.split_part(z, F.lit(":"), F.lit(2)), "\\."), lambda m: m != "") for z in (x, y))
        lexicons = [F.transform(z, lambda m: m.substr(1, 2)) for z in (ours, theirs)]
        used, same = F.array_union(*lexicons), F.array_intersect(ours, theirs)
        comparable = F.split_part(x, F.lit(":"), F.lit(1)) == F.split_part(y, F.lit(":"), F.lit(1))
        return F.when(comparable & (F.size(used) > 0), F.size(same) / F.size(used))

    near = F.coalesce(share(at(a, 1), at(b, 1)), share(at(a, 1), at(b, 2)), share(at(a, 2), at(b, 1)), F.lit(0.0))
    return F.when(a == b, F.lit(1.0)).when(a.startswith("=") | b.startswith("="), F.lit(0.0)).otherwise(near)
