"""Chat transcripts rebuilt from event logs and written in a training template.

A log has the events of many conversations. ``message`` starts a message with its
text, ``delta`` adds to it, ``edit`` and ``regenerate`` replace it; later deltas
then add to the replacement. The last state counts. A turn is written as
``### role: text</turn>`` and a line feed; texts that hold the marks themselves are escaped
and come back unchanged from :func:`turns_of`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NAMED, END = "### ", ": ", "</turn>\n"
#: In texts and roles, each on the left is written as on the right. The backslash comes first
#: and is read back last, so no other pair can arise from a text.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"))
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"))
LEARNT = "assistant"


def _escaped(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, written in pairs:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, written in reversed(pairs):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and final ``text`` from events ``conv_id``, ``turn``, ``seq``, ``kind``, ``role``, ``text``.

    Events count in the order of ``seq``, at equal ``seq`` by kind and text; an
    event that was delivered twice counts once. Null texts are empty; a null kind
    is a message. The role is that of the message's last event that names one.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("message")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_set(event)).alias("log"))
    last = F.aggregate(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i).otherwise(0)), F.lit(0), lambda a, b: F.greatest(a, b))
    tail = F.slice("log", last + 1, F.size("log"))
    role = F.element_at(F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull()), -1)
    return log.select("conv_id", "turn", F.when(F.exists("log", lambda e: e["role"].isNotNull()), role).otherwise("").alias("role"), F.array_join(F.transform(tail, lambda e: e["text"]), "").alias("text"))


def formatted(turns: DataFrame) -> DataFrame:
    """``conv_id``, its transcript ``formatted``, and ``loss``, the character ranges (from 0) of the assistant's texts in it."""
    head = F.concat(F.lit(START), _escaped(F.col("role"), ROLE_ESCAPES), F.lit(NAMED))
    turn = F.struct("turn", head.alias("head"), _escaped(F.col("text")).alias("body"), (F.col("role") == LEARNT).alias("learnt"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,chars:int>>").alias("loss"))

    def step(done: Column, t: Column) -> Column:
        start, chars = done["at"] + F.length(t["head"]), F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), chars.alias("chars")))
        return F.struct((start + chars + len(END)).alias("at"), F.when(t["learnt"], F.concat(done["loss"], span)).otherwise(done["loss"]).alias("loss"))

    return whole.select("conv_id", written.alias("formatted"), F.aggregate("turns", empty, step, lambda done: done["loss"]).alias("loss"))


def turns_of(transcript: Column) -> Column:
    """The turns ``role``, ``text`` that a transcript was written from."""
    written = F.slice(F.split(transcript, END), 1, F.size(F.split(transcript, END)) - 1)

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, NAMED, 1)
        text = F.substring(turn, F.length(role) + len(NAMED) + 1, F.length(turn))
        return F.struct(unescaped(F.substring(role, F.lit(len(START) + 1), F.length(role)), ROLE_ESCAPES).alias("role"), unescaped(text).alias("text"))

    return F.transform(written, read)


def learnt_text(transcript: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before it was written."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(transcript, s["start"] + 1, s["chars"]))), "")
