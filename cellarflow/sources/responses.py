"""Rows from the source system's JSON query responses.

A response is an object whose ``records`` list holds the rows; each row leads
with a metadata object. Files hold any number of responses, also several on one
line. Every response is first cut into the text of its records, so that a
response that breaks off costs only the record in which it does. A record is then
typed field by field. One that can't be read, or has a value of the wrong type,
keeps its text and goes to the quarantine; every record is in one of the two
tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cellarflow.sources.schemas import SOURCES
from cellarflow.sources.source_fields import SOURCE_FIELDS

LOADED, WRONG_TYPE, CUT_OFF = "loaded", "wrong_type", "cut_off"
METADATA = "attributes"

# A quote inside a JSON text is escaped, so these can't match inside one.
_RESPONSE_START = r'(?=\{[^{}\[\]]*"records"\s*:\s*\[)'
_RECORD_START = r"(?<=[\[,])\s*(?=\{)"


@dataclass
class Responses:
    """All records of one entity's responses: ``record_id``, ``status``, the typed ``row``, and the ``raw`` text where that isn't loaded."""

    name: str
    records: DataFrame

    def rows(self) -> DataFrame:
        """The loaded rows under the table's column names and types."""
        return self.records.where(F.col("status") == LOADED).select("row.*")

    def quarantine(self) -> DataFrame:
        """Each record that isn't loaded: its id where it can be read, what is wrong, and its text."""
        return self.records.where(F.col("status") != LOADED).select(F.lit(self.name).alias("source"), "record_id", "status", "raw")


def record_texts(text: Column) -> Column:
    """The text of every record in some responses; what is no response is one text of its own."""

    def of_response(response: Column) -> Column:
        whole = F.from_json(response, "records array<string>, broken string", {"columnNameOfCorruptRecord": "broken"})
        pieces = F.split(response, _RECORD_START)
        cut = F.when(F.size(pieces) > 1, F.slice(pieces, 2, F.size(pieces) - 1)).otherwise(pieces)
        return F.coalesce(F.when(whole["broken"].isNull(), whole["records"]), F.transform(cut, lambda x: F.regexp_replace(x, r"[\s,]+$", "")))

    responses = F.filter(F.split(text, _RESPONSE_START), lambda x: F.trim(x) != "")
    return F.flatten(F.transform(responses, of_response))


def read_responses(spark: SparkSession, path: str, name: str, fields: dict[str, str] | None = None, multiline: bool = False) -> Responses:
    """Read the responses under ``path`` as records of the table ``name``.

    ``fields`` gives the source's name of each column. Fields are found by name,
    unknown ones are ignored, and one that a record lacks is null. With
    ``multiline``, responses may run over several lines; each file is then read
    by one task.
    """
    fields = fields or SOURCE_FIELDS[name]
    schema = StructType([f for f in SOURCES[name].fields if f.name != METADATA])
    key = schema[0].name
    as_text = StructType([*(StructField(fields[f.name], StringType()) for f in schema), StructField("_broken", StringType())])
    texts = spark.read.text(path, wholetext=multiline).select(F.explode(record_texts(F.col("value"))).alias("raw"))
    read = texts.withColumn("own", F.from_json("raw", as_text, {"columnNameOfCorruptRecord": "_broken"}))
    text = {f.name: F.col(f"own.`{fields[f.name]}`") for f in schema}
    typed = {f.name: text[f.name].try_cast(f.dataType) for f in schema}
    wrong = F.exists(F.array(*(typed[c].isNull() & text[c].isNotNull() for c in typed)), lambda x: x)
    status = F.when(F.col("own").isNull() | F.col("own._broken").isNotNull(), CUT_OFF).when(wrong, WRONG_TYPE).otherwise(LOADED)
    found = F.regexp_extract("raw", rf'"{fields[key]}"\s*:\s*"?([^",{{}}]+)"?\s*[,}}]', 1)
    records = read.select(
        F.coalesce(typed[key], found.try_cast(schema[0].dataType)).alias("record_id"),
        status.alias("status"),
        F.struct(*(typed[c].alias(c) for c in typed)).alias("row"),
        F.when(status != LOADED, F.col("raw")).alias("raw"),
    )
    return Responses(name, records)


def load_responses(spark: SparkSession, folder: str, names: Iterable[str], save: Callable[[str, DataFrame], DataFrame]) -> dict[str, Responses]:
    """Read ``<name>.json`` in ``folder`` for every name, parse each record once and store what came of it.

    ``save`` stores a table under a name and returns it as stored. Records that
    can't be read also go to the table ``unreadable_records``.
    """
    read = {}
    for name in names:
        found = read_responses(spark, f"{folder.rstrip('/')}/{name}.json", name)
        read[name] = Responses(name, save(f"{name}_records", found.records))
    save("unreadable_records", reduce(DataFrame.unionByName, (r.quarantine() for r in read.values())))
    return read
