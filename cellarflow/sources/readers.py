"""Readers for the source exports.

A snapshot is a folder holding one table per source (``products``,
``invoice_lines``, ``sales_history``, ``ap_invoices``, ``ar_invoices``,
``po_lines``), each a Parquet file or folder named ``<table>.parquet``.
Every reader declares its schema, so nothing is inferred and the scan reads
only the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.sources.responses import read_responses
from cellarflow.sources.schemas import SALES_HISTORY_RAW, SOURCES
from cellarflow.sources.source_fields import SOURCE_FIELDS


#: Options under which CSV text keeps its quotes, line breaks and outer blanks.
CSV_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in the snapshot folder ``root``; the format is its ending."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_entity(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source export with its declared schema.

    ``fmt`` is any Spark batch format (``parquet``, ``orc``, ``json``); for
    JSON exports use :func:`read_record_batches` when rows arrive wrapped in
    ``records`` batches.
    """
    schema = SOURCES[name]
    return spark.read.schema(schema).format(fmt).load(table_path(root, name, fmt))


def read_sales_history_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a headed sales-history CSV export with every field kept as text.

    Columns are taken by their header names, the report's or the table's, in any
    order; one that the export lacks is null. A doubled quote inside a quoted field
    is a quote. Quoted fields may hold line breaks, for which each file is read by
    one task; ``multiline=False`` splits large files but ends a row at every line
    break. Missing-value tokens are nulled later by
    :func:`cellarflow.sources.history.null_missing`, because the CSV reader keeps
    ``NA`` and similar tokens as text.
    """
    rows = spark.read.options(header=True, multiLine=multiline, **CSV_TEXT).csv(path)
    names = {c: c for c in rows.columns} | {c: own for c, own in SOURCE_FIELDS["sales_history"].items() if own in rows.columns}
    return rows.select(*(
        (F.col(f"`{names[f.name]}`") if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in SALES_HISTORY_RAW
    ))


def read_record_batches(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Rows of entity ``name`` from JSON responses whose records carry the table's own column names.

    Responses may run over several lines. Records that can't be read are left out;
    :func:`cellarflow.sources.responses.read_responses` keeps them.
    """
    return read_responses(spark, path, name, {f.name: f.name for f in SOURCES[name]}, multiline=True).rows()
