"""Typing and cleaning of the landed sales-history export.

The export arrives as text.  A field is missing when it is null or exactly a
missing-value token; a row with any missing field is dropped, used or not.
Complete rows whose date or numbers do not parse go to a quarantine table
instead of the typed history, so every complete line lands in exactly one of
the two.

A complete row holds no token at all, so completeness is one predicate over
the raw text and needs no rewritten copy of the row; each parse is tested
once in the filter and done once in the projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.config import DROP_SHIP_HISTORY, MISSING_TOKENS
from cellarflow.functions.expressions import DECIMAL_PATTERN, missing_to_null, parse_iso_date
from cellarflow.sources.schemas import SALES_HISTORY_TEXT_COLUMNS

HISTORY_COLUMNS = ["line_id", *SALES_HISTORY_TEXT_COLUMNS]
PARSED_FIELDS = ["delivery_date", "size", "cases_sold"]
#: Lines that one task holds, about, to drop copies or add up months.
LINES_AT_ONCE = 500_000


def null_missing(raw: DataFrame) -> DataFrame:
    """Null every text field that holds a missing-value token."""
    return raw.select("line_id", *[missing_to_null(F.col(c)).alias(c) for c in SALES_HISTORY_TEXT_COLUMNS])


def _present(c: Column) -> Column:
    return c.isNotNull() & ~c.isin(MISSING_TOKENS)


def _is_decimal(c: Column) -> Column:
    return F.trim(c).rlike(DECIMAL_PATTERN)


def _decimal(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def _valid(field: str) -> Column:
    c = F.col(field)
    return parse_iso_date(c).isNotNull() if field == "delivery_date" else _is_decimal(c)


def complete_rows(raw: DataFrame) -> DataFrame:
    """Rows whose every field is present (not null, not a token); repeats not yet collapsed."""
    cond = F.col("line_id").isNotNull()
    for c in SALES_HISTORY_TEXT_COLUMNS:
        cond = cond & _present(F.col(c))
    return raw.where(cond)


def line_parts(raw: DataFrame) -> int:
    """The number of parts to deal the lines of the export ``raw`` into, so that a task's share stays bounded."""
    return raw.count() // LINES_AT_ONCE + 1


def without_copies(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """``rows`` taken from the export ``raw``, equal ones once.

    Copies share their ``line_id``, so rows are dealt by it, into more parts the
    longer the export is. A task then holds a bounded number of lines, whatever
    the size of the export, its files or the session's shuffle partitions.
    """
    return rows.repartition(line_parts(raw), "line_id").distinct()


def complete_lines(raw: DataFrame) -> DataFrame:
    """Complete rows, one per ``line_id``; rows sharing one are exact copies."""
    return without_copies(complete_rows(raw), raw)


def clean_history(complete: DataFrame) -> DataFrame:
    """Typed history: the complete lines whose date and numbers parse."""
    ok = _valid("size") & _valid("cases_sold") & _valid("delivery_date")
    return complete.where(ok).select(
        "line_id",
        "product_family",
        _decimal(F.col("size")).alias("size"),
        "warehouse",
        "is_sample",
        parse_iso_date(F.col("delivery_date")).alias("delivery_date"),
        _decimal(F.col("cases_sold")).alias("cases_sold"),
        "customer_name",
        "invoice_number",
        "item_description",
    )


def quarantined_history(complete: DataFrame) -> DataFrame:
    """One row per complete line and field whose text does not parse, with the raw text."""
    bad = F.array(
        *[F.when(~_valid(c), F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_value"))) for c in PARSED_FIELDS]
    )
    return complete.select("line_id", F.inline(F.filter(bad, lambda x: x.isNotNull()))).select("line_id", "field", "raw_value")


def demand_lines(raw: DataFrame, *more: str) -> DataFrame:
    """Clean history lines that count towards demand, narrowed to the columns the monthly sums use and some ``more``.

    Every filter here is row-local and copies are identical, so the filters
    (not a sample, not drop-shipped -- cheapest first -- then complete and
    parsed) run before copies are dropped, and the
    shuffle carries only ``(line_id, family, size, warehouse, delivery_date,
    cases_sold)``.
    """
    managed = raw.where((F.col("is_sample") == "N") & (F.col("warehouse") != DROP_SHIP_HISTORY))
    typed = clean_history(complete_rows(managed))
    return without_copies(typed.select("line_id", "product_family", "size", "warehouse", "delivery_date", "cases_sold", *more), raw)


def load_sales_history(raw: DataFrame) -> DataFrame:
    """Clean, typed history lines from the raw text export."""
    return clean_history(complete_lines(raw))


def quarantine_sales_history(raw: DataFrame) -> DataFrame:
    """Complete history rows that fail to parse, one row per bad field; only these few are shuffled to drop copies."""
    return quarantined_history(complete_rows(raw)).distinct()
