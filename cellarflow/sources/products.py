"""Typing of the product export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarflow.functions.expressions import parse_decimal, parse_iso_date


def load_products(raw: DataFrame) -> DataFrame:
    """Product records with metadata dropped, ``size`` as a number and ``next_drop_date`` as a date.

    Every other column is kept as exported: text is not trimmed, stock
    figures are not recomputed, and records sharing a code stay separate.
    """
    typed = raw.drop("attributes").withColumns(
        {"size": parse_decimal(F.col("size")), "next_drop_date": parse_iso_date(F.col("next_drop_date"))}
    )
    return typed


def active_products(products: DataFrame) -> DataFrame:
    """Records with ``is_active`` true (typed as by :func:`load_products`)."""
    return products.where(F.col("is_active"))


def order_by_description(df: DataFrame) -> DataFrame:
    """Report order: description ascending with nulls last, product id as tie-break."""
    return df.orderBy(F.asc_nulls_last("description"), F.asc("product_id"))
