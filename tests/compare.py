"""Comparison of a Spark result with a DuckDB result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

#: A day within the dates that the sample snapshots cover.
AS_OF = "2026-11-18"
SOURCES = ["products", "invoice_lines", "sales_history", "ap_invoices", "ar_invoices", "po_lines"]


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        # pandas turns DATE columns into midnight timestamps on one side only
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)} expected"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"\n got  {g}\n want {w}"
