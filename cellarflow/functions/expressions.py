"""Column expressions shared by the reports.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarflow.config import MISSING_TOKENS, OVERDUE_LABEL

# A decimal number as the exports write it: optional sign, digits with an
# optional fraction, or a bare fraction such as ".75".
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A calendar date written YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_date(value: str | dt.date | Column) -> Column:
    """A report date as a DATE column; strings are ISO dates."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def rnd(x: Column, digits: int) -> Column:
    """Round the double ``x * 10^digits`` half to even, scale back, and turn -0 into 0.

    This is NumPy's rounding, not ``round`` (half up) or ``bround`` (which
    rounds the decimal text): 1.015 becomes 1.01.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide; null when the divisor is 0 or either side is null."""
    return F.try_divide(numerator, denominator)


def clip(x: Column, low: float, high: float) -> Column:
    """Bound ``x`` to [low, high]; a null stays null (unlike least/greatest)."""
    return F.when(x < low, F.lit(float(low))).when(x > high, F.lit(float(high))).otherwise(x)


def missing_to_null(c: Column) -> Column:
    """Null a field that is null or exactly one of the export's missing-value tokens."""
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_decimal(text: Column) -> Column:
    """Text to double after trimming blanks; null when it is not a decimal number."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Text written YYYY-MM-DD to a date; null when not a real calendar date."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "MM")


def month_at(as_of: Column, k: int | Column) -> Column:
    """First day of the month ``k`` months from the month of ``as_of`` (k may be negative)."""
    return F.add_months(month_start(as_of), k)


def month_label(as_of: Column, k: int) -> Column:
    """English month name and year of month ``k``, such as ``December 2026``."""
    return F.date_format(month_at(as_of, k), "MMMM yyyy")


def month_elapsed(as_of: Column) -> Column:
    """Share of the report month elapsed: day of month over days in the month."""
    return F.dayofmonth(as_of) / F.dayofmonth(F.last_day(as_of))


def in_last_days(d: Column, days: int, as_of: Column) -> Column:
    """Delivered from ``as_of - days`` to ``as_of``, both ends included."""
    return d.between(F.date_sub(as_of, days), as_of)


def in_this_month(d: Column, as_of: Column) -> Column:
    """Delivered in the calendar month of ``as_of``, later days included."""
    return d.between(month_start(as_of), F.last_day(as_of))


def quarter_position(d: Column, as_of: Column) -> Column:
    """``before``, ``current`` or ``after`` the calendar quarter of ``as_of``; null for a null date."""
    q0 = F.trunc(as_of, "quarter")
    q = F.trunc(d, "quarter")
    return F.when(q < q0, "before").when(q == q0, "current").when(q > q0, "after")


def aging_bucket(due: Column, as_of: Column, months_back: int) -> Column:
    """Due month as ``yyyy-MM`` from month ``-months_back`` on; older or null due dates fold
    into the overdue label. Future months are not capped."""
    return F.when(due >= month_at(as_of, -months_back), F.date_format(due, "yyyy-MM")).otherwise(
        F.lit(OVERDUE_LABEL)
    )


def money(c: Column) -> Column:
    """A money amount as decimal(18,2)."""
    return c.cast("decimal(18,2)")


def sum_money(c: Column, zero_when_empty: bool = True) -> Column:
    """Sum money as decimal(18,2), nulls skipped; 0 (or null) when every value is null."""
    total = F.sum(money(c)).cast("decimal(18,2)")
    if zero_when_empty:
        return F.coalesce(total, F.lit(0).cast("decimal(18,2)"))
    return total


def not_like_ci(c: Column, fragment: str) -> Column:
    """True unless ``c`` contains ``fragment`` in any letter case; a null value is kept."""
    return ~F.coalesce(F.lower(c).contains(fragment.lower()), F.lit(False))
