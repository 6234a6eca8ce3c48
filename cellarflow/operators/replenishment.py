"""What to order and what to move between sites, from the projected stock of the outlook.

Both take the measures of every active product at its sites, listed or not:
``opening_1`` to ``opening_6`` and ``forecast_1`` to ``forecast_6``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarflow.config import HORIZON
from cellarflow.functions.expressions import month_at

COVER_MONTHS = 3.0
#: Smaller quantities, in cases, count as none.
LEAST_CASES = 0.005
MONTHS = range(1, HORIZON + 1)


def _known(*names: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{n}_{i}").isNotNull() for n in names for i in MONTHS])


def _first_month(hit: dict[int, Column], as_of: Column) -> Column:
    return F.coalesce(*[F.when(h, month_at(as_of, i)) for i, h in hit.items()])


def reorder_quantities(nj: DataFrame, as_of: Column, cover: float = COVER_MONTHS) -> DataFrame:
    """The least order that keeps every projected opening at ``cover`` months of that month's forecast.

    Null where a projected figure is. Products of one family and size share
    their history, so their orders must not be added.
    """
    missing = {i: F.lit(float(cover)) * F.col(f"forecast_{i}") - F.col(f"opening_{i}") for i in MONTHS}
    short = {i: F.when(m < LEAST_CASES, F.lit(0.0)).otherwise(m) for i, m in missing.items()}
    known = _known("opening", "forecast")
    first = _first_month({i: s > 0 for i, s in short.items()}, as_of)
    return nj.select(
        "product_id",
        "product_code",
        F.when(known, F.greatest(*short.values())).alias("order_cases"),
        F.when(known, first).alias("first_short_month"),
        "on_order",
    )


def transfer_suggestions(measures: DataFrame, as_of: Column, cover: float = COVER_MONTHS) -> DataFrame:
    """Cases to move from NJ to each site that runs out while NJ has more than its own cover.

    Sites share scarce stock in proportion to what they need.
    """
    at_nj = F.col("site") == "NJ"
    beyond = F.least(*[F.col(f"opening_{i}") - F.lit(float(cover)) * F.col(f"forecast_{i}") for i in MONTHS], F.col("available"))
    spare = F.when(at_nj & _known("opening", "forecast") & F.col("available").isNotNull(), beyond)
    needed = F.when(~at_nj & _known("opening"), -F.least(*[F.col(f"opening_{i}") for i in MONTHS]))
    needed = F.when(needed > LEAST_CASES, needed)
    product = Window.partitionBy("product_id")
    rows = measures.withColumns({"_spare": spare, "needed": needed}).withColumns(
        {"spare": F.max("_spare").over(product), "_all": F.sum("needed").over(product)}
    )
    runs_out = _first_month({i: F.col(f"opening_{i}") <= 0 for i in MONTHS}, as_of)
    share = F.least(F.lit(1.0), F.col("spare") / F.col("_all"))
    return rows.where(F.col("needed").isNotNull() & (F.col("spare") > LEAST_CASES)).select(
        "product_id", "product_code", "site", runs_out.alias("stockout_month"), "needed", "spare", (F.col("needed") * share).alias("cases")
    )
