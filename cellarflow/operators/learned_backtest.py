"""A learned demand forecast, scored month by month against the seasonal rule.

The forecast of a month is a weighted sum of what was known before it: the rule's
own forecast, the same month a year earlier, and averages of the last month,
quarter and year. Least squares over many months need only sums of products, and
these add up over months. So one aggregation gives the sums of every month, and
the weights for a replay month come from the months before it alone.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.functions.expressions import rnd
from cellarflow.operators.backtest import forecast_backtest_by_site
from cellarflow.operators.history import in_month

SERIES = ["site", "product_family", "size"]
FEATURES = ["rule_forecast", "year_ago", "last_month", "quarter", "year"]
#: Keeps weights small where months say little.
RIDGE = 1e-3


def known_before() -> dict[str, Column]:
    """What a series sold before ``replay_month``: a year before, in the last month, and per month of the last quarter and year."""
    mean = lambda low, high: sum((in_month("replay_month", -k) for k in range(low, high + 1)), F.lit(0.0)) / (high - low + 1)
    return {"year_ago": mean(12, 12), "last_month": mean(1, 1), "quarter": mean(1, 3), "year": mean(1, 12)}


def weights_by_month(rows: DataFrame, months: list[dt.date]) -> dict[dt.date, list[float] | None]:
    """The weights of :data:`FEATURES` for each of ``months``, fitted on all earlier rows; None where there are none.

    Rows count less, the more their series sells, so that the largest don't
    decide alone. Only some dozen sums for each month reach the driver.
    """
    columns = [F.col(c) for c in [*FEATURES, "actual"]]
    share = 1 / (1 + F.abs("year"))
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = rows.groupBy("replay_month").agg(*(F.sum(share * columns[i] * columns[j]).alias(f"s_{i}_{j}") for i, j in pairs)).collect()
    products = {r.replay_month: np.zeros((len(columns), len(columns))) for r in sums}
    for r in sums:
        for i, j in pairs:
            products[r.replay_month][i, j] = products[r.replay_month][j, i] = r[f"s_{i}_{j}"]
    out: dict[dt.date, list[float] | None] = {}
    n = len(FEATURES)
    for month in months:
        earlier = [own for m, own in products.items() if m < month]
        total = np.sum(earlier, axis=0) if earlier else np.zeros((n + 1, n + 1))
        scale = RIDGE * np.trace(total[:n, :n]) / n
        out[month] = np.linalg.solve(total[:n, :n] + scale * np.eye(n), total[:n, n]).tolist() if scale > 0 else None
    return out


def learning_rows(demand: DataFrame, first: Column, last: Column, parts: int | None = None) -> DataFrame:
    """The rule's forecasts for the months ``first`` to ``last`` with all else that was known before each.

    ``demand`` holds history lines that count towards demand; it is read once and
    added up in ``parts`` parts.
    """
    known = known_before()
    rows = forecast_backtest_by_site(demand, first, last, parts, **known)
    return rows.select(*SERIES, "replay_month", "method", "actual", F.col("forecast").alias("rule_forecast"), *known).na.fill(0.0, subset=FEATURES)


def learned_forecast_backtest(rows: DataFrame, months: list[dt.date]) -> DataFrame:
    """The ``rows`` of ``months`` with the rule's and the learned forecast and their errors.

    ``rows`` has all months to learn from, too. A forecast is never null or
    below 0; without an earlier month it is the mean of the last year.
    """
    learned: Column = F.col("year")  # without any earlier month to learn from
    for month, weights in weights_by_month(rows.where(F.col("replay_month") < F.lit(max(months))), months).items():
        if weights:
            own = sum((F.col(c) * F.lit(w) for c, w in zip(FEATURES, weights)), F.lit(0.0))
            learned = F.when(F.col("replay_month") == F.lit(month), own).otherwise(learned)
    rows = rows.where(F.col("replay_month").isin(months)).withColumn("learned_forecast", rnd(F.greatest(learned, F.lit(0.0)), 2))
    errors = {f"{kind}_error": F.col(f"{kind}_forecast") - F.col("actual") for kind in ("rule", "learned")}
    return rows.withColumns(errors).select("replay_month", *SERIES, "method", "actual", "rule_forecast", "rule_error", "learned_forecast", "learned_error")


def errors_by_site(rows: DataFrame) -> DataFrame:
    """Mean absolute error of both forecasts per site."""
    return rows.groupBy("site").agg(F.avg(F.abs("rule_error")).alias("rule_mae"), F.avg(F.abs("learned_error")).alias("learned_mae"))
