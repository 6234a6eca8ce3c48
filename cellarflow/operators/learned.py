"""A learned six-month demand forecast, as an alternative to the seasonal rule.

One pooled linear model is fitted over every (site, family, size) series.
Training examples are (series, origin month, horizon) triples: the features
are what is known at the origin -- last year's same month, the last three
months and the same three months a year earlier -- and the label is the
cases of the target month.  Examples are built without joins: each series
keeps its months in one row, in which every origin looks up the months it needs.
Spark ML fits the model from distributed sums; only its few coefficients
reach the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarflow.config import HORIZON
from cellarflow.functions.expressions import month_start, rnd
from cellarflow.operators.history import by_month, in_month

KEY = ["site", "product_family", "size"]
FEATURE_OFFSETS = list(range(-15, 0))
TARGET_OFFSETS = list(range(1, HORIZON + 1))
FEATURES = ["last_year", "recent_mean", "prior_mean", *[f"horizon_{i}" for i in TARGET_OFFSETS]]


def origin_profiles(site_monthly: DataFrame, first_origin: Column, last_origin: Column) -> DataFrame:
    """Wide rows per (series, origin): ``h_m15``..``h_m1`` before the origin and ``y_1``..``y_6`` after it.

    A series appears for an origin once it has history before that origin;
    months without sales are 0.
    """
    series = by_month(site_monthly, KEY, "cases")
    start = F.greatest(F.add_months(F.col("first_month"), 1), first_origin)
    origins = series.where(start <= last_origin).select(
        *KEY, "by_month", F.explode(F.sequence(start, last_origin, F.expr("INTERVAL 1 MONTH"))).alias("origin")
    )
    names = {k: (f"h_m{-k}" if k < 0 else f"y_{k}") for k in FEATURE_OFFSETS + TARGET_OFFSETS}
    return origins.select(*KEY, "origin", *(in_month("origin", k).alias(n) for k, n in names.items()))


def examples(profiles: DataFrame, observed_before: Column | None = None) -> DataFrame:
    """One row per (series, origin, horizon) with the feature columns and, when known, the label.

    With ``observed_before``, only targets of months before it are kept (a
    label must be a complete month).
    """
    recent = (F.col("h_m1") + F.col("h_m2") + F.col("h_m3")) / 3.0
    prior = (F.col("h_m13") + F.col("h_m14") + F.col("h_m15")) / 3.0
    per_h = F.array(
        *[
            F.struct(F.lit(i).alias("horizon"), F.col(f"h_m{12 - i}").alias("last_year"), F.col(f"y_{i}").alias("label"))
            for i in TARGET_OFFSETS
        ]
    )
    rows = profiles.select(*KEY, "origin", recent.alias("recent_mean"), prior.alias("prior_mean"), F.inline(per_h))
    rows = rows.withColumns({f"horizon_{i}": (F.col("horizon") == i).cast("double") for i in TARGET_OFFSETS})
    if observed_before is not None:
        rows = rows.where(F.add_months(F.col("origin"), F.col("horizon")) < observed_before)
    return rows


def fit(train: DataFrame, reg: float = 0.01):
    """Fit the pooled model (normal equations over distributed sums); None without examples.

    The examples are cached for the few passes of the fit and released
    after; a lost cached block is recomputed from its lineage.
    """
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train).select("features", "label")
    assembled.persist()
    try:
        if assembled.isEmpty():
            return None
        model = LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0, solver="normal")
        return model.fit(assembled)
    finally:
        assembled.unpersist()


def predict(model, rows: DataFrame) -> DataFrame:
    """Predicted cases per row, never below zero, rounded to cents; null without a model."""
    if model is None:
        return rows.withColumn("forecast", F.lit(None).cast("double"))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    scored = model.transform(assembled)
    return scored.withColumn("forecast", rnd(F.greatest(F.col("prediction"), F.lit(0.0)), 2)).drop("features", "prediction")


def learned_forecast(site_monthly: DataFrame, as_of: Column, training_months: int = 36) -> DataFrame:
    """Forecast of months 1..6 after the report month per (site, family, size), from a model
    trained on the ``training_months`` origins before it."""
    m0 = month_start(as_of)
    profiles = origin_profiles(site_monthly, F.add_months(m0, -training_months), m0)
    model = fit(examples(profiles.where(F.col("origin") < m0), observed_before=m0))
    current = examples(profiles.where(F.col("origin") == m0))
    scored = predict(model, current)
    return scored.groupBy(*KEY).agg(
        *[F.max(F.when(F.col("horizon") == i, F.col("forecast"))).alias(f"forecast_{i}") for i in TARGET_OFFSETS]
    )


def attach_learned(rows: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per listed (site, product): the learned forecast of its (family, size), else the 30-day rate."""
    joined = rows.join(forecast, KEY, "left")
    has = F.col("forecast_1").isNotNull()
    cols = {f"forecast_{i}": F.when(has, F.col(f"forecast_{i}")).otherwise(F.col("t30")) for i in TARGET_OFFSETS}
    cols["method"] = F.when(has, F.lit("model")).otherwise(F.lit("rate"))
    return joined.withColumns(cols)
