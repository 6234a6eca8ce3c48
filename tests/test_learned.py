"""The learned forecast recovers a known relation and holds up on held-out months."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellarflow.functions.expressions import as_date
from cellarflow.operators.learned import examples, fit, learned_forecast, origin_profiles, predict
from cellarflow.plans.snapshot import Snapshot


def test_model_learns_year_on_year_doubling(spark):
    # Made-up series whose every month doubles the same month a year before.
    rows = []
    for s, base in (("Global", 3.0), ("NJ", 5.0)):
        for year in range(2015, 2021):
            for month in range(1, 13):
                cases = base * (1 + month % 4) * 2 ** (year - 2015)
                rows.append((s, "Fam", 0.75, dt.date(year, month, 1), cases))
    monthly = spark.createDataFrame(rows, "site string, product_family string, size double, month date, cases double")
    got = {r.site: r for r in learned_forecast(monthly, as_of("2021-01-15"), training_months=36).collect()}
    for s, base in (("Global", 3.0), ("NJ", 5.0)):
        for i in range(1, 7):
            month = 1 + i  # forecast_i is the i-th month after January 2021
            expected = base * (1 + month % 4) * 2 ** 6
            assert got[s][f"forecast_{i}"] == pytest.approx(expected, rel=0.05)


def as_of(d):
    return as_date(d)


def test_held_out_error_beats_a_zero_forecast(spark, sf001):
    monthly = Snapshot.read(spark, sf001).site_monthly
    cut = F.to_date(F.lit("2026-05-01"))
    profiles = origin_profiles(monthly, F.add_months(cut, -36), cut)
    model = fit(examples(profiles.where(F.col("origin") < cut), observed_before=cut))
    held_out = examples(profiles.where(F.col("origin") == cut))
    scored = predict(model, held_out).agg(
        F.avg(F.abs(F.col("forecast") - F.col("label"))).alias("model"), F.avg(F.abs(F.col("label"))).alias("zero")
    ).first()
    assert scored.model < scored.zero
