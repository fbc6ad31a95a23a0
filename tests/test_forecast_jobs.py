"""Splits, quartiles, next week's forecast and the curve backtest on made-up rows and small tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.operators import curves, forecast
from pricewise.plans import forecasting


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


@pytest.mark.parametrize("size", [0, 1, 2, 10, 137])
def test_split_equals_a_plain_sort(spark, size):
    rng = random.Random(size)
    keys = rng.sample([(day(d), f"p{i:02d}") for d in range(6) for i in range(40)], size)
    df = spark.createDataFrame(keys, "date date, product_id string").repartition(5)
    found = {(r.date, r.product_id): r.split for r in forecast.ordered_split(df).collect()}
    assert found == {key: "train" if i < int(size * 0.7) else "test" for i, key in enumerate(sorted(keys))}


def test_quartiles_with_mostly_equal_values(spark):
    rng = random.Random(3)
    rows = [(0.0 if rng.random() < 0.9 else rng.gauss(0, 9), float(i % 7), None if i else 4.5) for i in range(997)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(7)
    for r in forecast.feature_describe(df, ["a", "b", "c"]).collect():
        values = [x["abc".index(r.feature)] for x in rows if x["abc".index(r.feature)] is not None]
        assert r["count"] == len(values)
        assert np.allclose([r.p25, r.p50, r.p75], np.quantile(values, [0.25, 0.5, 0.75]), rtol=1e-12, atol=0)


def test_price_that_moves_by_its_last_digit_has_no_elasticity(spark):
    daily = [("p", day(i), 1 + i % 3, 7.69 if i % 2 else 7.690000000000001) for i in range(12)]
    df = spark.createDataFrame(daily, "product_id string, date date, units_sold long, price double")
    average = spark.createDataFrame([("p", 5.0)], "product_id string, competitor_price double")
    stock = spark.createDataFrame([("p", 4)], "product_id string, current_stock long")
    assert {r.price_elasticity for r in forecast.demand_features(df, average, stock).collect()} == {0.0}


def test_next_week_uses_the_saved_model(spark, sf0001):
    first = forecasting.next_week_forecast(spark, sf0001)
    run = forecasting.ForecastRun(spark, sf0001)
    saved = run.workspace.latest_commit("models/linear_forecast")
    rows = forecasting.next_week_forecast(spark, sf0001).collect()
    assert run.workspace.latest_commit("models/linear_forecast") == saved
    assert sorted(rows) == sorted(first.collect()) and rows
    slopes = [(r.forecast_units_up - r.forecast_units) / r.price for r in rows]
    assert np.allclose(slopes, slopes[0], rtol=1e-6)
    last = {r.product_id: r.d for r in run.pricing.daily_sales().groupBy("product_id").agg(F.max("date").alias("d")).collect()}
    assert all(last[r.product_id] == r.date for r in rows)


def test_backtest_ignores_the_units_it_predicts(spark):
    rng = random.Random(6)
    rows = [(p, day(i), max(1, int(900 * price**-1.5)), price, "train" if i < 40 else "test")
            for p in "ab" for i in range(60) for price in [rng.choice([8.0, 10.0, 12.5])]]
    rows += [("new", day(50), 3, 1.0, "test"), ("gone", day(1), 3, 1.0, "train"), ("flat", day(1), 4, 2.0, "train"),
             ("flat", day(55), 9, 4.0, "test")]
    df = spark.createDataFrame(rows, "product_id string, date date, units_sold long, price double, split string")
    report = {r.product_id: r for r in curves.backtest_report(curves.predict_later_sales(df)).collect()}
    assert set(report) == {"a", "b", "flat"}
    flat = report["flat"]
    assert tuple(flat)[1:] == (1, 1, 9, 2.0, 7.0, 5.0)  # 4 units at 2.0 fall to 2 at 4.0 with b = -1
    assert (report["a"].train_days, report["a"].test_days) == (40, 20) and report["a"].mae < report["a"].baseline_mae
    other = df.withColumn("units_sold", F.when(F.col("split") == "test", 77).otherwise(F.col("units_sold")))
    assert {r.product_id: r.predicted_units for r in curves.backtest_report(curves.predict_later_sales(other)).collect()} == pytest.approx(
        {p: r.predicted_units for p, r in report.items()})
