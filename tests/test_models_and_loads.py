"""Jobs without a reference statement, checked against NumPy, round trips and invariants."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricewise.operators import forecast
from pricewise.plans import forecasting


def _design(frame):
    return np.column_stack([np.ones(len(frame))] + [frame[c].astype(float) for c in forecast.FEATURES])


def test_linear_forecast_is_the_least_squares_fit(spark, sf001):
    split = forecasting.ForecastRun(spark, sf001).ordered()
    train = split.filter(F.col("split") == "train").toPandas()
    x, y = _design(train), train[forecast.LABEL].astype(float).to_numpy()
    # Column scaling keeps NumPy's solve well conditioned when a feature has extreme values.
    scale = np.abs(x).max(axis=0)
    scaled, *_ = np.linalg.lstsq(x / scale, y, rcond=None)
    best_sse = np.sum((y - (x / scale) @ scaled) ** 2)

    model = forecast.linear_forecast_model(split.filter(F.col("split") == "train"))
    coef = np.concatenate([[model.intercept], np.array(model.coefficients)])
    assert np.sum((y - x @ coef) ** 2) <= best_sse * (1 + 1e-6) + 1e-9

    ranking = {r["feature"]: r["coefficient"] for r in forecasting.coefficient_ranking(spark, sf001).collect()}
    assert [ranking[f] for f in forecast.FEATURES] == pytest.approx(list(coef[1:]), rel=1e-9, abs=1e-12)

    metrics = forecasting.forecast_linear_model(spark, sf001).first()
    test = split.filter(F.col("split") == "test").toPandas()
    yt = test[forecast.LABEL].astype(float).to_numpy()
    pred = _design(test) @ coef
    assert metrics["train_rows"] == len(train) and metrics["test_rows"] == len(test)
    assert metrics["mae"] == pytest.approx(np.mean(np.abs(yt - pred)), rel=1e-6)
    assert metrics["mse"] == pytest.approx(np.mean((yt - pred) ** 2), rel=1e-6)
    assert metrics["r2"] == pytest.approx(1 - np.sum((yt - pred) ** 2) / np.sum((yt - yt.mean()) ** 2), rel=1e-6)


def test_coefficient_ranking_order(spark):
    out = forecast.coefficient_ranking(spark, [0.5, -2.0, 0.5, 0.0, 1.0, -1.0]).collect()
    assert [r["feature"] for r in out] == ["price", "demand_trend", "price_gap", "price_elasticity", "units_sold", "inventory_velocity"]
    assert [r["rank"] for r in out] == [1, 2, 3, 4, 5, 6]
