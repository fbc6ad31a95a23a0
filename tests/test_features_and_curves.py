"""Feature windows, latest-value snapshots and the demand-curve fit on hand-built rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.operators import curves, features, forecast, sales

D0 = dt.date(2024, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def base_rows(spark, rows):
    return spark.createDataFrame(
        [(p, day(i), price, units, comp, cost) for p, i, price, units, comp, cost in rows],
        "product_id string, date date, price double, units_sold bigint, competitor_price double, cost_price double",
    )


def test_elasticity_nulls_clip_and_drop(spark):
    # (price, units): (10, 100), (11, 80), (11, 90), (11.01, 0), (12, 5)
    pairs = [(10.0, 100), (11.0, 80), (11.0, 90), (11.01, 0), (12.0, 5)]
    rows = [("p", i, pr, u, pr, 1.0) for i, (pr, u) in enumerate(pairs)]
    out = features.pricing_features(base_rows(spark, rows)).orderBy("date").collect()
    # NULL rows (first, unchanged price, zero previous units) are dropped
    assert [r["date"] for r in out] == [day(1), day(3)]
    assert out[0]["price_elasticity"] == pytest.approx(-2.0)
    assert out[1]["price_elasticity"] == -10.0


def test_constant_price_product_has_no_features(spark):
    rows = [("flat", i, 10.0, 3 + i, 10.0, 1.0) for i in range(5)]
    assert features.pricing_features(base_rows(spark, rows)).count() == 0


def test_pricing_base_defaults(spark):
    daily = spark.createDataFrame([("p", D0, 1, 10.0, "no")], "product_id string, date date, units_sold bigint, price double, promotion_status string")
    comp = spark.createDataFrame([], "product_id string, competitor_price double")
    stock = spark.createDataFrame([], "product_id string, current_stock bigint, base_cost double")
    row = features.pricing_base(daily, comp, stock).first()
    assert row["competitor_price"] == 10.0
    assert row["cost_price"] == 6.0


def test_latest_values_may_come_from_different_rows(spark):
    df = spark.createDataFrame([("p", day(1), 1.0, 5.0), ("p", day(2), 2.0, None)], "product_id string, date date, x double, y double")
    row = features.latest_values(df, "product_id", "date", ["x", "y"]).first()
    assert (row["date"], row["x"], row["y"]) == (day(2), 2.0, 5.0)


def test_forward_label_needs_seven_rows_within_product(spark):
    rows = [("a", day(i), i + 1, 10.0) for i in range(9)] + [("b", day(i), 100, 10.0) for i in range(9)]
    daily = spark.createDataFrame(rows, "product_id string, date date, units_sold bigint, price double")
    comp = spark.createDataFrame([("a", 10.0), ("b", 10.0)], "product_id string, competitor_price double")
    stock = spark.createDataFrame([("a", 10, 1.0), ("b", 0, 1.0)], "product_id string, current_stock bigint, base_cost double")
    out = forecast.training_dataset(daily, comp, stock).filter(F.col("product_id") == "a").orderBy("date").collect()
    assert [r["units_sold_next_7_days"] for r in out] == [35, 42]


def test_inventory_velocity_zero_and_missing_stock(spark):
    rows = [("z", day(i), 5, 10.0 + i) for i in range(10)] + [("m", day(i), 5, 10.0 + i) for i in range(10)]
    daily = spark.createDataFrame(rows, "product_id string, date date, units_sold bigint, price double")
    comp = spark.createDataFrame([("z", 10.0), ("m", 10.0)], "product_id string, competitor_price double")
    stock = spark.createDataFrame([("z", 0, 1.0), ("m", None, 1.0)], "product_id string, current_stock bigint, base_cost double")
    out = forecast.training_dataset(daily, comp, stock).collect()
    assert out and all(r["product_id"] == "z" and r["inventory_velocity"] == 5.0 for r in out)


def test_rolling_units_short_frames(spark):
    rows = [("a", day(i), u, 1.0, "no") for i, u in enumerate([7, 1, 1, 1, 1, 1, 1, 8])]
    daily = spark.createDataFrame(rows, "product_id string, date date, units_sold bigint, price double, promotion_status string")
    got = [r["rolling_units_7"] for r in sales.rolling_units(daily).orderBy("date").collect()]
    assert got[0] == 7.0 and got[1] == 4.0 and got[7] == pytest.approx(14 / 7)


def _curve_base(spark, product, prices, units):
    return [(product, i, float(p), int(u), float(p), 1.0) for i, (p, u) in enumerate(zip(prices, units))]


def test_curve_recovers_planted_power_law(spark):
    prices = np.linspace(5, 20, 30)
    exact = 1000 * prices ** -1.5
    rows = [("p", i, float(p), 0, float(p), 1.0) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "product_id string, i int, price double, units_sold bigint, competitor_price double, cost_price double")
    fitted = curves.fit_power_curves([prices], [exact], -5.0, -0.01).iloc[0]
    assert fitted["b"] == pytest.approx(-1.5, abs=1e-6)
    assert fitted["a"] == pytest.approx(1000, rel=1e-5)
    assert fitted["r2"] == pytest.approx(1.0, abs=1e-9)
    assert df.count() == 30


def test_curve_rising_units_hits_upper_bound(spark):
    prices = np.linspace(5, 20, 30)
    fitted = curves.fit_power_curves([prices], [3 + 0.5 * prices], -5.0, -0.01).iloc[0]
    assert fitted["b"] == pytest.approx(-0.01)


def test_curve_matches_brute_force_grid():
    rng = np.random.default_rng(11)
    ps, us = [], []
    for _ in range(40):
        x = rng.uniform(20, 200, rng.integers(3, 80))
        y = np.maximum(1, np.round(rng.uniform(1, 50) * (x / 100) ** rng.uniform(-6, 0) + rng.normal(0, 2, len(x))))
        ps.append(x)
        us.append(y)
    fitted = curves.fit_power_curves(ps, us, -5.0, -0.01)
    grid = np.linspace(-5, -0.01, 20001)
    for x, y, b in zip(ps, us, fitted["b"]):
        u = np.exp(np.log(x)[:, None] * grid[None, :])
        a = np.maximum((y[:, None] * u).sum(0) / (u * u).sum(0), 0)
        sse = ((y[:, None] - a * u) ** 2).sum(0)
        assert abs(grid[np.argmin(sse)] - b) < 5e-4


def test_demand_curves_fallback_and_rounding(spark):
    rows = [("flat", i, 10.0, 4, 10.0, 1.0) for i in range(3)]
    prices = np.linspace(5, 20, 12)
    rows += [("pow", i, float(p), int(round(1000 * p ** -1.5)), float(p), 1.0) for i, p in enumerate(prices)]
    base = base_rows(spark, rows)
    out = {r["product_id"]: r for r in curves.demand_curves(base).collect()}
    flat = out["flat"]
    assert (flat["a"], flat["b"], flat["r2"], flat["is_fallback"]) == (40.0, -1.0, 0.0, True)
    fitted = out["pow"]
    assert not fitted["is_fallback"]
    assert fitted["b"] == round(fitted["b"], 4)
    assert -1.6 < fitted["b"] < -1.4


def test_default_cost_only_when_absent(spark):
    df = spark.createDataFrame([("p", 10.0)], "product_id string, price double")
    assert features.with_default_cost(df).first()["cost_price"] == 6.0
    with_cost = df.withColumn("cost_price", F.lit(1.0))
    assert features.with_default_cost(with_cost).first()["cost_price"] == 1.0


def test_quantity_option_and_first_row_per_day(spark):
    lines = spark.createDataFrame(
        [("p", D0, 10.0, 3), ("p", D0, 12.0, 2), ("q", D0, 5.0, 1)], "product_id string, date date, price double, qty bigint"
    )
    counted = {r["product_id"]: r for r in sales.daily_from_lines(lines).collect()}
    summed = {r["product_id"]: r for r in sales.daily_from_lines(lines, "qty").collect()}
    assert (counted["p"]["units_sold"], summed["p"]["units_sold"], summed["p"]["price"]) == (2, 5, 11.0)
    first = sales.first_per_product_day(lines, [F.col("price").desc()]).collect()
    assert sorted((r["product_id"], r["price"]) for r in first) == [("p", 12.0), ("q", 5.0)]
