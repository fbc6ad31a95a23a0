"""Rounding, safe arithmetic and exact sums against Python's own semantics."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from pricewise.functions import clip_nullsafe, round_exact, round_float, safe_corr, stable_avg, stable_sum


def test_round_exact_matches_python_round(spark):
    rng = random.Random(7)
    values = [2.675, 1.005, 54.27 * 0.9, 181.10 * 0.95, 141.05 * 0.9, 0.125, -2.675, 100.004, 0.0, 1e-9]
    values += [round(rng.uniform(-500, 500), rng.randint(2, 6)) for _ in range(3000)]
    values += [rng.randint(1000, 40000) / 100 * m for m in (0.8, 0.85, 0.9, 0.95, 1.05, 1.1, 1.15, 1.2) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", round_exact("x", 2).alias("r2"), round_exact("x", 4).alias("r4")).collect()
    for r in rows:
        assert r["r2"] == round(r["x"], 2), r
        assert r["r4"] == round(r["x"], 4), r


def test_round_float_is_numpy_style(spark):
    import numpy as np

    values = [0.125, 0.135, 2.5, -2.5, 1.005, 12.345, 99.995]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_float("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_round_exact_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(round_exact("x", 2)).first()[0] is None


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (50.0,), (-50.0,), (3.0,)], "x double")
    assert [r[0] for r in df.select(clip_nullsafe("x", -10, 10)).collect()] == [None, 10.0, -10.0, 3.0]


def test_safe_corr_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    assert df.agg(safe_corr("x", "y")).first()[0] is None


def test_stable_sum_is_exact_and_order_free(spark):
    rng = random.Random(3)
    values = [rng.randint(1, 10 ** 7) / 100 for _ in range(5000)] + [0.1, 0.2, 0.3, 1e6 + 0.01]
    exact = float(sum(Fraction(v) for v in values))
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for parts in (1, 3, 17):
        got = df.repartition(parts).agg(stable_sum("x")).first()[0]
        assert got == exact
    mean = df.agg(stable_avg("x")).first()[0]
    assert mean == exact / len(values)


def test_stable_avg_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.agg(stable_avg("x")).first()[0] is None


def test_stable_sum_handles_negative_values(spark):
    values = [-1.25, 3.5, -0.01, 2.675]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert math.isclose(df.agg(stable_sum("x")).first()[0], float(sum(Fraction(v) for v in values)), rel_tol=0, abs_tol=0)


def test_stable_sum_follows_float_rules_outside_the_exact_range(spark):
    rows = [("nan", float("nan")), ("nan", 1.0), ("inf", float("inf")), ("inf", 2.0),
            ("both", float("inf")), ("both", float("-inf")), ("big", 2.0 ** 60), ("big", 1.5)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(stable_sum("x").alias("s")).collect()}
    assert math.isnan(got["nan"]) and math.isnan(got["both"])
    assert got["inf"] == float("inf")
    assert got["big"] == 2.0 ** 60 + 1.5


def test_round_exact_handles_huge_and_special_values(spark):
    values = [2.7e23, -9.3e18, 1.2345e17, float("inf"), float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", round_exact("x", 4).alias("r")).collect()
    for r in rows:
        if math.isnan(r["x"]):
            assert math.isnan(r["r"])
        else:
            assert r["r"] == round(r["x"], 4)


def test_mean_of_equal_prices_is_that_price(spark):
    prices = [24.40, 0.1, 19.99, 1234.56]
    rows = [(n, p) for n in range(1, 200, 7) for p in prices for _ in range(n)]
    means = (
        spark.createDataFrame(rows, "n int, price double")
        .groupBy("n", F.col("price").alias("p")).agg(stable_avg("price").alias("mean"))
    )
    assert means.where("mean != p").count() == 0


def test_stable_avg_shuffles_few_sums(spark):
    df = spark.range(4).select((F.col("id") % 2).alias("k"), F.col("id").cast("double").alias("x"))
    plan = df.groupBy("k").agg(stable_avg("x"))._jdf.queryExecution().executedPlan().toString()
    partial = next(line for line in plan.splitlines() if "partial_" in line)
    assert partial.count("partial_") <= 8, partial
