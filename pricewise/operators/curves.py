"""Per-product power-law demand curves: ``units = a * price ** b``.

For each product the fit minimises ``sum((y - a * x^b)^2)`` over ``a >= 0`` and
``b_min <= b <= b_max`` on every daily row (x = price, y = units). For a fixed
``b`` the best ``a`` has a closed form, so the search is over ``b`` alone
(variable projection; Golub and Pereyra, 1973):

    u = (x / xbar)^b,  a' = max(0, sum(y u) / sum(u^2)),  a = a' * xbar^(-b)
    SSres(b) = sum(y^2) - sum(y u)^2 / sum(u^2)

A coarse grid over ``b`` brackets the global minimum and bisection on the
sign of the exact derivative refines it to near machine precision. Products are solved many at a time: a product's history is
bounded by its number of sales days (one row per day), and a batch of
products is solved with NumPy over flat arrays in one vectorised call.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

from pricewise.functions import round_exact, stable_avg
from pricewise.settings import DEFAULT_RULES, PricingRules

_GRID_POINTS = 199
_BISECTION_STEPS = 64
_MAX_CELLS = 2_000_000

FIT_SCHEMA = "a double, b double, r2 double"

# The solver is shipped to Python workers by value, so executors need NumPy
# and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _improves_upward(lx: np.ndarray, y: np.ndarray, group: np.ndarray, b: np.ndarray, n_groups: int):
    """Per group: does the projected fit improve as b increases from this b?"""
    u = np.exp(lx * b[group])
    yu = y * u
    uu = u * u
    s_yu = np.bincount(group, weights=yu, minlength=n_groups)
    s_yux = np.bincount(group, weights=yu * lx, minlength=n_groups)
    s_uu = np.bincount(group, weights=uu, minlength=n_groups)
    s_uux = np.bincount(group, weights=uu * lx, minlength=n_groups)
    return s_yux * s_uu > s_yu * s_uux


def fit_power_curves(
    prices: list[np.ndarray], units: list[np.ndarray], b_min: float, b_max: float
) -> pd.DataFrame:
    """Least-squares power curves for many products; returns columns a, b, r2."""
    n = len(prices)
    if n == 0:
        return pd.DataFrame({"a": [], "b": [], "r2": []})
    lens = np.fromiter((len(p) for p in prices), dtype=np.int64, count=n)
    x = np.concatenate(prices).astype(np.float64)
    y = np.concatenate(units).astype(np.float64)
    group = np.repeat(np.arange(n), lens)
    starts = np.concatenate(([0], np.cumsum(lens)[:-1]))
    xbar = np.add.reduceat(x, starts) / lens
    lx = np.log(x / xbar[group])

    grid = np.linspace(b_min, b_max, _GRID_POINTS)
    best_k = np.zeros(n, dtype=np.int64)
    best_gain = np.full(n, -np.inf)
    # Grid pass over whole products, in chunks so the (rows x grid) block stays bounded.
    cum = np.cumsum(lens)
    per_chunk = max(1, _MAX_CELLS // _GRID_POINTS)
    p0 = 0
    while p0 < n:
        base = cum[p0 - 1] if p0 else 0
        p1 = max(int(np.searchsorted(cum, base + per_chunk, side="right")), p0 + 1)
        rows = slice(starts[p0], cum[p1 - 1])
        u = np.exp(lx[rows, None] * grid[None, :])
        local = starts[p0:p1] - starts[p0]
        syu = np.maximum(np.add.reduceat(y[rows, None] * u, local, axis=0), 0.0)
        suu = np.add.reduceat(u * u, local, axis=0)
        gain = syu * syu / suu
        k = np.argmax(gain, axis=1)
        best_k[p0:p1] = k
        best_gain[p0:p1] = gain[np.arange(len(k)), k]
        p0 = p1

    # Bisection inside the bracket around the best grid point, on the sign of the
    # exact derivative: the fit improves as b rises iff
    # sum(y u ln x) * sum(u^2) > sum(y u) * sum(u^2 ln x).
    step = grid[1] - grid[0]
    lo = np.maximum(grid[best_k] - step, b_min)
    hi = np.minimum(grid[best_k] + step, b_max)
    for _ in range(_BISECTION_STEPS):
        mid = (lo + hi) / 2.0
        rising = _improves_upward(lx, y, group, mid, n)
        lo = np.where(rising, mid, lo)
        hi = np.where(rising, hi, mid)
    b = (lo + hi) / 2.0

    u = np.exp(lx * b[group])
    syu = np.maximum(np.bincount(group, weights=y * u, minlength=n), 0.0)
    suu = np.bincount(group, weights=u * u, minlength=n)
    a = syu / suu * np.power(xbar, -b)

    pred = a[group] * np.power(x, b[group])
    ss_res = np.bincount(group, weights=(y - pred) ** 2, minlength=n)
    ybar = np.bincount(group, weights=y, minlength=n) / lens
    ss_tot = np.bincount(group, weights=(y - ybar[group]) ** 2, minlength=n)
    with np.errstate(divide="ignore", invalid="ignore"):
        r2 = np.where(ss_tot > 0, 1.0 - ss_res / np.where(ss_tot > 0, ss_tot, 1.0),
                      np.where(ss_res == 0, 1.0, 0.0))
    return pd.DataFrame({"a": a, "b": b, "r2": r2})


def _fit_udf(b_min: float, b_max: float):
    @pandas_udf(FIT_SCHEMA)
    def fit(prices: pd.Series, units: pd.Series) -> pd.DataFrame:
        return fit_power_curves(list(prices), list(units), b_min, b_max)

    return fit


def demand_curves(base: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """One curve per product of the pricing base, with R^2 and a fallback flag.

    a, b, r2, avg_price and base_demand are rounded to ``curve_decimals``.
    A product with fewer than two distinct prices cannot be fitted and gets
    the fallback ``a = mean(units) * mean(price)``, ``b = -1``, ``r2 = 0`` with
    unrounded means and ``is_fallback`` true.
    """
    d = rules.curve_decimals
    grouped = base.groupBy("product_id").agg(
        F.collect_list("price").alias("prices"),
        F.collect_list(F.col("units_sold").cast("double")).alias("units"),
        stable_avg("price").alias("mean_price"),
        F.avg("units_sold").alias("mean_units"),
        (F.min("price") < F.max("price")).alias("fittable"),
    )
    fit = _fit_udf(rules.b_min, rules.b_max)
    fitted = grouped.select(
        "product_id",
        "mean_price",
        "mean_units",
        "fittable",
        F.when(F.col("fittable"), fit("prices", "units")).alias("fit"),
    )
    fallback = ~F.col("fittable")
    return fitted.select(
        "product_id",
        F.when(fallback, F.col("mean_units") * F.col("mean_price"))
        .otherwise(round_exact(F.col("fit.a"), d))
        .alias("a"),
        F.when(fallback, F.lit(-1.0)).otherwise(round_exact(F.col("fit.b"), d)).alias("b"),
        F.when(fallback, F.lit(0.0)).otherwise(round_exact(F.col("fit.r2"), d)).alias("r2"),
        F.when(fallback, F.col("mean_price")).otherwise(round_exact(F.col("mean_price"), d)).alias("avg_price"),
        F.when(fallback, F.col("mean_units")).otherwise(round_exact(F.col("mean_units"), d)).alias("base_demand"),
        fallback.alias("is_fallback"),
    )


def curve_fit_summary(curves: DataFrame) -> DataFrame:
    """Counts of fitted and fallback curves and the spread of r2 and b."""
    return curves.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(~F.col("is_fallback")).alias("fitted"),
        F.count_if(F.col("is_fallback")).alias("failed"),
        F.avg("r2").alias("mean_r2"),
        F.min("r2").alias("min_r2"),
        F.max("r2").alias("max_r2"),
        F.avg("b").alias("mean_b"),
        F.min("b").alias("min_b"),
        F.max("b").alias("max_b"),
    )


def predict_later_sales(split: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """Each test row's units as a curve fitted on its product's train rows predicts them.

    ``split`` is daily sales with a ``split`` of train or test. Products without rows of
    both kinds are left out. ``mean_units``, the train rows' mean, is what a curve must beat.
    """
    train, test = (split.where(F.col("split") == part) for part in ("train", "test"))
    history = train.groupBy("product_id").agg(F.count("*").alias("train_days"), F.avg("units_sold").alias("mean_units"))
    fitted = demand_curves(train, rules).select("product_id", "a", "b").join(history, "product_id")
    units = F.greatest(F.lit(0.0), F.col("a") * F.pow("price", "b"))
    return test.join(fitted, "product_id").select(
        "product_id", "date", "units_sold", units.alias("prediction"), "mean_units", "train_days"
    )


def backtest_report(predictions: DataFrame) -> DataFrame:
    """Sums and mean absolute errors of ``predict_later_sales`` per product."""
    return predictions.groupBy("product_id").agg(
        F.max("train_days").alias("train_days"),
        F.count("*").alias("test_days"),
        F.sum("units_sold").alias("actual_units"),
        F.sum("prediction").alias("predicted_units"),
        F.avg(F.abs(F.col("units_sold") - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(F.col("units_sold") - F.col("mean_units"))).alias("baseline_mae"),
    )
