"""Deterministic what-if tables: competitor panels, stock estimates and price scenarios.

Each table expands per-product figures into rows with ``explode`` over
literal arrays or date sequences; the caller's parameters replace what would
otherwise be random draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions import round_exact, safe_div

# Competitor price factors of the notional competitors 1, 2 and 3.
DEFAULT_COMPETITOR_FACTORS = (0.90, 1.00, 1.10)
# Price levels of the linear scenarios, as multipliers of the mean price.
DEFAULT_SCENARIO_MULTIPLIERS = (0.85, 0.90, 0.95, 1.00, 1.05, 1.10, 1.15)


def competitor_panel(
    daily: DataFrame,
    baselines: DataFrame,
    factors: tuple[float, ...] = DEFAULT_COMPETITOR_FACTORS,
    step_days: int = 7,
) -> DataFrame:
    """Product x week x competitor prices at fixed factors of the product's mean price.

    Weeks start at the first sales date and step by ``step_days`` up to the
    last sales date. The two bounds are one scalar aggregate read on the
    driver; every product row then expands locally, with no join.
    """
    bounds = daily.agg(F.min("date").alias("d0"), F.max("date").alias("d1")).first()
    comps = F.array(
        *[F.struct(F.lit(i + 1).alias("competitor_index"), F.lit(f).alias("factor")) for i, f in enumerate(factors)]
    )
    if bounds is None or bounds["d0"] is None:
        weeks = F.array().cast("array<date>")
    else:
        weeks = F.sequence(
            F.lit(bounds["d0"]), F.lit(bounds["d1"]), F.expr(f"INTERVAL {int(step_days)} DAYS")
        )
    rows = baselines.select("product_id", "avg_price", F.explode(weeks).alias("week_start")).select(
        "product_id", "week_start", "avg_price", F.explode(comps).alias("c")
    )
    return rows.withColumn("_raw", F.col("avg_price") * F.col("c.factor")).select(
        "product_id",
        "week_start",
        F.col("c.competitor_index").cast("int").alias("competitor_index"),
        round_exact("_raw", 2).alias("competitor_price"),
    )


def inventory_estimate(
    profiles: DataFrame,
    baselines: DataFrame,
    days_of_cover: float = 60.0,
    cost_ratio: float = 0.575,
    default_daily_units: float = 10.0,
) -> DataFrame:
    """Stock and unit cost per profiled product from its sales rate and price level.

    Stock is the mean daily units times ``days_of_cover``, truncated (a
    product without sales uses ``default_daily_units``); cost is the mean line
    price times ``cost_ratio`` rounded to cents.
    """
    rows = profiles.select("product_id", "real_avg_price").join(
        baselines.select("product_id", "base_demand"), "product_id", "left"
    )
    daily = F.coalesce(F.col("base_demand"), F.lit(default_daily_units))
    return rows.withColumn("_cost", F.col("real_avg_price") * F.lit(cost_ratio)).select(
        "product_id",
        F.floor(daily * F.lit(float(days_of_cover))).cast("long").alias("current_stock"),
        round_exact("_cost", 2).alias("base_cost"),
    )


def scenario_elasticity(avg_price) -> F.Column:
    """Elasticity by price tier: dearer products respond more to price."""
    return F.when(avg_price > 100, F.lit(-1.6)).when(avg_price > 50, F.lit(-1.35)).otherwise(F.lit(-1.1))


def linear_price_scenarios(
    profiles: DataFrame,
    multipliers: tuple[float, ...] = DEFAULT_SCENARIO_MULTIPLIERS,
    days_per_year: float = 365.0,
    lines_to_units: float = 3.0,
    min_base: int = 5,
) -> DataFrame:
    """Units at each price level under a linear elasticity response.

    base = max(min_base, floor(lines / days_per_year * lines_to_units));
    price = mean * m rounded to cents, clamped to [0.9 * min, 1.1 * max];
    units = max(1, floor(base * (1 + e * (price - mean) / mean))), and 1 when
    the mean is 0 (the relative change is undefined).
    """
    avg = F.col("real_avg_price")
    rows = profiles.filter(
        avg.isNotNull() & F.col("real_min_price").isNotNull() & F.col("real_max_price").isNotNull()
    ).select(
        "product_id",
        "real_avg_price",
        "real_min_price",
        "real_max_price",
        F.greatest(
            F.lit(min_base).cast("long"),
            F.floor(F.col("total_orders") / F.lit(days_per_year) * F.lit(lines_to_units)),
        ).alias("_base"),
        scenario_elasticity(avg).alias("elasticity"),
        F.explode(F.array(*[F.lit(m) for m in multipliers])).alias("multiplier"),
    )
    rounded = rows.withColumn("_raw", avg * F.col("multiplier")).withColumn("_rounded", round_exact("_raw", 2))
    price = F.greatest(
        F.col("real_min_price") * F.lit(0.90), F.least(F.col("real_max_price") * F.lit(1.10), F.col("_rounded"))
    )
    priced = rounded.withColumn("price", price)
    change = safe_div(F.col("price") - avg, avg)
    units = F.greatest(
        F.lit(1).cast("long"),
        F.floor(F.col("_base") * (F.lit(1.0) + F.col("elasticity") * change)).cast("long"),
    )
    return priced.select("product_id", "multiplier", "elasticity", "price", units.alias("units_sold"))
