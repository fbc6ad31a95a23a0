"""Margin limits, demand prediction and the revenue-maximising price search.

The search scores each product's candidate prices inside one row: the nine
multipliers form a small array that is priced and folded in place, so pricing
a catalogue is a single narrow projection after one join to the curves, with
no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions import round_exact, safe_div
from pricewise.operators.features import latest_features, with_default_cost
from pricewise.operators.signals import signal_audit
from pricewise.settings import DEFAULT_RULES, PricingRules

RECOMMENDATION_COLUMNS = [
    "product_id",
    "current_price",
    "optimal_price",
    "predicted_demand",
    "optimal_revenue",
    "decision",
    "demand_signal",
    "inventory_signal",
    "competition_signal",
    "risk_signal",
]


def weekly_demand(price: Column, a: Column, b: Column, rules: PricingRules = DEFAULT_RULES) -> Column:
    """``days * max(0, a * price^b)``; 0 for a product without a curve (NULL a)."""
    daily = F.greatest(F.lit(0.0), a * F.pow(price, b))
    return F.coalesce(daily, F.lit(0.0)) * F.lit(float(rules.horizon_days))


def floor_price(price: Column, cost: Column, rules: PricingRules = DEFAULT_RULES) -> Column:
    return F.greatest(cost * F.lit(1 + rules.min_margin), price * F.lit(1 - rules.max_discount))


def ceiling_price(price: Column, rules: PricingRules = DEFAULT_RULES) -> Column:
    return price * F.lit(1 + rules.max_increase)


def price_limits(latest: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """Margin floor and ceiling of the allowed move, unrounded, per product."""
    return latest.select(
        "product_id",
        "price",
        "cost_price",
        floor_price(F.col("price"), F.col("cost_price"), rules).alias("floor_price"),
        ceiling_price(F.col("price"), rules).alias("ceiling_price"),
    )


def search_optimal_price(
    df: DataFrame,
    price: str,
    cost: str,
    a: str,
    b: str,
    lo: str | None,
    hi: str | None,
    rules: PricingRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``optimal_price, predicted_demand, optimal_revenue, decision`` (unrounded).

    Candidates are ``price * m`` rounded to cents for each multiplier ``m`` in
    ``[lo, hi]`` (all multipliers without a range, ``1.0`` when none is in
    range), dropped below the floor or above the ceiling, both unrounded.
    Scanning upward, a candidate replaces the best only with a strictly
    higher revenue, and the current price loses only to a relative gain above
    ``min_relative_gain``. The decision compares the winner with the current
    price.

    The candidates of a row are a small array: ``transform`` prices them and
    ``aggregate`` folds them in multiplier order, all inside one projection.
    """
    p, ca, cb = F.col(price), F.col(a), F.col(b)
    mults = F.array(*[F.lit(float(m)) for m in rules.multipliers])
    if lo is not None:
        in_range = F.filter(mults, lambda m: (m >= F.col(lo)) & (m <= F.col(hi)))
        tried = F.when(F.size(in_range) > 0, in_range).otherwise(F.array(F.lit(1.0)))
    else:
        tried = mults

    def priced(x: Column) -> Column:
        demand = weekly_demand(x, ca, cb, rules)
        return F.struct(x.alias("price"), demand.alias("demand"), (x * demand).alias("revenue"))

    staged = df.withColumns(
        {
            "_floor": floor_price(p, F.col(cost), rules),
            "_ceiling": ceiling_price(p, rules),
            "_current": priced(p),
            "_candidates": F.transform(tried, lambda m: round_exact(p * m, 2)),
        }
    )
    inc_revenue = F.col("_current.revenue")
    gain_floor = F.lit(rules.min_relative_gain) * F.abs(inc_revenue)

    def better(best: Column, cand: Column) -> Column:
        scored = priced(cand)
        wins = (
            (cand >= F.col("_floor"))
            & (cand <= F.col("_ceiling"))
            & (scored["revenue"] > best["revenue"])
            & ((scored["revenue"] - inc_revenue) > gain_floor)
        )
        return F.when(wins, scored).otherwise(best)

    best = F.aggregate(F.col("_candidates"), F.col("_current"), better)
    decision = (
        F.when(F.col("_best.price") > p, "increase")
        .when(F.col("_best.price") < p, "decrease")
        .otherwise("hold")
    )
    return (
        staged.withColumn("_best", best)
        .withColumns(
            {
                "optimal_price": F.col("_best.price"),
                "predicted_demand": F.col("_best.demand"),
                "optimal_revenue": F.col("_best.revenue"),
                "decision": decision,
            }
        )
        .drop("_floor", "_ceiling", "_current", "_candidates", "_best")
    )


def price_recommendations(
    latest: DataFrame, curves: DataFrame, rules: PricingRules = DEFAULT_RULES
) -> DataFrame:
    """Next week's recommended price per product within rule ranges and margin limits.

    Current price, optimal price, revenue and demand are rounded to cents.
    A product without a curve is held with zero demand and revenue.
    """
    audited = signal_audit(latest, rules, keep=["price", "cost_price"])
    with_curves = audited.join(curves.select("product_id", "a", "b"), "product_id", "left")
    searched = search_optimal_price(with_curves, "price", "cost_price", "a", "b", "lo", "hi", rules)
    return searched.select(
        "product_id",
        round_exact("price", 2).alias("current_price"),
        round_exact("optimal_price", 2).alias("optimal_price"),
        round_exact("predicted_demand", 2).alias("predicted_demand"),
        round_exact("optimal_revenue", 2).alias("optimal_revenue"),
        "decision",
        "demand_signal",
        "inventory_signal",
        "competition_signal",
        "risk_signal",
    )


def missing_cost_effect(
    features: DataFrame, curves: DataFrame, latest: DataFrame, recs: DataFrame, rules: PricingRules = DEFAULT_RULES
) -> DataFrame:
    """Prices from a features table without unit costs, beside those that know the costs.

    ``below_floor`` marks prices that would break the margin floor of the known cost.
    ``latest`` and ``recs`` are the snapshot and recommendations made with known costs.
    """
    blind = latest_features(with_default_cost(features, rules))
    known = latest.select("product_id", F.col("cost_price").alias("known_cost"))
    known_prices = recs.select("product_id", F.col("optimal_price").alias("known_cost_price"))
    assumed = blind.select("product_id", F.col("cost_price").alias("assumed_cost"))
    return (
        price_recommendations(blind, curves, rules).join(assumed, "product_id").join(known, "product_id")
        .join(known_prices, "product_id")
        .select(
            "product_id", "current_price", "optimal_price", "decision", "assumed_cost", "known_cost", "known_cost_price",
            (F.col("optimal_price") < F.col("known_cost") * (1 + rules.min_margin)).alias("below_floor"),
        )
    )


def price_quotes(
    requests: DataFrame, latest: DataFrame, curves: DataFrame, rules: PricingRules = DEFAULT_RULES
) -> DataFrame:
    """Answer price-quote requests the way the single-product quote service does.

    ``status`` is ``unknown_product`` (NULL or unmatched id), ``invalid_price``
    (negative override) or ``ok``; only ``ok`` rows carry values. An override
    of NULL or 0 means "use the latest price"; cost stays the latest cost.
    Signals are not applied: all multipliers are searched.
    """
    snap = latest.select(
        "product_id", F.col("price").alias("latest_price"), "cost_price", F.lit(True).alias("_known")
    )
    joined = (
        requests.select("request_id", "product_id", F.col("current_price").alias("override"))
        .join(snap, "product_id", "left")
        .join(curves.select("product_id", "a", "b"), "product_id", "left")
    )
    status = (
        F.when(F.col("_known").isNull(), "unknown_product")
        .when(F.col("override") < 0, "invalid_price")
        .otherwise("ok")
    )
    priced = joined.withColumns(
        {
            "status": status,
            "quote_price": F.coalesce(
                F.when(F.col("override") != 0, F.col("override")), F.col("latest_price")
            ),
        }
    )
    searched = search_optimal_price(priced, "quote_price", "cost_price", "a", "b", None, None, rules)
    ok = F.col("status") == "ok"
    optimal = round_exact("optimal_price", 2)
    change = safe_div(F.col("_optimal") - F.col("quote_price"), F.col("quote_price")) * F.lit(100.0)
    return (
        searched.withColumn("_optimal", optimal)
        .withColumn("_change", change)
        .select(
            "request_id",
            "product_id",
            "status",
            F.when(ok, round_exact("quote_price", 2)).alias("current_price"),
            F.when(ok, F.col("_optimal")).alias("optimal_price"),
            F.when(ok, round_exact("predicted_demand", 2)).alias("predicted_demand"),
            F.when(ok, round_exact("optimal_revenue", 2)).alias("optimal_revenue"),
            F.when(ok, F.col("decision")).alias("decision"),
            F.when(ok, round_exact("_change", 2)).alias("price_change_pct"),
            F.when(ok, round_exact("b", 4)).alias("elasticity"),
        )
    )


def unknown_requests(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Requests whose product cannot be priced: NULL or without a feature snapshot."""
    known = latest.select("product_id")
    return requests.join(known, "product_id", "left_anti").select(
        "request_id", "product_id", "current_price", "requested_at"
    )


def price_ladder(latest: DataFrame, curves: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """Weekly demand and revenue of every product at each multiplier, ignoring limits."""
    mults = F.array(*[F.lit(m) for m in rules.multipliers])
    rows = latest.select("product_id", "price").join(
        curves.select("product_id", "a", "b"), "product_id", "left"
    ).select("product_id", "price", "a", "b", F.explode(mults).alias("multiplier"))
    priced = rows.withColumn("_p", round_exact(F.col("price") * F.col("multiplier"), 2))
    demand = weekly_demand(F.col("_p"), F.col("a"), F.col("b"), rules)
    return priced.select(
        "product_id",
        "multiplier",
        F.col("_p").alias("price"),
        demand.alias("weekly_demand"),
        (F.col("_p") * demand).alias("revenue"),
    )


def demand_curve_points(
    recs: DataFrame,
    curves: DataFrame,
    lo: float = 0.7,
    hi: float = 1.3,
    points: int = 200,
    rules: PricingRules = DEFAULT_RULES,
) -> DataFrame:
    """Points of each recommended product's demand and revenue curve.

    ``points`` evenly spaced prices from ``lo * cp`` to ``hi * cp`` (ends
    included, unrounded), then the current and the optimal point. Products
    without a curve get no rows.
    """
    joined = recs.select("product_id", "current_price", "optimal_price").join(
        curves.select("product_id", "a", "b"), "product_id", "inner"
    )
    idx = F.sequence(F.lit(0), F.lit(points + 1))
    exploded = joined.select(
        "product_id", "current_price", "optimal_price", "a", "b", F.explode(idx).alias("point_index")
    )
    cp = F.col("current_price")
    i = F.col("point_index")
    span = round(hi - lo, 12)
    price = (
        F.when(i < points, F.lit(lo) * cp + i.cast("double") * (F.lit(span) * cp) / F.lit(float(points - 1)))
        .when(i == points, cp)
        .otherwise(F.col("optimal_price"))
    )
    kind = F.when(i < points, "curve").when(i == points, "current").otherwise("optimal")
    with_price = exploded.select("product_id", kind.alias("point_kind"), i.cast("int").alias("point_index"),
                                 price.alias("price"), "a", "b")
    demand = weekly_demand(F.col("price"), F.col("a"), F.col("b"), rules)
    return with_price.select(
        "product_id", "point_kind", "point_index", "price",
        demand.alias("weekly_demand"), (F.col("price") * demand).alias("revenue"),
    )
