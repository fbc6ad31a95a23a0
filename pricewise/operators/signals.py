"""Business rules: four threshold signals and the multiplier range they allow.

Each rule is a pure threshold function of one feature; comparisons are strict
and a NULL input falls through to the last label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions import round_exact
from pricewise.settings import DEFAULT_RULES, PricingRules


def demand_signal(base_demand, rules: PricingRules = DEFAULT_RULES) -> Column:
    x = F.col(base_demand) if isinstance(base_demand, str) else base_demand
    return (
        F.when(x > rules.high_demand_above, "high_demand")
        .when(x < rules.low_demand_below, "low_demand")
        .otherwise("normal_demand")
    )


def inventory_signal(price_ratio, rules: PricingRules = DEFAULT_RULES) -> Column:
    x = F.col(price_ratio) if isinstance(price_ratio, str) else price_ratio
    return (
        F.when(x < rules.ratio_increase_below, "increase_price")
        .when(x > rules.ratio_lower_above, "lower_price")
        .otherwise("hold_price")
    )


def competition_signal(price_gap, rules: PricingRules = DEFAULT_RULES) -> Column:
    x = F.col(price_gap) if isinstance(price_gap, str) else price_gap
    return (
        F.when(x > rules.gap_lower_above, "lower_price")
        .when(x < rules.gap_raise_below, "raise_price")
        .otherwise("maintain")
    )


def risk_signal(price_elasticity, rules: PricingRules = DEFAULT_RULES) -> Column:
    x = F.col(price_elasticity) if isinstance(price_elasticity, str) else price_elasticity
    return (
        F.when(x < rules.high_risk_below, "high_risk")
        .when(x < rules.medium_risk_below, "medium_risk")
        .otherwise("low_risk")
    )


def multiplier_range(demand, inventory, competition, risk, rules: PricingRules = DEFAULT_RULES):
    """(lo, hi) columns: the intersection of the limits each signal sets."""
    d, i, c, r = (F.col(s) if isinstance(s, str) else s for s in (demand, inventory, competition, risk))
    raise_lo = F.lit(rules.raise_lo)
    lo_terms = [
        F.lit(rules.range_lo),
        F.when(d == "high_demand", raise_lo),
        F.when(i == "increase_price", raise_lo),
        F.when(c == "raise_price", raise_lo),
        F.when(r == "high_risk", F.lit(rules.high_risk_range[0])),
        F.when(r == "medium_risk", F.lit(rules.medium_risk_range[0])),
    ]
    hi_terms = [
        F.lit(rules.range_hi),
        F.when(d == "low_demand", F.lit(rules.low_demand_hi)),
        F.when(i == "lower_price", F.lit(rules.lower_price_hi)),
        F.when(c == "lower_price", F.lit(rules.lower_price_hi)),
        F.when(r == "high_risk", F.lit(rules.high_risk_range[1])),
        F.when(r == "medium_risk", F.lit(rules.medium_risk_range[1])),
    ]
    lo = F.greatest(*lo_terms)
    hi = F.least(*hi_terms)
    conflict = lo >= hi
    lo_out = F.when(conflict, F.lit(rules.conflict_range[0])).otherwise(round_exact(lo, 2))
    hi_out = F.when(conflict, F.lit(rules.conflict_range[1])).otherwise(round_exact(hi, 2))
    return lo_out, hi_out


def signal_audit(latest: DataFrame, rules: PricingRules = DEFAULT_RULES, keep: list[str] | None = None) -> DataFrame:
    """Per product: the four rule inputs, the four signals and the allowed range.

    ``keep`` names further snapshot columns to carry along (for pricing).
    """
    signals = latest.select(
        "product_id",
        *(keep or []),
        "base_demand",
        "price_ratio",
        "price_gap",
        "price_elasticity",
        demand_signal("base_demand", rules).alias("demand_signal"),
        inventory_signal("price_ratio", rules).alias("inventory_signal"),
        competition_signal("price_gap", rules).alias("competition_signal"),
        risk_signal("price_elasticity", rules).alias("risk_signal"),
    )
    lo, hi = multiplier_range(
        "demand_signal", "inventory_signal", "competition_signal", "risk_signal", rules
    )
    return signals.select("*", lo.alias("lo"), hi.alias("hi"))


def rule_based_action(
    latest: DataFrame,
    stock: DataFrame,
    stock_low: float,
    stock_high: float,
    elastic_above: float = 1.0,
) -> DataFrame:
    """The older rule-only action per product, before demand curves were used.

    ``decrease`` when demand is elastic (|elasticity| above ``elastic_above``),
    we are dearer than the competition (positive gap) and stock is above
    ``stock_high``; ``increase`` when demand is inelastic, we are cheaper and
    stock is below ``stock_low``; otherwise ``no_change``. Missing stock never
    triggers a move.
    """
    rows = latest.select("product_id", "price", "price_elasticity", "price_gap").join(
        stock.select("product_id", "current_stock"), "product_id", "left"
    )
    e = F.abs(F.col("price_elasticity"))
    gap = F.col("price_gap")
    s = F.col("current_stock")
    action = (
        F.when((e > elastic_above) & (gap > 0) & (s > stock_high), "decrease")
        .when((e <= elastic_above) & (gap < 0) & (s < stock_low), "increase")
        .otherwise("no_change")
    )
    return rows.select(
        "product_id", "price", "price_elasticity", "price_gap", "current_stock", action.alias("action")
    )
