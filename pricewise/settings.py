"""Business constants of the pricing engine, collected in one frozen object.

Every operator takes a ``PricingRules`` argument (default ``DEFAULT_RULES``) so a
caller can change a limit without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PricingRules:
    # Price multipliers the optimiser may try, lowest first.
    multipliers: tuple[float, ...] = (0.80, 0.85, 0.90, 0.95, 1.00, 1.05, 1.10, 1.15, 1.20)
    # Margin and move limits: floor = max(cost * (1 + min_margin), price * (1 - max_discount)),
    # ceiling = price * (1 + max_increase).
    min_margin: float = 0.08
    max_discount: float = 0.10
    max_increase: float = 0.20
    # Days of demand the optimiser prices for.
    horizon_days: int = 7
    # Relative revenue gain a candidate needs to replace the current price.
    min_relative_gain: float = 1e-12

    # Demand signal thresholds on mean daily units.
    high_demand_above: float = 90.0
    low_demand_below: float = 55.0
    # Inventory signal thresholds on price / mean price.
    ratio_increase_below: float = 0.93
    ratio_lower_above: float = 1.07
    # Competition signal thresholds on price - competitor price (currency units).
    gap_lower_above: float = 3.0
    gap_raise_below: float = -3.0
    # Risk signal thresholds on day-on-day elasticity.
    high_risk_below: float = -1.5
    medium_risk_below: float = -0.8

    # Multiplier range and how each signal narrows it.
    range_lo: float = 0.80
    range_hi: float = 1.20
    raise_lo: float = 0.95          # high_demand, increase_price, raise_price
    low_demand_hi: float = 1.05
    lower_price_hi: float = 1.00    # inventory or competition lower_price
    high_risk_range: tuple[float, float] = (0.90, 1.10)
    medium_risk_range: tuple[float, float] = (0.85, 1.15)
    conflict_range: tuple[float, float] = (0.97, 1.03)

    # Defaults for missing inputs.
    default_cost_ratio: float = 0.6
    elasticity_clip: float = 10.0

    # Demand curve fit: units = a * price ** b with b in [b_min, b_max].
    b_min: float = -5.0
    b_max: float = -0.01
    curve_decimals: int = 4

    # Loading: history and best-seller cut of the sales_history table.
    min_sales_days: int = 60
    top_sellers: int = 50


DEFAULT_RULES = PricingRules()
