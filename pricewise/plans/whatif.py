"""What-if tables: competitor panels, stock estimates and linear price scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewise.operators import sales, scenarios
from pricewise.plans.loading import product_profiles
from pricewise.plans.repricing import PricingRun


def competitor_panel(spark: SparkSession, root: str) -> DataFrame:
    daily = PricingRun(spark, root).daily_sales()
    return scenarios.competitor_panel(daily, sales.product_baselines(daily))


def inventory_estimate(spark: SparkSession, root: str) -> DataFrame:
    daily = PricingRun(spark, root).daily_sales()
    return scenarios.inventory_estimate(product_profiles(spark, root), sales.product_baselines(daily))


def linear_price_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.linear_price_scenarios(product_profiles(spark, root))
