"""The weekly repricing chain and the reports on its results.

``PricingRun`` stages the chain over one input folder:

    daily_sales -> pricing_base -> demand_curves + pricing_features
                -> recommendations -> revenue_impact

Each stage is written as a table and read back by the next (see
``workspace``), so a report over the impact table does not replay the curve
fit, and a stopped run resumes at its first unfinished stage.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import audits, competitors, curves, features, impact, market, pricing, sales, signals
from pricewise.operators.ordering import with_global_position
from pricewise.plans.workspace import Workspace
from pricewise.settings import DEFAULT_RULES, PricingRules
from pricewise.sources.csv import read_csv, write_csv
from pricewise.sources.schemas import DERIVED_SCHEMAS, columns
from pricewise.sources.tables import read_inputs

log = logging.getLogger(__name__)

PRICING_INPUTS = ["order_lines", "purchase_orders", "competitor_prices", "stock_levels"]
MARKET_AS_OF = columns(
    "product_id string, date date, units_sold bigint, price double, intel_id bigint, competitor_price double, "
    "observed_at timestamp_ntz, age_days int, price_gap double"
)
QUOTE_COLUMNS = (
    "request_id bigint, product_id string, status string, current_price double, optimal_price double, "
    "predicted_demand double, optimal_revenue double, decision string, price_change_pct double, "
    "elasticity double"
)


class PricingRun:
    """The staged repricing chain over the inputs under ``root``."""

    def __init__(self, spark: SparkSession, root: str, rules: PricingRules = DEFAULT_RULES):
        self.spark = spark
        self.rules = rules
        self.inputs = read_inputs(spark, root)
        self.workspace = Workspace(spark, root, PRICING_INPUTS, rules)
        self._memo: dict[str, DataFrame] = {}

    def _stage(self, name: str, build, schema_name: str | None = None) -> DataFrame:
        if name not in self._memo:
            schema = DERIVED_SCHEMAS[schema_name or name]
            self._memo[name] = self.workspace.stage(name, build, schema)
        return self._memo[name]

    def daily_sales(self) -> DataFrame:
        i = self.inputs
        return self._stage("daily_sales", lambda: sales.daily_sales(i.order_lines, i.purchase_orders))

    def competitor_average(self) -> DataFrame:
        return competitors.competitor_average(self.inputs.competitor_prices)

    def pricing_base(self) -> DataFrame:
        return self._stage(
            "pricing_base",
            lambda: features.pricing_base(
                self.daily_sales(), self.competitor_average(), self.inputs.stock_levels, self.rules
            ),
        )

    def demand_curves(self) -> DataFrame:
        return self._stage("demand_curves", lambda: curves.demand_curves(self.pricing_base(), self.rules))

    def pricing_features(self) -> DataFrame:
        return self._stage("pricing_features", lambda: features.pricing_features(self.pricing_base(), self.rules))

    def latest(self) -> DataFrame:
        return features.latest_features(self.pricing_features())

    def recommendations(self) -> DataFrame:
        return self._stage(
            "recommendations",
            lambda: pricing.price_recommendations(self.latest(), self.demand_curves(), self.rules),
        )

    def impact(self) -> DataFrame:
        return self._stage(
            "revenue_impact",
            lambda: impact.revenue_impact(self.recommendations(), self.latest(), self.demand_curves(), self.rules),
        )


# Stages of the chain -------------------------------------------------------------------------


def product_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily units and mean daily price of every product."""
    i = read_inputs(spark, root)
    return sales.product_baselines(sales.daily_sales(i.order_lines, i.purchase_orders))


def competitor_average(spark: SparkSession, root: str) -> DataFrame:
    """All-time mean competitor price per observed product."""
    return competitors.competitor_average(read_inputs(spark, root).competitor_prices)


def pricing_base(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales with mean competitor price and unit cost, defaults filled in."""
    i = read_inputs(spark, root)
    daily = sales.daily_sales(i.order_lines, i.purchase_orders)
    return features.pricing_base(daily, competitors.competitor_average(i.competitor_prices), i.stock_levels)


def price_gap_percentage(spark: SparkSession, root: str) -> DataFrame:
    """Daily gap to the mean competitor price, in currency and as a percentage."""
    run = PricingRun(spark, root)
    return features.price_gap_percentage(run.daily_sales(), run.competitor_average())


def market_as_of_prices(spark: SparkSession, root: str) -> DataFrame:
    """Write and return daily sales with the newest competitor price known on each day."""
    run = PricingRun(spark, root)
    table = run.workspace.write(
        "market_as_of_prices", market.market_as_of(run.daily_sales(), run.inputs.competitor_prices), MARKET_AS_OF
    )
    if table.groupBy("product_id", "date").count().where("count > 1").limit(1).count():
        raise ValueError("market_as_of_prices holds a product and date twice")
    return table


def pricing_features_build(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the per-product, per-day pricing features."""
    return PricingRun(spark, root).pricing_features()


def demand_model_retrain(spark: SparkSession, root: str) -> DataFrame:
    """Retrain: fit and write the demand curves and write the pricing features; return the curves."""
    run = PricingRun(spark, root)
    run.pricing_features()
    return run.demand_curves()


def curve_fit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fit quality over all written demand curves."""
    return curves.curve_fit_summary(PricingRun(spark, root).demand_curves())


def latest_features(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-NULL feature values per product."""
    return PricingRun(spark, root).latest()


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Sorted ids of the products that can be priced."""
    return features.product_catalog(PricingRun(spark, root).pricing_features())


def signal_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rule inputs, signals and the multiplier range per product."""
    return signals.signal_audit(PricingRun(spark, root).latest())


def price_limits(spark: SparkSession, root: str) -> DataFrame:
    """Margin floor and ceiling per product."""
    return pricing.price_limits(PricingRun(spark, root).latest())


def price_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: recommended prices for every product, written as the recommendations table."""
    return PricingRun(spark, root).recommendations()


def revenue_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Old and new weekly revenue per product, written as the revenue_impact table."""
    return PricingRun(spark, root).impact()


def end_to_end_repricing(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled weekly run: load, retrain, recommend, measure; returns the headline row.

    Every stage writes its table and the next reads it; rerun over unchanged
    inputs, finished stages are read back instead of recomputed.
    """
    run = PricingRun(spark, root)
    for stage in (run.daily_sales, run.pricing_base, run.demand_curves, run.pricing_features,
                  run.recommendations, run.impact):
        stage()
        log.info("stage %s committed", stage.__name__)
    return impact.revenue_kpis(run.impact())


# Quotes and what-if tables over the snapshot -----------------------------------------------


def price_quote_batch(spark: SparkSession, root: str) -> DataFrame:
    """Answer the batch of price-quote requests and write the quotes table."""
    run = PricingRun(spark, root)
    quotes = pricing.price_quotes(run.inputs.price_requests, run.latest(), run.demand_curves())
    return run.workspace.write("price_quotes", quotes, columns(QUOTE_COLUMNS))


def unknown_requests(spark: SparkSession, root: str) -> DataFrame:
    """Quote requests for products without a feature snapshot."""
    run = PricingRun(spark, root)
    return pricing.unknown_requests(run.inputs.price_requests, run.latest())


def price_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Weekly demand and revenue of every product at each multiplier."""
    run = PricingRun(spark, root)
    return pricing.price_ladder(run.latest(), run.demand_curves())


def demand_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """Curve points around each recommended product's current price."""
    run = PricingRun(spark, root)
    return pricing.demand_curve_points(run.recommendations(), run.demand_curves())


def rule_based_action(spark: SparkSession, root: str) -> DataFrame:
    """The older rule-only action per product.

    Stock limits are the 25th and 75th percentiles of known stock, so
    "low" and "high" stock are relative to the catalogue.
    """
    run = PricingRun(spark, root)
    stock = run.inputs.stock_levels
    q = stock.agg(F.percentile_approx("current_stock", [0.25, 0.75], 10000).alias("q")).first()["q"]
    low, high = (float(q[0]), float(q[1])) if q else (0.0, 0.0)
    return signals.rule_based_action(run.latest(), stock, low, high)


# Reports over the recommendations and the impact table --------------------------------------


def decision_distribution(spark: SparkSession, root: str) -> DataFrame:
    return impact.decision_distribution(PricingRun(spark, root).recommendations())


def recommendation_summary(spark: SparkSession, root: str) -> DataFrame:
    return impact.recommendation_summary(PricingRun(spark, root).recommendations())


def demand_extremes(spark: SparkSession, root: str) -> DataFrame:
    return impact.demand_extremes(PricingRun(spark, root).recommendations())


def revenue_kpis(spark: SparkSession, root: str) -> DataFrame:
    return impact.revenue_kpis(PricingRun(spark, root).impact())


def csv_results_export(spark: SparkSession, root: str) -> DataFrame:
    """Export features, recommendations and revenue impact as CSV; one row per export.

    An export becomes current only after it was read back and equals its table.
    """
    run = PricingRun(spark, root)
    tables = {
        "pricing_features": run.pricing_features(), "recommendations": run.recommendations(), "revenue_impact": run.impact()
    }
    reports = []
    for name, table in tables.items():
        path = run.workspace.new_path(f"exports/{name}")
        write_csv(table, path)
        written = read_csv(spark, path, table.schema)
        if audits.table_digest(written) != audits.table_digest(table):
            raise ValueError(f"the export of {name} differs from its table")
        run.workspace.commit(f"exports/{name}", path)
        header = spark.read.text(path).first()["value"]
        reports.append(written.agg(
            F.lit(name).alias("export_name"), F.lit(header).alias("header"), F.count("*").alias("row_count"),
            F.count_distinct("product_id").alias("product_count"),
        ))
    return reduce(DataFrame.unionByName, reports)


def missing_cost_effect(spark: SparkSession, root: str) -> DataFrame:
    """What pricing without a cost column would recommend, and where that breaks the real margin floor."""
    run = PricingRun(spark, root)
    features_without_cost = run.pricing_features().drop("cost_price")
    return pricing.missing_cost_effect(features_without_cost, run.demand_curves(), run.latest(), run.recommendations())


def ordered_pricing_history(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the daily pricing history, numbered without gaps by product and date."""
    run = PricingRun(spark, root)
    numbered = with_global_position(run.pricing_base(), [F.asc("product_id"), F.asc("date")])
    ordered = numbered.select("position", *DERIVED_SCHEMAS["pricing_base"].fieldNames())
    return run.workspace.write("ordered_pricing_history", ordered.repartitionByRange("position").sortWithinPartitions("position"))


def category_revenue_impact(spark: SparkSession, root: str) -> DataFrame:
    run = PricingRun(spark, root)
    return impact.category_impact(run.impact(), run.inputs.catalog_products, run.inputs.category_names)


def stock_cover_report(spark: SparkSession, root: str) -> DataFrame:
    run = PricingRun(spark, root)
    return impact.stock_cover(run.recommendations(), run.inputs.stock_levels)


def revenue_movers(spark: SparkSession, root: str) -> DataFrame:
    return impact.revenue_movers(PricingRun(spark, root).impact())


def price_change_ranking(spark: SparkSession, root: str) -> DataFrame:
    return impact.price_change_ranking(PricingRun(spark, root).impact())


def impact_report(spark: SparkSession, root: str) -> DataFrame:
    return impact.impact_report(PricingRun(spark, root).impact())


def revenue_loss_check(spark: SparkSession, root: str) -> DataFrame:
    return impact.revenue_loss_check(PricingRun(spark, root).impact())


def product_detail(spark: SparkSession, root: str) -> DataFrame:
    """Impact rows of the products named in the quote requests."""
    run = PricingRun(spark, root)
    return impact.product_detail(run.impact(), run.inputs.price_requests)
