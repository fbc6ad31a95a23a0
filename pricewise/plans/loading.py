"""Loading jobs: validated order feeds, daily sales, the typed tables and load checks."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import audits, catalog, competitors, orders, sales
from pricewise.plans.repricing import PricingRun
from pricewise.plans.workspace import Workspace
from pricewise.settings import DEFAULT_RULES
from pricewise.sources.csv import read_csv
from pricewise.sources.schemas import DERIVED_SCHEMAS, INPUT_SCHEMAS, columns
from pricewise.sources.tables import read_inputs

log = logging.getLogger(__name__)

ORDER_INPUTS = ["order_lines", "purchase_orders"]
PROFILE_INPUTS = ["order_lines", "purchase_orders", "catalog_products", "category_names"]
FEEDS = ["order_lines", "purchase_orders", "catalog_products", "category_names"]
LINE_CHECKS = columns(
    "order_id string, order_item_id bigint, product_id string, price double, copies bigint, "
    "date date, reason string"
)
QUARANTINE = columns(
    "order_id string, order_item_id bigint, product_id string, price double, copies bigint, reason string"
)
ACCEPTED_LINES = columns(
    "order_id string, order_item_id bigint, product_id string, price double, date date"
)
COMPETITOR_CHECKS = columns(
    "intel_id bigint, product_id string, competitor_price double, timestamp timestamp_ntz, reason string"
)
PROFILES = columns(
    "product_id string, real_avg_price double, real_price_std double, real_min_price double, "
    "real_max_price double, total_orders bigint, category string"
)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """One sales row per product and day from the raw order feeds (written as a stage)."""
    return PricingRun(spark, root).daily_sales()


def dated_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Every stored order line of a recorded order, with its purchase date."""
    i = read_inputs(spark, root)
    return orders.dated_order_items(i.order_lines, i.purchase_orders)


def _line_checks(spark: SparkSession, root: str) -> tuple[Workspace, DataFrame]:
    i = read_inputs(spark, root)
    ws = Workspace(spark, root, ORDER_INPUTS)
    checks = ws.stage("order_line_checks", lambda: orders.validated_lines(i.order_lines, i.purchase_orders), LINE_CHECKS)
    return ws, checks


def order_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected lines (with reasons) and the accepted lines; return the rejects."""
    ws, checks = _line_checks(spark, root)
    quarantine = ws.write(
        "order_line_quarantine", checks.filter(F.col("reason").isNotNull()).drop("date"), QUARANTINE
    )
    ws.write("accepted_order_lines", checks.filter(F.col("reason").isNull()), ACCEPTED_LINES)
    return quarantine


def sales_history_build(spark: SparkSession, root: str) -> DataFrame:
    """The loading job: quarantine bad lines, build daily sales, keep best sellers, write sales_history.

    The sales_history table keeps products with at least ``min_sales_days``
    sales days, and of those the ``top_sellers`` with the most units.
    """
    ws, checks = _line_checks(spark, root)
    quarantine = ws.write(
        "order_line_quarantine", checks.filter(F.col("reason").isNotNull()).drop("date"), QUARANTINE
    )
    accepted = ws.write("accepted_order_lines", checks.filter(F.col("reason").isNull()), ACCEPTED_LINES)
    history = ws.write(
        "sales_history", sales.sales_history(sales.daily_from_lines(accepted), DEFAULT_RULES),
        DERIVED_SCHEMAS["sales_history"],
    )
    repeated = history.groupBy("sale_id").count().filter(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError("sale_id is not unique in the written sales_history table")
    counts = audits.table_row_counts(
        {"order_line_quarantine": quarantine, "accepted_order_lines": accepted, "sales_history": history}
    ).collect()
    log.info("written row counts: %s", {r["table_name"]: r["row_count"] for r in counts})
    return history


def typed_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Write sales_history, competitor_intelligence and inventory_cost; return their row counts.

    Inventory keys are checked first, so a duplicated product writes nothing.
    """
    i = read_inputs(spark, root)
    stock = i.stock_levels
    if stock.groupBy("product_id").count().filter(F.col("count") > 1).limit(1).count():
        raise ValueError("inventory_cost would hold a product_id twice; nothing written")
    ws = Workspace(spark, root, ORDER_INPUTS + ["competitor_prices", "stock_levels"])
    history = sales_history_build(spark, root)
    intel = ws.write(
        "competitor_intelligence", i.competitor_prices, DERIVED_SCHEMAS["competitor_intelligence"]
    )
    inventory = ws.write("inventory_cost", stock, DERIVED_SCHEMAS["inventory_cost"])
    return audits.table_row_counts(
        {"sales_history": history, "competitor_intelligence": intel, "inventory_cost": inventory}
    )


def load_csv_feeds(spark: SparkSession, feeds: str, workspace: Workspace) -> DataFrame:
    """Load ``<feeds>/<table>.csv`` into typed tables and profile every loaded column.

    The files use the dialect of ``sources.csv``, with or without a byte-order mark.
    """
    profiles = []
    for name in FEEDS:
        schema = INPUT_SCHEMAS[name]
        table = workspace.write(f"feed_{name}", read_csv(spark, f"{feeds}/{name}.csv", schema), schema)
        profiles.append(audits.column_profile(name, table))
    return reduce(DataFrame.unionByName, profiles)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored row count of every raw input table."""
    i = read_inputs(spark, root)
    return audits.table_row_counts({name: getattr(i, name) for name in INPUT_SCHEMAS})


def min_history_products(spark: SparkSession, root: str) -> DataFrame:
    return sales.min_history_products(PricingRun(spark, root).daily_sales())


def top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_by_units(PricingRun(spark, root).daily_sales())


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.dataset_summary(PricingRun(spark, root).daily_sales())


def price_demand_correlation(spark: SparkSession, root: str) -> DataFrame:
    return sales.price_demand_correlation(PricingRun(spark, root).daily_sales())


def pooled_correlation(spark: SparkSession, root: str) -> DataFrame:
    return sales.pooled_correlation(PricingRun(spark, root).daily_sales())


def rolling_units(spark: SparkSession, root: str) -> DataFrame:
    return sales.rolling_units(PricingRun(spark, root).daily_sales())


def duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated order lines: the count of exact repeats and the largest line-key groups."""
    return audits.duplicate_audit(read_inputs(spark, root).order_lines, ["order_id", "order_item_id"])


def market_wide_join(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales fanned out over every competitor observation of the product."""
    run = PricingRun(spark, root)
    return audits.market_wide_join(run.daily_sales(), run.inputs.competitor_prices, run.inputs.stock_levels)


def categorised_order_lines(spark: SparkSession, root: str) -> DataFrame:
    i = read_inputs(spark, root)
    return catalog.categorised_order_lines(i.order_lines, i.purchase_orders, i.catalog_products, i.category_names)


def product_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Price level, spread, line count and category of every catalogue product with lines."""
    return catalog.product_profiles(categorised_order_lines(spark, root))


def top_products_by_orders(spark: SparkSession, root: str) -> DataFrame:
    """The profiling load: write the profiles of the 30 most ordered products."""
    ws = Workspace(spark, root, PROFILE_INPUTS)
    top = catalog.top_products_by_orders(product_profiles(spark, root))
    return ws.write("product_profiles", top, PROFILES)


def competitor_price_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write unusable competitor observations (with reasons) and the accepted ones; return the rejects."""
    i = read_inputs(spark, root)
    ws = Workspace(spark, root, ["competitor_prices", "catalog_products"])
    checks = ws.stage(
        "competitor_checks",
        lambda: competitors.checked_competitor_prices(i.competitor_prices, i.catalog_products),
        COMPETITOR_CHECKS,
    )
    quarantine = ws.write("competitor_quarantine", checks.filter(F.col("reason").isNotNull()), COMPETITOR_CHECKS)
    ws.write(
        "competitor_accepted", checks.filter(F.col("reason").isNull()).drop("reason"),
        DERIVED_SCHEMAS["competitor_intelligence"],
    )
    return quarantine
