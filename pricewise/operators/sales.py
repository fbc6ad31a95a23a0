"""Daily sales and the per-product summaries built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import safe_corr, stable_avg
from pricewise.operators.orders import counted_lines
from pricewise.settings import DEFAULT_RULES, PricingRules


def daily_from_lines(lines: DataFrame, quantity: str | None = None) -> DataFrame:
    """Aggregate counted lines to one row per product and day.

    ``units_sold`` counts lines, or sums the ``quantity`` column when one is
    named (for feeds where a line carries several units); ``price`` is the
    unweighted mean line price, summed exactly so the result does not depend
    on row order. The (product, day) key spreads even a very hot product over
    its days, and partial aggregation combines lines before the shuffle.
    """
    units = F.count(F.lit(1)) if quantity is None else F.sum(F.col(quantity)).cast("long")
    return lines.groupBy("product_id", "date").agg(
        units.alias("units_sold"),
        stable_avg("price").alias("price"),
        F.lit("no").alias("promotion_status"),
    )


def first_per_product_day(df: DataFrame, order: list) -> DataFrame:
    """Keep the first row of each (product, day) in ``order`` (a deterministic dedupe).

    ``dropDuplicates`` would keep an arbitrary row; the ranking window is
    planned with a per-group limit, so each group keeps one candidate early.
    """
    w = Window.partitionBy("product_id", "date").orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def daily_sales(order_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """``product_id, date, units_sold, price, promotion_status`` from raw order feeds."""
    return daily_from_lines(counted_lines(order_lines, purchase_orders))


def product_baselines(daily: DataFrame) -> DataFrame:
    """Mean daily units (``base_demand``) and mean daily price (``avg_price``) per product."""
    return daily.groupBy("product_id").agg(
        F.avg("units_sold").alias("base_demand"),
        stable_avg("price").alias("avg_price"),
    )


def sales_days(daily: DataFrame) -> DataFrame:
    """``product_id, sales_days, total_units`` per product of the daily table."""
    return daily.groupBy("product_id").agg(
        F.count_distinct("date").alias("sales_days"),
        F.sum("units_sold").alias("total_units"),
    )


def min_history_products(daily: DataFrame, days: int = DEFAULT_RULES.min_sales_days) -> DataFrame:
    """Products with at least ``days`` distinct sales dates, and that count."""
    return (
        sales_days(daily)
        .filter(F.col("sales_days") >= days)
        .select("product_id", "sales_days")
    )


def top_products_by_units(
    daily: DataFrame,
    k: int = DEFAULT_RULES.top_sellers,
    days: int = DEFAULT_RULES.min_sales_days,
) -> DataFrame:
    """The ``k`` best sellers by total units among products with ``days`` of history.

    Ties go to the smaller product id. The limit is a top-k (no global sort);
    the rank is numbered over the ``k`` survivors only.
    """
    top = (
        sales_days(daily)
        .filter(F.col("sales_days") >= days)
        .orderBy(F.col("total_units").desc(), F.col("product_id").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("total_units").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "product_id", "total_units"
    )


def epoch_day(date_col) -> F.Column:
    return F.datediff(date_col, F.lit("1970-01-01").cast("date")).cast("long")


def sales_history(daily: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """Daily rows of the long-history best sellers, with a unique ``sale_id``.

    ``sale_id`` packs the product's best-seller rank above the day number
    (``rank * 2^17 + days since 1970``), unique because a product has one row
    per day, and computed without any global numbering.
    """
    top = top_products_by_units(daily, rules.top_sellers, rules.min_sales_days)
    kept = daily.join(F.broadcast(top.select("product_id", "rank")), "product_id", "inner")
    return kept.select(
        (F.col("rank").cast("long") * F.lit(1 << 17) + epoch_day(F.col("date"))).alias("sale_id"),
        "date",
        "product_id",
        "units_sold",
        "price",
        "promotion_status",
    )


def dataset_summary(daily: DataFrame) -> DataFrame:
    """Row count, product count and the ranges of dates, prices and units."""
    return daily.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_id").alias("products"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("units_sold").alias("min_units"),
        F.max("units_sold").alias("max_units"),
    )


def price_demand_correlation(daily: DataFrame) -> DataFrame:
    """Mean over products of the within-product price/units Pearson correlation."""
    per_product = daily.groupBy("product_id").agg(safe_corr("price", "units_sold").alias("r"))
    return per_product.agg(
        F.count(F.lit(1)).alias("products"),
        F.count("r").alias("defined"),
        F.avg("r").alias("mean_r"),
    )


def pooled_correlation(daily: DataFrame) -> DataFrame:
    """One price/units Pearson correlation over all daily rows."""
    return daily.agg(
        F.count(F.lit(1)).alias("rows"),
        safe_corr("price", "units_sold").alias("r"),
    )


def rolling_units(daily: DataFrame, n: int = 7) -> DataFrame:
    """Trailing mean of units over this and up to ``n - 1`` earlier rows of the product."""
    w = Window.partitionBy("product_id").orderBy("date").rowsBetween(-(n - 1), 0)
    return daily.select(
        "product_id", "date", "units_sold", F.avg("units_sold").over(w).alias(f"rolling_units_{n}")
    )
