"""Competitor price observations: the all-time average and the quarantine of unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions import stable_avg

# Reasons a competitor observation is unusable, in the order they are checked.
COMPETITOR_REJECT_REASONS = ("null_price", "bad_price", "null_timestamp", "unknown_product", "rescrape")


def competitor_average(competitor_prices: DataFrame) -> DataFrame:
    """Mean non-NULL competitor price per observed product, over every stored row.

    Re-scrapes and outliers count, and timestamps are ignored, so the value is
    a plain all-time average; NULL when a product has only NULL prices.
    """
    return competitor_prices.groupBy("product_id").agg(
        stable_avg("competitor_price").alias("competitor_price")
    )


def checked_competitor_prices(competitor_prices: DataFrame, catalog_products: DataFrame) -> DataFrame:
    """Every observation with ``reason`` (NULL when the row is usable).

    A re-scrape is a row whose (product, timestamp, price) was already stored
    under a smaller ``intel_id``. The first id of each observation comes from
    a partially aggregated group-by joined back on the three keys, so a much
    re-scraped observation never gathers its rows into one window.
    """
    first_ids = (
        competitor_prices.filter(
            F.col("competitor_price").isNotNull() & F.col("timestamp").isNotNull()
        )
        .groupBy("product_id", "timestamp", "competitor_price")
        .agg(F.min("intel_id").alias("first_intel_id"))
    )
    known = catalog_products.select("product_id").withColumn("in_catalog", F.lit(True))
    rows = competitor_prices.join(known, "product_id", "left").join(
        first_ids, ["product_id", "timestamp", "competitor_price"], "left"
    )
    price = F.col("competitor_price")
    reason = (
        F.when(price.isNull(), "null_price")
        .when(price <= 0, "bad_price")
        .when(F.col("timestamp").isNull(), "null_timestamp")
        .when(F.col("in_catalog").isNull(), "unknown_product")
        .when(F.col("intel_id") > F.col("first_intel_id"), "rescrape")
    )
    return rows.select("intel_id", "product_id", "competitor_price", "timestamp", reason.alias("reason"))


def competitor_price_quarantine(competitor_prices: DataFrame, catalog_products: DataFrame) -> DataFrame:
    """Observations failing a check, with the first failing reason."""
    return checked_competitor_prices(competitor_prices, catalog_products).filter(
        F.col("reason").isNotNull()
    )


def accepted_competitor_prices(competitor_prices: DataFrame, catalog_products: DataFrame) -> DataFrame:
    """Observations passing every check."""
    return (
        checked_competitor_prices(competitor_prices, catalog_products)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )
