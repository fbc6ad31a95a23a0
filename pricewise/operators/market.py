"""What the market charged on the day of each sale, and who is undercut now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(price: Column, seen: Column) -> Column:
    """Observations that can be compared with a price: a price above 0 and a time."""
    return seen.isNotNull() & F.coalesce(price > 0, F.lit(False))


def newest_observation() -> Column:
    """Aggregate: the usable observation with the latest ``timestamp``, of equals the largest ``intel_id``."""
    seen = F.struct("timestamp", "intel_id", "competitor_price")
    return F.max(F.when(usable(F.col("competitor_price"), F.col("timestamp")), seen))


def market_as_of(daily: DataFrame, competitor_prices: DataFrame) -> DataFrame:
    """Each daily sales row with the newest competitor price known by the end of its day.

    Prices seen on later days never reach an earlier row, so features built on the result
    know nothing of the future. Only a day's newest observation can be the answer for that
    day or a later one, so observations are first reduced to one row per product and day,
    mostly before the shuffle. Sales days and observation days then form one series per
    product, along which the last observation is carried forward. A series has at most two
    rows per calendar day, however often a product is sold or watched.
    """
    seen = (
        competitor_prices.where(usable(F.col("competitor_price"), F.col("timestamp")))
        .groupBy("product_id", F.to_date("timestamp").alias("date"))
        .agg(newest_observation().alias("seen"))
    )
    days = daily.select("product_id", "date", F.struct("units_sold", "price").alias("sale")).unionByName(
        seen, allowMissingColumns=True
    )
    until_day = Window.partitionBy("product_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.withColumn("known", F.last("seen", ignorenulls=True).over(until_day)).where("sale IS NOT NULL")
    return known.select(
        "product_id",
        "date",
        "sale.units_sold",
        "sale.price",
        "known.intel_id",
        "known.competitor_price",
        F.col("known.timestamp").alias("observed_at"),
        F.datediff("date", F.to_date("known.timestamp")).alias("age_days"),
        (F.col("sale.price") - F.col("known.competitor_price")).alias("price_gap"),
    )


def latest_price(daily: DataFrame) -> DataFrame:
    """(product_id, own_price): the mean price of each product's last sales day."""
    return daily.groupBy("product_id").agg(F.max_by("price", "date").alias("own_price"))


def undercut(newest: DataFrame, own_prices: DataFrame) -> DataFrame:
    """How far each product's newest observation (``seen``) lies below its own price, NULL without either."""
    return newest.join(own_prices, "product_id", "left").select(
        "product_id",
        "own_price",
        "seen.intel_id",
        "seen.competitor_price",
        F.col("seen.timestamp").alias("observed_at"),
        (F.col("own_price") - F.col("seen.competitor_price")).alias("undercut"),
    )
