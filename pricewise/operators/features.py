"""Pricing base and the per-product, per-day features the business rules read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import clip_nullsafe, round_float, safe_div, stable_avg
from pricewise.settings import DEFAULT_RULES, PricingRules

FEATURE_COLUMNS = [
    "cost_price",
    "price",
    "avg_price",
    "base_demand",
    "price_ratio",
    "price_elasticity",
    "price_gap",
]


def pricing_base(
    daily: DataFrame,
    competitor_avg: DataFrame,
    stock_levels: DataFrame,
    rules: PricingRules = DEFAULT_RULES,
) -> DataFrame:
    """Daily sales with the product's mean competitor price and unit cost.

    A product without a competitor average is priced against itself; one
    without a known cost gets ``price * default_cost_ratio``. Both lookups are
    per-product tables joined on ``product_id``, the partitioning the
    feature windows and the curve fit reuse.
    """
    cost = stock_levels.select("product_id", "base_cost")
    return (
        daily.select("product_id", "date", "price", "units_sold")
        .join(competitor_avg.select("product_id", "competitor_price"), "product_id", "left")
        .join(cost, "product_id", "left")
        .select(
            "product_id",
            "date",
            "price",
            "units_sold",
            F.coalesce("competitor_price", "price").alias("competitor_price"),
            F.coalesce(F.col("base_cost"), F.col("price") * F.lit(rules.default_cost_ratio)).alias(
                "cost_price"
            ),
        )
    )


def with_default_cost(df: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """Add ``cost_price = price * default_cost_ratio`` when the frame has no cost column."""
    if "cost_price" in df.columns:
        return df
    return df.withColumn("cost_price", F.col("price") * F.lit(rules.default_cost_ratio))


def day_on_day_elasticity(units, price, prev_units, prev_price, clip: float | None) -> F.Column:
    """((u - u0) / u0) / ((p - p0) / p0); NULL without a previous row, u0 = 0 or p = p0."""
    rel_units = safe_div(units - prev_units, prev_units)
    rel_price = safe_div(price - prev_price, prev_price)
    ratio = safe_div(rel_units, rel_price)
    return clip_nullsafe(ratio, -clip, clip) if clip is not None else ratio


def pricing_features(base: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """Per product and day: price ratio to the mean, elasticity and competitor gap.

    Means cover every base row of the product; the previous row is the
    product's latest earlier date. Rows without an elasticity (first row,
    unchanged price, zero previous units) are dropped, so a product whose price
    never changes has no feature rows.
    """
    whole = Window.partitionBy("product_id")
    ordered = Window.partitionBy("product_id").orderBy("date")
    units = F.col("units_sold").cast("double")
    with_previous = base.select(
        "product_id",
        "date",
        "cost_price",
        "price",
        "units_sold",
        "competitor_price",
        F.lag(units).over(ordered).alias("prev_units"),
        F.lag("price").over(ordered).alias("prev_price"),
    )
    # Sorted by product and date, the rows need no second sort with the many sums of the means.
    with_stats = with_previous.withColumns({
        "avg_price": stable_avg("price", whole), "base_demand": F.avg("units_sold").over(whole),
    })
    features = with_stats.select(
        "product_id",
        "date",
        "cost_price",
        "price",
        "avg_price",
        "base_demand",
        safe_div(F.col("price"), F.col("avg_price")).alias("price_ratio"),
        day_on_day_elasticity(
            units, F.col("price"), F.col("prev_units"), F.col("prev_price"), rules.elasticity_clip
        ).alias("price_elasticity"),
        (F.col("price") - F.col("competitor_price")).alias("price_gap"),
    )
    return features.filter(F.col("price_elasticity").isNotNull() & F.col("price_gap").isNotNull())


def latest_values(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """Per key: the latest ``order`` value and each column's latest non-NULL value.

    Values may come from different rows. Every aggregate has a fixed-width
    buffer, so this is one partially aggregated hash aggregate.
    """
    aggs = [F.max(order).alias(order)] + [
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns
    ]
    return df.groupBy(key).agg(*aggs)


def latest_features(features: DataFrame) -> DataFrame:
    """The snapshot pricing starts from: latest feature values per product."""
    return latest_values(features, "product_id", "date", FEATURE_COLUMNS)


def product_catalog(features: DataFrame) -> DataFrame:
    """Distinct priceable product ids in ascending byte order."""
    return features.select("product_id").distinct().orderBy("product_id")


def price_gap_percentage(daily: DataFrame, competitor_avg: DataFrame) -> DataFrame:
    """Per product and day: the gap to the mean competitor price, in currency and percent.

    ``price_gap_percentage = (price - competitor) / competitor * 100``, rounded
    NumPy-style to 2 decimals; both are NULL without a competitor average, and
    the percentage is NULL when that average is 0.
    """
    comp = F.col("competitor_price")
    rows = daily.select("product_id", "date", "price").join(
        competitor_avg.select("product_id", "competitor_price"), "product_id", "left"
    )
    return rows.select(
        "product_id",
        "date",
        "price",
        "competitor_price",
        (F.col("price") - comp).alias("price_gap"),
        round_float(safe_div(F.col("price") - comp, comp) * F.lit(100.0), 2).alias("price_gap_percentage"),
    )
