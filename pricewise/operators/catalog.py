"""Catalogue categories and per-product price profiles from order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions import stable_avg
from pricewise.operators.orders import dated_order_items
from pricewise.operators.ordering import ranked_top


def category_code(name: str) -> Column:
    """A category code without outer white space, in lower case, blanks as ``_``; NULL when empty."""
    code = F.regexp_replace(F.lower(F.regexp_replace(name, r"^\s+|\s+$", "")), " ", "_")
    return F.when(code != "", code)


def categorised_order_lines(
    order_lines: DataFrame,
    purchase_orders: DataFrame,
    catalog_products: DataFrame,
    category_names: DataFrame,
) -> DataFrame:
    """Dated order lines with their catalogue category code and English name.

    Lines of products missing from the catalogue drop out; codes match as
    stored, so an unmatched or NULL code gets a NULL English name. The
    category table is a fixed-size lookup and is broadcast.
    """
    dated = dated_order_items(order_lines, purchase_orders)
    cats = catalog_products.select("product_id", "product_category_name")
    names = category_names.select("product_category_name", "product_category_name_english")
    return (
        dated.join(cats, "product_id", "inner")
        .join(F.broadcast(names), "product_category_name", "left")
        .select(
            "order_id", "order_item_id", "product_id", "price", "date",
            "product_category_name", "product_category_name_english",
        )
    )


def product_profiles(categorised: DataFrame, std_fallback: float = 0.10) -> DataFrame:
    """Price level, spread and line count of each product, with its category.

    The deviation is the sample deviation of the non-NULL prices, or
    ``std_fallback`` times the mean when there are fewer than two.
    """
    stats = categorised.groupBy("product_id").agg(
        stable_avg("price").alias("real_avg_price"),
        F.stddev_samp("price").alias("_std"),
        F.min("price").alias("real_min_price"),
        F.max("price").alias("real_max_price"),
        F.count(F.lit(1)).alias("total_orders"),
        F.max("product_category_name_english").alias("category"),
    )
    return stats.select(
        "product_id",
        "real_avg_price",
        F.coalesce(F.col("_std"), F.col("real_avg_price") * F.lit(std_fallback)).alias("real_price_std"),
        "real_min_price",
        "real_max_price",
        "total_orders",
        "category",
    )


def top_products_by_orders(profiles: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` profiles with the most order lines, ties to the smaller product id."""
    top = ranked_top(profiles, [F.col("total_orders").desc(), F.col("product_id").asc()], k)
    return top.drop("rank")
