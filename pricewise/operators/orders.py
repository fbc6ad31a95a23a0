"""Order versions, line validation and dated order lines.

``purchase_orders`` holds every recorded version of an order; the version with
the latest ``recorded_at`` is current. Order lines may repeat as exact copies,
may lack a product or a sane price, or may belong to orders never recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "recorded_at",
]

# Reasons a line is kept out of the daily sales build, in the order they are checked.
LINE_REJECT_REASONS = ("null_product", "bad_price", "no_order", "no_purchase_time")


def normalise_status(status) -> F.Column:
    """Status text trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(status, r"^\s+|\s+$", ""))


def current_orders(purchase_orders: DataFrame) -> DataFrame:
    """One row per order: its latest recorded version, status normalised.

    Versions of one order meet in one group with map-side partial aggregation;
    the struct maximum orders by ``recorded_at`` first, so the newest version
    wins whatever order the rows arrive in. Rows equal in order and
    ``recorded_at`` are copies, so the winner is unique.
    """
    others = [c for c in ORDER_COLUMNS if c not in ("order_id", "recorded_at")]
    latest = F.max(F.struct("recorded_at", *others)).alias("v")
    return (
        purchase_orders.groupBy("order_id")
        .agg(latest)
        .select(
            "order_id",
            "v.customer_id",
            normalise_status(F.col("v.order_status")).alias("order_status"),
            "v.order_purchase_timestamp",
            "v.order_approved_at",
            "v.order_delivered_customer_date",
            "v.order_estimated_delivery_date",
            "v.recorded_at",
        )
    )


def order_purchase_times(purchase_orders: DataFrame) -> DataFrame:
    """``order_id, purchase_ts``: the purchase time of each order's current version.

    Only fixed-width buffers are aggregated, so Spark uses a hash aggregate
    with partial (map-side) aggregation.
    """
    return purchase_orders.groupBy("order_id").agg(
        F.max_by("order_purchase_timestamp", "recorded_at").alias("purchase_ts")
    )


def dated_order_items(order_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Every stored order line whose order has a current version, with its purchase date.

    Copies are kept and no line is checked; lines of unknown orders drop out
    of the inner join. ``date`` is NULL when the purchase time is NULL.
    """
    times = order_purchase_times(purchase_orders)
    return order_lines.select("order_id", "order_item_id", "product_id", "price").join(
        times, "order_id", "inner"
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        F.to_date("purchase_ts").alias("date"),
    )


def validated_lines(order_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """One row per distinct line key with its copy count, purchase date and reject reason.

    ``reason`` is NULL for lines the daily build counts. Copies of a line are
    identical, so grouping on all four columns is the per-key dedupe; it is a
    hash aggregate with map-side partial counts, so even a line copied
    millions of times is combined before the shuffle. The join to the order
    versions then runs on ``order_id``, where adaptive execution splits any
    oversized order.
    """
    lines = (
        order_lines.select("order_id", "order_item_id", "product_id", "price")
        .groupBy("order_id", "order_item_id", "product_id", "price")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    times = order_purchase_times(purchase_orders).withColumn("has_order", F.lit(True))
    joined = lines.join(times, "order_id", "left")
    reason = (
        F.when(F.col("product_id").isNull(), "null_product")
        .when(F.col("price").isNull() | (F.col("price") <= 0), "bad_price")
        .when(F.col("has_order").isNull(), "no_order")
        .when(F.col("purchase_ts").isNull(), "no_purchase_time")
    )
    return joined.select(
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "copies",
        F.to_date("purchase_ts").alias("date"),
        reason.alias("reason"),
    )


def order_line_quarantine(order_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Distinct order lines the daily build rejects, with the first failing check."""
    return (
        validated_lines(order_lines, purchase_orders)
        .filter(F.col("reason").isNotNull())
        .select("order_id", "order_item_id", "product_id", "price", "copies", "reason")
    )


def counted_lines(order_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """``order_id, order_item_id, product_id, price, date`` of the lines daily sales count.

    Line checks reach the Parquet scan as pushed filters. Lines meet their order's
    current version in a join on ``order_id``; copies (identical rows) lie together
    then and collapse in place, so lines are shuffled once.
    """
    lines = (
        order_lines.select("order_id", "order_item_id", "product_id", "price")
        .filter(F.col("product_id").isNotNull() & F.col("price").isNotNull() & (F.col("price") > 0))
    )
    times = order_purchase_times(purchase_orders).filter(F.col("purchase_ts").isNotNull())
    return lines.join(times, "order_id", "inner").select(
        "order_id", "order_item_id", "product_id", "price", F.to_date("purchase_ts").alias("date")
    ).distinct()
