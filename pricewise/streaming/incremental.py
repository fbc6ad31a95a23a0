"""Daily sales kept up to date as order lines and order versions arrive.

Lines and order versions are kept in logs, cut into buckets by order, so each is written
once. A line is counted on the day of its order's newest version: a newer version takes it
from its old day and counts it on the new one. What a day holds is kept as the number of
lines per price, in a log of such changes: counts can be added and subtracted exactly, which
a mean price can't. Several batches that are merged at once share one pass over the lines,
which finds the changes of each batch. After all rows have arrived, in any batching, the
daily table equals one built from the whole input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.functions import stable_avg
from pricewise.sources.schemas import DERIVED_SCHEMAS, columns
from pricewise.streaming.state import TableSet

LINES = columns("order_id string, order_item_id bigint, product_id string, price double")
VERSIONS = columns("order_id string, recorded_at timestamp_ntz, purchase_ts timestamp_ntz")
DAY_PRICES = columns("product_id string, date date, price double, n_lines bigint")
PRODUCT_IDS = columns("product_id string, product_seq bigint")


def sales_tables(spark: SparkSession, folder: str) -> TableSet:
    schemas = {
        "lines": LINES, "versions": VERSIONS, "day_prices": DAY_PRICES,
        "daily_sales": DERIVED_SCHEMAS["daily_sales"], "product_ids": PRODUCT_IDS,
    }
    keys = {"lines": "order_id", "versions": "order_id", "day_prices": "product_id", "daily_sales": "product_id"}
    logs = {"lines": DataFrame.distinct, "versions": latest_versions, "day_prices": summed_day_prices}
    return TableSet(spark, folder, schemas, keys, logs=logs)


def countable_lines(lines: DataFrame) -> DataFrame:
    """Lines daily sales can count, copies included."""
    return lines.select(*LINES.fieldNames()).filter(
        F.col("product_id").isNotNull() & F.col("price").isNotNull() & (F.col("price") > 0)
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Latest ``recorded_at`` version per order (copies share it)."""
    return versions.groupBy("order_id").agg(F.max(F.struct("recorded_at", "purchase_ts")).alias("v")).select(
        "order_id", "v.recorded_at", "v.purchase_ts"
    )


def summed_day_prices(changes: DataFrame) -> DataFrame:
    """Lines per product, day and price; the day is NULL for orders without a purchase time.

    Rows are dealt out by product and day, so daily sums of the result need no other shuffle.
    """
    return (
        changes.repartition("product_id", "date")
        .groupBy("product_id", "date", "price").agg(F.sum("n_lines").alias("n_lines")).where("n_lines != 0")
    )


def daily_from_day_prices(changes: DataFrame) -> DataFrame:
    return summed_day_prices(changes.where("date IS NOT NULL")).groupBy("product_id", "date").agg(
        F.sum("n_lines").alias("units_sold"),
        stable_avg("price", weight="n_lines").alias("price"),
        F.lit("no").alias("promotion_status"),
    )


def day_price_changes(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """What each batch changes in the number of lines per product, day and price.

    The ``batch`` of a line or version is the one that brings it, -1 if it was merged before.
    A version holds from its batch until the batch of the next newer one. Copies of a line
    lie together after the join and collapse in place, so lines are shuffled once.
    """
    arrival = Window.partitionBy("order_id").orderBy("batch", "recorded_at", F.desc("date"))
    newest_before = F.max("recorded_at").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    days = (
        versions.select("order_id", "batch", "recorded_at", F.to_date("purchase_ts").alias("date"))
        .withColumn("newest_before", newest_before)
        .where("newest_before IS NULL OR recorded_at > newest_before")
        .select("order_id", "date", F.col("batch").alias("since"), F.lead("batch").over(arrival).alias("until"))
    )
    counted = lines.join(days, "order_id").distinct()
    # A line that arrives after its order counts from its own batch.
    steps = F.array(
        F.struct(F.greatest("batch", "since").alias("batch"), F.lit(1).alias("n")),
        F.struct(F.when(F.col("until").isNotNull(), F.greatest("batch", "until")).alias("batch"), F.lit(-1).alias("n")),
    )
    return (
        counted.select("product_id", "date", "price", F.inline(steps)).where("batch >= 0")
        .groupBy("batch", "product_id", "date", "price").agg(F.sum("n").alias("n_lines")).where("n_lines != 0")
    )


def merge_batches(
    tables: TableSet,
    batch_id: int,
    new_lines: DataFrame,
    new_versions: DataFrame,
    notes: list[str],
    number_products: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> bool:
    """Merge new lines and order versions in ``len(notes)`` batches, committed one by one from ``batch_id``.

    Versions (``order_id, recorded_at, purchase_ts``) have the number of their ``batch``, from 0.
    Lines are stored with the first batch and count from the batch that brings their order.
    Only the buckets of the orders that arrive and of the products whose days change are read
    and written. Returns False, and commits nothing, if there is nothing new.
    ``number_products`` makes rows for the ``product_ids`` table from a batch's products.
    """
    lines = countable_lines(new_lines)
    versions = new_versions.select(*VERSIONS.fieldNames(), "batch")
    buckets = tables.touched("lines", lines.select("order_id").union(versions.select("order_id")))
    stored, known = tables.read("lines", buckets), tables.read("versions", buckets)
    lines = lines.join(stored, ["order_id", "order_item_id"], "left_anti").withColumn("batch", F.lit(0))
    added, line_parts = tables.stage("lines", lines)
    versions, version_parts = tables.stage("versions", versions.join(known, ["order_id", "recorded_at"], "left_anti"))
    if not line_parts and not version_parts:
        return False

    earlier = F.lit(-1).alias("batch")
    changes, change_parts = tables.stage(
        "day_prices",
        day_price_changes(stored.select("*", earlier).union(added), known.select("*", earlier).union(versions)),
    )
    for k, note in enumerate(notes):
        changed = changes.where(F.col("batch") == k).drop("batch")
        product_buckets = list(change_parts.get(k, {}))
        day_prices = tables.read("day_prices", product_buckets).unionByName(changed)
        tables.commit(
            batch_id + k,
            {"daily_sales": (product_buckets, daily_from_day_prices(day_prices))},
            note,
            {"product_ids": number_products(tables.read("product_ids"), changed.where("n_lines > 0"))}
            if number_products else None,
            {"lines": line_parts.get(k, {}), "versions": version_parts.get(k, {}), "day_prices": change_parts.get(k, {})},
        )
    return True


def merge_batch(tables: TableSet, batch_id: int, new_lines: DataFrame, new_versions: DataFrame) -> bool:
    """Merge one batch (see ``merge_batches``)."""
    return merge_batches(tables, batch_id, new_lines, new_versions.withColumn("batch", F.lit(0)), [""])
