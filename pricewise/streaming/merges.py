"""Merges of newly arrived rows into current-state tables.

``order_status_upsert`` keeps one current row per order from a stream of
order versions. ``sales_history_merge`` replays the order feed in batches cut
by ``recorded_at`` and merges each into the sales history, keeping every
assigned ``sale_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators.orders import ORDER_COLUMNS, normalise_status
from pricewise.operators.ordering import with_global_position
from pricewise.operators.sales import epoch_day
from pricewise.plans.workspace import Workspace
from pricewise.sources.schemas import INPUT_SCHEMAS
from pricewise.sources.tables import read_inputs
from pricewise.streaming.incremental import merge_batches, sales_tables
from pricewise.streaming.state import TableSet
from pricewise.streaming.streams import _run, stream_source

ORDERS = INPUT_SCHEMAS["purchase_orders"]


def merge_order_versions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Current version of each order in ``current`` and ``batch``.

    The latest ``recorded_at`` wins, so applying versions in any order, in any batching or
    twice gives the same table, and an older version never replaces a newer one.
    """
    batch = batch.select(*ORDER_COLUMNS).withColumn("order_status", normalise_status(F.col("order_status")))
    others = [c for c in ORDER_COLUMNS if c not in ("order_id", "recorded_at")]
    latest = current.unionByName(batch).groupBy("order_id").agg(F.max(F.struct("recorded_at", *others)).alias("v"))
    return latest.select("order_id", *[F.col(f"v.{c}").alias(c) for c in ORDER_COLUMNS if c != "order_id"])


def maintain_orders(source: DataFrame, tables: TableSet, checkpoint: str) -> DataFrame:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id > tables.committed_batch():
            buckets = tables.touched("orders", batch)
            tables.commit(batch_id, {"orders": (buckets, merge_order_versions(tables.read("orders", buckets), batch))})

    _run(source.writeStream.foreachBatch(upsert), checkpoint)
    return tables.read("orders")


def order_status_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current-state orders table merged from the stream of recorded order versions."""
    ws = Workspace(spark, root, ["purchase_orders"])
    tables = TableSet(spark, ws.state_path("orders"), {"orders": ORDERS}, {"orders": "order_id"})
    return maintain_orders(stream_source(spark, root, "purchase_orders"), tables, ws.state_path("orders_checkpoint"))


def new_product_seq(registry: DataFrame, products: DataFrame) -> DataFrame:
    """A sequence number for each product of ``products`` not yet in the registry.

    New products are numbered after the current maximum in product-id order,
    using distributed positions; existing numbers never change.
    """
    fresh = products.select("product_id").distinct().join(registry, "product_id", "left_anti")
    top = registry.agg(F.coalesce(F.max("product_seq"), F.lit(0)).alias("m")).first()["m"]
    numbered = with_global_position(fresh, [F.col("product_id").asc()], "_pos").select(
        "product_id", (F.col("_pos") + F.lit(int(top))).alias("product_seq")
    )
    return numbered


def with_sale_ids(daily: DataFrame, registry: DataFrame) -> DataFrame:
    """``sale_id = product_seq * 2^17 + days since 1970``: unique per key and fixed once assigned."""
    return daily.join(registry, "product_id").select(
        (F.col("product_seq") * F.lit(1 << 17) + epoch_day(F.col("date"))).alias("sale_id"),
        "date", "product_id", "units_sold", "price", "promotion_status",
    )


def recorded_cuts(versions: DataFrame, unit: str = "year") -> list:
    """Calendar ``unit`` intervals of ``recorded_at`` present in ``versions``: ``start`` and ``last`` time recorded."""
    return (
        versions.where("recorded_at IS NOT NULL")
        .groupBy(F.date_trunc(unit, "recorded_at").cast("string").alias("start"))
        .agg(F.max("recorded_at").alias("last")).orderBy("last").collect()
    )


def sales_history_merge(spark: SparkSession, root: str, unit: str = "year") -> DataFrame:
    """Sales history kept up to date by merging newly recorded orders, batch by batch.

    Each run merges the order versions recorded after the last merged
    ``recorded_at`` (kept in the commit note), cut into calendar ``unit``
    batches; a batch counts the lines of its orders. The first batch of a run
    also counts lines that arrived for orders merged earlier. Every batch
    changes only the days it touches, and ``sale_id`` is fixed once a key
    exists, so reruns and restarts neither lose nor double count anything.
    A run without news commits nothing.
    """
    i = read_inputs(spark, root)
    ws = Workspace(spark, root, ["order_lines", "purchase_orders"])
    tables = sales_tables(spark, ws.state_path("sales_history"))
    versions = i.purchase_orders.select(
        "order_id", "recorded_at", F.col("order_purchase_timestamp").alias("purchase_ts")
    )
    merged_until = tables.note()
    pending = versions if not merged_until else versions.filter(F.col("recorded_at") > F.lit(merged_until).cast("timestamp_ntz"))
    cuts = recorded_cuts(pending, unit)
    if cuts or merged_until:  # without new versions, lines of known orders may have arrived
        starts = F.array(*[F.lit(c["start"]) for c in cuts]).cast("array<string>")
        batch = (F.array_position(starts, F.date_trunc(unit, "recorded_at").cast("string")) - 1).cast("int")
        merge_batches(
            tables,
            tables.committed_batch() + 1,
            i.order_lines,
            pending.where("recorded_at IS NOT NULL").withColumn("batch", batch),
            [c["last"].isoformat(sep=" ") for c in cuts] or [merged_until],
            new_product_seq,
        )
    return with_sale_ids(tables.read("daily_sales"), tables.read("product_ids"))
