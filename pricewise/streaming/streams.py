"""Structured Streaming jobs that keep result tables up to date as input files arrive.

Sources are file streams over the input tables with declared schemas; each
micro-batch is merged into a versioned result table by ``foreachBatch``.
Spark's checkpoint records which files were consumed (and any aggregation
state); the table set records the last applied batch id, so a batch
re-delivered after a failure is not applied twice. ``availableNow``
processes everything present and stops, which suits scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions import stable_avg
from pricewise.operators import market
from pricewise.plans.repricing import PricingRun
from pricewise.plans.workspace import Workspace
from pricewise.settings import DEFAULT_RULES
from pricewise.sources.schemas import INPUT_SCHEMAS, columns
from pricewise.sources.tables import table_path
from pricewise.streaming.incremental import VERSIONS, merge_batch, sales_tables
from pricewise.streaming.state import TableSet

COMPETITOR_AVERAGE = columns("product_id string, competitor_price double")
ALERTS = columns(
    "product_id string, own_price double, intel_id bigint, competitor_price double, "
    "observed_at timestamp_ntz, undercut double"
)


def stream_source(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over input table ``name`` (a file or a folder of files)."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def maintain_competitor_average(source: DataFrame, tables: TableSet, checkpoint: str) -> DataFrame:
    """Upsert the per-product mean competitor price from a stream of observations.

    The running sums live in Spark's streaming aggregation state; each batch
    emits the products it changed (update mode) and they replace their rows.
    Late rows and NULL timestamps count like any other.
    """
    running = source.groupBy("product_id").agg(stable_avg("competitor_price").alias("competitor_price"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.committed_batch():
            return
        tables.upsert(batch_id, "competitor_average", batch, batch)

    _run(running.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)
    return tables.read("competitor_average")


def competitor_average_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-product mean competitor price kept up to date from the scrape stream."""
    ws = Workspace(spark, root, ["competitor_prices"])
    tables = competitor_average_tables(spark, ws.state_path("competitor_average"))
    source = stream_source(spark, root, "competitor_prices")
    return maintain_competitor_average(source, tables, ws.state_path("competitor_average_checkpoint"))


def competitor_average_tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder, {"competitor_average": COMPETITOR_AVERAGE}, {"competitor_average": "product_id"})


def maintain_undercut_alerts(
    source: DataFrame, own_prices: DataFrame, tables: TableSet, checkpoint: str, margin: float
) -> DataFrame:
    """Keep the products that are undercut by more than ``margin``, from a stream of observations.

    Spark's streaming state holds the newest usable observation per product, so a late,
    older one changes nothing. Each batch re-judges the products it brought: their alerts
    are replaced, or withdrawn when the newest observation no longer undercuts.
    """
    newest = source.groupBy("product_id").agg(market.newest_observation().alias("seen"))

    def judge(batch: DataFrame, batch_id: int) -> None:
        if batch_id > tables.committed_batch():
            judged = market.undercut(batch, own_prices).persist()
            tables.upsert(batch_id, "alerts", judged, judged.where(F.col("undercut") > margin))
            judged.unpersist()

    _run(newest.writeStream.outputMode("update").foreachBatch(judge), checkpoint)
    return tables.read("alerts")


def alert_tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder, {"alerts": ALERTS}, {"alerts": "product_id"})


def undercut_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Products a competitor undercuts now, kept up to date from the scrape stream."""
    run = PricingRun(spark, root)
    return maintain_undercut_alerts(
        stream_source(spark, root, "competitor_prices"),
        market.latest_price(run.daily_sales()),
        alert_tables(spark, run.workspace.state_path("undercut_alerts")),
        run.workspace.state_path("undercut_alerts_checkpoint"),
        DEFAULT_RULES.gap_lower_above,
    )


def order_feed(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """One stream of both feeds: line rows and order-version rows share an envelope."""
    line_rows = lines.select(
        F.lit("line").alias("kind"), "order_id", "order_item_id", "product_id", "price",
        F.lit(None).cast("timestamp_ntz").alias("recorded_at"),
        F.lit(None).cast("timestamp_ntz").alias("purchase_ts"),
    )
    order_rows = orders.select(
        F.lit("order").alias("kind"), "order_id",
        F.lit(None).cast("bigint").alias("order_item_id"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("double").alias("price"),
        "recorded_at", F.col("order_purchase_timestamp").alias("purchase_ts"),
    )
    return line_rows.unionByName(order_rows)


def maintain_daily_sales(feed: DataFrame, tables: TableSet, checkpoint: str) -> DataFrame:
    """Merge each batch of the order feed into the daily table (see ``incremental``)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.committed_batch():
            return
        batch.persist()
        lines = batch.filter(F.col("kind") == "line")
        versions = batch.filter(F.col("kind") == "order").select(*VERSIONS.fieldNames())
        merge_batch(tables, batch_id, lines, versions)
        batch.unpersist()

    _run(feed.writeStream.foreachBatch(merge), checkpoint)
    return tables.read("daily_sales")


def daily_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales kept up to date while order lines and order versions stream in."""
    ws = Workspace(spark, root, ["order_lines", "purchase_orders"])
    feed = order_feed(stream_source(spark, root, "order_lines"), stream_source(spark, root, "purchase_orders"))
    tables = sales_tables(spark, ws.state_path("daily_sales"))
    return maintain_daily_sales(feed, tables, ws.state_path("daily_sales_checkpoint"))
