"""Global row positions and small top-k reports without single-task sorts.

A position over a whole table (1, 2, ... in a total order) is computed the way
a distributed sort is: rows are range-partitioned on the order keys and
sorted within each partition, each row takes its index inside its partition,
and per-partition row counts (one small row per partition) become offsets.
The tagged rows are checkpointed to the session's reliable checkpoint folder
first, so the partition a row landed in cannot change between the two passes
even if an executor is lost and tasks are retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.sources.checkpoints import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    ``order`` should end with a unique key so the order is total.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_index", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_index") + F.lit(1))
        .drop("_part", "_index", "_offset")
    )


def with_running_total(df: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over this row and all before it in the total order ``order``."""
    checkpoint_root(df.sparkSession)
    tagged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_part").agg(F.sum(amount).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")
    )
    within = F.sum(amount).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return tagged.withColumn(name, within).join(F.broadcast(offsets), "_part").withColumn(
        name, F.col(name) + F.col("_offset")
    ).drop("_part", "_offset")


def ranked_top(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ordered_history(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Rows by product and date for display; ``limit`` gives a preview of the first rows."""
    ordered = df.orderBy("product_id", "date")
    return ordered.limit(limit) if limit is not None else ordered
