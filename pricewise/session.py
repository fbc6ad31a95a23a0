"""Recommended Spark settings for the pricing jobs.

The jobs never set cluster sizing themselves; these are the settings they
are designed around, applied to a builder by ``configure``:

* adaptive execution on, with partition coalescing and skew-join splitting,
  so shuffle partitions follow the data and oversized keys are split;
* an advisory shuffle partition size and a file split size that keep tasks
  in the hundreds of megabytes at any scale;
* UTC session time, since all timestamps are zone-less;
* Arrow batches sized for the curve solver, one product per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the recommended settings (and ``overrides``) to a session builder."""
    for key, value in {**RECOMMENDED, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
