"""Parquet tables that jobs write and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and order ``df`` to ``schema``."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_new_table(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return a reader of it.

    With a schema the frame is cast and ordered to it first, so the written
    table always has the declared types. Reading back what was written cuts
    the lineage: later stages start from the stored table, not from a replay
    of the whole plan.
    """
    if schema is not None:
        df = conform(df, schema)
    df.write.mode("errorifexists").parquet(path)
    return read_written(df.sparkSession, path, schema or df.schema)


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
