"""Readers of the raw input tables, always with declared schemas.

A folder of inputs holds one Parquet table per name (``<root>/<name>.parquet``).
Declaring the schema keeps a drifting file from silently changing types, and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricewise.sources.schemas import INPUT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class InputTables:
    """Lazy handles on the raw inputs of one load."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_inputs(spark: SparkSession, root: str) -> InputTables:
    return InputTables(spark, root)
