"""Load checks: duplicate audits, row counts and the raw market-wide join."""

from __future__ import annotations

from functools import reduce

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricewise.operators.ordering import ranked_top


def duplicate_audit(df: DataFrame, keys: list[str], k: int = 10) -> DataFrame:
    """Exact repeats of whole rows, and the ``k`` key groups with the most rows.

    ``repeated_rows`` (stored rows minus distinct whole rows, NULLs equal) is
    a scalar aggregate; the largest key groups are a top-k over the grouped
    counts, ties by the keys ascending.
    """
    repeated = (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("r"))
        .first()["r"]
    )
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    top = ranked_top(groups, [F.col("copies").desc()] + [F.col(c).asc() for c in keys], k)
    return top.select("rank", *keys, "copies", F.lit(int(repeated)).cast("long").alias("repeated_rows"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and number of stored rows."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def salted_fanout_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    right_tiebreak: str,
    rows_per_bucket: int = 100_000,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``key`` where a key may hold a large share of ``right``.

    Keys with more than ``rows_per_bucket`` right rows are split into salt
    buckets: their right rows are spread by a hash of ``right_tiebreak`` and
    their left rows are copied once per bucket, so no single task joins a hot
    key's whole fan-out. Left rows without any right row come back once with
    NULLs, as in an ordinary left join.
    """
    sizes = right.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).select(
        key, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(float(rows_per_bucket)))).cast("int").alias("_buckets")
    )
    salted_right = right.join(sizes, key).withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(right_tiebreak)), F.col("_buckets")).cast("int")
    ).drop("_buckets")
    matched_left = left.join(sizes, key, "inner").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))
    ).drop("_buckets")
    matched = matched_left.join(salted_right, [key, "_salt"], "inner").drop("_salt")
    unmatched = left.join(sizes, key, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """One row per column of ``table``: rows, NULLs, different values and, for text, characters.

    Each column's values are first counted, mostly before the shuffle, so a value that fills
    a large share of all rows is a single one when values are counted.
    """
    parts = []
    for position, field in enumerate(table.schema, 1):
        text = isinstance(field.dataType, StringType)
        chars = F.sum(F.length("value") * F.col("n")) if text else F.lit(None)
        counted = table.groupBy(F.col(field.name).alias("value")).agg(F.count("*").alias("n"))
        parts.append(counted.agg(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            chars.cast("long").alias("total_chars"),
        ))
    return reduce(DataFrame.unionByName, parts)


def table_digest(df: DataFrame) -> tuple:
    """Row count and an order-independent sum of row hashes: equal for equal tables."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def market_wide_join(
    daily: DataFrame, competitor_prices: DataFrame, stock_levels: DataFrame, rows_per_bucket: int = 100_000
) -> DataFrame:
    """Daily sales joined on product only to every competitor observation and stock row.

    A daily row repeats once per observation of its product (no time
    condition), or appears once with NULL competitor columns.
    """
    comps = competitor_prices.select(
        "product_id", "intel_id", "competitor_price", F.col("timestamp").alias("competitor_timestamp")
    )
    fanned = salted_fanout_join(
        daily.select("product_id", "date", "units_sold", "price"), comps, "product_id", "intel_id", rows_per_bucket
    )
    return fanned.join(stock_levels.select("product_id", "current_stock", "base_cost"), "product_id", "left").select(
        "product_id", "date", "units_sold", "price", "intel_id", "competitor_price", "competitor_timestamp",
        "current_stock", "base_cost",
    )
