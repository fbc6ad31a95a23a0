"""Mix sources to target weights by repeating documents a Poisson number of times.

Everything is a DataFrame expression; the draws depend only on the seed and the
document, so a lost executor's rows come out the same when they are computed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text import keeps_columns, let

BROADCAST_SOURCES = 10_000


def poisson_cdf(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... up to where the rest is below double precision.

    Terms are added as exp(k ln(rate) - rate - ln k!), which holds for large rates too.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.lit(0.0).alias("log_factorial"), F.array(F.exp(-rate)).alias("cdf"))

    def step(acc: Column, k: Column) -> Column:
        log_factorial = acc["log_factorial"] + F.ln(k)
        term = F.exp(k * F.ln(rate) - rate - log_factorial)
        return F.struct(
            log_factorial.alias("log_factorial"),
            F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + term)).alias("cdf"),
        )

    cdf = F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["cdf"])
    return F.when(rate > 0, cdf).otherwise(F.array(F.lit(1.0)))


def source_rates(
    docs: DataFrame, weights: DataFrame | None = None, power: float = 0.5, epochs: float = 1.0
) -> DataFrame:
    """Mean number of copies of a document by source: (source, rate).

    ``weights`` (source, weight) gives the wanted shares; sources without a row get none.
    Without it a source's weight is its number of documents to the ``power``, which
    lifts small sources. ``epochs`` is the size of the mixture in passes over ``docs``.
    """
    weighted = docs.groupBy("source").agg(F.count("*").cast("double").alias("docs"))
    if weights is None:
        weighted = weighted.withColumn("weight", F.pow("docs", F.lit(power)))
    else:
        wanted = weights.select(F.col("source").alias("wanted"), F.col("weight").cast("double"))
        weighted = weighted.join(wanted, F.col("source").eqNullSafe(F.col("wanted")), "left")
    total = weighted.agg(F.sum("weight").alias("weight"), F.sum("docs").alias("docs")).first()
    scale = epochs * (total["docs"] or 0.0) / (total["weight"] or 1.0)
    return weighted.select("source", F.coalesce(F.col("weight") * scale / F.col("docs"), F.lit(0.0)).alias("rate"))


@keeps_columns("rate_source", "cdf", "copies", "shuffle_key")
def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 11, partitions: int | None = None) -> DataFrame:
    """Repeat each document a Poisson number of times with its source's mean, and shuffle.

    The draw inverts the Poisson distribution at a uniform number hashed from the seed and
    the document. ``copy`` numbers the copies from 1 (a column of that name is replaced).
    Copies go to partitions by hash and are sorted by hash within, so the written files
    are a random order of the whole mixture. Equal rows draw equal counts. A NULL source
    is a source of its own; sources without a rate are left out.
    """
    spark = docs.sparkSession
    table = rates.select(
        F.col("source").alias("rate_source"), poisson_cdf(F.col("rate")).alias("cdf")
    )
    if rates.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    drawn = docs.drop("copy").join(table, F.col("source").eqNullSafe(F.col("rate_source")))
    copies = drawn.withColumn("copies", let(uniform, lambda u: F.size(F.filter("cdf", lambda p: p <= u))))
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        copies.where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .withColumn("shuffle_key", order)
        .repartition(partitions, "shuffle_key")
        .sortWithinPartitions("shuffle_key")
        .drop("rate_source", "cdf", "copies", "shuffle_key")
    )
