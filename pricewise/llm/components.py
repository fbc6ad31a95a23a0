"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.sources.checkpoints import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Alternates two steps until nothing changes (Kiveris et al., 2014): each node hooks its
    larger neighbours to its smallest one, then its smaller neighbours and itself. Nodes
    with very many neighbours only take part in a minimum and a join. Each round is
    checkpointed, so a lost executor costs one round.
    """
    checkpoint_root(edges.sparkSession)

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first())

    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = (
            both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a != b").distinct()
        )
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        hooked = links.join(smallest, "a")
        links = (
            hooked.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smallest.select("a", F.col("m").alias("b")))
            .where("a != b").distinct().checkpoint()
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
