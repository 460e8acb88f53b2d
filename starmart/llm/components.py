"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize


def _smallest(pairs: DataFrame) -> DataFrame:
    """For each node u: the smaller of u and its smallest neighbour."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _step(edges: DataFrame) -> DataFrame:
    """One round of large-star and small-star over edges whose ``u`` exceeds their ``v``."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (both.join(_smallest(both), "u").where("v > u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
    small = large.join(_smallest(large), "u")
    return (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v"))).where("u <> v").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``root``.

    ``edges`` has columns ``u`` and ``v``.  Nodes whose root is themselves are left out.
    Neighbourhoods are only ever reduced to their smallest member, so a node with any number
    of links is no burden to one task.  The rounds grow with the logarithm of the diameter.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first())

    edges = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"),
                                                     F.least("u", "v").alias("v")).distinct(), "links")
    before = mark(edges)
    while before[0]:
        edges = materialize(_step(edges), "stars")
        now = mark(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
