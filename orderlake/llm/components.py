"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable vertex of every vertex that has an edge.

    ``edges`` holds pairs ``a``, ``b`` of longs, in any direction and with
    repeats; self-loops and nulls are ignored. Returns ``id``, ``component``,
    one row per vertex, and no rows for an empty graph.

    Each round links every vertex's larger neighbours, then its smaller ones,
    to the smallest vertex around it, until all edges point at a component's
    smallest vertex. The number of rounds grows with the logarithm of the
    longest chain. Minima combine before each shuffle, so a hub with many
    edges is no burden, and each round is stored, so a lost executor repeats
    one round at most. All joins are merge joins, so no part of the graph passes through the driver.
    """
    current = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before, now = None, _signature(current)
    while now != before:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = both.join(lowest.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest.hint("merge"), "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        current = materialize(
            smaller.unionByName(lowest.withColumnRenamed("low", "v")).distinct(), "links")
        before, now = now, _signature(current)
    roots = current.select(F.col("v").alias("id")).distinct()
    return current.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component")))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
