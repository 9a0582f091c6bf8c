"""Connected components of a graph given as an edge table.

Alternating stars: every round first points each node's larger neighbours at
the smallest node it can see, then does the same for its smaller neighbours.
Both steps are a map-side combined ``min`` and a join, so a node that a third
of all edges touch is one aggregated row per task. The edge count never grows,
paths shorten geometrically, and a chain of a thousand nodes settles in about
ten rounds. Each round's edges are checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Point ``v`` of every (u, v) at the smallest of u and its neighbours."""
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    return edges.join(smallest, "u")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")
    ).select("e.u", "e.v")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of the nodes of ``edges`` (columns ``u`` and ``v``, any ordered type).

    ``component`` is the smallest node reachable; it has no row itself. Edges with a null end and
    loops link nothing; a node that has no other edge is not returned. An empty
    table gives an empty result.
    """
    current = edges.select("u", "v").where("u < v OR v < u").distinct().checkpoint(eager=True)
    before = None
    while True:
        both = _both_ways(current)
        large = _star(both.where("v > u"), both).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        # Every edge now runs from a larger to a smaller node.
        stars = _star(large, large)
        small = (
            stars.select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
            .where("u <> v")
            .distinct()
        )
        current = small.checkpoint(eager=True)
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.count_if(F.col("u") < F.col("v"))
        ).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
