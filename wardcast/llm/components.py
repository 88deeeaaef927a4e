"""Connected components via alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.frames import staged
from wardcast.operators.lookups import join_lookup


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Count ``parents`` and ``children`` per ``hub`` and find its ``lowest`` neighbour or self."""
    outgoing = edges.selectExpr(
        "node AS hub", "parent AS lowest", "1 AS parents", "0 AS children"
    )
    incoming = edges.selectExpr("parent", "parent", "0", "1")
    degree_aggs = [F.sum(name).alias(name) for name in ("parents", "children")]
    return (
        outgoing.union(incoming)
        .groupBy("hub")
        .agg(F.min("lowest").alias("lowest"), *degree_aggs)
    )


def _large_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node to the minimum node in its parent's neighbourhood."""
    children = edges.withColumnRenamed("parent", "hub")
    return join_lookup(children, hubs, ["hub"], "children").selectExpr(
        "node", "lowest AS parent"
    )


def _small_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = join_lookup(
        edges.withColumnRenamed("node", "hub"), hubs, ["hub"], "parents"
    )
    return joined.selectExpr(
        "IF(parent = lowest, hub, parent) AS node", "lowest AS parent"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its connected component.

    Each input edge links a ``node`` to a smaller ``parent``. The result has the same columns and
    no rows for the component roots. Even a long path converges in a logarithmic number of
    iterations, and the edge count never grows.
    """
    for star_step in cycle([_small_star, _large_star]):
        edges = staged(edges.select("node", "parent").distinct())
        hubs = staged(_aggregate_neighbourhoods(edges))
        if hubs.filter("parents > 1 OR (parents = 1 AND children > 0)").isEmpty():
            return edges
        edges = star_step(edges, hubs)
