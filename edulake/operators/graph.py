"""Connected components of a graph held as an edge table, as alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edulake.sources.tables import drop_stored, stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them (``edges`` run from larger to smaller)."""
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(low, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(low.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Components of the graph whose undirected edges are the ``left``, ``right`` pairs of ``edges``.

    Output ``node, component``, one row per node that has an edge to another node; ``component`` is
    the smallest node reachable. NULL ends and self-loops are ignored, repeated edges count once.

    Each pass contracts the graph towards stars around the smallest nodes, so the number of passes
    grows with the logarithm of the graph's size, also for long chains, and the loop ends only when
    a pass changes nothing. A pass is a few aggregations and joins on single nodes; its edges are
    stored in the shared folder, so the plan stays short and a lost executor costs one pass.
    """
    a, b = F.col(left), F.col(right)
    now = stored(edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "components")
    digest = F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))
    before, after = None, now.agg(*digest).first()
    while before != after:
        last, now = now, stored(_small_star(_large_star(now)), "components")
        drop_stored(last)
        before, after = after, now.agg(*digest).first()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())


def bipartite_components(edges: DataFrame, left: str, right: str, nodes: DataFrame | None = None) -> DataFrame:
    """Connected components of the graph whose edges join ``left`` values to ``right`` values.

    Two ``left`` values belong to one component when a path of shared ``right`` values joins them,
    however long. Output ``node, component, component_size`` with one row per ``left`` value (of
    ``edges``, plus any extra ``nodes``, given as a one-column frame named ``left``): ``component``
    is the smallest ``left`` value of its component.

    Each ``left`` value is linked to the smallest one that shares a ``right`` value with it; these
    links join the same values as all pairs would.
    """
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct()
    links = e.join(e.groupBy("r").agg(F.min("l").alias("first")), "r").select("l", "first")
    found = connected_components(links, "l", "first")
    ids = e.select("l")
    if nodes is not None:
        ids = ids.unionByName(nodes.select(F.col(left).alias("l")))
    labels = ids.distinct().join(found, F.col("l") == F.col("node"), "left").select("l", F.coalesce("component", "l").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("l").alias("node"), "component", "component_size")
