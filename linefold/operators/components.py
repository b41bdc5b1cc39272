"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.session import shared_dir


def component_labels(edges: DataFrame) -> DataFrame:
    """node, component = the smallest node reachable from it, for the nodes of edges (a, b).

    Alternates two steps until the edges stay as they are: every node links its
    larger neighbours to the smallest one (large star), then its smaller ones
    (small star). That takes about as many rounds as the logarithm of the longest
    path. Both are grouped minima joined back to the edges, so a node with very
    many edges is never gathered in one task. Nodes may be of any type with an
    order; a node without an edge to another one isn't returned.
    """
    shared_dir(edges.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    edges = edges.where(F.col("a") != F.col("b")).select(larger, smaller).distinct().checkpoint()
    state = _fingerprint(edges)
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.toDF("node", "neighbour").union(edges.select("component", "node"))
    least = both.groupBy("node").agg(F.min("neighbour").alias("component"))
    return (
        both.where(F.col("neighbour") > F.col("node"))
        .join(least, "node")
        .select(F.col("neighbour").alias("node"), F.least("node", "component").alias("component"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = edges.join(least, "node").where(F.col("component") != F.col("least")).select("component", "least")
    return least.union(moved).toDF("node", "component").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38)"))).first())
