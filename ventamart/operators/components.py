"""Connected components of an undirected graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .indexing import stable


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
        F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")).select("e.u", "e.v")


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the edges; equal states mean nothing moved."""
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is its component's smallest node.

    Each round links every node's larger neighbours to its smallest neighbour, then
    its smaller neighbours likewise, until every component is a star around its
    smallest node. A round only aggregates minima and joins them back, so a node with
    very many neighbours is combined map-side and its join partition can be split.
    Rounds are cut by reliable checkpoints. Repeated edges and loops are harmless.
    """
    edges = stable(edges.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _state(edges)
    while now != before and now[0]:
        # Every node's neighbours larger than itself move to its smallest neighbour.
        pairs = _both_ways(edges)
        lowest = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (pairs.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        # Every node and its smaller neighbours move to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = stable(large.join(lowest, "a")
                       .select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                       .where("a <> b").distinct())
        before, now = now, _state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
