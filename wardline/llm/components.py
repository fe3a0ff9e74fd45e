"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.skew import join_grouped
from wardline.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component) for every id in `links` (a long, b long); component is the smallest id reachable.

    Alternates two steps that re-hang every node below the smallest neighbour it knows,
    until nothing moves: O(log n) rounds, each a grouped minimum and a join that can split
    a node with very many neighbours, with lineage cut after each.  Self-links and repeated
    links change nothing beyond listing their ids; null ends are ignored.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Every larger neighbour of a node hangs below the node's smallest neighbour.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = join_grouped(both, least, ["a"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(edges.where("a = b")).distinct()
        # Every smaller neighbour of a node, and the node itself, hang below the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = join_grouped(large, least, ["a"]).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
