"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least of its neighbourhood.

    The least neighbour is found by an aggregate that combines before the shuffle, and joined back to
    the edges, so a node that many others touch is split like any skewed join key.
    """
    seen = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    joined = seen.join(least, seen["a"] == least["node"])
    if large:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    others = joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select(F.col("node").alias("a"), F.col("m").alias("b"))
    return others.union(own).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b): the smallest node it is linked with.

    Self-links and repeated links do no harm. Each round is written to the shared folder; the number
    of rounds grows with the logarithm of the longest chain.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")

    def mark(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = mark(edges)
    while before[0]:
        edges = saved(_star(_star(edges, large=True), large=False), "links")
        now = mark(edges)
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
