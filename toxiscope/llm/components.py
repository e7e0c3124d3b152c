"""Connected components of large graphs by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from toxiscope.session import shared_dir


def _star(pairs: DataFrame, keep) -> DataFrame:
    """Point the neighbours of each node at the smallest of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("low"))
    least = least.select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    moved = pairs.join(least, F.col("a") == F.col("node")).where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(least.select(F.col("node").alias("a"), F.col("low").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node it can reach.

    Large-star and small-star steps alternate until the edges no longer change, which
    takes a number of rounds that grows with the logarithm of the longest chain.  Each
    node's neighbours meet only in partial minimums and joins, never in one group.
    Returns (node, component); the smallest node of a component is not listed.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(_star(both, F.col("b") > F.col("a")), F.lit(True)).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
