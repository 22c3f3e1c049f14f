"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node (``component``) of every node (``id``) in ``links`` (``a``, ``b``).

    Each pass hangs a node's larger neighbours, then its smaller ones, on
    the smallest of them.  The links shrink to one star per component in a
    number of passes that grows with the logarithm of its length.  No
    node's neighbours are ever gathered: their minimum is an aggregate.
    """
    edges = _normal(links)
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
    return found.union(edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())


def _normal(links: DataFrame) -> DataFrame:
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    # edges are (a < b): b is the larger neighbour of a, and hangs on a's least.
    return _normal(edges.join(least, "a").select(F.col("least").alias("a"), "b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b")
    return _normal(
        moved.select(F.col("least").alias("a"), F.col("a").alias("b")).union(moved.select(F.col("least").alias("a"), "b"))
    )
