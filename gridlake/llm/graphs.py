"""Connected components of large graphs by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.frames import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges point down."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Nodes with an edge, each with the smallest node that it can reach.

    ``edges`` has two columns of ids in any direction. Returns ``node`` and
    ``component``. Each pass groups by node with partial aggregation, so a node
    with very many edges never gathers them in one task. Passes repeat until
    one changes nothing.
    """
    first, second = edges.columns[:2]
    now = stored(edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                 .where("a > b").distinct())

    def mark(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                               F.sum(F.col("b").cast("decimal(38,0)"))).first())

    seen = mark(now)
    while seen[0]:
        now = stored(_small_star(_large_star(now)))
        if (new := mark(now)) == seen:
            break
        seen = new
    pairs = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pairs.union(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
