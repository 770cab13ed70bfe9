"""Connected components of large edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.storage import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Points every larger neighbour of a node at the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Points a node and its smaller neighbours at the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(smallest, "a").where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(smallest.withColumnRenamed("least", "b")).distinct()


def _tangled(edges: DataFrame) -> bool:
    """Whether a node has two smaller neighbours, or both a smaller and a larger one."""
    sides = edges.select("a", F.lit(2).alias("n")).unionByName(edges.select(F.col("b").alias("a"), F.lit(1).alias("n")).distinct())
    return not sides.groupBy("a").agg(F.sum("n").alias("n")).where("n > 2").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge (``src``, ``dst``); component is its smallest node.

    Alternates two star contractions until every edge leads to a smallest node: each
    halves the distance to the smallest node of long chains, so the number of rounds
    grows with the logarithm of the longest chain. No round holds a component in one task: a node's
    neighbours are reduced to their minimum before they are shuffled, and joins on a
    popular node can be split by adaptive execution. Rows with a null end are ignored.
    """
    edges = edges.where("src is not null and dst is not null")
    edges = checkpointed(edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    now = edges.where("a <> b")
    while _tangled(now):
        now = checkpointed(_small_star(_large_star(now)))
    ends = now.unionByName(now.select(F.col("b").alias("a"), "b")).unionByName(edges.where("a = b"))
    return ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
