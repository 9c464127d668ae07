"""Connected components of a large edge table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder.

    Later reads neither repeat the work nor depend on any one executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node it reaches.

    Alternates two linking steps: larger neighbours move to the smallest node
    of the neighbourhood, then smaller ones do. The number of rounds grows with
    the logarithm of the graph, and the edge table never grows. No node's
    neighbours are gathered in one place; a hot node is only a skewed join key.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = state
        edges = saved(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return (edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(smallest.select("a", F.col("low").alias("b")))
            .where("a > b").distinct())
