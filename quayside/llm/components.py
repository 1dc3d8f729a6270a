"""Connected components of a graph held as a table of edges, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import ensure_checkpoint_dir


def _stars(edges: DataFrame) -> DataFrame:
    """One round: every node is tied to the least node that it or a neighbour knows of."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    large = both.join(least, "node").filter("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high")
    return small.select("high", F.col("least").alias("low")).union(
        small.filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``edges`` (two columns); a component is named by its least node.

    Edges stay distributed.  Each round is checkpointed, so a lost executor costs one round at most.
    Edges with a null end or from a node to itself tie nothing and are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    edges = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    seen = None
    while True:
        edges = _stars(edges).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
