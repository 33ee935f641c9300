"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.llm.texts import checkpointed


def _least(edges: DataFrame, own: bool) -> DataFrame:
    """Each edge (a, b) with the least neighbour of a, or a itself where ``own``, as ``low``."""
    low = F.least("a", F.min("b")) if own else F.min("b")
    return edges.join(edges.groupBy("a").agg(low.alias("low")), "a")


def roots(edges: DataFrame) -> DataFrame:
    """node, root: the least node of its component, for each node of ``edges`` (a, b) but the roots.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the least one it knows, then its smaller ones.  The number of
    rounds grows with the logarithm of the component size.
    """
    edges = checkpointed(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least(both, True).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _least(large, False)
        edges = checkpointed(small.select("a", F.col("low").alias("b")).unionAll(
            small.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct())
