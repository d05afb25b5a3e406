"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.llm.tables import stage


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of every node to the least of them, itself included.

    ``both_ways``: only larger neighbours move; else only smaller ones.
    Nodes with very many neighbours are split by the join, never gathered.
    """
    if both_ways:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = F.col("b") > F.col("a")
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        moved = F.lit(True)
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    tied = near.join(least, "a")
    out = tied.where(moved).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not both_ways:
        out = out.unionByName(least.select("a", F.col("m").alias("b")))
    return out.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) as rows (a, b): every node but the least of its component, with that least node.

    Alternates between tying larger and smaller neighbours to the least one
    until nothing moves; the rounds grow with the logarithm of the longest chain.
    """
    now = stage(edges.where("a != b").distinct(), "edges")
    seen = None
    while True:
        now = stage(_to_least(_to_least(now, True), False), "edges")
        sign = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sign == seen:
            return now
        seen = sign
