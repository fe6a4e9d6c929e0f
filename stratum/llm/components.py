"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for all nodes but the roots.

    ``edges`` has two long columns, ``a`` and ``b``.  Each round links every node's
    larger neighbours, then its smaller ones, to the smallest node known to it,
    until nothing changes.  The number of edges never grows, and rounds grow with
    the logarithm of the longest path.
    """
    def state(frame: DataFrame) -> tuple:
        return frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    def ordered(frame: DataFrame) -> DataFrame:
        return frame.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = staged(ordered(edges), "edges")
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        edges = ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        near = edges.join(least, "a")
        edges = staged(ordered(near.select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge")).select("edge.*")), "edges")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
