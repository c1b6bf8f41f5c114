"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartrank.llm.common import Stages


def connected_components(edges: DataFrame, stages: Stages, name: str) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns ``a`` and ``b``, longs) that has a
    smaller node in its component; the root is the component's smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest one, then its smaller neighbours. The number of edges never grows, every step is an
    aggregate and a join, and the rounds grow with the logarithm of the longest path.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    now, before, step = stages.keep(now, f"{name}-0"), None, 0
    while True:
        count, digest = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not count or (count, digest) == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, step = (count, digest), step + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stages.keep(large, f"{name}-{step}-large")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        lower = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stages.keep(lower.unionByName(least.withColumnRenamed("low", "b")).distinct(), f"{name}-{step}")
