"""Ranking primitives: top-k per group, min-max normalisation and the business rules
that turn scored candidates into a ranked list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartrank.functions.exprs import near_equal
from cartrank.sources.workspace import shared_root

#: So many rows about the groups of a numbering are sent to every task; more are joined by a shuffle.
BROADCAST_PIECES = 500_000


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], score: str, tie: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rank rows by score descending then ``tie`` ascending, with no shared ranks, and
    keep the first k. With a literal k Spark plans a partial group limit before the
    shuffle, so each task sends at most k rows per group."""
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(tie).asc())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def normalized(v: Column, lo: Column, hi: Column) -> Column:
    return F.when(near_equal(lo, hi), F.lit(1.0)).otherwise((v - lo) / (hi - lo))


def apply_business_rules(
    candidates: DataFrame,
    carts: DataFrame,
    products: DataFrame,
    limit: int,
    category_cap: int | None,
    context: str = "context_id",
) -> DataFrame:
    """Walk candidates by score descending then product_id, skipping products in the
    cart, unknown or sold out, already listed, or whose category already holds
    ``category_cap`` listed; keep the first ``limit`` ranked from 1.

    A skipped candidate never uses a slot, so the walk equals: drop cart, unknown and
    sold-out products; keep each product's best row (highest score, then smallest
    source); keep the best ``category_cap`` per category; keep the best ``limit``.
    ``candidates`` has context, product_id, score and optionally source_product_id;
    ``carts`` has one row per (context, product_id) in the cart; ``products`` is the
    product dimension.
    """
    dims = products.select("product_id", "category", "in_stock")
    eligible = (
        candidates.join(carts.select(context, "product_id"), [context, "product_id"], "left_anti")
        .join(dims, "product_id")
        .where(F.col("in_stock"))
    )
    source = (
        [F.col("source_product_id").asc_nulls_last()] if "source_product_id" in candidates.columns else []
    )
    best = Window.partitionBy(context, "product_id").orderBy(F.col("score").desc(), *source)
    deduped = eligible.withColumn("_best", F.row_number().over(best)).where(F.col("_best") == 1).drop("_best")
    return first_allowed(deduped, context, limit, category_cap).drop("category", "in_stock")


def first_allowed(candidates: DataFrame, context: str, limit: int, category_cap: int | None) -> DataFrame:
    """The best ``limit`` of distinct candidates, of which each category gives its best ``category_cap``."""
    if category_cap is not None:
        per_cat = Window.partitionBy(context, "category").orderBy(F.col("score").desc(), F.col("product_id"))
        candidates = candidates.withColumn("_c", F.row_number().over(per_cat)).where(F.col("_c") <= category_cap).drop("_c")
    return top_k_per_group(candidates, [context], "score", "product_id", limit)


def row_numbers(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], out: str) -> DataFrame:
    """1-based row number within each group, computed without putting a whole group
    in one task.

    Rows are range-partitioned on (group, order), so a large group spans several
    partitions, sorted there and written with ids that ascend in that order. A small
    table (one row per group and partition) says where each group starts in a partition
    and how many of its rows come before, so no row is moved again. The order must end
    in a unique key so the numbering is deterministic.
    """
    shared_root(df.sparkSession)
    keys = [F.col(c) for c in group_cols] + list(order_cols)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    spread = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    pieces = spread.groupBy(*group_cols, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1
    starts = pieces.select(*group_cols, "_part", offset.alias("_offset")).checkpoint()
    if starts.count() <= BROADCAST_PIECES:
        starts = F.broadcast(starts)
    numbered = spread.join(starts, [*group_cols, "_part"])
    return numbered.withColumn(out, (F.col("_id") + F.col("_offset")).cast("int")).drop("_part", "_id", "_offset")
