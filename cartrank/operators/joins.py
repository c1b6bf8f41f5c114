"""Join helper that spreads hot keys over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_self_pairs(
    items: DataFrame,
    group: str,
    item: str,
    value: str | None = None,
    rows_per_task: int = 2_000,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Ordered item pairs (a < b) that share a group, one row per pair and group.

    A group with n items yields n(n-1)/2 pairs. To keep a hot group (one shopper or
    session holding a large share of all rows) from landing in one task, groups
    larger than ``rows_per_task`` are split: the left side is divided into
    ``ceil(n / rows_per_task)`` buckets by a hash of the item, and only those groups'
    right-side rows are replicated once per bucket. Small groups use one bucket, so
    the common case costs a plain self-join. Returns columns
    ``group, item_a, item_b``, when ``value`` is given ``value_a, value_b``, and
    ``<c>_a, <c>_b`` for every column ``c`` in ``carry``.
    """
    sizes = items.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.where(F.col("_n") > rows_per_task).select(
        group, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_buckets")
    )
    # The hot-group list has at most (rows / rows_per_task) entries; Spark broadcasts it
    # when its runtime size is under the broadcast threshold.
    tagged = items.join(hot, group, "left").withColumn(
        "_buckets", F.coalesce(F.col("_buckets"), F.lit(1))
    )
    cols_a = [F.col(group), F.col(item).alias("item_a")]
    cols_b = [F.col(group), F.col(item).alias("item_b")]
    if value is not None:
        cols_a.append(F.col(value).alias("value_a"))
        cols_b.append(F.col(value).alias("value_b"))
    cols_a += [F.col(c).alias(f"{c}_a") for c in carry]
    cols_b += [F.col(c).alias(f"{c}_b") for c in carry]
    left = tagged.select(*cols_a, F.pmod(F.xxhash64(F.col(item)), F.col("_buckets")).cast("int").alias("_bucket"))
    right = tagged.select(*cols_b, F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_bucket"))
    return left.join(right, [group, "_bucket"]).where(F.col("item_a") < F.col("item_b")).drop("_bucket")
