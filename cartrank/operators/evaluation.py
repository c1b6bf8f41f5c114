"""Offline evaluation on a chronological holdout: contexts, per-customer ranking
metrics and their summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartrank.functions.exprs import mean_of_micro, micro_units, round6, utc_instant
from cartrank.params import CUTOFF, K_VALUES, SPARSE_HISTORY_BELOW, STRATEGY_REASONS

STRATEGIES = tuple(STRATEGY_REASONS)
METRICS = ("precision", "recall", "hit_rate", "mrr", "coverage", "diversity", "popularity_bias")


def history_and_targets(valid: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Per customer: products carted or bought before the cutoff (history) and bought at
    or after it (targets), each sorted and distinct. Removals do not shrink history."""
    before = F.col("event_timestamp") < utc_instant(cutoff)
    hist = F.when(before & F.col("event_type").isin("add_to_cart", "purchase"), F.col("product_id"))
    tgt = F.when(~before & (F.col("event_type") == "purchase"), F.col("product_id"))
    return valid.groupBy("customer_id").agg(
        F.array_sort(F.collect_set(hist)).alias("history"),
        F.array_sort(F.collect_set(tgt)).alias("targets"),
    )


def evaluation_contexts(history_targets: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Customers with at least one target, with their cart (= history), preferences,
    segment and history group."""
    eligible = history_targets.where(F.size("targets") > 0)
    profile = shoppers.select("customer_id", "preferred_categories", "segment")
    return eligible.join(profile, "customer_id", "left").select(
        F.col("customer_id").alias("context_id"),
        F.col("history").alias("cart"),
        "targets",
        F.coalesce("preferred_categories", F.array().cast("array<string>")).alias("preferred_categories"),
        "segment",
        F.when(F.size("history") < SPARSE_HISTORY_BELOW, "sparse_or_new").otherwise("established").alias("history_group"),
    )


def evaluation_population(contexts: DataFrame) -> DataFrame:
    return contexts.agg(
        F.count(F.lit(1)).alias("eligible_customers"),
        F.count_if(F.size("cart") == 0).alias("cold_start_customers"),
    )


def ranking_metrics(
    recs: DataFrame,
    contexts: DataFrame,
    pop: DataFrame,
    n_products: Column,
    ks: Sequence[int] = K_VALUES,
    strategies: Sequence[str] = STRATEGIES,
) -> DataFrame:
    """One row per strategy, context and k, contexts without recommendations included
    (all zeros). ``recs`` has strategy, context_id, product_id and rank; ``pop`` the
    normalised global popularity; ``n_products`` the catalogue size as a column.

    The ranked lists are aggregated once for all k (conditional aggregates). A context's
    lists stay together, so they meet it in one row, which then gives a row for every
    strategy, whether it has a list or not.
    """
    targets = contexts.select("context_id", "targets")
    hits = (
        recs.join(targets, "context_id")
        .join(F.broadcast(pop), "product_id", "left")
        .select(
            "strategy", "context_id", "rank",
            F.array_contains("targets", F.col("product_id")).alias("_hit"),
            F.coalesce("pop", F.lit(0.0)).alias("_pop"),
        )
    )
    aggs = []
    for k in ks:
        inside = F.col("rank") <= k
        aggs += [
            F.count_if(inside).alias(f"n{k}"),
            F.count_if(inside & F.col("_hit")).alias(f"h{k}"),
            F.min(F.when(inside & F.col("_hit"), F.col("rank"))).alias(f"f{k}"),
            F.sum(F.when(inside, F.col("_pop"))).alias(f"p{k}"),
        ]
    per_list = hits.groupBy("context_id", "strategy").agg(F.struct(*aggs).alias("_list"))
    lists = per_list.groupBy("context_id").agg(F.map_from_entries(F.collect_list(F.struct("strategy", "_list"))).alias("_lists"))
    grid = contexts.join(lists, "context_id", "left").select(
        "context_id", F.size("targets").alias("n_targets"), "segment", "history_group", "_lists",
        F.explode(F.array(*[F.lit(s) for s in strategies])).alias("strategy"),
    ).withColumn("_list", F.col("_lists")[F.col("strategy")])
    by_k = grid.select(
        "strategy", "context_id", "n_targets", "segment", "history_group",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("k"),
                        F.coalesce(F.col(f"_list.n{k}"), F.lit(0)).alias("n"),
                        F.coalesce(F.col(f"_list.h{k}"), F.lit(0)).alias("h"),
                        F.col(f"_list.f{k}").alias("first_hit"),
                        F.coalesce(F.col(f"_list.p{k}"), F.lit(0.0)).alias("pop_sum"),
                    )
                    for k in ks
                ]
            )
        ),
    )
    n = F.col("n").cast("double")
    h = F.col("h").cast("double")
    return by_k.select(
        "strategy",
        F.col("context_id").alias("customer_id"),
        F.col("k").cast("int").alias("k"),
        "history_group",
        "segment",
        round6(h / F.col("k")).alias("precision"),
        round6(h / F.col("n_targets")).alias("recall"),
        F.when(F.col("h") > 0, 1.0).otherwise(0.0).alias("hit_rate"),
        F.coalesce(round6(F.lit(1.0) / F.col("first_hit")), F.lit(0.0)).alias("mrr"),
        round6(n / n_products).alias("coverage"),
        round6(n / F.greatest(F.lit(1.0), n)).alias("diversity"),
        round6(F.col("pop_sum") / F.greatest(F.lit(1.0), n)).alias("popularity_bias"),
    )


def catalog_coverage(
    recs: DataFrame, n_products: Column, ks: Sequence[int] = K_VALUES, strategies: Sequence[str] = STRATEGIES
) -> DataFrame:
    """Per strategy and k: distinct products ranked <= k for anyone, over the catalogue
    size (sold-out included); 0 for a strategy with no rows."""
    best = recs.groupBy("strategy", "product_id").agg(F.min("rank").alias("_best"))
    counts = best.groupBy("strategy").agg(*[F.count_if(F.col("_best") <= k).alias(f"c{k}") for k in ks])
    spark = recs.sparkSession
    grid = spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in strategies])).alias("strategy"))
    joined = grid.join(counts, "strategy", "left")
    return joined.select(
        "strategy",
        F.inline(F.array(*[F.struct(F.lit(k).alias("k"), F.coalesce(F.col(f"c{k}"), F.lit(0)).alias("_c")) for k in ks])),
    ).select("strategy", F.col("k").cast("int").alias("k"), round6(F.col("_c") / n_products).alias("catalog_coverage"))


def _means(cols: Sequence[str]) -> list[Column]:
    return [mean_of_micro(micro_units(c)).alias(c) for c in cols]


def evaluation_summary(metrics: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per strategy and k: customer count, means of the rounded per-customer metrics
    (summed exactly in millionths, then rounded half up) and catalogue coverage."""
    cols = ("precision", "recall", "hit_rate", "mrr", "diversity", "popularity_bias")
    summary = metrics.groupBy("strategy", "k").agg(F.count(F.lit(1)).alias("customers"), *_means(cols))
    return summary.join(coverage, ["strategy", "k"], "left").select(
        "strategy", "k", "customers", *cols, F.coalesce("catalog_coverage", F.lit(0.0)).alias("catalog_coverage")
    )


def evaluation_by_segment(metrics: DataFrame) -> DataFrame:
    """Quality per strategy and k, once by history group and once by 'segment:<name>'.
    Each customer row counts in both groups, in one aggregation pass."""
    segment = F.concat(F.lit("segment:"), F.coalesce(F.col("segment"), F.lit("unknown")))
    exploded = metrics.select("*", F.explode(F.array(F.col("history_group"), segment)).alias("group_name"))
    cols = ("precision", "recall", "hit_rate", "mrr")
    return exploded.groupBy("strategy", "k", "group_name").agg(F.count(F.lit(1)).alias("customers"), *_means(cols))
