"""What shoppers did, as a shop's team reads it: conversion, abandoned carts, repeat purchases
and the categories that customers turn to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartrank.functions.exprs import utc_instant
from cartrank.operators.ranking import top_k_per_group
from cartrank.params import CUTOFF

FUNNEL_STAGES = {
    "view_sessions": "product_view",
    "cart_sessions": "add_to_cart",
    "checkout_sessions": "checkout_started",
    "purchase_sessions": "purchase",
}
PREFERENCES_PER_SHOPPER = 2


def session_funnel(valid: DataFrame) -> DataFrame:
    """Per day, channel and device type, how many sessions had each kind of event there.

    Stages count independently. Events are first reduced to one row per session and group,
    so no distinct count runs over raw events."""
    group = ["event_date", "channel", "device_type"]
    sessions = valid.groupBy(*group, "session_id", "customer_id").agg(
        *[F.bool_or(F.col("event_type") == kind).alias(name) for name, kind in FUNNEL_STAGES.items()]
    )
    return sessions.groupBy(*group).agg(*[F.count_if(F.col(name)).alias(name) for name in FUNNEL_STAGES])


def abandoned_carts(valid: DataFrame) -> DataFrame:
    """Sessions with a cart add and no purchase, with the products whose last cart event in
    the session is an add. A session that removed everything keeps an empty list."""
    of_cart = F.col("event_type").isin("add_to_cart", "remove_from_cart")
    products = valid.groupBy("session_id", "customer_id", "product_id").agg(
        F.max("event_timestamp").alias("_end"),
        F.bool_or(F.col("event_type") == "add_to_cart").alias("_added"),
        F.bool_or(F.col("event_type") == "purchase").alias("_bought"),
        F.max_by(F.col("event_type"), F.when(of_cart, F.struct("event_timestamp", "event_id"))).alias("_last"),
    )
    left = F.when(F.col("_added") & (F.col("_last") == "add_to_cart"), F.col("product_id"))
    sessions = products.groupBy("session_id", "customer_id").agg(
        F.max("_end").alias("session_end"),
        F.array_sort(F.collect_set(left)).alias("products"),
        F.bool_or("_added").alias("_added"),
        F.bool_or("_bought").alias("_bought"),
    )
    return sessions.where(F.col("_added") & ~F.col("_bought")).drop("_added", "_bought")


def repeat_purchase_rate(valid: DataFrame, shoppers: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Per segment, the buyers before the cutoff and how many of them bought one of the same
    products again at or after it."""
    before = F.col("event_timestamp") < utc_instant(cutoff)
    bought = valid.where(F.col("event_type") == "purchase").groupBy("customer_id", "product_id").agg(
        F.bool_or(before).alias("_before"), F.bool_or(~before).alias("_after")
    )
    buyers = bought.where("_before").groupBy("customer_id").agg(F.bool_or("_after").alias("_repeats"))
    segments = shoppers.select("customer_id", F.coalesce("segment", F.lit("unknown")).alias("segment"))
    return (
        buyers.join(segments, "customer_id")
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if("_repeats").alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def inferred_preferences(interactions: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every shopper's strongest categories by total interaction strength, for shops without
    stated preferences; an empty list for shoppers who did nothing."""
    totals = (
        interactions.join(products.select("product_id", "category"), "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum("interaction_strength").alias("_total"))
        .where(F.col("_total") > 0)
    )
    best = top_k_per_group(totals, ["customer_id"], "_total", "category", PREFERENCES_PER_SHOPPER)
    ranked = F.array_sort(F.collect_list(F.struct("rank", "category")))
    lists = best.groupBy("customer_id").agg(ranked["category"].alias("preferred_categories"))
    return shoppers.select("customer_id").join(lists, "customer_id", "left").select(
        "customer_id", F.coalesce("preferred_categories", F.array().cast("array<string>")).alias("preferred_categories")
    )
