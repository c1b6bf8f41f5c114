"""Recommendation strategies over a table of contexts.

A context is a row ``(context_id, cart array<string>, preferred_categories
array<string>)``: an evaluated customer, a stored cart, a single product or the
cold-start shopper all share one code path. Every strategy returns
``context_id, product_id, score, rank, reason_code, source_product_id`` (the hybrid
adds ``contributions``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartrank.functions.exprs import round6
from cartrank.operators.ranking import apply_business_rules, first_allowed, normalized
from cartrank.params import CATEGORY_CAP, HYBRID_SIGNALS, OFFLINE_LIST_SIZE, PRODUCT_LIST_SIZE


def cart_lines(contexts: DataFrame) -> DataFrame:
    """One row per (context_id, product_id) in a context's cart. Every context has one row, so no shuffle is needed."""
    return contexts.select("context_id", F.explode(F.array_distinct("cart")).alias("product_id"))


def offer_list(contexts: DataFrame, ranked: DataFrame) -> DataFrame:
    """Offer one fixed, short ranked list to every context.

    The list is a top-k list, so it fits into one array, which every context explodes:
    no join, and nothing of a longer list is lost.
    """
    offers = ranked.agg(F.collect_list(F.struct("product_id", "score"))).scalar()
    return contexts.select("context_id", F.explode(offers).alias("_offer")).select("context_id", "_offer.*")


def neighbour_candidates(contexts: DataFrame, edges: DataFrame) -> DataFrame:
    """The edges of every cart item, with that item as the source."""
    lines = cart_lines(contexts).withColumnRenamed("product_id", "source_product_id")
    return lines.join(
        edges.select(
            F.col("product_id").alias("source_product_id"), F.col("candidate_id").alias("product_id"), "score"
        ),
        "source_product_id",
    )


def _finish(ranked: DataFrame, reason: str, with_source: bool) -> DataFrame:
    source = F.col("source_product_id") if with_source else F.lit(None).cast("string")
    return ranked.select(
        "context_id", "product_id", "score", "rank", F.lit(reason).alias("reason_code"), source.alias("source_product_id")
    )


def recommend_from_list(
    contexts: DataFrame,
    ranked: DataFrame,
    products: DataFrame,
    reason: str,
    k: int = OFFLINE_LIST_SIZE,
    cap: int | None = CATEGORY_CAP,
) -> DataFrame:
    """Offline list strategy: the same short list for every context, under the rules."""
    candidates = offer_list(contexts, ranked)
    ranked_out = apply_business_rules(candidates, cart_lines(contexts), products, k, cap)
    return _finish(ranked_out, reason, False)


def recommend_from_neighbors(
    contexts: DataFrame,
    edges: DataFrame,
    products: DataFrame,
    reason: str,
    k: int = OFFLINE_LIST_SIZE,
    cap: int | None = CATEGORY_CAP,
) -> DataFrame:
    """Offline neighbour strategy: edges of cart items, best score per product (ties
    to the smallest source), under the rules."""
    candidates = neighbour_candidates(contexts, edges)
    ranked_out = apply_business_rules(candidates, cart_lines(contexts), products, k, cap)
    return _finish(ranked_out, reason, True)


# ---------------------------------------------------------------- hybrid ranker


def popularity_signal(global_list: DataFrame) -> DataFrame:
    """product_id and pop, the min-max normalised global popularity score. The list
    is a top-k list, so the window over it holds at most k rows."""
    w = Window.partitionBy()
    return global_list.select(
        "product_id", normalized(F.col("score"), F.min("score").over(w), F.max("score").over(w)).alias("pop")
    )


def weighted_sum(w: Mapping[str, float | Column], pop: Column, cat: Column, basket: Column, sim: Column) -> tuple[Column, list[Column]]:
    """Contributions and their sum, added left to right in the signal order."""
    values = {"popularity": pop, "category": cat, "basket": basket, "similarity": sim, "novelty": F.lit(1.0) - pop}
    parts = [F.lit(w[s]) * values[s] for s in HYBRID_SIGNALS]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total, parts


def check_weights(w: Mapping[str, float]) -> None:
    bad = [s for s in HYBRID_SIGNALS if w[s] is None or float(w[s]) < 0]
    if bad:
        raise ValueError(f"hybrid weights must be non-negative numbers: {bad}")


def _reached(contexts: DataFrame, products: DataFrame, fbt: DataFrame, similarity: DataFrame) -> DataFrame:
    """The products that edges of cart items lead to, with the score and the cart item of each edge."""
    none = F.lit(None).cast("double")
    bought = fbt.select("product_id", "candidate_id", F.col("score").alias("basket"), none.alias("similarity"), F.col("product_id").alias("source"))
    alike = similarity.select("product_id", "candidate_id", none.alias("basket"), F.col("score").alias("similarity"), F.lit(None).cast("string").alias("source"))
    # Categories are looked up for the edges, which are far fewer than the rows that they lead to.
    places = products.select(F.col("product_id").alias("candidate_id"), "category", "in_stock")
    edges = bought.unionByName(alike).join(places, "candidate_id", "left")
    return cart_lines(contexts).join(edges, "product_id").drop("product_id").withColumnRenamed("candidate_id", "product_id")


def _unreached(contexts: DataFrame, products: DataFrame, pop: DataFrame, k: int, cap: int | None) -> DataFrame:
    """Products that a hybrid list may hold although no edge leads to them: context_id, product_id, category.

    Scoring every product for every context grows with contexts x catalogue. But outside the popularity list such
    products score alike, whatever the weights, but for a preferred category; ties go to the smaller id. So
    these suffice: the popularity list; the first ``cap`` products of every preferred category; and the first ``k``
    of all categories' first ``cap`` products, each of which would be listed before any later one. Products in the
    cart don't count, and a category that loses one of its first products to the cart is searched further.
    """
    depth = min(cap, k) if cap is not None else k
    stock = products.where("in_stock").select("product_id", "category")
    # No context reads further into a category than this. The cut is a literal, so each task applies it before the shuffle.
    deepest = depth + int(contexts.agg(F.coalesce(F.max(F.size("cart")), F.lit(0))).first()[0])
    place = F.row_number().over(Window.partitionBy("category").orderBy("product_id"))
    plain = stock.join(F.broadcast(pop), "product_id", "left_anti").withColumn("_place", place)
    shelves = plain.where(F.col("_place") <= deepest).groupBy("category").agg(F.array_sort(F.collect_list("product_id")).alias("_shelf"))

    entry = F.struct("product_id", "category")
    leaders = plain.where(F.col("_place") <= depth).agg(F.array_sort(F.collect_list(entry))).scalar()
    popular = stock.join(F.broadcast(pop), "product_id", "left_semi").agg(F.collect_list(entry)).scalar()
    cart = F.coalesce("cart", F.array().cast("array<string>"))
    sized = contexts.select("context_id", cart.alias("cart"), "preferred_categories").withColumn(
        "_lead", F.slice(leaders, F.lit(1), F.lit(k) + F.size("cart"))
    )

    def in_cart(product: Column) -> Column:
        return F.array_contains("cart", product["product_id"])

    first = F.slice(F.filter("_lead", lambda p: ~in_cart(p)), 1, k)
    everywhere = sized.select("context_id", F.inline(F.concat(first, popular)))
    lost = F.transform(F.filter("_lead", in_cart), lambda p: p["category"])
    searched = F.array_distinct(F.concat(F.coalesce("preferred_categories", F.array().cast("array<string>")), lost))
    # The shelves hold each product at most once, so every task can have them.
    found = sized.select("context_id", "cart", F.explode(searched).alias("category")).join(F.broadcast(shelves), "category")
    left = F.array_except(F.slice("_shelf", F.lit(1), F.lit(depth) + F.size("cart")), "cart")
    return everywhere.unionByName(found.select("context_id", F.explode(F.slice(left, 1, depth)).alias("product_id"), "category"))


def hybrid_signals(
    contexts: DataFrame,
    products: DataFrame,
    global_list: DataFrame,
    fbt: DataFrame,
    similarity: DataFrame,
    k: int = OFFLINE_LIST_SIZE,
    cap: int | None = CATEGORY_CAP,
) -> DataFrame:
    """Signals of every product that some weighting may list among a context's first ``k``.

    pop is the normalised global popularity (0 if unlisted); cat is 1 when the product's category is preferred;
    basket and similarity are the greatest scores of the cart's edges, normalised over the context's products before
    any exclusion. The source is the smallest cart item whose bought-together edges reach the product.

    All rows of a context, its cart included, are brought together once; nothing later moves them again.
    """
    pop = popularity_signal(global_list)
    rows = _reached(contexts, products, fbt, similarity)
    unreached = _unreached(contexts, products, pop, k, cap).withColumn("in_stock", F.lit(True))
    owned = cart_lines(contexts).withColumn("_owned", F.lit(True))
    together = rows.unionByName(unreached, allowMissingColumns=True).unionByName(owned, allowMissingColumns=True).repartition("context_id")
    merged = together.groupBy("context_id", "product_id").agg(
        F.max("category").alias("category"),
        F.min("source").alias("source_product_id"),
        *[F.max(F.when(F.col(s) > 0, F.col(s))).alias(s) for s in ("basket", "similarity")],
        F.coalesce(F.bool_or("in_stock") & F.bool_or("_owned").isNull(), F.lit(False)).alias("_allowed"),
    )
    whole = Window.partitionBy("context_id")
    shares = {
        f"_{s}": F.when(F.col(s).isNull(), 0.0).otherwise(normalized(F.col(s), F.min(s).over(whole), F.max(s).over(whole)))
        for s in ("basket", "similarity")
    }
    prefs = contexts.select("context_id", F.coalesce("preferred_categories", F.array().cast("array<string>")).alias("_prefs"))
    allowed = merged.withColumns(shares).where("_allowed").join(prefs, "context_id").join(F.broadcast(pop), "product_id", "left")
    return allowed.select(
        "context_id",
        "product_id",
        "category",
        "source_product_id",
        F.coalesce("pop", F.lit(0.0)).alias("_popularity"),
        F.when(F.array_contains("_prefs", F.col("category")), 1.0).otherwise(0.0).alias("_category"),
        "_basket",
        "_similarity",
    )


def rank_hybrid(signals: DataFrame, weights: Mapping[str, float], k: int = OFFLINE_LIST_SIZE, cap: int | None = CATEGORY_CAP) -> DataFrame:
    """The hybrid lists of one weighting, from signals made for at least ``k`` products and the same ``cap``.

    The score adds the weighted signals in their order; novelty is 1 - pop.
    """
    check_weights(weights)
    total, parts = weighted_sum(weights, *[F.col(f"_{s}") for s in HYBRID_SIGNALS[:4]])
    contributions = F.struct(*[part.alias(name) for name, part in zip(HYBRID_SIGNALS, parts)])
    scored = signals.select("context_id", "product_id", "category", "source_product_id", total.alias("score"), contributions.alias("contributions"))
    return first_allowed(scored, "context_id", k, cap).select(
        "context_id",
        "product_id",
        "score",
        "rank",
        F.lit("hybrid_ranker").alias("reason_code"),
        "source_product_id",
        "contributions",
    )


def recommend_hybrid(
    contexts: DataFrame,
    products: DataFrame,
    global_list: DataFrame,
    fbt: DataFrame,
    similarity: DataFrame,
    weights: Mapping[str, float],
    k: int = OFFLINE_LIST_SIZE,
    cap: int | None = CATEGORY_CAP,
) -> DataFrame:
    """Hybrid ranking: five weighted signals, then the business rules."""
    return rank_hybrid(hybrid_signals(contexts, products, global_list, fbt, similarity, k, cap), weights, k, cap)


def product_contexts(products: DataFrame) -> DataFrame:
    """One context per product: the product as the cart, its category as the preference."""
    return products.select(
        F.col("product_id").alias("context_id"),
        F.array("product_id").alias("cart"),
        F.array("category").alias("preferred_categories"),
    )


def recommend_for_products(
    wanted: DataFrame,
    products: DataFrame,
    global_list: DataFrame,
    fbt: DataFrame,
    similarity: DataFrame,
    weights: Mapping[str, float],
) -> DataFrame:
    """The hybrid list of every wanted product as a one-item cart."""
    recs = recommend_hybrid(
        product_contexts(wanted), products, global_list, fbt, similarity, weights, PRODUCT_LIST_SIZE, CATEGORY_CAP
    )
    return recs.select(
        F.col("context_id").alias("product_id"),
        "rank",
        F.col("product_id").alias("recommended_id"),
        round6("score").alias("score"),
        "source_product_id",
        "contributions",
    )


def cold_start_context(products: DataFrame) -> DataFrame:
    """The shopper with an empty cart and no preferences, as one context."""
    return products.sparkSession.range(1).select(
        F.lit("cold_start").alias("context_id"),
        F.array().cast("array<string>").alias("cart"),
        F.array().cast("array<string>").alias("preferred_categories"),
    )
