"""Result tables of the shop, each a function of (spark, folder of raw tables).

The returned DataFrame is lazy; tables that several steps read are written on the way.
Jobs that write layers live in ``cartrank.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrank.operators import behavior, carts, catalog, evaluation, insights, models, serving, validation
from cartrank.plans import shop as shop_plan
from cartrank.plans.shop import Shop
from cartrank.sources.tables import EVENT_COLUMNS


# ---- catalogue
def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).products


def conform_catalog(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).catalog


def catalog_violations(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_violations(Shop(spark, root).conformed)


def duplicate_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog.duplicate_products(Shop(spark, root).t.product_feed)


def category_facets(spark: SparkSession, root: str) -> DataFrame:
    return catalog.category_facets(Shop(spark, root).products)


def search_catalog(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return serving.search_catalog(shop.catalog, shop.t.search_requests)


def search_without_results(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return serving.search_without_results(shop.catalog, shop.t.search_requests)


# ---- carts
def clean_carts(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).cart_lines


def replay_carts(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return carts.replay_carts(shop.t.cart_actions, shop.feed_stock)


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return carts.cart_totals(shop.t.stored_carts, shop.cart_lines, shop.catalog)


def popularity_baseline(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return carts.popularity_baseline(shop.t.stored_carts, shop.cart_lines, shop.catalog)


# ---- validation and behaviour
def validated_events(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).classified


def quarantine_events(spark: SparkSession, root: str) -> DataFrame:
    return validation.quarantined_events(Shop(spark, root).classified)


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).valid


def quarantine_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return validation.quarantine_reason_counts(Shop(spark, root).classified)


def sequenced_events(spark: SparkSession, root: str) -> DataFrame:
    return behavior.sequence_events(Shop(spark, root).valid)


def sessions(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).sessions


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return validation.temporal_split(shop.valid, shop.cutoff)


def weight_events(spark: SparkSession, root: str) -> DataFrame:
    return behavior.weight_events(Shop(spark, root).training)


def interactions(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).interactions


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return behavior.quality_report(shop.t.shoppers, shop.t.shop_events, shop.classified, shop.sessions, shop.interactions)


# ---- what shoppers did
def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    return insights.abandoned_carts(Shop(spark, root).valid)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return insights.repeat_purchase_rate(shop.valid, shop.t.shoppers, shop.cutoff)


def inferred_preferences(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return insights.inferred_preferences(shop.interactions, shop.products, shop.t.shoppers)


# ---- models
def popularity_scores(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).popularity


def global_popularity(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).global_list


def category_popularity(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).category_list


def category_popularity_full(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return models.category_popularity(shop.popularity, shop.products)


def purchase_baskets(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).baskets


def copurchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).copurchase


def frequently_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).fbt


def item_norms(spark: SparkSession, root: str) -> DataFrame:
    return models.item_norms(Shop(spark, root).interactions)


def cosine_pairs(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).cosine


def item_similarity(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).similarity


def nest_neighbors(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return models.nest_neighbors(shop.fbt, "frequently-bought-together").unionByName(
        models.nest_neighbors(shop.similarity, "item-similarity")
    )


def history_and_targets(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).history_targets


def evaluation_contexts(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).contexts


def evaluation_population(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.evaluation_population(Shop(spark, root).contexts)


def recommend_global_popularity(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).offline("global-popularity")


def recommend_category_popularity(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).offline("category-popularity")


def recommend_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).offline("frequently-bought-together")


def recommend_similar_items(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).offline("item-similarity")


def recommend_hybrid(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).offline("hybrid")


def ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).metrics


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).coverage


def evaluation_summary(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).summary


def evaluation_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.evaluation_by_segment(Shop(spark, root).metrics)


def compare_hybrid_configs(spark: SparkSession, root: str) -> DataFrame:
    return shop_plan.compare_hybrid_configs(Shop(spark, root))


def product_hybrid_table(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).product_table()


def cold_start_list(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).cold_start()


# ---- serving
def serve_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return shop_plan.serve(Shop(spark, root))


def describe_recommendations(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return serving.describe_recommendations(shop_plan.serve(shop), shop.catalog, shop.t.reason_texts)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"DataFrame", "SparkSession", "F", "EVENT_COLUMNS"}]


def approx_item_similarity(spark: SparkSession, root: str) -> DataFrame:
    return models.approx_item_similarity(Shop(spark, root).interactions)
