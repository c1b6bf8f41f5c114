"""The dataflow of the shop: every derived table as a DataFrame built once per
``Shop`` from the raw tables in one folder.

Tables that several stages read (the product dimension, the classified events,
interactions, the four models, the evaluation contexts and their recommendations)
are written once per ``Shop`` as Parquet under the session's shared checkpoint
folder and read back. That computes each once, survives lost executors, and keeps
every later plan short: it starts from a scan instead of repeating the lineage.
Everything else stays lazy."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrank.operators import behavior, carts, catalog, evaluation, models, recommend, tuning, validation
from cartrank.params import (
    CATEGORY_CAP,
    CUTOFF,
    HYBRID_SIGNALS,
    NEIGHBOURS_PER_PRODUCT,
    OFFLINE_LIST_SIZE,
    PRODUCT_LIST_SIZE,
    STRATEGY_REASONS,
)
from cartrank.sources.tables import Tables
from cartrank.sources.weights import hybrid_configs, selected_weights
from cartrank.sources.workspace import new_run_folder, shared_root


class Shop:
    """Derived tables over the raw tables in ``root``.

    ``valid`` may be replaced by a written valid layer and the model tables by
    stored models, so later stages read layers instead of recomputing them.
    """

    def __init__(
        self, spark: SparkSession, root: str, cutoff: str = CUTOFF, cache: bool = True, workspace: str | None = None
    ):
        self.spark = spark
        self.root = root
        self.cutoff = cutoff
        self.t = Tables(spark, root)
        self._cache = cache
        self._run = workspace

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table that several later stages read and read it back, so it is
        computed once, survives the loss of any executor, and later plans start from
        a Parquet scan (with its statistics) instead of repeating its lineage."""
        if not self._cache:
            return df
        if self._run is None:
            self._run = new_run_folder(self.spark, "shop")
        path = f"{self._run}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # ---- catalogue
    @cached_property
    def products(self) -> DataFrame:
        return self._keep(catalog.product_dimension(self.t.product_feed), "products")

    @cached_property
    def conformed(self) -> DataFrame:
        return self._keep(catalog.conform_catalog(self.t.product_feed, self.t.category_prefixes), "conformed")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.conformed.drop("_feed_price")

    @cached_property
    def n_products(self):
        return self.products.select(F.count(F.lit(1)).cast("double")).scalar()

    # ---- events
    @cached_property
    def classified(self) -> DataFrame:
        return self._keep(validation.validate_events(self.t.shop_events, self.products, self.t.shoppers), "classified")

    @cached_property
    def valid(self) -> DataFrame:
        return validation.valid_events(self.classified)

    @cached_property
    def training(self) -> DataFrame:
        return validation.training_events(self.valid, self.cutoff)

    @cached_property
    def sessions(self) -> DataFrame:
        return behavior.session_summary(self.valid)

    @cached_property
    def interactions(self) -> DataFrame:
        return self._keep(behavior.interaction_strength(self.training), "interactions")

    # ---- models
    @cached_property
    def popularity(self) -> DataFrame:
        return models.popularity_scores(self.training)

    @cached_property
    def global_list(self) -> DataFrame:
        return self._keep(models.global_popularity(self.popularity), "global_list")

    @cached_property
    def category_list(self) -> DataFrame:
        return self._keep(models.category_popularity(self.global_list, self.products), "category_list")

    @cached_property
    def baskets(self) -> DataFrame:
        return models.purchase_baskets(self.training)

    @cached_property
    def copurchase(self) -> DataFrame:
        return models.copurchase_pairs(self.baskets)

    @cached_property
    def fbt(self) -> DataFrame:
        return self._keep(models.frequently_bought_together(self.copurchase), "fbt")

    @cached_property
    def cosine(self) -> DataFrame:
        return models.cosine_pairs(self.interactions)

    @cached_property
    def similarity(self) -> DataFrame:
        return self._keep(models.item_similarity(models.cosine_pairs(self.interactions, NEIGHBOURS_PER_PRODUCT)), "similarity")

    @cached_property
    def pop_signal(self) -> DataFrame:
        return self._keep(recommend.popularity_signal(self.global_list), "pop_signal")

    # ---- evaluation
    @cached_property
    def history_targets(self) -> DataFrame:
        return evaluation.history_and_targets(self.valid, self.cutoff)

    @cached_property
    def contexts(self) -> DataFrame:
        return self._keep(evaluation.evaluation_contexts(self.history_targets, self.t.shoppers), "contexts")

    @cached_property
    def weights(self) -> dict[str, float]:
        return selected_weights(self.t.hybrid_weights)

    @cached_property
    def configs(self) -> list[tuple[str, bool, dict[str, float]]]:
        return hybrid_configs(self.t.hybrid_weights)

    def _hybrid_signals(self, contexts: DataFrame) -> DataFrame:
        return recommend.hybrid_signals(contexts, self.products, self.global_list, self.fbt, self.similarity)

    @cached_property
    def hybrid_signals(self) -> DataFrame:
        """Signals of the evaluation contexts, which every weighting ranks anew."""
        return self._keep(self._hybrid_signals(self.contexts), "hybrid_signals")

    def offline(self, strategy: str, weights: dict[str, float] | None = None, contexts: DataFrame | None = None) -> DataFrame:
        """One offline strategy for the evaluation contexts (top 10, category cap 2)."""
        ctx = self.contexts if contexts is None else contexts
        reason = STRATEGY_REASONS[strategy]
        if strategy == "global-popularity":
            return recommend.recommend_from_list(ctx, self.global_list, self.products, reason)
        if strategy == "category-popularity":
            return recommend.recommend_from_list(ctx, self.category_list, self.products, reason)
        if strategy == "frequently-bought-together":
            return recommend.recommend_from_neighbors(ctx, self.fbt, self.products, reason)
        if strategy == "item-similarity":
            return recommend.recommend_from_neighbors(ctx, self.similarity, self.products, reason)
        if strategy == "hybrid":
            signals = self.hybrid_signals if contexts is None else self._hybrid_signals(ctx)
            return recommend.rank_hybrid(signals, weights or self.weights)
        raise ValueError(f"unknown strategy {strategy}")

    @cached_property
    def all_recs(self) -> DataFrame:
        parts = [
            self.offline(s).select(F.lit(s).alias("strategy"), "context_id", "product_id", "rank")
            for s in STRATEGY_REASONS
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return self._keep(out, "all_recs")

    @cached_property
    def metrics(self) -> DataFrame:
        return evaluation.ranking_metrics(self.all_recs, self.contexts, self.pop_signal, self.n_products)

    @cached_property
    def coverage(self) -> DataFrame:
        return evaluation.catalog_coverage(self.all_recs, self.n_products)

    @cached_property
    def summary(self) -> DataFrame:
        return evaluation.evaluation_summary(self.metrics, self.coverage)

    def product_table(self, weights: dict[str, float] | None = None, only: DataFrame | None = None) -> DataFrame:
        """Hybrid top five for every product as a one-item cart, or for the products in ``only``."""
        wanted = self.products if only is None else self.products.join(only, "product_id", "left_semi")
        return recommend.recommend_for_products(
            wanted, self.products, self.global_list, self.fbt, self.similarity, weights or self.weights
        )

    def cold_start(self) -> DataFrame:
        from cartrank.functions.exprs import round6

        ctx = recommend.cold_start_context(self.products)
        recs = recommend.recommend_hybrid(
            ctx, self.products, self.global_list, self.fbt, self.similarity, self.weights,
            PRODUCT_LIST_SIZE, CATEGORY_CAP,
        )
        return recs.select("rank", "product_id", round6("score").alias("score"), "contributions")

    # ---- carts
    @cached_property
    def cart_lines(self) -> DataFrame:
        return self._keep(carts.clean_carts(self.t.stored_carts, self.products), "cart_lines")

    @cached_property
    def feed_stock(self) -> DataFrame:
        return catalog.distinct_feed(self.t.product_feed).select(
            F.format_string("prd_%010d", F.col("id")).alias("product_id"), "stock"
        )


def serve(shop: Shop) -> DataFrame:
    """Served recommendations for every stored cart under the five serving strategies."""
    from cartrank.operators import serving

    contexts = shop.t.stored_carts.select("context_id")
    baseline = carts.popularity_baseline(contexts, shop.cart_lines, shop.catalog)
    return serving.serve_for_carts(
        contexts, shop.cart_lines, shop.products, shop.global_list, shop.category_list,
        shop.fbt, shop.similarity, shop.product_table(only=shop.cart_lines), baseline,
    )


def score_configs(shop: Shop, configs: list[tuple[str, bool, dict[str, float]]]) -> DataFrame:
    """The hybrid lists of named weightings, scored and summarised like the evaluation."""
    shared_root(shop.spark)
    weightings = [tuple(float(weights[s]) for s in HYBRID_SIGNALS) for _, _, weights in configs]
    lists = tuning.first_products(shop.hybrid_signals, weightings, OFFLINE_LIST_SIZE, CATEGORY_CAP)
    recs = lists.withColumnRenamed("weighting", "strategy").withColumn("strategy", F.col("strategy").cast("string")).checkpoint()
    numbers = [str(number) for number in range(len(configs))]
    metrics = evaluation.ranking_metrics(recs, shop.contexts, shop.pop_signal, shop.n_products, strategies=numbers)
    coverage = evaluation.catalog_coverage(recs, shop.n_products, strategies=numbers)
    names = F.array(*[F.struct(F.lit(name).alias("config_name"), F.lit(selected).alias("selected")) for name, selected, _ in configs])
    return evaluation.evaluation_summary(metrics, coverage).select(
        names[F.col("strategy").cast("int")].alias("_config"), "k", "customers",
        "precision", "recall", "hit_rate", "mrr", "diversity", "popularity_bias", "catalog_coverage",
    ).select("_config.*", "*").drop("_config")


def score_weights(shop: Shop, name: str, selected: bool, weights: dict[str, float]) -> DataFrame:
    return score_configs(shop, [(name, selected, weights)])


def compare_hybrid_configs(shop: Shop) -> DataFrame:
    """Every named weighting's hybrid list scored and summarised like the evaluation."""
    return score_configs(shop, shop.configs)
