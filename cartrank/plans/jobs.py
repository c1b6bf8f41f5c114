"""Jobs that write layers: land, validate, curate, train, evaluate, publish, verify.

Every stage overwrites its own output folder and the next stage reads that written
layer, so a rerun after a stop at any stage rebuilds the same layers (a partial
layer is replaced, never appended to) and lineage is cut at every layer.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrank.functions.exprs import mean_of_micro, micro_units, utc_instant
from cartrank.operators import behavior, catalog, evaluation, insights, learned, models, recommend, tuning, validation
from cartrank.params import (
    BUDGET_PER_PRODUCT,
    CATEGORY_CAP,
    FALLBACK_REASON,
    FILE_BUDGET,
    FIRST_NEW_DAY,
    HYBRID_SIGNALS,
    NEIGHBOURS_PER_PRODUCT,
    OFFLINE_LIST_SIZE,
    SERVED_LIST_SIZE,
    TOTAL_BUDGET,
    TUNING_CUTOFF,
)
from cartrank.plans.event_store import EventStore
from cartrank.plans.model_store import ModelStore
from cartrank.plans.shop import Shop, compare_hybrid_configs, score_weights
from cartrank.sources import artifacts, release
from cartrank.sources.tables import EVENTS, SHOPPERS, read_table, read_typed
from cartrank.sources.weights import selected_weights
from cartrank.sources.workspace import new_run_folder

log = logging.getLogger(__name__)


class Layers:
    """Folder layout of one run under a shared root."""

    def __init__(self, run: str):
        self.run = run

    def path(self, *parts: str) -> str:
        return "/".join([self.run, *parts])


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


# ---------------------------------------------------------------- stages


def land(spark: SparkSession, root: str, layers: Layers) -> DataFrame:
    """Raw layer: events partitioned by event_date (a day in few files, a large day
    split over several tasks), shoppers ordered by customer_id. Returns one row count per landed table."""
    events = read_table(spark, root, "shop_events")
    shoppers = read_table(spark, root, "shoppers")
    _write(events.hint("rebalance", "event_date"), layers.path("raw", "shop_events"), "event_date")
    _write(shoppers.orderBy("customer_id"), layers.path("raw", "shoppers"))
    landed_events = read_typed(spark, layers.path("raw", "shop_events"), EVENTS)
    landed_shoppers = read_typed(spark, layers.path("raw", "shoppers"), SHOPPERS)
    return landed_events.select(F.lit("shop_events").alias("table_name")).unionByName(
        landed_shoppers.select(F.lit("shoppers").alias("table_name"))
    ).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def validate(spark: SparkSession, root: str, layers: Layers, raw_from_layer: bool = False) -> tuple[DataFrame, DataFrame]:
    """Valid layer (partitioned by event_date) and quarantine layer; logs both counts."""
    shop = Shop(spark, root, workspace=layers.path("staging"))
    # Classify once into a written table and split that table: the two layers never
    # re-run the duplicate window.
    if raw_from_layer:
        events = read_typed(spark, layers.path("raw", "shop_events"), EVENTS)
        shoppers = read_typed(spark, layers.path("raw", "shoppers"), SHOPPERS)
        _write(validation.validate_events(events, shop.products, shoppers), layers.path("staging", "classified"))
        written = spark.read.parquet(layers.path("staging", "classified"))
    else:
        written = shop.classified
    _write(validation.valid_events(written).hint("rebalance", "event_date"), layers.path("valid", "events"), "event_date")
    _write(validation.quarantined_events(written), layers.path("valid", "quarantine"))
    valid = read_typed(spark, layers.path("valid", "events"), EVENTS)
    quarantine = spark.read.parquet(layers.path("valid", "quarantine"))
    log.info("valid events: %d, quarantined events: %d", valid.count(), quarantine.count())
    return valid, quarantine


def read_valid(spark: SparkSession, layers: Layers) -> DataFrame:
    return read_typed(spark, layers.path("valid", "events"), EVENTS)


CURATED = ("events", "sessions", "interactions")


def curate(spark: SparkSession, layers: Layers, cutoff: str, outputs: tuple[str, ...] = CURATED) -> dict[str, DataFrame]:
    """Sequenced events, sessions and training interactions from the valid layer
    (``outputs`` names the curated layers to write; all three by default)."""
    valid = read_valid(spark, layers)
    build = {
        "events": lambda: behavior.sequence_events(valid),
        "sessions": lambda: behavior.session_summary(valid),
        "interactions": lambda: behavior.interaction_strength(validation.training_events(valid, cutoff)),
    }
    for name in outputs:
        _write(build[name](), layers.path("curated", name))
    return {n: spark.read.parquet(layers.path("curated", n)) for n in outputs}


MODEL_NAMES = ("popularity", "category_popularity", "frequently_bought_together", "item_similarity")


def train(spark: SparkSession, root: str, layers: Layers, cutoff: str) -> dict[str, DataFrame]:
    """The four models from the written valid layer (holdout events are filtered out
    before any model sees them); each model table is written."""
    shop = Shop(spark, root, cutoff, workspace=layers.path("work"))
    valid = read_valid(spark, layers)
    training = validation.training_events(valid, cutoff)
    inter = spark.read.parquet(layers.path("curated", "interactions"))
    scores = models.popularity_scores(training)
    global_list = models.global_popularity(scores)
    _write(global_list, layers.path("models", "popularity"))
    global_list = spark.read.parquet(layers.path("models", "popularity"))
    _write(models.category_popularity(global_list, shop.products), layers.path("models", "category_popularity"))
    _write(models.frequently_bought_together(models.copurchase_pairs(models.purchase_baskets(training))),
           layers.path("models", "frequently_bought_together"))
    _write(models.item_similarity(models.cosine_pairs(inter, NEIGHBOURS_PER_PRODUCT)), layers.path("models", "item_similarity"))
    return {n: spark.read.parquet(layers.path("models", n)) for n in MODEL_NAMES}


def shop_on_layers(spark: SparkSession, root: str, layers: Layers, cutoff: str) -> Shop:
    """A Shop whose valid events and models are the written layers."""
    shop = Shop(spark, root, cutoff, workspace=layers.path("work"))
    shop.__dict__["valid"] = read_valid(spark, layers)
    stored = {n: spark.read.parquet(layers.path("models", n)) for n in MODEL_NAMES}
    shop.__dict__["global_list"] = stored["popularity"]
    shop.__dict__["category_list"] = stored["category_popularity"]
    shop.__dict__["fbt"] = stored["frequently_bought_together"]
    shop.__dict__["similarity"] = stored["item_similarity"]
    return shop


def evaluate(spark: SparkSession, root: str, layers: Layers, cutoff: str) -> DataFrame:
    """Evaluation tables from the valid layer and stored models: contexts, the
    per-customer metrics, the summary, the segment breakdown and the population."""
    shop = shop_on_layers(spark, root, layers, cutoff)
    # The contexts and every strategy's lists are written by the shop under work/.
    _write(shop.metrics, layers.path("evaluation", "metrics"))
    metrics = spark.read.parquet(layers.path("evaluation", "metrics"))
    _write(evaluation.evaluation_by_segment(metrics), layers.path("evaluation", "by_segment"))
    _write(evaluation.evaluation_population(shop.contexts), layers.path("evaluation", "population"))
    _write(evaluation.evaluation_summary(metrics, shop.coverage), layers.path("evaluation", "summary"))
    _write(compare_hybrid_configs(shop), layers.path("evaluation", "hybrid_configs"))
    _write(shop.product_table(), layers.path("evaluation", "product_hybrid"))
    _write(shop.cold_start(), layers.path("evaluation", "cold_start"))
    return spark.read.parquet(layers.path("evaluation", "summary"))


# ---------------------------------------------------------------- jobs (spark, root)


def _layers(spark: SparkSession, name: str) -> Layers:
    return Layers(new_run_folder(spark, name))


def total_budget(spark: SparkSession, root: str) -> int:
    """Bytes that all artifacts may take: they grow with the catalogue."""
    return max(TOTAL_BUDGET, BUDGET_PER_PRODUCT * catalog.product_dimension(read_table(spark, root, "product_feed")).count())


def land_raw_layer(spark: SparkSession, root: str) -> DataFrame:
    return land(spark, root, _layers(spark, "land"))


def conform_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The storefront catalogue, also exported as JSON with money as text."""
    layers = _layers(spark, "catalog")
    products = Shop(spark, root, workspace=layers.path("work")).catalog
    artifacts.write_artifact(artifacts.catalog_export(products), layers.path("export"), "catalog", ["id"])
    return products


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The conversion funnel over the written valid layer."""
    layers = _layers(spark, "funnel")
    valid, _ = validate(spark, root, layers)
    return insights.session_funnel(valid)


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    """All classified rows, read back from the valid and quarantine layers."""
    valid, quarantine = validate(spark, root, _layers(spark, "validate"))
    return valid.withColumn("quarantine_reason", F.lit(None).cast("string")).unionByName(quarantine)


def sequence_events(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, "curate")
    validate(spark, root, layers)
    return curate(spark, layers, Shop(spark, root).cutoff, ("events",))["events"]


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, "curate")
    validate(spark, root, layers)
    return curate(spark, layers, Shop(spark, root).cutoff, ("sessions",))["sessions"]


def interaction_strength(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, "curate")
    validate(spark, root, layers)
    return curate(spark, layers, Shop(spark, root).cutoff, ("interactions",))["interactions"]


def event_store(shop: Shop, folder: str) -> EventStore:
    return EventStore(shop.spark, folder, shop.products, shop.t.shoppers, shop.cutoff)


def add_event_batch(spark: SparkSession, root: str, first_new_day: str = FIRST_NEW_DAY) -> DataFrame:
    """Layers of the days before ``first_new_day``, brought up to date with the days from then on;
    returns the customer interactions that these changed."""
    layers = _layers(spark, "batches")
    shop = Shop(spark, root, workspace=layers.path("work"))
    store = event_store(shop, layers.path("store"))
    earlier = F.col("event_date") < first_new_day
    store.add(shop.t.shop_events.where(earlier), f"before {first_new_day}")
    return store.changed_interactions(store.add(shop.t.shop_events.where(~earlier), f"from {first_new_day}"))


def model_store(shop: Shop, folder: str) -> ModelStore:
    return ModelStore(shop.spark, folder, shop.products, shop.t.shoppers, shop.weights, shop.cutoff)


def refresh_hybrid_table(spark: SparkSession, root: str, first_new_day: str = FIRST_NEW_DAY) -> DataFrame:
    """Models and hybrid lists of the days before ``first_new_day``, brought up to date with the days from
    then on; returns the products that now recommend other products, or in another order."""
    layers = _layers(spark, "refresh")
    shop = Shop(spark, root, workspace=layers.path("work"))
    store = model_store(shop, layers.path("store"))
    earlier = F.col("event_date") < first_new_day
    store.add(shop.t.shop_events.where(earlier), f"before {first_new_day}")
    return store.changed_lists(store.add(shop.t.shop_events.where(~earlier), f"from {first_new_day}"))


LEARNED = "learned-model"


def recommend_learned(spark: SparkSession, root: str, layers: Layers | None = None) -> DataFrame:
    """Lists of the learned model for every evaluated customer; customers without a positive strength
    get the global popularity list.

    The factors are stored under ``models/``, so later carts need no training, and the mean recall at 10
    beside that of global popularity under ``evaluation/learned_recall``.
    """
    layers = layers or _layers(spark, "learned")
    shop = Shop(spark, root, workspace=layers.path("work"))

    def keep(df: DataFrame, name: str) -> DataFrame:
        _write(df, layers.path("models", "learned", name))
        return spark.read.parquet(layers.path("models", "learned", name))

    customers, products = learned.fit_factors(shop.interactions, keep)
    found = learned.recommend_learned(shop.contexts, customers, products, shop.products, keep)
    popular = keep(shop.offline("global-popularity"), "popular")
    unknown = popular.join(customers, popular["context_id"] == customers["customer_id"], "left_anti")
    columns = ["context_id", "product_id", "score", "rank"]
    lists = keep(
        found.select(*columns, F.lit("learned_model").alias("reason_code")).unionByName(
            unknown.select(*columns, F.lit(FALLBACK_REASON).alias("reason_code"))
        ),
        "lists",
    )
    both = lists.select(F.lit(LEARNED).alias("strategy"), *columns).unionByName(
        popular.select(F.lit("global-popularity").alias("strategy"), *columns)
    )
    metrics = evaluation.ranking_metrics(
        both, shop.contexts, shop.pop_signal, shop.n_products, [OFFLINE_LIST_SIZE], [LEARNED, "global-popularity"]
    )
    _write(metrics.groupBy("strategy").agg(F.avg("recall").alias("recall")), layers.path("evaluation", "learned_recall"))
    return lists


#: The grid of weightings has steps of one quarter.
WEIGHT_STEPS = 4


def tune_hybrid_weights(spark: SparkSession, root: str, layers: Layers | None = None) -> DataFrame:
    """Mean recall of every weighting on the last week before the cutoff, with the best one marked.

    Models and carts are those of the time before that week, and nothing from the cutoff on is read. The
    chosen weighting is stored as ``models/hybrid_weights``, in the columns of the weights table, and its
    score on the purchases from the cutoff on as ``evaluation/tuned_weights``.
    """
    layers = layers or _layers(spark, "tuning")
    shop = Shop(spark, root, workspace=layers.path("work"))
    past = Shop(spark, root, TUNING_CUTOFF, workspace=layers.path("past"))
    past.products = shop.products
    past.valid = shop.valid.where(F.col("event_timestamp") < utc_instant(shop.cutoff))

    given = [tuple(weights[s] for s in HYBRID_SIGNALS) for _, _, weights in shop.configs]
    weightings = list(dict.fromkeys([*tuning.weight_grid(WEIGHT_STEPS), *given]))
    signals = recommend.hybrid_signals(
        past.contexts, past.products, past.global_list, past.fbt, past.similarity, SERVED_LIST_SIZE, CATEGORY_CAP
    )
    lists = tuning.first_products(signals, weightings, SERVED_LIST_SIZE, CATEGORY_CAP)
    names = [str(number) for number in range(len(weightings))]
    metrics = evaluation.ranking_metrics(
        lists.withColumn("strategy", F.col("weighting").cast("string")),
        past.contexts, past.pop_signal, past.n_products, [SERVED_LIST_SIZE], names,
    )
    recalls = metrics.groupBy("strategy").agg(F.count(F.lit(1)).alias("customers"), mean_of_micro(micro_units("recall")).alias("recall"))
    columns = ", ".join(f"{s} double" for s in HYBRID_SIGNALS)
    table = spark.createDataFrame([(n, *w) for n, w in zip(names, weightings, strict=True)], f"strategy string, {columns}")
    scored = table.join(recalls, "strategy", "left").select(
        *HYBRID_SIGNALS, F.coalesce("customers", F.lit(0)).alias("customers"), F.coalesce("recall", F.lit(0.0)).alias("recall")
    )
    _write(tuning.choose_weights(scored), layers.path("evaluation", "weightings"))
    result = spark.read.parquet(layers.path("evaluation", "weightings"))

    best = result.where("chosen").select(F.lit("tuned").alias("config_name"), F.lit(True).alias("selected"), *HYBRID_SIGNALS)
    _write(best, layers.path("models", "hybrid_weights"))
    chosen = selected_weights(spark.read.parquet(layers.path("models", "hybrid_weights")))
    _write(score_weights(shop, "tuned", True, chosen), layers.path("evaluation", "tuned_weights"))
    return result


def train_models(spark: SparkSession, root: str) -> DataFrame:
    from cartrank.operators.serving import union_models

    layers = _layers(spark, "train")
    cutoff = Shop(spark, root).cutoff
    validate(spark, root, layers)
    curate(spark, layers, cutoff, ("interactions",))
    m = train(spark, root, layers, cutoff)
    return union_models(m["popularity"], m["category_popularity"], m["frequently_bought_together"], m["item_similarity"])


def evaluate_strategies(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, "evaluate")
    cutoff = Shop(spark, root).cutoff
    validate(spark, root, layers)
    curate(spark, layers, cutoff, ("interactions",))
    train(spark, root, layers, cutoff)
    return evaluate(spark, root, layers, cutoff)


def _run_all(spark: SparkSession, root: str, layers: Layers, cutoff: str) -> None:
    land(spark, root, layers)
    validate(spark, root, layers, raw_from_layer=True)
    curate(spark, layers, cutoff)
    train(spark, root, layers, cutoff)
    evaluate(spark, root, layers, cutoff)


def run_recommendation_job(
    spark: SparkSession, root: str, layers: Layers | None = None,
    file_budget: int = FILE_BUDGET, all_files_budget: int | None = None,
) -> DataFrame:
    """Land, validate, sessionize, train, evaluate, publish and verify; returns the
    quality report written by the run. Raises if verification finds a violation.

    ``layers`` names the run's folder. A run that was stopped is started again with the
    same folder and replaces its layers; without one, every call gets a new folder."""
    layers = layers or _layers(spark, "job")
    cutoff = Shop(spark, root).cutoff
    _run_all(spark, root, layers, cutoff)
    report = quality_report_from_layers(spark, layers)
    _write(report, layers.path("evaluation", "quality_report"))
    published = artifacts.publish_all(spark, root, layers, file_budget=file_budget)
    violations = artifacts.verify(spark, published, file_budget, all_files_budget or total_budget(spark, root))
    if violations.limit(1).count() > 0:
        raise RuntimeError("published artifacts failed verification")
    return spark.read.parquet(layers.path("evaluation", "quality_report"))


def quality_report_from_layers(spark: SparkSession, layers: Layers) -> DataFrame:
    raw = read_typed(spark, layers.path("raw", "shop_events"), EVENTS)
    shoppers = read_typed(spark, layers.path("raw", "shoppers"), SHOPPERS)
    valid = read_valid(spark, layers).withColumn("quarantine_reason", F.lit(None).cast("string"))
    quarantine = spark.read.parquet(layers.path("valid", "quarantine"))
    classified = valid.unionByName(quarantine)
    return behavior.quality_report(
        shoppers, raw, classified,
        spark.read.parquet(layers.path("curated", "sessions")),
        spark.read.parquet(layers.path("curated", "interactions")),
    )


def _published(spark: SparkSession, root: str) -> artifacts.Published:
    layers = _layers(spark, "publish")
    cutoff = Shop(spark, root).cutoff
    _run_all(spark, root, layers, cutoff)
    _write(quality_report_from_layers(spark, layers), layers.path("evaluation", "quality_report"))
    return artifacts.publish_all(spark, root, layers)


def publish_artifacts(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root).counts


def artifact_manifest(spark: SparkSession, root: str) -> DataFrame:
    return artifacts.read_manifest(spark, _published(spark, root))


def verify_artifacts(spark: SparkSession, root: str) -> DataFrame:
    return artifacts.verify(spark, _published(spark, root))


def load_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """The published models, once the catalogue that they refer to has been loaded as well.

    Products that the catalogue lacks can't be shown, so their rows are left out."""
    folder = _published(spark, root).canonical
    known = artifacts.load_catalog(spark, folder).select(F.col("id").alias("offered"))
    rows = artifacts.load_models(spark, folder).withColumn("offered", F.coalesce("candidate_id", "product_id"))
    return rows.join(known, "offered", "left_semi").drop("offered")


def release_storefront(spark: SparkSession, root: str, layers: Layers | None = None) -> DataFrame:
    """Releases the catalogue and the models, and returns the release as the storefront loads it."""
    layers = layers or _layers(spark, "release")
    shop = Shop(spark, root, workspace=layers.path("work"))
    lists = {
        "popularity": shop.global_list, "category-popularity": shop.category_list,
        "frequently-bought-together": shop.fbt, "item-similarity": shop.similarity, "hybrid": shop.product_table(),
    }
    release.publish(shop.conformed, lists, layers.path("release"), f"cutoff-{shop.cutoff[:10]}")
    return release.load(spark, layers.path("release"))


__all__ = [
    "conform_catalog", "land_raw_layer", "session_funnel", "validate_events", "sequence_events", "session_summary",
    "interaction_strength", "add_event_batch", "refresh_hybrid_table", "recommend_learned", "tune_hybrid_weights", "train_models",
    "evaluate_strategies", "run_recommendation_job", "publish_artifacts", "artifact_manifest", "verify_artifacts",
    "load_artifacts", "release_storefront",
]
