"""Storefront releases: the catalogue and the five models that recommendations are served from.

The storefront refuses a catalogue in which any product breaks the catalogue contract, so such products are
held back and written apart with the rules they break. A release counts once its marker is written, which is
last and holds the number of records of every file set, so a half-written release is never loaded.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartrank.operators.catalog import catalog_violations
from cartrank.operators.models import nest_neighbors
from cartrank.params import DEFAULT_SEED
from cartrank.sources import artifacts

log = logging.getLogger(__name__)

MARKER = "name string, records long"


class InvalidCatalog(ValueError):
    """The released catalogue is missing, unreadable or breaks its contract."""


def publish(conformed: DataFrame, lists: dict[str, DataFrame], folder: str, version: str, seed: int = DEFAULT_SEED) -> None:
    """Writes a release of ``conformed`` (with the feed's own price) and the model tables in ``lists``.

    Models don't offer products that are held back; their other ranks stay as they are.
    """
    spark = conformed.sparkSession
    broken = catalog_violations(conformed)
    broken.groupBy("id").agg(F.array_sort(F.collect_list("rule")).alias("rules")).write.mode("overwrite").json(f"{folder}/held-back")
    held = spark.read.schema("id string, rules array<string>").json(f"{folder}/held-back").select("id")
    released = conformed.drop("_feed_price").join(held, "id", "left_anti")

    def offered(name: str, *columns: str) -> DataFrame:
        rows = lists[name]
        for column in columns:
            rows = rows.join(held, rows[column] == held["id"], "left_anti")
        return rows

    nested = lambda name: nest_neighbors(offered(name, "product_id", "candidate_id"), name).drop("model")
    tables = {
        "popularity": (offered("popularity", "product_id"), ["rank"]),
        "category-popularity": (offered("category-popularity", "product_id"), ["category", "rank"]),
        "frequently-bought-together": (nested("frequently-bought-together"), ["product_id"]),
        "item-similarity": (nested("item-similarity"), ["product_id"]),
        "hybrid-recommendations": (offered("hybrid", "product_id", "recommended_id"), ["product_id", "rank"]),
    }
    artifacts.write_artifact(artifacts.catalog_export(released), folder, "catalog", ["id"])
    for name, (rows, keys) in tables.items():
        artifacts.write_artifact(artifacts.stamp(rows, version, seed), folder, name, keys)
    counts = [(name, spark.read.text(f"{folder}/{name}").count()) for name in ["catalog", *tables]]
    spark.createDataFrame(counts, MARKER).coalesce(1).write.mode("overwrite").json(f"{folder}/released")


def _records(spark: SparkSession, folder: str) -> dict[str, int]:
    return {r["name"]: r["records"] for r in spark.read.schema(MARKER).json(f"{folder}/released").collect()}


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The released catalogue; raises ``InvalidCatalog`` unless it is whole and keeps every rule."""
    try:
        expected = _records(spark, folder)["catalog"]
        products = artifacts.load_catalog(spark, folder)
        broken = catalog_violations(products.withColumn("_feed_price", F.col("price").cast("double"))).count()
        found = products.count()
    except (*artifacts.UNREADABLE, KeyError, ValueError) as error:
        raise InvalidCatalog(f"the catalogue in {folder} can't be read") from error
    if broken or found != expected:
        raise InvalidCatalog(f"the catalogue in {folder} has {found} of {expected} products and breaks {broken} rules")
    return products


def load_models(spark: SparkSession, folder: str) -> DataFrame:
    """All five models as one table, or no rows at all if any of them is damaged."""
    models = artifacts.load_models(spark, folder)
    expected = _records(spark, folder)
    try:
        whole = all(spark.read.text(f"{folder}/{name}").count() == expected[name] for name in expected if name != "catalog")
    except artifacts.UNREADABLE:
        whole = False
    if not whole:
        log.warning("a model in %s is incomplete, all five count as empty", folder)
    return models.where(F.lit(whole))


def load(spark: SparkSession, folder: str) -> DataFrame:
    """Every released product with what the storefront shows: names, price, stock and its hybrid list."""
    products = load_catalog(spark, folder)
    lists = load_models(spark, folder).where("model = 'hybrid'").groupBy("product_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "candidate_id"))), lambda x: x["candidate_id"]).alias("recommended")
    )
    return products.withColumnRenamed("id", "product_id").join(lists, "product_id", "left").select(
        "product_id", "sku", F.col("name.en").alias("name_en"), F.col("name.es").alias("name_es"), "price", "in_stock",
        F.coalesce("recommended", F.array().cast("array<string>")).alias("recommended"),
    )
