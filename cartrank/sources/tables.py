"""Declared schemas of the shop's raw tables and typed readers.

Schemas are fixed, never inferred: a file whose columns cannot be read as these
types makes the read fail instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("event_date", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENTS.fields]

SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("preferred_categories", T.ArrayType(T.StringType())),
        T.StructField("price_sensitivity", T.DoubleType()),
        T.StructField("activity_level", T.StringType()),
        T.StructField("repeat_purchase_tendency", T.DoubleType()),
    ]
)

PRODUCT_FEED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("name_es", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("description_es", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("discountPercentage", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("stock", T.IntegerType()),
        T.StructField("thumbnail", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("position", T.LongType()),
    ]
)

STORED_CARTS = T.StructType(
    [T.StructField("context_id", T.StringType()), T.StructField("payload", T.StringType())]
)

CART_ACTIONS = T.StructType(
    [
        T.StructField("context_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("delta", T.IntegerType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sort", T.StringType()),
        T.StructField("locale", T.StringType()),
    ]
)

CATEGORY_PREFIXES = T.StructType(
    [T.StructField("category", T.StringType()), T.StructField("prefix", T.StringType())]
)

REASON_TEXTS = T.StructType(
    [
        T.StructField("reason_code", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

HYBRID_WEIGHTS = T.StructType(
    [
        T.StructField("config_name", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("category", T.DoubleType()),
        T.StructField("basket", T.DoubleType()),
        T.StructField("similarity", T.DoubleType()),
        T.StructField("novelty", T.DoubleType()),
        T.StructField("selected", T.BooleanType()),
    ]
)

SCHEMAS = {
    "shop_events": EVENTS,
    "shoppers": SHOPPERS,
    "product_feed": PRODUCT_FEED,
    "stored_carts": STORED_CARTS,
    "cart_actions": CART_ACTIONS,
    "search_requests": SEARCH_REQUESTS,
    "category_prefixes": CATEGORY_PREFIXES,
    "reason_texts": REASON_TEXTS,
    "hybrid_weights": HYBRID_WEIGHTS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` datasets."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet under a declared schema. A declared column that the files lack is an
    error: read as given, it would come back as nulls."""
    missing = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the shop's tables from ``root`` under its declared schema."""
    return read_typed(spark, table_path(root, name), SCHEMAS[name])


class Tables:
    """Lazy access to the shop's tables in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
