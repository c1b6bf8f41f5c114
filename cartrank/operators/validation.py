"""Event validation: classify every raw event and split the valid and quarantined layers.

One shuffle on event_id numbers the copies of each event; the product and customer
checks are left joins against distinct key sets. Spark broadcasts a key set when its
size statistics are under the broadcast threshold (checked again at run time by
adaptive execution); beyond it the join is a sort-merge join whose hot product or
customer partitions adaptive skew handling splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartrank.functions.exprs import utc_day, utc_instant
from cartrank.params import CUTOFF, EVENT_TYPES
from cartrank.sources.tables import EVENT_COLUMNS

REASONS = (
    "invalid_event_type",
    "invalid_quantity",
    "invalid_price",
    "missing_product",
    "missing_customer",
    "duplicate_event_id",
    "missing_required_field",
)
REQUIRED = ("event_type", "event_timestamp", "session_id", "quantity", "unit_price", "channel", "device_type")


def rank_duplicates(events: DataFrame) -> DataFrame:
    """Number the copies of each event_id: by time, then session, then the other
    columns in table order, nulls first. Only copy 1 can be valid."""
    tie = [c for c in EVENT_COLUMNS if c not in ("event_id", "event_timestamp", "session_id")]
    # Ids begin alike, so rows sort much faster by a hash of the id first.
    w = Window.partitionBy(F.xxhash64("event_id"), "event_id").orderBy(
        *[F.col(c).asc_nulls_first() for c in ["event_timestamp", "session_id", *tie]]
    )
    return events.withColumn("_copy", F.row_number().over(w))


def flag_references(events: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Add ``_known_product`` and ``_known_customer``; a null key counts as missing."""
    product_keys = products.select(F.col("product_id").alias("_pk")).distinct()
    customer_keys = shoppers.select(F.col("customer_id").alias("_ck")).distinct()
    return (
        events.join(product_keys, F.col("product_id") == F.col("_pk"), "left")
        .join(customer_keys, F.col("customer_id") == F.col("_ck"), "left")
        .withColumn("_known_product", F.col("_pk").isNotNull())
        .withColumn("_known_customer", F.col("_ck").isNotNull())
        .drop("_pk", "_ck")
    )


def quarantine_reason() -> F.Column:
    """The first failing check, or null for a valid event."""
    missing = None
    for c in REQUIRED:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    return (
        F.when(F.col("event_type").isNotNull() & ~F.col("event_type").isin(*EVENT_TYPES), "invalid_event_type")
        .when(F.col("quantity") < 0, "invalid_quantity")
        .when(F.col("unit_price") < 0, "invalid_price")
        .when(~F.col("_known_product"), "missing_product")
        .when(~F.col("_known_customer"), "missing_customer")
        .when(F.col("_copy") > 1, "duplicate_event_id")
        .when(missing, "missing_required_field")
    )


def validate_events(events: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every input row with the 11 event columns and its quarantine_reason (null when valid)."""
    ranked = rank_duplicates(events.select(*EVENT_COLUMNS))
    flagged = flag_references(ranked, products, shoppers)
    return flagged.select(*EVENT_COLUMNS, quarantine_reason().alias("quarantine_reason"))


def valid_events(classified: DataFrame) -> DataFrame:
    """The valid layer: rows without a reason, with the original 11 columns."""
    return classified.where(F.col("quarantine_reason").isNull()).select(*EVENT_COLUMNS)


def quarantined_events(classified: DataFrame) -> DataFrame:
    """The quarantine layer: rows with a reason, all 12 columns."""
    return classified.where(F.col("quarantine_reason").isNotNull())


def quarantine_reason_counts(classified: DataFrame) -> DataFrame:
    return (
        classified.where(F.col("quarantine_reason").isNotNull())
        .groupBy("quarantine_reason")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def temporal_split(valid: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """event_id and 'training' (before the cutoff) or 'holdout' (at or after it)."""
    return valid.select(
        "event_id",
        F.when(F.col("event_timestamp") < utc_instant(cutoff), "training").otherwise("holdout").alias("split"),
    )


def training_events(valid: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Valid events strictly before the cutoff.

    event_date is the UTC day of event_timestamp for every valid event, so a bound
    on it is added: on a layer partitioned by event_date it prunes whole days.
    """
    cutoff_day = F.lit(utc_day(cutoff))
    return valid.where((F.col("event_date") <= cutoff_day) & (F.col("event_timestamp") < utc_instant(cutoff)))
