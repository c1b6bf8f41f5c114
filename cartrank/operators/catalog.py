"""Catalogue operators: the product dimension, the storefront catalogue, its contract
checks, duplicates and facets.

The feed may repeat a product as an exact copy, so every operator first keeps one
row per feed id. De-duplication is a hash aggregate on the id: partial
aggregation collapses the copies map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartrank.functions.exprs import product_key


def distinct_feed(feed: DataFrame) -> DataFrame:
    """One row per feed id; repeated feed rows are identical copies."""
    return feed.dropDuplicates(["id"])


def product_dimension(feed: DataFrame) -> DataFrame:
    """product_id, category as stored, price and the stock flag, one row per product."""
    return distinct_feed(feed).select(
        product_key("id").alias("product_id"),
        F.col("category"),
        F.col("price").cast("double").alias("price"),
        (F.col("stock") > 0).alias("in_stock"),
    )


def _exact_decimal(c):
    # A double's shortest decimal text, exactly, so rounding sees 2.675 as 2.675.
    return F.col(c).cast("decimal(38,18)")


def conform_catalog(feed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Storefront catalogue from the supplier feed.

    SKU is the category's prefix, a dash and the id padded to at least 4 digits
    (null when the category has no prefix). Money is decimal(12,2), rounded half
    to even; the original price is derived from the discount and kept only when it
    exceeds the price. Popularity counts down from 100 by feed position, floored
    at 0.
    """
    products = distinct_feed(feed)
    prefix_table = prefixes.select("category", "prefix").dropDuplicates(["category"])
    joined = products.join(prefix_table, "category", "left")
    price = F.bround(_exact_decimal("price"), 2).cast("decimal(12,2)")
    discount = F.col("discountPercentage").cast("decimal(12,6)")
    factor = F.lit(1).cast("decimal(1,0)") - discount / F.lit(100).cast("decimal(3,0)")
    original = F.when(
        discount.isNotNull() & (factor > 0),
        F.bround(price / factor, 2).cast("decimal(12,2)"),
    )
    return joined.select(
        product_key("id").alias("id"),
        F.when(
            F.col("prefix").isNotNull(),
            F.concat(F.col("prefix"), F.lit("-"), F.format_string("%04d", F.col("id"))),
        ).alias("sku"),
        F.struct(F.col("title").alias("en"), F.col("name_es").alias("es")).alias("name"),
        F.struct(F.col("description").alias("en"), F.col("description_es").alias("es")).alias("description"),
        F.col("category"),
        F.try_element_at(F.col("tags"), F.lit(1)).alias("subcategory"),
        price.alias("price"),
        F.when(original > price, original).cast("decimal(12,2)").alias("original_price"),
        (F.col("stock") > 0).alias("in_stock"),
        F.col("stock").alias("inventory_quantity"),
        F.col("rating"),
        F.lit(3).alias("review_count"),
        F.col("thumbnail").alias("image_url"),
        F.col("tags"),
        F.greatest(F.lit(0), F.lit(100) - F.col("position")).cast("int").alias("popularity_score"),
        # Kept for checks that look at the feed's own value; dropped by callers.
        F.col("price").alias("_feed_price"),
    )


def catalog(feed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """conform_catalog without the helper column."""
    return conform_catalog(feed, prefixes).drop("_feed_price")


def _blank(text_struct: str):
    en, es = F.col(f"{text_struct}.en"), F.col(f"{text_struct}.es")
    return en.isNull() | (F.length(en) == 0) | es.isNull() | (F.length(es) == 0)


def catalog_violations(conformed: DataFrame) -> DataFrame:
    """One row per product and broken contract rule; valid products give none.

    ``conformed`` is conform_catalog's output, with the feed price column.
    """
    feed_price = _exact_decimal("_feed_price")
    rules = [
        ("id_format", ~F.col("id").rlike(r"^prd_[a-z0-9_]+$")),
        ("sku_format", F.col("sku").isNull() | ~F.col("sku").rlike(r"^[A-Z]{3}-[0-9]{4,}$")),
        ("name_blank", _blank("name")),
        ("description_blank", _blank("description")),
        ("price_not_positive", F.col("price") <= 0),
        ("price_precision", feed_price != F.bround(feed_price, 2)),
        ("original_price_not_above", F.col("original_price").isNotNull() & (F.col("original_price") <= F.col("price"))),
        ("inventory_negative", F.col("inventory_quantity") < 0),
        ("rating_range", F.col("rating").isNull() | (F.col("rating") < 0) | (F.col("rating") > 5)),
        ("popularity_range", (F.col("popularity_score") < 0) | (F.col("popularity_score") > 100)),
        ("stock_flag_mismatch", F.col("in_stock") != (F.col("inventory_quantity") > 0)),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return conformed.select("id", F.explode(F.array_compact(broken)).alias("rule"))


def duplicate_products(feed: DataFrame) -> DataFrame:
    """Feed ids carried by more than one row, with the number of rows."""
    return feed.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def category_facets(products: DataFrame) -> DataFrame:
    """Distinct categories exactly as stored, with their 1-based place in binary order.

    The distinct set is reduced before the ordering window, so the single window
    partition holds one row per category, not per product.
    """
    cats = products.select("category").where(F.col("category").isNotNull()).distinct()
    w = Window.orderBy(F.col("category"))
    return cats.select("category", F.row_number().over(w).cast("int").alias("position"))
