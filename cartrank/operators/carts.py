"""Shopping carts: parse stored browser carts, replay logged button presses, totals and
the static-popularity fallback list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartrank.params import SERVED_LIST_SIZE

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def clean_carts(raw_carts: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines (context_id, product_id, quantity) from JSON payloads.

    A null, unparsable or non-object payload is an empty cart. For a key given twice
    the last value counts. A line is kept when its value is a JSON number with a
    whole value above 0 and its key is a known product id. The JSON is parsed with
    Spark's variant parser, so the work stays in generated code.
    """
    spark = raw_carts.sparkSession
    # Duplicate keys resolve to their last value instead of failing the parse.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = raw_carts.select("context_id", F.try_parse_json("payload").alias("v")).where(
        F.schema_of_variant("v").startswith("OBJECT")
    )
    entries = parsed.lateralJoin(spark.tvf.variant_explode(F.col("v").outer())).select(
        "context_id", F.col("key").alias("product_id"), F.col("value")
    )
    vtype = F.schema_of_variant("value")
    is_number = F.lit(False)
    for t in _NUMBER_TYPES:
        is_number = is_number | vtype.startswith(t)
    as_double = F.try_variant_get("value", "$", "double")
    # Decimals are judged by their digits: a cast to fewer places would round them.
    digits = F.try_variant_get("value", "$", "string")
    whole = F.when(
        vtype.startswith("DOUBLE") | vtype.startswith("FLOAT"), as_double == F.floor(as_double)
    ).otherwise(digits.rlike(r"^\d+(\.0*)?$"))
    quantity = F.try_variant_get("value", "$", "bigint")
    lines = entries.where(is_number & whole & (quantity > 0)).select(
        "context_id", "product_id", quantity.alias("quantity")
    )
    known = products.select("product_id")
    return lines.join(known, "product_id", "left_semi").select(
        "context_id", "product_id", "quantity"
    )


def cart_totals(raw_carts: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per stored cart: items (sum of quantities) and total (price x quantity, exact
    decimal); empty carts report 0 and 0.00."""
    priced = lines.join(catalog.select(F.col("id").alias("product_id"), "price"), "product_id")
    sums = priced.groupBy("context_id").agg(
        F.sum("quantity").alias("items"),
        F.sum(F.col("price") * F.col("quantity").cast("decimal(20,0)")).alias("total"),
    )
    # Lines of unknown products never reach here: clean_carts keeps known ids only.
    return raw_carts.select("context_id").join(sums, "context_id", "left").select(
        "context_id",
        F.coalesce(F.col("items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.col("total"), F.lit(0)).cast("decimal(22,2)").alias("total"),
    )


def popularity_baseline(
    contexts: DataFrame, lines: DataFrame, catalog: DataFrame, k: int = SERVED_LIST_SIZE
) -> DataFrame:
    """First k in-stock products not in the cart by static popularity (ties by id), per context.

    A cart of m items can hide at most m of the list's first k + m entries. The list is cut at the
    largest cart's k + m, so it fits into one array, of which every context takes its share.
    """
    carts = lines.groupBy("context_id").agg(F.count(F.lit(1)).alias("_m"))
    longest = k + carts.agg(F.coalesce(F.max("_m"), F.lit(0))).first()[0]
    order = [F.col("popularity_score").desc(), F.col("product_id").asc()]
    first = catalog.where(F.col("in_stock")).select(F.col("id").alias("product_id"), "popularity_score").orderBy(*order).limit(longest)
    numbered = first.select("product_id", F.row_number().over(Window.orderBy(*order)).alias("slot"))
    leaders = numbered.agg(F.array_sort(F.collect_list(F.struct("slot", "product_id")))).scalar()
    share = F.slice(leaders, F.lit(1), (F.lit(k) + F.coalesce("_m", F.lit(0))).cast("int"))
    offered = contexts.select("context_id").join(carts, "context_id", "left").select("context_id", F.inline(share))
    left = offered.join(lines.select("context_id", "product_id"), ["context_id", "product_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("context_id").orderBy("slot")).cast("int")
    return left.withColumn("rank", rank).where(F.col("rank") <= k).select("context_id", "product_id", "rank")


def dedupe_actions(actions: DataFrame) -> DataFrame:
    """Rows equal in (context_id, seq) are copies: keep one."""
    return actions.dropDuplicates(["context_id", "seq"])


def _compose(f, g):
    """Clamp-add step g applied after f. Each step maps q to clamp(q + d, lo, hi);
    such steps are closed under composition, so a cart's fold can be combined in
    any grouping (associative), which lets long histories be folded in parallel."""
    d = f["d"] + g["d"]
    lo = F.least(F.greatest(f["lo"] + g["d"], g["lo"]), g["hi"])
    hi = F.least(F.greatest(f["hi"] + g["d"], g["lo"]), g["hi"])
    return F.struct(d.alias("d"), lo.alias("lo"), hi.alias("hi"))


def _identity() -> F.Column:
    return F.struct(
        F.lit(0).cast("long").alias("d"),
        F.lit(-(2**62)).cast("long").alias("lo"),
        F.lit(2**62).cast("long").alias("hi"),
    )


def replay_carts(actions: DataFrame, feed_stock: DataFrame, chunk: int = 4096) -> DataFrame:
    """Final cart lines from logged button presses, folded in seq order per cart.

    'change' clamps q + delta to [0, stock] at every step (known, in-stock products
    with a product and delta only); 'remove' zeroes a product; 'reset' empties the
    cart, so only actions after a cart's last reset count. Each action is a clamp-add
    step; steps are combined first within runs of ``chunk`` sequence numbers and
    then across runs, so no single group holds a very long history.
    ``feed_stock`` has product_id and stock.
    """
    acts = dedupe_actions(actions)
    resets = acts.where(F.col("action") == "reset").groupBy("context_id").agg(F.max("seq").alias("_reset"))
    stock = feed_stock.where(F.col("stock") > 0).select("product_id", F.col("stock").cast("long").alias("_stock"))
    steps = (
        acts.where(F.col("product_id").isNotNull() & F.col("action").isin("change", "remove"))
        .join(resets, "context_id", "left")
        .where(F.col("_reset").isNull() | (F.col("seq") > F.col("_reset")))
        .join(stock, "product_id")
        .where((F.col("action") == "remove") | F.col("delta").isNotNull())
        .select(
            "context_id",
            "product_id",
            "seq",
            F.when(
                F.col("action") == "change",
                F.struct(
                    F.col("delta").cast("long").alias("d"), F.lit(0).cast("long").alias("lo"), F.col("_stock").alias("hi")
                ),
            )
            .otherwise(
                F.struct(F.lit(0).cast("long").alias("d"), F.lit(0).cast("long").alias("lo"), F.lit(0).cast("long").alias("hi"))
            )
            .alias("f"),
        )
    )
    runs = steps.groupBy("context_id", "product_id", F.floor(F.col("seq") / chunk).alias("run")).agg(
        _fold_sorted_by("seq", "f").alias("f")
    )
    whole = runs.groupBy("context_id", "product_id").agg(_fold_sorted_by("run", "f").alias("f"))
    q = F.least(F.greatest(F.col("f.d"), F.col("f.lo")), F.col("f.hi"))
    return whole.select("context_id", "product_id", q.cast("int").alias("quantity")).where(F.col("quantity") > 0)


def _fold_sorted_by(order: str, step: str) -> F.Column:
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order).alias("k"), F.col(step).alias("f"))))
    return F.aggregate(ordered, _identity(), lambda acc, x: _compose(acc, x["f"]))
