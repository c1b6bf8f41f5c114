"""Mixing sources to target weights, with DataFrame functions only.

Each source is cut into blocks of documents. How many of its blocks the mix takes follows from its
target; a splitting tree then deals these quotas out to the output shards, halving the shards at
each level by exact hypergeometric draws. Every source's blocks, in random order, fill its places.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartrank.llm.common import Stages, read

WEIGHTS = (5, 2, 1)
#: Words of the mix, as a share of all words, and the most that it may repeat a source.
MIX_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 250_000
BLOCKS_PER_SHARD = 64
SEED = 11
#: Rounds in which a block that is taken in part is filled with documents that still fit.
FILL_ROUNDS = 4


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: float) -> DataFrame:
    """Per source its place in code point order (null last), size and target, in words.

    A target is the source's weight times a common level, but at most ``repeats`` times its size.
    Sources in order of the level at which they reach that limit: the level that spends the whole
    mix is the highest one found when all sources before are full.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = totals.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    placed = placed.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    ).withColumn("limit", F.col("source_size") * float(repeats))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = placed.withColumn("level", (F.sum("source_size").over(everything) * float(share) - full) / open_weight)
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "place", "source_size", target.alias("target"))


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` blocks out of ``total`` are among the ``marked``, by the inverse of the
    distribution function. Values beyond eight standard deviations and eight more are left out."""
    n, k, m = drawn.cast("double"), marked.cast("double"), total.cast("double")
    mode = F.floor((n + 1) * (k + 1) / (m + 2))
    spread = F.sqrt(F.greatest(n * k / m * (1 - k / m) * (m - n) / F.greatest(m - 1, F.lit(1.0)), F.lit(0.0)))
    reach = F.ceil(8 * spread + 8)
    least = F.greatest(F.lit(0).cast("long"), drawn + marked - total, mode - reach)
    most = F.least(drawn, marked, mode + reach)

    def draw(bounds: Column) -> Column:
        low, high = bounds["low"], bounds["high"]
        steps = F.when(high > low, F.sequence(low + 1, high)).otherwise(F.array().cast("array<long>"))

        def grow(state: Column, x: Column) -> Column:
            return state["w"] * (k - x + 1) * (n - x + 1) / (x * (m - k - n + x))

        weight = F.aggregate(
            steps,
            F.struct(F.lit(1.0).alias("w"), F.lit(1.0).alias("sum")),
            lambda s, x: F.struct(grow(s, x).alias("w"), (s["sum"] + grow(s, x)).alias("sum")),
            lambda s: s["sum"],
        )
        return _let(
            uniform * weight,
            lambda mark: F.aggregate(
                steps,
                F.struct(F.lit(1.0).alias("w"), F.lit(1.0).alias("sum"), low.alias("x")),
                lambda s, x: F.struct(
                    grow(s, x).alias("w"), (s["sum"] + grow(s, x)).alias("sum"),
                    F.when(s["sum"] <= mark, x).otherwise(s["x"]).alias("x"),
                ),
                lambda s: s["x"],
            ),
        )

    some = F.struct(least.alias("low"), most.alias("high"))
    return F.when((marked == 0) | (drawn == 0), F.lit(0).cast("long")).when(drawn == total, marked).otherwise(_let(some, draw))


def split_quotas(quotas: DataFrame, levels: int, seed: int = SEED) -> DataFrame:
    """Deals the sources' block counts (one row, array ``quotas``) out to ``2**levels`` shards.

    Each node of the tree halves its blocks: source by source, the left half's share is drawn given
    what the sources before took. Shards differ by a block at most, and sources add up exactly.
    """
    def take_at(level: int):
        def take(s: Column, place: Column) -> Column:
            marked = F.get("quotas", place)
            uniform = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "shard", place), F.lit(1 << 52)) / float(1 << 52)
            return _let(hypergeometric(s["total"], marked, s["draw"], uniform), lambda x: F.struct(
                (s["draw"] - x).alias("draw"),
                (s["total"] - marked).alias("total"),
                F.concat(s["left"], F.array(x)).alias("left"),
            ))

        return take

    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), "quotas")
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, x: a + x)
    start = _let(total, lambda t: F.struct(
        F.floor(t / 2).alias("draw"), t.alias("total"), F.array().cast("array<long>").alias("left")
    ))
    for level in range(levels):
        places = F.sequence(F.lit(0), F.size("quotas") - 1)
        halves = nodes.withColumn("left", F.aggregate(places, start, take_at(level), lambda s: s["left"]))
        both = F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("quotas")),
            F.struct(
                (F.col("shard") * 2 + 1).alias("shard"), F.zip_with("quotas", "left", lambda q, x: q - x).alias("quotas")
            ),
        )
        nodes = halves.select(F.explode(both).alias("half")).select("half.*")
    return nodes


def _fill(docs: DataFrame, order: Column) -> DataFrame:
    """Documents of one block per source that fit into the source's remaining words (``gap``)."""
    mine = Window.partitionBy("place")
    chosen = docs.withColumn("chosen", F.lit(False)).withColumn("order", order)
    for _ in range(FILL_ROUNDS):
        fits = ~F.col("chosen") & (F.col("size") <= F.col("gap"))
        run = F.sum(F.when(fits, F.col("size")).otherwise(0)).over(mine.orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
        chosen = chosen.withColumn("new", fits & (run <= F.col("gap")))
        used = F.sum(F.when(F.col("new"), F.col("size")).otherwise(0)).over(mine)
        chosen = chosen.withColumn("gap", F.col("gap") - used).withColumn("chosen", F.col("chosen") | F.col("new"))
    return chosen.where("chosen")


def _fill_gaps(stages: Stages, rest: DataFrame, gaps: DataFrame, order: Column) -> DataFrame:
    """Documents of ``rest`` that fill each source's ``gap``, from its block number ``first`` on.

    What a block leaves open, because its other documents are too long, goes over to the next ones,
    until the gap is closed or no later block has a document that fits.
    """
    columns, filled = ["doc_id", "place", "at", "size"], rest.limit(0)
    upto = Window.partitionBy("place").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    number = 0
    while not gaps.isEmpty():
        near = rest.join(gaps, "place").where("at >= first and size <= gap")
        blocks = near.groupBy("place", "at", "gap").agg(F.sum("size").alias("words"))
        room = F.col("gap") - F.coalesce(F.sum("words").over(upto), F.lit(0))
        blocks = stages.keep(blocks.select("place", "at", "words", room.alias("room")).where("room > 0"), f"room-{number}")
        near = near.select(*columns).join(blocks, ["place", "at"])
        part = _fill(near.where("words > room").withColumnRenamed("room", "gap"), order)
        chosen = stages.keep(near.where("words <= room").select(*columns).unionByName(part.select(*columns)), f"fill-{number}")
        filled = filled.unionByName(chosen)
        used = chosen.groupBy("place").agg(F.sum("size").alias("used"))
        later = blocks.where("words > room").select("place", (F.col("at") + 1).alias("first"))
        left = (F.col("gap") - F.coalesce("used", F.lit(0))).alias("gap")
        gaps = gaps.select("place", "gap").join(later, "place").join(used, "place", "left").select("place", left, "first")
        gaps = stages.keep(gaps.where("gap >= 1"), f"gaps-{number}")
        number += 1
    return filled


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = MIX_SHARE,
    repeats: float = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``shards``, the output
    shard of each copy that the mix takes (none, one or more).

    Sizes are words. Null texts have none and a null source is a source of its own, the last one.
    Documents without words come along with their block. The same table gives the same plan; the
    list of sources must fit into one row. Only doc_id (unique), source and text are read.
    """
    stages = Stages(docs.sparkSession, "mix")
    sizes = stages.keep(docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    targets = stages.keep(source_targets(sizes, weights, share, repeats), "targets")
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.greatest(F.ceil(F.col("source_size") / block_words), F.lit(1)))
    by_source = sizes.withColumnRenamed("source", "_source").join(targets, F.col("_source").eqNullSafe(F.col("source")))
    placed = stages.keep(by_source.select("doc_id", "size", "place", "source_size", "target", block.alias("block")), "placed")

    # Whole passes over a source, then blocks in random order until the rest of the target is reached.
    blocks = placed.groupBy("place", "block", "source_size", "target").agg(F.sum("size").alias("words"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    order = Window.partitionBy("place").orderBy(F.xxhash64(F.lit(seed + 1), "block"), "block")
    before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.withColumn("passes", passes).withColumn(
        "gap", F.col("target") - F.col("passes") * F.col("source_size") - before
    )
    blocks = stages.keep(blocks.withColumn("at", F.row_number().over(order)), "blocks")
    partly = blocks.where("gap > 0 and gap < words").select("place", "gap", F.col("at").alias("first"))
    rest = placed.where("size > 0").join(blocks.where("gap < words").select("place", "block", "at"), ["place", "block"])
    rest = stages.keep(rest.select("doc_id", "place", "at", "size"), "rest")
    filled = _fill_gaps(stages, rest, partly, F.xxhash64(F.lit(seed + 2), "doc_id"))
    fitting = filled.select("doc_id", F.lit(True).alias("fits"))
    parts = filled.select("place", "at", F.lit(True).alias("partly")).distinct()
    whole = (F.col("gap") > 0) & (F.col("gap") >= F.col("words"))
    blocks = blocks.join(parts, ["place", "at"], "left").withColumn("partly", F.coalesce("partly", F.lit(False)))
    draws = F.col("passes") + (whole | F.col("partly")).cast("int")
    blocks = stages.keep(blocks.select("place", "block", "partly", draws.alias("draws")), "draws")

    counts = blocks.groupBy("place").agg(F.sum("draws").cast("long").alias("n"))
    drawn = counts.agg(F.sum("n")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1, drawn / BLOCKS_PER_SHARD))))
    quotas = counts.agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "n"))), lambda s: s["n"]).alias("quotas"))
    shares = split_quotas(quotas.where(F.size("quotas") > 0), levels, seed).select("shard", F.posexplode("quotas").alias("place", "n"))
    upto = Window.partitionBy("place").orderBy("shard")
    shares = shares.withColumn("last", F.sum("n").over(upto)).where("n > 0").groupBy("place").agg(
        F.sort_array(F.collect_list(F.struct("last", "shard"))).alias("ends")
    )
    draws = blocks.where("draws > 0").withColumn("draw", F.explode(F.sequence(F.lit(1).cast("long"), F.col("draws"))))
    shuffled = Window.partitionBy("place").orderBy(F.xxhash64(F.lit(seed + 3), "block", "draw"), "block", "draw")
    at = F.row_number().over(shuffled)
    draws = draws.withColumn("at", at).join(shares, "place").select(
        "place", "block", "draw", (F.col("partly") & (F.col("draw") == F.col("draws"))).alias("cut"),
        F.filter("ends", lambda e: e["last"] >= F.col("at"))[0]["shard"].alias("shard"),
    )
    taken = draws.groupBy("place", "block").agg(F.sort_array(F.collect_list(F.struct("draw", "shard", "cut"))).alias("taken"))
    joined = placed.join(taken, ["place", "block"], "left").join(fitting, "doc_id", "left")
    mine = F.filter(F.coalesce("taken", F.array().cast(taken.schema["taken"].dataType)), lambda d: ~d["cut"] | F.col("fits").isNotNull())
    return joined.select("doc_id", "size", "source_size", "target", F.transform(mine, lambda d: d["shard"]).alias("shards"))


def mix_documents(docs: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as planned, in order of the output shard and
    shuffled within it. Written to files, the rows keep this order."""
    plan = plan_mix(docs, seed=seed, **options)
    copies = plan.select(F.col("doc_id").alias("_doc"), F.posexplode("shards").alias("_copy", "_shard"))
    mixed = docs.join(copies, F.col("doc_id") == F.col("_doc")).withColumn("_order", F.xxhash64(F.lit(seed), "_doc", "_copy"))
    order = ["_shard", "_order", "_doc"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*[docs[c] for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document."""
    plan = plan_mix(read(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")
