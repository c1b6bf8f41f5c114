"""The most similar products by cosine, found without sending product pairs between tasks.

A shopper with n products adds n * n pairs, so on large tables the pairs outgrow the interactions many times.
Products are therefore dealt into blocks, and every two blocks meet in one task, with all interactions of their
products. A task sums up whole dot products and passes on only the best partners of each product. What moves is
each interaction once per block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartrank.operators.ranking import top_k_per_group
from cartrank.sources.workspace import share_package, shared_root

#: Interactions of one block: they bound what a task holds.
ROWS_PER_BLOCK = 2_000_000
#: Fewer blocks would leave tasks without work.
LEAST_BLOCKS = 8
#: Products of strengths that a task sums up at once.
CHUNK = 1_000_000


def nearest_pairs(interactions: DataFrame, k: int, rounded: bool = False, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Product pairs (a < b) with their cosine ``score``, among them every product's best ``k``.

    Ties go to the smaller product_id. ``rounded`` scores have six decimals and are ranked as such.
    """
    spark = interactions.sparkSession
    shared_root(spark)
    share_package(spark)
    positive = interactions.where("interaction_strength > 0").select("customer_id", "product_id", "interaction_strength")
    # Numbers ascend with the ids, so ties are settled alike. Written, they are the same for every reader.
    counts = positive.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).orderBy("product_id")
    products = counts.withColumn("product", F.monotonically_increasing_id()).checkpoint()
    customers = positive.select("customer_id").distinct().withColumn("customer", F.monotonically_increasing_id()).checkpoint()
    rows = products.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    blocks = max(LEAST_BLOCKS, math.ceil(rows / rows_per_block))

    own, other = F.col("product") % blocks, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    numbered = positive.join(products.drop("n"), "product_id").join(customers, "customer_id")
    sent = numbered.select("product", "customer", F.col("interaction_strength").alias("strength"), other).select(
        (F.least(own, "other") * blocks + F.greatest(own, "other")).alias("blocks"), "product", "customer", "strength"
    )

    def best_partners(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        first, second = divmod(key[0].as_py(), blocks)
        columns = [table[name].to_numpy() for name in ("product", "customer", "strength")]
        block = columns[0] % blocks
        left, right = ([c[block == number] for c in columns] for number in (first, second))
        found = partners(left, right, k, rounded, both=first != second)
        a, b, score = (np.concatenate(c) for c in zip((np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0)), *found))
        return pa.table({"a": a, "b": b, "score": score})

    found = sent.groupBy("blocks").applyInArrow(best_partners, "a long, b long, score double")
    best = top_k_per_group(found, ["a"], "score", "b", k)
    pairs = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "score").distinct()
    names = [products.select(F.col("product").alias(side), F.col("product_id").alias(f"product_{side}")) for side in "ab"]
    return pairs.join(names[0], "a").join(names[1], "b").select("product_a", "product_b", "score")


def partners(
    left: list[np.ndarray], right: list[np.ndarray], k: int, rounded: bool, both: bool = False
) -> list[tuple[np.ndarray, ...]]:
    """The best ``k`` products of ``right`` for each one of ``left``, as pieces (product, partner, score).

    Both sides are the products, customers and strengths of interactions. With ``both``, the same sums also give the
    best ``k`` products of ``left`` for each one of ``right``.
    """
    if not len(left[0]) or not len(right[0]):
        return []
    product, customer, strength = (c[np.argsort(left[0], kind="stable")] for c in left)
    other, buyer, weight = (c[np.argsort(right[1], kind="stable")] for c in right)
    ids, product = np.unique(product, return_inverse=True)
    names, other = np.unique(other, return_inverse=True)
    norms = np.sqrt(np.bincount(product, strength * strength)), np.sqrt(np.bincount(other, weight * weight))
    start = np.searchsorted(buyer, customer)
    shared = np.searchsorted(buyer, customer, "right") - start

    # Pieces are cut between products, each after about CHUNK shared purchases.
    piece = np.cumsum(np.bincount(product, shared))[product] // CHUNK
    cuts = np.flatnonzero(np.diff(piece, prepend=-1, append=np.inf))
    found = []
    # For each product of the right side, the best rows so far and the score that a better one must reach.
    best, bar, added = [], np.zeros(len(names)), 0
    for low, high in zip(cuts, cuts[1:]):
        times = shared[low:high]
        match = np.repeat(start[low:high] - np.cumsum(times) + times, times)
        match += np.arange(len(match))
        cell = np.repeat((product[low:high] - product[low]) * len(names), times) + other[match]
        value = np.repeat(strength[low:high], times) * weight[match]
        cell, dots = sum_cells(cell, value, (product[high - 1] - product[low] + 1) * len(names))
        a, b = cell // len(names) + product[low], cell % len(names)
        score = dots / (norms[0][a] * norms[1][b])
        if rounded:
            score = np.floor(score * 1e6 + 0.5) / 1e6
        real = (score > 0) & (ids[a] != names[b])
        a, b, score = a[real], b[real], score[real]
        if both:
            good = score >= bar[b]
            best.append((b[good], a[good], score[good]))
            added += len(best[-1][0])
            if added > CHUNK // 4:
                best, added = [raise_bar(best, bar, k)], 0
        a, b, score = first_of_each(a, b, score, k)
        found.append((ids[a], names[b], score))
    if best:
        b, a, score = raise_bar(best, bar, k)
        found.append((names[b], ids[a], score))
    return found


def raise_bar(rows: list[tuple[np.ndarray, ...]], bar: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The best ``k`` rows (product, partner, score) of each product; ``bar`` gets the last score of those with ``k``."""
    product, partner, score = (np.concatenate(c) for c in zip(*rows))
    order = np.argsort(product, kind="stable")
    product, partner, score = first_of_each(product[order], partner[order], score[order], k)
    ends = np.flatnonzero(np.diff(product, append=-1))
    full = ends[np.diff(ends, prepend=-1) == k]
    bar[product[full]] = score[full]
    return product, partner, score


def sum_cells(cell: np.ndarray, value: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells in ascending order, with the sum of their positive values."""
    if cells <= 8 * len(cell):
        sums = np.bincount(cell, value, cells)
        filled = np.flatnonzero(sums)
        return filled, sums[filled]
    order = np.argsort(cell)
    cell = cell[order]
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    return cell[starts], np.add.reduceat(value[order], starts) if len(starts) else value


def first_of_each(a: np.ndarray, b: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` rows of each ``a`` with the greatest score, then the smallest ``b``; ``a`` ascends."""
    if not len(a):
        return a, b, score
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    sizes = np.diff(starts, append=len(a))
    # Taking off the greatest score k - 1 times leaves a bound that the best k rows reach.
    rest = score.copy()
    for _ in range(k - 1):
        rest[rest == np.repeat(np.maximum.reduceat(rest, starts), sizes)] = 0
    good = score >= np.repeat(np.maximum.reduceat(rest, starts), sizes)
    a, b, score = a[good], b[good], score[good]
    order = np.lexsort((b, -score, a))
    a, b, score = a[order], b[order], score[order]
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    place = np.arange(len(a)) - np.repeat(starts, np.diff(starts, append=len(a)))
    return a[place < k], b[place < k], score[place < k]
