"""A learned recommendation model: latent factors of customers and products from their interactions.

Spark's alternating least squares fits the factors, and a customer's preference for a product is the
product of both vectors. Lists are exact without scoring every product for everyone: products are searched
in order of their vectors' lengths, a bounded share at a time, and a customer drops out as soon as no
product further on can reach their list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartrank.operators.ranking import row_numbers
from cartrank.params import CATEGORY_CAP, OFFLINE_LIST_SIZE

#: Length of a vector of factors.
FACTORS = 24
#: How much more a unit of strength counts than no interaction at all.
CONFIDENCE = 2.0
PENALTY = 0.1
ROUNDS = 12
#: Products searched at once: at 24 factors about 10 MB, whatever the catalogue's size.
PRODUCTS_AT_ONCE = 50_000

LIST = "array<struct<product_id: string, category: string, score: double>>"
Keep = Callable[[DataFrame, str], DataFrame]


def fit_factors(interactions: DataFrame, keep: Keep, factors: int = FACTORS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(customers, products), each an id and its ``features``, for all ids with a positive strength.

    ``keep`` writes a table under a name and reads it back. Without a positive strength both are empty.
    """
    positive = keep(interactions.where(F.col("interaction_strength") > 0), "positive")
    if positive.isEmpty():
        nothing = F.array().cast("array<float>").alias("features")
        return positive.select("customer_id", nothing), positive.select("product_id", nothing)

    def numbered(key: str) -> DataFrame:
        return keep(row_numbers(positive.select(key).distinct(), [], [F.col(key)], f"{key}_no"), f"{key}-numbers")

    customers, products = numbered("customer_id"), numbered("product_id")
    ratings = positive.join(customers, "customer_id").join(products, "product_id").select(
        "customer_id_no", "product_id_no", F.col("interaction_strength").cast("float").alias("strength")
    )
    model = ALS(
        rank=factors, maxIter=ROUNDS, regParam=PENALTY, alpha=CONFIDENCE, implicitPrefs=True, seed=seed,
        userCol="customer_id_no", itemCol="product_id_no", ratingCol="strength",
    ).fit(keep(ratings, "ratings"))

    def named(numbers: DataFrame, key: str, found: DataFrame) -> DataFrame:
        return keep(numbers.join(found, numbers[f"{key}_no"] == found["id"]).select(key, "features"), f"{key}-factors")

    return named(customers, "customer_id", model.userFactors), named(products, "product_id", model.itemFactors)


def _best(scores: np.ndarray, starts: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of each row's ``cap`` greatest scores in every category, the first of equal
    ones first. Where a category has no more products to offer, the value is minus infinity."""
    chosen, values = [], []
    for first, end in zip(starts[:-1], starts[1:], strict=True):
        part = scores[:, first:end].copy()
        for _ in range(min(cap, end - first)):
            at = part.argmax(axis=1)
            chosen.append(first + at)
            values.append(part[np.arange(len(part)), at])
            part[np.arange(len(part)), at] = -np.inf
    return np.stack(chosen, axis=1), np.stack(values, axis=1)


def _search(products: pd.DataFrame, further: float, k: int, cap: int):
    """Adds the best of some products to lists; ``further`` is the longest vector among those to come."""
    products = products.sort_values(["category", "product_id"], ignore_index=True)
    vectors = np.array(products.features.tolist(), dtype=np.float64)
    names, categories = products.product_id.to_numpy(), products.category.to_numpy()
    changes = np.flatnonzero(categories[1:] != categories[:-1]) + 1
    starts = np.concatenate([[0], changes, [len(names)]])
    place = {name: i for i, name in enumerate(names)}

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for first in range(0, len(whole), 256):
                frame = whole[first : first + 256]
                people = np.array(frame.features.tolist(), dtype=np.float64)
                scores = people @ vectors.T
                for row, cart in enumerate(frame.cart):
                    scores[row, [place[p] for p in cart if p in place]] = -np.inf
                lists, unfinished = [], []
                for row, (columns, values, before) in enumerate(zip(*_best(scores, starts, cap), frame.found, strict=True)):
                    found = [(p["product_id"], p["category"], p["score"]) for p in before]
                    found += [(names[c], categories[c], v) for c, v in zip(columns, values, strict=True) if v > -np.inf]
                    taken, held = [], {}
                    for product in sorted(found, key=lambda p: (-p[2], p[0])):
                        held[product[1]] = held.get(product[1], 0) + 1
                        if held[product[1]] <= cap and len(taken) < k:
                            taken.append(product)
                    lists.append([dict(zip(("product_id", "category", "score"), p)) for p in taken])
                    reach = np.linalg.norm(people[row]) * further
                    unfinished.append(bool(further > 0 and (len(taken) < k or taken[-1][2] <= reach)))
                yield frame.assign(found=lists, unfinished=unfinished)

    return search


def recommend_learned(
    contexts: DataFrame, customers: DataFrame, products: DataFrame, dimension: DataFrame, keep: Keep,
    k: int = OFFLINE_LIST_SIZE, cap: int = CATEGORY_CAP, at_once: int = PRODUCTS_AT_ONCE,
) -> DataFrame:
    """The first ``k`` products by preference for every context whose id is a known customer.

    Products in the cart or sold out are skipped, and a category fills ``cap`` places at most; equal scores
    are ordered by product_id. ``customers`` and ``products`` are the factors, ``dimension`` the product dimension.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x))
    offered = products.join(dimension.where("in_stock").select("product_id", F.coalesce("category", F.lit("")).alias("category")), "product_id")
    offered = keep(row_numbers(offered.withColumn("length", length), [], [F.col("length").desc(), F.col("product_id")], "place"), "offered")
    people = contexts.select(F.col("context_id").alias("customer_id"), "cart").join(customers, "customer_id")
    people = people.select("customer_id", "cart", "features", F.array().cast(LIST).alias("found"))
    schema = f"customer_id string, cart array<string>, features array<float>, found {LIST}, unfinished boolean"
    searched, size = [], offered.count()
    for first in range(0, size, at_once):
        part = offered.where(F.col("place").between(first + 1, first + at_once)).select("product_id", "category", "features")
        following = offered.where(F.col("place") == first + at_once + 1).first()
        search = _search(part.toPandas(), following["length"] if following else 0.0, k, cap)
        step = keep(people.mapInPandas(search, schema), f"searched-{first}")
        searched.append(step.where("not unfinished"))
        people = step.where("unfinished").drop("unfinished")
        if following and people.isEmpty():
            break
    if not searched:
        return contexts.select("context_id", F.lit("").alias("product_id"), F.lit(0.0).alias("score"), F.lit(0).alias("rank")).limit(0)
    done = searched[0]
    for more in searched[1:]:
        done = done.unionByName(more)
    return done.select(F.col("customer_id").alias("context_id"), F.posexplode("found").alias("at", "p")).select(
        "context_id", "p.product_id", "p.score", (F.col("at") + 1).alias("rank")
    )
