"""The learned model's lists against scoring every product, and its quality."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartrank.operators import learned
from cartrank.plans import jobs
from tests.conftest import data_dir

VECTORS = "array<float>"


@pytest.mark.parametrize("at_once", [7, 10_000])
def test_lists_equal_scoring_every_product(spark, tmp_path, at_once):
    r = random.Random(5)
    vector = lambda scale: [float(np.float32(r.gauss(0, scale))) for _ in range(4)]
    items = {f"p{i:02d}": (f"c{i % 5}", i % 9 != 0, vector(3.0 if i < 12 else 0.4)) for i in range(60)}
    items["p58"] = (items["p57"][0], True, items["p57"][2])  # equal scores
    people = {f"u{i}": (vector(1.0), r.sample(sorted(items), r.choice([0, 3, 20])) + ["unknown"]) for i in range(40)}
    keep = lambda df, name: (df.write.parquet(str(tmp_path / name)), spark.read.parquet(str(tmp_path / name)))[1]
    found = learned.recommend_learned(
        spark.createDataFrame([(u, cart) for u, (_, cart) in people.items()] + [("stranger", [])], "context_id string, cart array<string>"),
        spark.createDataFrame([(u, v) for u, (v, _) in people.items()], f"customer_id string, features {VECTORS}"),
        spark.createDataFrame([(p, v) for p, (_, _, v) in items.items()], f"product_id string, features {VECTORS}"),
        spark.createDataFrame([(p, c, s) for p, (c, s, _) in items.items()], "product_id string, category string, in_stock boolean"),
        keep, k=6, cap=2, at_once=at_once,
    )
    lists = {}
    for row in found.orderBy("context_id", "rank").collect():
        lists.setdefault(row.context_id, []).append((row.product_id, row["rank"], round(row.score, 9)))
    expected = {}
    for u, (v, cart) in people.items():
        scores = sorted((-round(float(np.dot(v, w)), 9), p, c) for p, (c, stock, w) in items.items() if stock and p not in cart)
        taken = []
        for score, p, c in scores:
            if len(taken) < 6 and sum(items[t[0]][0] == c for t in taken) < 2:
                taken.append((p, len(taken) + 1, -score))
        expected[u] = taken
    assert lists == expected


def test_model_is_stored_and_beats_popularity(spark, sf001, tmp_path):
    layers = jobs.Layers(str(tmp_path))
    lists = jobs.recommend_learned(spark, sf001, layers)
    recall = dict(map(tuple, spark.read.parquet(layers.path("evaluation", "learned_recall")).collect()))
    assert recall[jobs.LEARNED] >= recall["global-popularity"] > 0
    for name in ("customer_id", "product_id"):
        assert spark.read.parquet(layers.path("models", "learned", f"{name}-factors")).where(F.size("features") == learned.FACTORS).count() > 0
    assert lists.groupBy("context_id", "product_id").count().where("count > 1").count() == 0


def test_nobody_bought_anything(spark, tmp_path):
    """A cutoff before the first event leaves every customer without a strength."""
    shop = jobs.Shop(spark, data_dir("sf0.001"), "2026-01-01T00:00:00Z")
    keep = lambda df, name: (df.write.parquet(str(tmp_path / name)), spark.read.parquet(str(tmp_path / name)))[1]
    customers, products = learned.fit_factors(shop.interactions, keep)
    assert customers.count() == products.count() == 0
    assert learned.recommend_learned(shop.contexts, customers, products, shop.products, keep).count() == 0
