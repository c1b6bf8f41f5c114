"""Ranking rules, strategies and metrics on small shops worked out by hand, and properties
that every recommended list has."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartrank.operators import evaluation, ranking, recommend
from cartrank.params import STRATEGY_REASONS
from cartrank.plans.shop import Shop, compare_hybrid_configs

PRODUCTS = [
    ("p1", "tea", True), ("p2", "tea", True), ("p3", "tea", True),
    ("p4", "cups", True), ("p5", "cups", False), ("p6", "cups", True),
]
WEIGHTS = {"popularity": 0.4, "category": 0.3, "basket": 0.2, "similarity": 0.15, "novelty": 0.0}


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(PRODUCTS, "product_id string, category string, in_stock boolean")


def lists(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["context_id"], r["rank"])):
        out.setdefault(r["context_id"], []).append(r["product_id"])
    return out


def contexts(spark):
    return spark.createDataFrame(
        [("ann", ["p2"], ["cups"]), ("new", [], [])],
        "context_id string, cart array<string>, preferred_categories array<string>",
    )


def popular(spark):
    return spark.createDataFrame([("p1", 10.0, 1), ("p2", 6.0, 2), ("p4", 2.0, 3)], "product_id string, score double, rank int")


def edges(spark, rows):
    return spark.createDataFrame(rows, "product_id string, candidate_id string, score double, rank int")


def test_rules_skip_without_using_up_places(spark, products):
    # p2 is in the cart, p5 is sold out, p9 is unknown, p1 comes twice and p3 is one tea too many.
    scored = [("p2", 9.0), ("p5", 8.0), ("p9", 7.0), ("p1", 6.0), ("p1", 5.0), ("p3", 4.0), ("p6", 3.0), ("p4", 3.0)]
    candidates = spark.createDataFrame([("c", p, s) for p, s in scored], "context_id string, product_id string, score double")
    carts = spark.createDataFrame([("c", "p2")], "context_id string, product_id string")
    assert lists(ranking.apply_business_rules(candidates, carts, products, 10, 1)) == {"c": ["p1", "p4"]}
    assert lists(ranking.apply_business_rules(candidates, carts, products, 3, None)) == {"c": ["p1", "p3", "p4"]}


def test_popular_products_outside_the_cart(spark, products):
    found = recommend.recommend_from_list(contexts(spark), popular(spark), products, "x")
    assert lists(found) == {"ann": ["p1", "p4"], "new": ["p1", "p2", "p4"]}


def test_a_long_list_is_offered_whole(spark):
    long = spark.createDataFrame([(f"q{i}", float(i)) for i in range(20)], "product_id string, score double")
    assert recommend.offer_list(contexts(spark), long).count() == 40


def test_neighbours_of_the_cart(spark, products):
    found = recommend.recommend_from_neighbors(contexts(spark), edges(spark, [("p2", "p4", 4.0, 1), ("p2", "p3", 2.0, 2)]), products, "x")
    assert lists(found) == {"ann": ["p4", "p3"]}


def test_hybrid_scores_worked_out_by_hand(spark, products):
    bought = edges(spark, [("p2", "p4", 4.0, 1), ("p2", "p3", 2.0, 2)])
    alike = edges(spark, [("p2", "p6", 0.5, 1)])
    found = recommend.recommend_hybrid(contexts(spark), products, popular(spark), bought, alike, WEIGHTS, 10, None)
    scores = {(r["context_id"], r["product_id"]): r["score"] for r in found.collect()}
    # p4: preferred and best in the basket; p6: preferred and alike; p1: most popular; p3: nothing.
    assert lists(found)["ann"] == ["p4", "p6", "p1", "p3"]
    assert [scores["ann", p] for p in ("p4", "p6", "p1", "p3")] == pytest.approx([0.5, 0.45, 0.4, 0.0])
    assert lists(found)["new"] == ["p1", "p2", "p3", "p4", "p6"]
    assert scores["new", "p2"] == pytest.approx(0.2)


def test_only_reached_products_share_a_signal(spark, products):
    # With one edge, the least and the greatest score are the same.
    found = recommend.recommend_hybrid(
        contexts(spark), products, popular(spark), edges(spark, [("p2", "p4", 4.0, 1)]), edges(spark, [("p2", "p6", 0.5, 1)]), WEIGHTS, 10, None
    )
    shares = {r["product_id"]: (r["contributions"]["basket"], r["contributions"]["similarity"]) for r in found.where("context_id = 'ann'").collect()}
    assert shares == {"p4": (0.2, 0.0), "p6": (0.0, 0.15), "p1": (0.0, 0.0), "p3": (0.0, 0.0)}


def test_metrics_worked_out_by_hand(spark):
    customers = spark.createDataFrame(
        [("ann", ["a", "b"], "value", "established"), ("bob", ["z"], None, "sparse_or_new")],
        "context_id string, targets array<string>, segment string, history_group string",
    )
    recs = spark.createDataFrame(
        [("s", "ann", p, i) for i, p in enumerate(["x", "a", "y", "b"], 1)],
        "strategy string, context_id string, product_id string, rank int",
    )
    pop = spark.createDataFrame([("x", 1.0), ("a", 0.5)], "product_id string, pop double")
    found = evaluation.ranking_metrics(recs, customers, pop, F.lit(10.0), [3, 5], ["s"])
    rows = {(r["customer_id"], r["k"]): r for r in found.collect()}
    names = ["precision", "recall", "hit_rate", "mrr", "coverage", "popularity_bias"]
    assert [rows["ann", 3][n] for n in names] == pytest.approx([0.333333, 0.5, 1.0, 0.5, 0.3, 0.5])
    assert [rows["ann", 5][n] for n in names] == pytest.approx([0.4, 1.0, 1.0, 0.5, 0.4, 0.375])
    assert [rows["bob", 3][n] for n in names] == [0.0] * 6


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return Shop(spark, sf001)


def test_every_list_keeps_the_rules(shop):
    known = {r["product_id"]: r for r in shop.products.collect()}
    carts = {r["context_id"]: set(r["cart"]) for r in shop.contexts.collect()}
    for strategy in STRATEGY_REASONS:
        for context, listed in lists(shop.offline(strategy)).items():
            assert len(listed) == len(set(listed)) <= 10 and not carts[context] & set(listed)
            assert all(known[p]["in_stock"] for p in listed)
            categories = [known[p]["category"] for p in listed]
            assert max(map(categories.count, categories)) <= 2


def test_lists_of_some_products_equal_the_whole_table(shop):
    some = shop.products.orderBy("product_id").limit(30).select("product_id")
    whole = shop.product_table().join(some, "product_id", "left_semi")
    assert sorted(shop.product_table(only=some).collect()) == sorted(whole.collect())


def test_pruned_hybrid_loses_no_better_product(shop):
    """The list equals one from which no candidate was pruned: a cap as deep as the
    catalogue makes every product a candidate."""
    some = shop.contexts.orderBy("context_id").limit(40)
    args = (shop.products, shop.global_list, shop.fbt, shop.similarity, shop.weights)
    short = lists(recommend.recommend_hybrid(some, *args, 10, None))
    whole = lists(recommend.recommend_hybrid(some, *args, shop.products.count(), None))
    assert short == {c: listed[:10] for c, listed in whole.items()}


def test_signals_are_gathered_once_for_all_weightings(spark, sf001, monkeypatch):
    gathered = []
    gather = recommend.hybrid_signals
    monkeypatch.setattr(recommend, "hybrid_signals", lambda *args: gathered.append(args) or gather(*args))
    shop = Shop(spark, sf001)
    assert compare_hybrid_configs(shop).count() == 3 * len(shop.configs)
    assert len(gathered) == 1


def test_selected_config_row_equals_summary(shop):
    compare = {(r["config_name"], r["k"]): r for r in compare_hybrid_configs(shop).collect()}
    selected = next(n for n, chosen, _ in shop.configs if chosen)
    for row in shop.summary.where(F.col("strategy") == "hybrid").collect():
        other = compare[selected, row["k"]]
        assert all(other[m] == row[m] for m in ("customers", "precision", "recall", "mrr", "catalog_coverage"))
