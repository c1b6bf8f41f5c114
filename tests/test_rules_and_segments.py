"""Broken catalogue rules and quality by customer group, by hand-worked rows."""

from __future__ import annotations

from cartrank.operators.catalog import catalog_violations, conform_catalog
from cartrank.operators.evaluation import evaluation_by_segment

FEED = (
    "id long, title string, name_es string, description string, description_es string, category string, price double, "
    "discountPercentage double, rating double, stock int, thumbnail string, tags array<string>, position long"
)


def test_each_broken_rule_gives_a_row(spark):
    good = (1, "Lamp", "Lámpara", "A lamp", "Una lámpara", "lighting", 9.99, 10.0, 4.5, 3, None, None, 0)
    bad = (2, "Rug", None, "A rug", "", "clearance", 0.0, None, 5.5, 0, None, None, 1)
    fine_print = (3, "Cup", "Taza", "A cup", "Una taza", "lighting", 2.675, 0.0, None, 1, None, None, 500)
    feed = spark.createDataFrame([good, bad, bad, fine_print], FEED)
    prefixes = spark.createDataFrame([("lighting", "LIG")], "category string, prefix string")
    found = {(r.id[-1], r.rule) for r in catalog_violations(conform_catalog(feed, prefixes)).collect()}
    assert found == {
        ("2", "sku_format"), ("2", "name_blank"), ("2", "description_blank"), ("2", "price_not_positive"),
        ("2", "rating_range"), ("3", "price_precision"), ("3", "rating_range"),
    }


def test_each_customer_counts_by_history_and_by_segment(spark):
    rows = [
        ("hybrid", 3, "established", "value", 0.333333, 1.0, 1.0, 0.5),
        ("hybrid", 3, "established", None, 0.0, 0.0, 0.0, 0.0),
        ("hybrid", 3, "sparse_or_new", "value", 0.666667, 0.5, 1.0, 1.0),
    ]
    columns = "strategy string, k int, history_group string, segment string, precision double, recall double, hit_rate double, mrr double"
    found = {r.group_name: tuple(r)[3:] for r in evaluation_by_segment(spark.createDataFrame(rows, columns)).collect()}
    assert found == {
        "established": (2, 0.166667, 0.5, 0.5, 0.25),
        "sparse_or_new": (1, 0.666667, 0.5, 1.0, 1.0),
        "segment:value": (2, 0.5, 0.75, 1.0, 0.75),
        "segment:unknown": (1, 0.0, 0.0, 0.0, 0.0),
    }
