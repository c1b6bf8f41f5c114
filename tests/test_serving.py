"""Serving stored carts, on a small shop worked out by hand."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from cartrank.operators import carts


@pytest.fixture(scope="module")
def contexts(spark):
    return spark.createDataFrame([("full",), ("empty",)], "context_id string")


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("full", "p1", 2)], "context_id string, product_id string, quantity long")


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        ("p1", "Tea", "Té", Decimal("1.50"), True, 100), ("p2", "Mate", None, Decimal("0.25"), True, 99),
        ("p3", "Chai", "Chai", Decimal("3.00"), True, 99), ("p4", "Cup", "Taza", Decimal("9.90"), True, 98),
        ("p5", "Jug", "Jarra", Decimal("7.00"), False, 100),
    ]
    shape = "id string, en string, es string, price decimal(12,2), in_stock boolean, popularity_score int"
    return spark.createDataFrame(rows, shape).selectExpr("*", "struct(en, es) AS name").drop("en", "es")


def listed(df, *keys):
    out = {}
    for r in sorted(df.collect(), key=lambda r: r["rank"]):
        out.setdefault(tuple(r[k] for k in keys), []).append(r["product_id"])
    return out


def test_popular_products_fill_in_for_each_cart(contexts, lines, catalog):
    found = listed(carts.popularity_baseline(contexts, lines, catalog), "context_id")
    assert found == {("full",): ["p2", "p3", "p4"], ("empty",): ["p1", "p2", "p3"]}


def test_totals_are_exact_and_empty_carts_report_zero(contexts, lines, catalog):
    found = {r["context_id"]: (r["items"], r["total"]) for r in carts.cart_totals(contexts, lines, catalog).collect()}
    assert found == {"full": (2, Decimal("3.00")), "empty": (0, Decimal("0.00"))}
