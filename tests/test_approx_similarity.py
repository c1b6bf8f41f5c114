"""Approximate item similarity stays within its stated error of the exact model."""

from __future__ import annotations

import os

import pytest

from cartrank.plans import results
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_similarity_within_error(spark, scale):
    root = data_dir("sf0.01") if scale == "sf0.01" else os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    approx = [r.asDict() for r in results.approx_item_similarity(spark, root).collect()]
    exact_edges = {(r["product_id"], r["candidate_id"]) for r in results.item_similarity(spark, root).collect()}
    cosine = {}
    for r in results.cosine_pairs(spark, root).collect():
        cosine[(r["product_a"], r["product_b"])] = r["score"]
        cosine[(r["product_b"], r["product_a"])] = r["score"]

    seen = set()
    for r in approx:
        pair = (r["product_id"], r["candidate_id"])
        assert r["product_id"] != r["candidate_id"]
        assert pair not in seen
        seen.add(pair)
        assert cosine.get(pair, 0.0) > 0
        assert abs(r["score"] - cosine[pair]) <= 0.01
    by_product = {}
    for r in approx:
        by_product.setdefault(r["product_id"], []).append(r)
    for rows in by_product.values():
        assert len(rows) <= 4
        ordered = sorted(rows, key=lambda r: (-r["score"], r["candidate_id"]))
        assert [r["rank"] for r in ordered] == list(range(1, len(rows) + 1))
    assert len(exact_edges & seen) >= 0.9 * len(exact_edges)
