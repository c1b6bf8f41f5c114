"""Models and hybrid lists that follow event batches equal those of a full build."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartrank.operators import recommend
from cartrank.plans import jobs
from cartrank.plans.shop import Shop
from tests.compare import spark_rows
from tests.conftest import data_dir

TABLES = ("global_list", "category_list", "bought_together", "similar", "hybrid")


def same(store, shop):
    full = (shop.global_list, shop.category_list, shop.fbt, shop.similarity, shop.product_table())
    for name, expected in zip(TABLES, full, strict=True):
        columns, rows = spark_rows(store.table(name))
        assert rows == spark_rows(expected.select(*columns))[1], name


def lists(rows):
    found = {}
    for r in sorted(rows.collect(), key=lambda r: (r.product_id, r.rank)):
        found.setdefault(r.product_id, []).append(r.recommended_id)
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_a_batch_gives_the_models_of_a_full_build(spark, tmp_path, monkeypatch, tables):
    shop = Shop(spark, os.path.join(os.path.dirname(data_dir("sf0.001")), tables))
    store, events = jobs.model_store(shop, str(tmp_path)), shop.t.shop_events
    # Copies of an event fall into both batches, whatever their time.
    late = F.pmod(F.xxhash64(*events.columns), F.lit(4)) == 0
    store.add(events.where(~late), "most")
    before = lists(store.table("hybrid"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(store, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            store.add(events.where(late), "rest")
    assert lists(store.table("hybrid")) == before

    version = store.add(events.where(late), "rest")
    same(store, shop)
    after = lists(store.table("hybrid"))
    expected = {
        p: (before.get(p, []), after.get(p, [])) for p in before.keys() | after.keys() if before.get(p) != after.get(p)
    }
    assert {r.product_id: (r.old_list, r.new_list) for r in store.changed_lists(version).collect()} == expected
    assert store.add(events.where(late), "rest") == version and len(store.log()) == 2


def test_only_products_with_moved_signals_are_ranked_again(spark, tmp_path):
    """Made-up events: a shopper without a history buys two products that are far from the most popular ones."""
    shop = Shop(spark, data_dir("sf0.001"))
    events = shop.t.shop_events
    store = jobs.model_store(shop, str(tmp_path))
    store.add(events, "all")
    later = events.where(F.col("event_date") >= "2026-07-06")
    assert store.changed_lists(store.add(later.withColumn("event_id", F.concat(F.lit("copy-"), "event_id")), "holdout")).isEmpty()

    sale = shop.training.where("event_type = 'purchase'").limit(1)
    rare = [r.product_id for r in shop.popularity.orderBy("score", "product_id").limit(2).collect()]
    bought = sale.withColumn("product_id", F.explode(F.array(*map(F.lit, rare)))).withColumns(
        {"event_id": F.concat(F.lit("made-up-"), "product_id"), "session_id": F.lit("made-up")}
    )
    version = store.add(bought.select(*events.columns), "sale")
    ranked = spark.read.parquet(store._path("hybrid", "keys", version))
    assert 2 <= ranked.count() < shop.products.count()
    models = [store.table(name) for name in ("global_list", "bought_together", "similar")]
    full = recommend.recommend_for_products(shop.products, shop.products, *models, shop.weights)
    columns, rows = spark_rows(store.table("hybrid"))
    assert rows == spark_rows(full.select(*columns))[1]
