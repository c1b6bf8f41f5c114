"""Layers that grow by batches equal layers built at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from cartrank.plans import jobs
from cartrank.plans.shop import Shop
from tests.compare import spark_rows
from tests.conftest import data_dir


def same(found, expected):
    columns, rows = spark_rows(found)
    assert rows == spark_rows(expected.select(*columns))[1]


def test_an_earlier_copy_takes_over(spark, tmp_path):
    """Made-up events: a purchase turns out to be the second copy of a view by another customer."""
    shop = Shop(spark, data_dir("sf0.001"))
    first = shop.valid.where("event_type = 'purchase' and event_date < '2026-06-20'").limit(1)
    other = shop.t.shoppers.select("customer_id").join(first.select("customer_id"), "customer_id", "left_anti").first()[0]
    copy = first.withColumns({
        "event_timestamp": F.col("event_timestamp") - F.expr("interval 1 second"), "session_id": F.lit("made-up"),
        "event_type": F.lit("product_view"), "customer_id": F.lit(other),
    })
    store = jobs.event_store(shop, str(tmp_path))
    store.add(first, "purchase")
    changed = {r.customer_id: r for r in store.changed_interactions(store.add(copy, "late view")).collect()}
    gone, new = changed[first.first().customer_id], changed[other]
    assert (gone.old_strength, gone.new_strength, gone.new_count) == (6.0, None, None)
    assert (new.old_strength, new.new_strength, new.new_count) == (None, 1.0, 1)
    assert [r.session_id for r in store.sessions().collect()] == ["made-up"] and store.quarantine().count() == 1
