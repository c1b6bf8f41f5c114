"""Layers, readers and streams on input that once lost or changed rows. Rows written here are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartrank.functions.exprs import trim_unicode
from cartrank.operators.carts import clean_carts
from cartrank.operators.ranking import row_numbers
from cartrank.plans import jobs
from cartrank.plans.shop import Shop
from cartrank.sources.tables import EVENTS, read_typed
from tests.compare import spark_rows


def test_row_numbers_with_further_columns(spark):
    rows = spark.range(200_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("k"), F.col("id").cast("string").alias("extra"))
    found = row_numbers(rows, ["g"], [F.col("k").asc()], "n")
    plain = rows.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert found.select(*plain.columns).exceptAll(plain).count() == 0 and found.count() == 200_000


def test_row_numbers_move_rows_once(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS g", "-id AS k")
    found = row_numbers(rows, ["g"], [F.col("k").asc()], "n")
    # Beside the stored rows, only the few that say where groups start may be sent anywhere.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "hashpartitioning" not in plan
    assert found.where("n <> floor((999 + k) / 3) + 1").isEmpty()



def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        days = spark.range(60_000, numPartitions=8).select(
            F.xxhash64("id").alias("x"), F.when(F.col("id") % 50 == 0, "2026-06-02").otherwise("2026-06-01").alias("event_date")
        )
        jobs._write(days.hint("rebalance", "event_date"), str(tmp_path / "days"), "event_date")
    finally:
        spark.conf.set(key, before)
    assert len(glob.glob(str(tmp_path / "days/event_date=2026-06-01/*.parquet"))) > 1


def test_quantities_are_whole_and_positive(spark):
    payload = '{"a": 2, "b": 2.0, "c": 1.00000000001, "d": 0.00000000001, "e": 1.5, "f": 0, "g": -1, "h": "2", "i": 1e1, "j": null}'
    raw = spark.createDataFrame([("x", payload), ("y", None), ("z", "[1]")], "context_id string, payload string")
    known = spark.createDataFrame([(c,) for c in "abcdefghij"], "product_id string")
    assert {(r["product_id"], r["quantity"]) for r in clean_carts(raw, known).collect()} == {("a", 2), ("b", 2), ("i", 10)}


def test_trimming_follows_unicode(spark):
    texts = ["\x85 a ", "﻿a", " a\t\n"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(trim_unicode("t")).collect()
    assert [r[0] for r in found] == ["a", "﻿a", "a"]


def test_a_missing_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([("e1",)], "event_id string").write.parquet(str(tmp_path / "events"))
    with pytest.raises(ValueError, match="channel"):
        read_typed(spark, str(tmp_path / "events"), EVENTS)


def _same(a, b):
    columns, rows = spark_rows(a)
    assert rows == spark_rows(b.select(*columns))[1]


def test_budget_grows_with_the_catalogue(spark, sf001):
    products = Shop(spark, sf001).products.count()
    assert jobs.total_budget(spark, sf001) == max(3_000_000, 75_000 * products)
