"""A release holds back broken products and fails or falls back when its files are damaged."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cartrank.operators.catalog import catalog_violations
from cartrank.plans import jobs
from cartrank.plans.shop import Shop
from cartrank.sources import release
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory):
    layers = jobs.Layers(str(tmp_path_factory.mktemp("run")))
    rows = {r.product_id: r for r in jobs.release_storefront(spark, data_dir("sf0.01"), layers).collect()}
    return layers.path("release"), rows


@pytest.fixture
def copy(released, tmp_path):
    return shutil.copytree(released[0], tmp_path / "release")


def damage(folder, name, text):
    """Adds a made-up line to one of the files; its checksum goes, so that the reader meets the line."""
    file = sorted(glob.glob(f"{folder}/{name}/part-*.json"))[0]
    checksum = os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    with open(file, "a", encoding="utf-8") as out:
        out.write(text)


def test_only_sound_products_are_released(spark, released):
    folder, found = released
    shop = Shop(spark, data_dir("sf0.01"))
    broken = {}
    for row in catalog_violations(shop.conformed).collect():
        broken.setdefault(row.id, []).append(row.rule)
    held = {r.id: r.rules for r in spark.read.json(f"{folder}/held-back").collect()}
    assert broken and held == {i: sorted(rules) for i, rules in broken.items()}
    lists = {}
    for row in shop.product_table().orderBy("product_id", "rank").collect():
        lists.setdefault(row.product_id, []).append(row.recommended_id)
    catalog = {r.id: r for r in shop.catalog.collect()}
    assert set(found) == set(catalog) - set(broken)
    for i, row in found.items():
        expected = catalog[i]
        assert (row.sku, row.name_en, row.name_es, row.price, row.in_stock) == (
            expected.sku, expected.name.en, expected.name.es, expected.price, expected.in_stock
        )
        assert row.recommended == [r for r in lists.get(i, []) if r not in broken]


@pytest.mark.parametrize("name", ["popularity", "item-similarity", "hybrid-recommendations"])
def test_one_damaged_model_empties_all_five(spark, released, copy, name):
    damage(copy, name, '{"made up": \n')
    assert release.load_models(spark, str(copy)).count() == 0
    again = release.load(spark, str(copy))
    assert again.count() == len(released[1]) and again.where(F.size("recommended") > 0).count() == 0


def test_a_bad_catalogue_stops_the_load(spark, copy, tmp_path):
    with pytest.raises(release.InvalidCatalog):
        release.load(spark, str(tmp_path / "nowhere"))
    damage(copy, "catalog", '{"id": "prd_1", "price": "0.00"}\n')
    with pytest.raises(release.InvalidCatalog, match="rules"):
        release.load(spark, str(copy))
    damage(copy, "catalog", "no json\n")
    with pytest.raises(release.InvalidCatalog, match="read"):
        release.load(spark, str(copy))
