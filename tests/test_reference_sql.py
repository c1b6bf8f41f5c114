"""Every query with reference SQL equals it, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from cartrank.plans import jobs, results
from cartrank.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_dir

QUERIES = {
    "product_dimension": results.product_dimension,
    "duplicate_products": results.duplicate_products,
    "category_facets": results.category_facets,
    "validate_events": results.validated_events,
    "quarantine_events": results.quarantine_events,
    "clean_events": results.clean_events,
    "quarantine_reason_counts": results.quarantine_reason_counts,
    "sequence_events": results.sequenced_events,
    "session_summary": results.sessions,
    "temporal_split": results.temporal_split,
    "weight_events": results.weight_events,
    "interaction_strength": results.interactions,
    "quality_report": results.quality_report,
    "popularity_scores": results.popularity_scores,
    "global_popularity": results.global_popularity,
    "category_popularity": results.category_popularity,
    "category_popularity_full": results.category_popularity_full,
    "purchase_baskets": results.purchase_baskets,
    "copurchase_pairs": results.copurchase_pairs,
    "frequently_bought_together": results.frequently_bought_together,
    "item_norms": results.item_norms,
    "cosine_pairs": results.cosine_pairs,
    "item_similarity": results.item_similarity,
    "nest_neighbors": results.nest_neighbors,
    "history_and_targets": results.history_and_targets,
    "evaluation_population": results.evaluation_population,
    "session_funnel": jobs.session_funnel,
    "abandoned_carts": results.abandoned_carts,
    "repeat_purchase_rate": results.repeat_purchase_rate,
    "inferred_preferences": results.inferred_preferences,
    "search_catalog": results.search_catalog,
    "add_event_batch": jobs.add_event_batch,
}


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, scale, name):
    root = data_dir("sf0.01") if scale == "sf0.01" else os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    assert_same(QUERIES[name](spark, root), duck(root, REFERENCE_SQL[name]))


def test_written_valid_layer_equals_lazy_classification(spark, sf0001):
    assert_same(jobs.validate_events(spark, sf0001), duck(sf0001, REFERENCE_SQL["validate_events"]))


@pytest.mark.parametrize(
    "name,job",
    [
        ("sequence_events", jobs.sequence_events),
        ("session_summary", jobs.session_summary),
        ("interaction_strength", jobs.interaction_strength),
    ],
)
def test_written_curated_layers_match_reference(spark, sf0001, name, job):
    assert_same(job(spark, sf0001), duck(sf0001, REFERENCE_SQL[name]))
