"""Defaults shared by the jobs. Every operator takes these as arguments."""

from __future__ import annotations

# Training is strictly before this instant; events at or after it are holdout.
CUTOFF = "2026-07-06T00:00:00Z"
# The day from which events reach the stored layers as a batch of their own.
FIRST_NEW_DAY = "2026-06-29"
# The hybrid weights are chosen on the purchases from here to the cutoff.
TUNING_CUTOFF = "2026-06-29T00:00:00Z"

# Event types accepted by validation, with their interaction weights.
EVENT_TYPES = ("product_view", "add_to_cart", "remove_from_cart", "checkout_started", "purchase")
INTERACTION_WEIGHTS = {
    "product_view": 1.0,
    "add_to_cart": 3.0,
    "remove_from_cart": -1.0,
    "checkout_started": 4.0,
    "purchase": 6.0,
}
# Popularity counts purchases 6, cart adds 3 and every other event type 1.
POPULARITY_WEIGHTS = {"purchase": 6.0, "add_to_cart": 3.0}
POPULARITY_DEFAULT_WEIGHT = 1.0

POPULARITY_LIST_SIZE = 5
MIN_PAIR_SUPPORT = 2
NEIGHBOURS_PER_PRODUCT = 4
CATEGORY_CAP = 2
K_VALUES = (3, 5, 10)
OFFLINE_LIST_SIZE = 10
PRODUCT_LIST_SIZE = 5
SERVED_LIST_SIZE = 3
SPARSE_HISTORY_BELOW = 2

# Names of the offline strategies and the reason code each one reports.
STRATEGY_REASONS = {
    "global-popularity": "global_popularity",
    "category-popularity": "category_popularity",
    "frequently-bought-together": "frequently_bought_together",
    "item-similarity": "item_similarity",
    "hybrid": "hybrid_ranker",
}
# Serving calls the first strategy "popularity".
SERVING_REASONS = {
    "popularity": "global_popularity",
    "category-popularity": "category_popularity",
    "frequently-bought-together": "frequently_bought_together",
    "item-similarity": "item_similarity",
    "hybrid": "hybrid_ranker",
}
FALLBACK_REASON = "cold_start_fallback"

# Signals of the hybrid ranker, in the order their contributions are added.
HYBRID_SIGNALS = ("popularity", "category", "basket", "similarity", "novelty")

# Artifact size budgets in bytes.
FILE_BUDGET = 1_000_000
TOTAL_BUDGET = 3_000_000
# What a whole run may publish for each product of a larger catalogue.
BUDGET_PER_PRODUCT = 75_000
SCHEMA_VERSION = "1.0"
DEFAULT_SEED = 42

