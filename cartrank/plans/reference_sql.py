"""Reference SQL (DuckDB dialect) for result tables whose content SQL states plainly.

Each statement runs over the raw tables registered as views under their own names
and returns the same columns as the Spark query of the same name. The tests run
both and compare them; nothing in the library executes these.
"""

from __future__ import annotations

_PRODUCTS = """
products AS (
  SELECT DISTINCT printf('prd_%010d', id) AS product_id,
         category, price, stock > 0 AS in_stock
  FROM product_feed
)"""

_CLASSIFIED = (
    "WITH "
    + _PRODUCTS
    + """,
ranked AS (
  SELECT e.*, row_number() OVER (
      PARTITION BY event_id ORDER BY event_timestamp ASC NULLS FIRST, session_id ASC NULLS FIRST,
      event_type ASC NULLS FIRST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
      quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, channel ASC NULLS FIRST,
      device_type ASC NULLS FIRST, event_date ASC NULLS FIRST) AS copy_no
  FROM shop_events e
),
classified AS (
  SELECT event_id, event_type, event_timestamp, session_id, customer_id, product_id, quantity,
         unit_price, channel, device_type, event_date,
    CASE
      WHEN event_type IS NOT NULL AND event_type NOT IN
           ('product_view', 'add_to_cart', 'remove_from_cart', 'checkout_started', 'purchase')
        THEN 'invalid_event_type'
      WHEN quantity < 0 THEN 'invalid_quantity'
      WHEN unit_price < 0 THEN 'invalid_price'
      WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) THEN 'missing_product'
      WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
        THEN 'missing_customer'
      WHEN copy_no > 1 THEN 'duplicate_event_id'
      WHEN event_type IS NULL OR event_timestamp IS NULL OR session_id IS NULL OR quantity IS NULL
           OR unit_price IS NULL OR channel IS NULL OR device_type IS NULL THEN 'missing_required_field'
    END AS quarantine_reason
  FROM ranked
),
valid AS (
  SELECT * EXCLUDE (quarantine_reason) FROM classified WHERE quarantine_reason IS NULL
),
training AS (
  SELECT * FROM valid WHERE event_timestamp < TIMESTAMPTZ '2026-07-06 00:00:00+00'
),
interactions AS (
  SELECT customer_id, product_id,
    greatest(sum(CASE event_type WHEN 'product_view' THEN 1.0 WHEN 'add_to_cart' THEN 3.0
                 WHEN 'remove_from_cart' THEN -1.0 WHEN 'checkout_started' THEN 4.0
                 WHEN 'purchase' THEN 6.0 END)::DOUBLE, 0.0) AS interaction_strength,
    CAST(count(*) AS INTEGER) AS event_count
  FROM training GROUP BY customer_id, product_id
),
popularity AS (
  SELECT product_id, sum(CASE event_type WHEN 'purchase' THEN 6.0 WHEN 'add_to_cart' THEN 3.0
                         ELSE 1.0 END)::DOUBLE AS score
  FROM training GROUP BY product_id
),
baskets AS (
  SELECT DISTINCT session_id, product_id FROM training WHERE event_type = 'purchase'
),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS support
  FROM baskets a JOIN baskets b ON a.session_id = b.session_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 2
),
positive AS (
  SELECT customer_id, product_id, interaction_strength AS s FROM interactions WHERE interaction_strength > 0
),
norms AS (
  SELECT product_id, sqrt(sum(s * s)) AS norm FROM positive GROUP BY product_id
),
cosine AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b,
         sum(a.s * b.s) / (na.norm * nb.norm) AS score
  FROM positive a JOIN positive b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
  JOIN norms na ON na.product_id = a.product_id JOIN norms nb ON nb.product_id = b.product_id
  GROUP BY a.product_id, b.product_id, na.norm, nb.norm
  HAVING sum(a.s * b.s) / (na.norm * nb.norm) > 0
)
"""
)


def _q(body: str) -> str:
    return _CLASSIFIED + body


PRODUCT_DIMENSION_SQL = "WITH " + _PRODUCTS + " SELECT * FROM products"

DUPLICATE_PRODUCTS_SQL = """
SELECT id, count(*) AS copies FROM product_feed GROUP BY id HAVING count(*) > 1
"""

CATEGORY_FACETS_SQL = (
    "WITH "
    + _PRODUCTS
    + """
SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position
FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL)
"""
)

VALIDATED_EVENTS_SQL = _q("SELECT * FROM classified")
QUARANTINE_EVENTS_SQL = _q("SELECT * FROM classified WHERE quarantine_reason IS NOT NULL")
CLEAN_EVENTS_SQL = _q("SELECT * FROM valid")
QUARANTINE_REASON_COUNTS_SQL = _q(
    "SELECT quarantine_reason, count(*) AS events FROM classified WHERE quarantine_reason IS NOT NULL GROUP BY 1"
)
SEQUENCED_EVENTS_SQL = _q(
    """
SELECT *, CAST(row_number() OVER w AS INTEGER) AS event_index,
       lag(event_type) OVER w AS previous_event, lead(event_type) OVER w AS next_event
FROM valid WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp, event_id)
"""
)
SESSION_SUMMARY_SQL = _q(
    """
SELECT session_id, customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
  CAST(floor(epoch(max(event_timestamp))) - floor(epoch(min(event_timestamp))) AS INTEGER) AS duration_seconds,
  count(DISTINCT CASE WHEN event_type = 'product_view' THEN product_id END) AS viewed_product_count,
  count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_add_count,
  bool_or(event_type = 'checkout_started') AS checkout_flag,
  bool_or(event_type = 'purchase') AS purchase_flag,
  count(*) FILTER (WHERE event_type = 'add_to_cart') > 0 AND NOT bool_or(event_type = 'purchase') AS abandonment_flag
FROM valid GROUP BY session_id, customer_id
"""
)
TEMPORAL_SPLIT_SQL = _q(
    """
SELECT event_id, CASE WHEN event_timestamp < TIMESTAMPTZ '2026-07-06 00:00:00+00' THEN 'training' ELSE 'holdout' END AS split
FROM valid
"""
)
WEIGHT_EVENTS_SQL = _q(
    """
SELECT event_id,
  CASE event_type WHEN 'product_view' THEN 1.0 WHEN 'add_to_cart' THEN 3.0 WHEN 'remove_from_cart' THEN -1.0
    WHEN 'checkout_started' THEN 4.0 WHEN 'purchase' THEN 6.0 END::DOUBLE AS interaction_weight,
  CASE event_type WHEN 'purchase' THEN 6.0 WHEN 'add_to_cart' THEN 3.0 ELSE 1.0 END::DOUBLE AS popularity_weight
FROM training
"""
)
INTERACTION_STRENGTH_SQL = _q("SELECT * FROM interactions")
QUALITY_REPORT_SQL = _q(
    """
SELECT (SELECT count(*) FROM shoppers) AS customers,
       (SELECT count(*) FROM shop_events) AS events,
       (SELECT count(*) FROM classified WHERE quarantine_reason IS NULL) AS valid_events,
       (SELECT count(*) FROM classified WHERE quarantine_reason IS NOT NULL) AS quarantined_events,
       (SELECT count(*) FROM (SELECT DISTINCT session_id, customer_id FROM valid)) AS sessions,
       (SELECT count(*) FROM interactions) AS interactions
"""
)
POPULARITY_SCORES_SQL = _q("SELECT * FROM popularity")
GLOBAL_POPULARITY_SQL = _q(
    """
SELECT product_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY score DESC, product_id) AS rank FROM popularity)
WHERE rank <= 5
"""
)
CATEGORY_POPULARITY_SQL = _q(
    """
SELECT category, product_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT p.category, g.product_id, g.score,
         row_number() OVER (PARTITION BY p.category ORDER BY g.score DESC, g.product_id) AS rank
  FROM (SELECT * FROM popularity ORDER BY score DESC, product_id LIMIT 5) g
  JOIN products p USING (product_id))
WHERE rank <= 5
"""
)
CATEGORY_POPULARITY_FULL_SQL = _q(
    """
SELECT category, product_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT p.category, g.product_id, g.score,
         row_number() OVER (PARTITION BY p.category ORDER BY g.score DESC, g.product_id) AS rank
  FROM popularity g JOIN products p USING (product_id))
WHERE rank <= 5
"""
)
PURCHASE_BASKETS_SQL = _q("SELECT * FROM baskets")
COPURCHASE_PAIRS_SQL = _q("SELECT * FROM pairs")
_FBT_BODY = """
SELECT product_id, candidate_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, candidate_id) AS rank FROM (
    SELECT product_a AS product_id, product_b AS candidate_id, CAST(support AS DOUBLE) AS score FROM pairs
    UNION ALL
    SELECT product_b, product_a, CAST(support AS DOUBLE) FROM pairs))
WHERE rank <= 4
"""
FREQUENTLY_BOUGHT_TOGETHER_SQL = _q(_FBT_BODY)
ITEM_NORMS_SQL = _q(
    "SELECT product_id, sqrt(sum(interaction_strength * interaction_strength)) AS norm FROM interactions GROUP BY 1"
)
COSINE_PAIRS_SQL = _q("SELECT * FROM cosine")
_SIMILARITY_BODY = """
SELECT product_id, candidate_id, floor(score * 1e6 + 0.5) / 1e6 AS score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, candidate_id) AS rank FROM (
    SELECT product_a AS product_id, product_b AS candidate_id, score FROM cosine
    UNION ALL
    SELECT product_b, product_a, score FROM cosine))
WHERE rank <= 4
"""
ITEM_SIMILARITY_SQL = _q(_SIMILARITY_BODY)
# Both edge models nested per source product, candidates in rank order.
NEST_NEIGHBORS_SQL = _q(
    """
SELECT model, product_id,
       list({'product_id': candidate_id, 'score': floor(score * 1e6 + 0.5) / 1e6, 'rank': rank} ORDER BY rank)
         AS candidates
FROM (SELECT 'frequently-bought-together' AS model, * FROM ("""
    + _FBT_BODY
    + """)
      UNION ALL
      SELECT 'item-similarity' AS model, * FROM ("""
    + _SIMILARITY_BODY
    + """))
GROUP BY model, product_id
"""
)
HISTORY_AND_TARGETS_SQL = _q(
    """
SELECT customer_id,
  coalesce(list_sort(list_distinct(list(product_id) FILTER (WHERE event_timestamp < TIMESTAMPTZ '2026-07-06 00:00:00+00'
     AND event_type IN ('add_to_cart', 'purchase') AND product_id IS NOT NULL))), []) AS history,
  coalesce(list_sort(list_distinct(list(product_id) FILTER (WHERE event_timestamp >= TIMESTAMPTZ '2026-07-06 00:00:00+00'
     AND event_type = 'purchase' AND product_id IS NOT NULL))), []) AS targets
FROM valid GROUP BY customer_id
"""
)
EVALUATION_POPULATION_SQL = _q(
    """
SELECT count(*) AS eligible_customers, count(*) FILTER (WHERE NOT has_history) AS cold_start_customers FROM (
  SELECT customer_id,
    bool_or(event_timestamp < TIMESTAMPTZ '2026-07-06 00:00:00+00' AND event_type IN ('add_to_cart', 'purchase')) AS has_history,
    bool_or(event_timestamp >= TIMESTAMPTZ '2026-07-06 00:00:00+00' AND event_type = 'purchase') AS has_target
  FROM valid GROUP BY customer_id) WHERE has_target
"""
)
SESSION_FUNNEL_SQL = _q(
    """
SELECT event_date, channel, device_type,
  count(DISTINCT (session_id, customer_id)) FILTER (WHERE event_type = 'product_view') AS view_sessions,
  count(DISTINCT (session_id, customer_id)) FILTER (WHERE event_type = 'add_to_cart') AS cart_sessions,
  count(DISTINCT (session_id, customer_id)) FILTER (WHERE event_type = 'checkout_started') AS checkout_sessions,
  count(DISTINCT (session_id, customer_id)) FILTER (WHERE event_type = 'purchase') AS purchase_sessions
FROM valid GROUP BY event_date, channel, device_type
"""
)
ABANDONED_CARTS_SQL = _q(
    """
SELECT session_id, customer_id, max(event_timestamp) AS session_end,
  coalesce(list_sort(list(product_id) FILTER (WHERE event_type = 'add_to_cart' AND from_end = 1)), []) AS products
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY session_id, customer_id, product_id, event_type IN ('add_to_cart', 'remove_from_cart')
    ORDER BY event_timestamp DESC, event_id DESC) AS from_end
  FROM valid)
GROUP BY session_id, customer_id
HAVING bool_or(event_type = 'add_to_cart') AND NOT bool_or(event_type = 'purchase')
"""
)
REPEAT_PURCHASE_RATE_SQL = _q(
    """
SELECT coalesce(s.segment, 'unknown') AS segment, count(*) AS buyers,
  count(*) FILTER (WHERE b.repeats) AS repeat_buyers, count(*) FILTER (WHERE b.repeats) / count(*) AS repeat_rate
FROM (
  SELECT e.customer_id, bool_or(EXISTS (
    SELECT 1 FROM valid l WHERE l.event_type = 'purchase' AND l.customer_id = e.customer_id
      AND l.product_id = e.product_id AND l.event_timestamp >= TIMESTAMPTZ '2026-07-06 00:00:00+00')) AS repeats
  FROM training e WHERE e.event_type = 'purchase' GROUP BY e.customer_id) b
JOIN shoppers s ON s.customer_id = b.customer_id
GROUP BY 1
"""
)
INFERRED_PREFERENCES_SQL = _q(
    """
SELECT s.customer_id, coalesce(t.best, []) AS preferred_categories FROM shoppers s LEFT JOIN (
  SELECT customer_id, list(category ORDER BY total DESC, category)[1:2] AS best FROM (
    SELECT i.customer_id, p.category, sum(i.interaction_strength) AS total
    FROM interactions i JOIN products p ON p.product_id = i.product_id GROUP BY 1, 2)
  WHERE total > 0 GROUP BY customer_id) t ON t.customer_id = s.customer_id
"""
)

SEARCH_CATALOG_SQL = """
WITH cat AS (
  SELECT DISTINCT printf('prd_%010d', f.id) AS product_id, f.category,
    CAST(round_even(CAST(CAST(f.price AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) AS price,
    f.rating, CAST(greatest(0, 100 - f.position) AS INTEGER) AS popularity_score,
    lower(coalesce(f.title, '') || ' ' || coalesce(f.description, '') || ' ' ||
          coalesce(p.prefix || '-' || printf('%04d', f.id), '')) AS text_en,
    lower(coalesce(f.name_es, '') || ' ' || coalesce(f.description_es, '') || ' ' ||
          coalesce(p.prefix || '-' || printf('%04d', f.id), '')) AS text_es
  FROM product_feed f LEFT JOIN category_prefixes p ON p.category = f.category
),
req AS (
  SELECT request_id, coalesce(sort, '') AS sort, locale, coalesce(category, '') AS want,
    lower(regexp_replace(coalesce(query, ''), '^[\\s\\p{Z}\\x{85}\\x{FEFF}]+|[\\s\\p{Z}\\x{85}\\x{FEFF}]+$', '', 'g')) AS q
  FROM search_requests
),
found AS (
  SELECT r.request_id, r.sort, c.* FROM req r JOIN cat c
    ON (r.want = '' OR r.want = c.category)
   AND (r.q = '' OR strpos(CASE WHEN r.locale = 'en' THEN c.text_en ELSE c.text_es END, r.q) > 0)
  WHERE r.locale IN ('en', 'es')
)
SELECT request_id, product_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY
    CASE WHEN sort = 'price-asc' THEN CAST(price AS DOUBLE)
         WHEN sort = 'price-desc' THEN -CAST(price AS DOUBLE)
         WHEN sort = 'rating' THEN -rating
         ELSE -CAST(popularity_score AS DOUBLE) END ASC NULLS LAST, product_id) AS INTEGER) AS position
FROM found
"""

# Query name -> reference SQL, for the tests.
# Interactions of the days before, and of all days, each worked out from scratch.
ADD_EVENT_BATCH_SQL = f"""
WITH earlier AS (
  {_CLASSIFIED.replace("FROM shop_events e", "FROM shop_events e WHERE event_date < '2026-06-29'")}
  SELECT * FROM interactions
),
later AS ({_CLASSIFIED} SELECT * FROM interactions)
SELECT customer_id, product_id,
  e.interaction_strength AS old_strength, l.interaction_strength AS new_strength,
  e.event_count AS old_count, l.event_count AS new_count
FROM earlier e FULL JOIN later l USING (customer_id, product_id)
WHERE e.interaction_strength IS DISTINCT FROM l.interaction_strength OR e.event_count IS DISTINCT FROM l.event_count
"""

REFERENCE_SQL = {
    "product_dimension": PRODUCT_DIMENSION_SQL,
    "duplicate_products": DUPLICATE_PRODUCTS_SQL,
    "category_facets": CATEGORY_FACETS_SQL,
    "validate_events": VALIDATED_EVENTS_SQL,
    "quarantine_events": QUARANTINE_EVENTS_SQL,
    "clean_events": CLEAN_EVENTS_SQL,
    "quarantine_reason_counts": QUARANTINE_REASON_COUNTS_SQL,
    "sequence_events": SEQUENCED_EVENTS_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "temporal_split": TEMPORAL_SPLIT_SQL,
    "weight_events": WEIGHT_EVENTS_SQL,
    "interaction_strength": INTERACTION_STRENGTH_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "popularity_scores": POPULARITY_SCORES_SQL,
    "global_popularity": GLOBAL_POPULARITY_SQL,
    "category_popularity": CATEGORY_POPULARITY_SQL,
    "category_popularity_full": CATEGORY_POPULARITY_FULL_SQL,
    "purchase_baskets": PURCHASE_BASKETS_SQL,
    "copurchase_pairs": COPURCHASE_PAIRS_SQL,
    "frequently_bought_together": FREQUENTLY_BOUGHT_TOGETHER_SQL,
    "item_norms": ITEM_NORMS_SQL,
    "cosine_pairs": COSINE_PAIRS_SQL,
    "item_similarity": ITEM_SIMILARITY_SQL,
    "nest_neighbors": NEST_NEIGHBORS_SQL,
    "history_and_targets": HISTORY_AND_TARGETS_SQL,
    "evaluation_population": EVALUATION_POPULATION_SQL,
    "session_funnel": SESSION_FUNNEL_SQL,
    "abandoned_carts": ABANDONED_CARTS_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
    "inferred_preferences": INFERRED_PREFERENCES_SQL,
    "search_catalog": SEARCH_CATALOG_SQL,
    "add_event_batch": ADD_EVENT_BATCH_SQL,
}
