"""Incremental merges of one period of events into stored dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.dimensions import (
    _brand_values, _first_seen_codes, attach_dimension_keys, build_products, build_users,
    category_levels,
)
from shoplens.operators.keys import number_dimension
from shoplens.schemas import PRODUCT_COLUMNS, USER_COLUMNS

_USER_COUNTERS = ("total_sessions", "total_events", "total_purchases")


def _next_id(df: DataFrame, col: str):
    return df.select((F.coalesce(F.max(col), F.lit(0)) + 1).cast("int")).scalar()


def insert_new_brands(brands: DataFrame, events: DataFrame) -> DataFrame:
    """Stored brands unchanged, plus unseen non-empty brands numbered after the maximum id."""
    new = _brand_values(events).join(brands.select("brand_name"), "brand_name", "left_anti")
    numbered = number_dimension(new, [F.col("brand_name")], "brand_id", start=_next_id(brands, "brand_id"))
    return brands.select("brand_id", "brand_name").unionByName(numbered.select("brand_id", "brand_name"))


def insert_new_categories(categories: DataFrame, events: DataFrame) -> DataFrame:
    """Stored categories unchanged, plus unseen codes numbered after the maximum id.

    New codes are ordered by their earliest event, then code; no second null member.
    """
    known = categories.where(F.col("category_code").isNotNull()).select("category_code")
    new = _first_seen_codes(events).join(known, "category_code", "left_anti")
    numbered = number_dimension(new, [F.col("first_time"), F.col("category_code")], "category_id",
                                start=_next_id(categories, "category_id"))
    cols = ["category_id", "category_code", "category_level_1", "category_level_2", "category_level_3"]
    return categories.select(*cols).unionByName(
        numbered.select("category_id", "category_code", *category_levels()))


def insert_new_products(products: DataFrame, events: DataFrame, brands: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """Stored products unchanged, plus products first seen in ``events`` with zero counters.

    Only events of unknown products are described, after an anti join with the known
    ids, so the work grows with the new products, not with the whole history.
    """
    known = (products.select("product_id"))
    unseen = events.join(known, "product_id", "left_anti")
    described = attach_dimension_keys(build_products(unseen), brands, categories)
    zero = F.lit(0).cast("long")
    new = described.select("product_id", "category_id", "brand_id", "current_price",
                           zero.alias("total_views"), zero.alias("total_carts"), zero.alias("total_purchases"))
    return products.select(*PRODUCT_COLUMNS).unionByName(new)


def merge_users(users: DataFrame, period_events: DataFrame) -> DataFrame:
    """Insert new users (counters 0) and widen first/last seen of known users.

    Known users keep their counters; a null time on one side yields the other.
    """
    delta = build_users(period_events)
    both = users.select(*USER_COLUMNS, F.lit(0).alias("_side")).unionByName(
        delta.select("user_id", "first_seen", "last_seen", F.lit(1).alias("_side")),
        allowMissingColumns=True)
    known = F.col("_side") == 0
    merged = both.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.bool_or(known).alias("_known"),
        *[F.max(F.when(known, F.col(c))).alias(c) for c in _USER_COUNTERS])
    return merged.select(
        "user_id", "first_seen", "last_seen",
        *[F.when(F.col("_known"), F.col(c)).otherwise(F.lit(0)).cast("long").alias(c) for c in _USER_COUNTERS])


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the incremental merges.

MERGE_USERS_SQL = """
WITH d AS (SELECT user_id, min(event_time) AS f, max(event_time) AS l FROM shop_events
           WHERE event_time >= TIMESTAMP '2019-10-01' AND event_time < TIMESTAMP '2019-11-01' GROUP BY user_id)
SELECT coalesce(u.user_id, d.user_id) AS user_id,
       CASE WHEN u.first_seen IS NULL THEN d.f WHEN d.f IS NULL THEN u.first_seen ELSE least(u.first_seen, d.f) END AS first_seen,
       CASE WHEN u.last_seen IS NULL THEN d.l WHEN d.l IS NULL THEN u.last_seen ELSE greatest(u.last_seen, d.l) END AS last_seen,
       CAST(CASE WHEN u.user_id IS NULL THEN 0 ELSE u.total_sessions END AS BIGINT) AS total_sessions,
       CAST(CASE WHEN u.user_id IS NULL THEN 0 ELSE u.total_events END AS BIGINT) AS total_events,
       CAST(CASE WHEN u.user_id IS NULL THEN 0 ELSE u.total_purchases END AS BIGINT) AS total_purchases
FROM user_state u FULL JOIN d ON d.user_id = u.user_id
"""

INSERT_NEW_BRANDS_SQL = """
SELECT brand_id, brand_name FROM brand_state
UNION ALL
SELECT CAST((SELECT coalesce(max(brand_id), 0) FROM brand_state) + row_number() OVER (ORDER BY brand) AS INTEGER), brand
FROM (SELECT DISTINCT brand FROM shop_events WHERE brand IS NOT NULL AND brand <> ''
      AND brand NOT IN (SELECT brand_name FROM brand_state WHERE brand_name IS NOT NULL))
"""

INSERT_NEW_CATEGORIES_SQL = """
WITH n AS (SELECT category_code, min(event_time) AS ft FROM shop_events WHERE category_code IS NOT NULL
           AND category_code NOT IN (SELECT category_code FROM category_state WHERE category_code IS NOT NULL)
           GROUP BY category_code)
SELECT category_id, category_code, category_level_1, category_level_2, category_level_3 FROM category_state
UNION ALL
SELECT CAST((SELECT coalesce(max(category_id), 0) FROM category_state) + row_number() OVER (ORDER BY ft, category_code) AS INTEGER),
       category_code, string_split(category_code, '.')[1], string_split(category_code, '.')[2],
       string_split(category_code, '.')[3]
FROM n
"""


def _insert_new_products_sql() -> str:
    from shoplens.operators.dimensions import RESOLVE_PRODUCT_KEYS_SQL
    keyed = RESOLVE_PRODUCT_KEYS_SQL.replace(
        "SELECT product_id, CAST(category_id AS INTEGER) AS category_id, CAST(brand_id AS INTEGER) AS brand_id FROM k",
        "SELECT product_id, CAST(category_id AS INTEGER) AS category_id, CAST(brand_id AS INTEGER) AS brand_id, "
        "current_price, CAST(0 AS BIGINT) AS total_views, CAST(0 AS BIGINT) AS total_carts, "
        "CAST(0 AS BIGINT) AS total_purchases FROM k WHERE product_id NOT IN (SELECT product_id FROM product_state)")
    return f"SELECT * FROM product_state UNION ALL SELECT * FROM ({keyed})"


INSERT_NEW_PRODUCTS_SQL = _insert_new_products_sql()
