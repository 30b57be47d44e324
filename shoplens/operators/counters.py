"""Product and user counters, recomputed from events or accumulated month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import count_type
from shoplens.schemas import PRODUCT_COLUMNS, USER_COLUMNS

_COUNTER_OF = {"total_views": "view", "total_carts": "cart", "total_purchases": "purchase"}


def product_event_counts(events: DataFrame) -> DataFrame:
    """Views, carts and purchases per product in one scan (aggregate before any join)."""
    return events.groupBy("product_id").agg(
        *[count_type(t).alias(c) for c, t in _COUNTER_OF.items()])


def product_counters(products: DataFrame, events: DataFrame) -> DataFrame:
    """Recount every stored product's counters from all events; 0 without events.

    Stored counter values are ignored; events of unknown products are dropped.
    """
    counts = product_event_counts(events)
    joined = products.select("product_id").join(counts, "product_id", "left")
    return joined.select("product_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                         for c in _COUNTER_OF])


def products_with_counters(products: DataFrame, events: DataFrame) -> DataFrame:
    """The product table with its three counters replaced by a fresh recount (one join)."""
    keep = [c for c in PRODUCT_COLUMNS if c not in _COUNTER_OF]
    joined = products.select(*keep).join(product_event_counts(events), "product_id", "left")
    return joined.select(*keep, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in _COUNTER_OF])


def accumulate_product_counters(products: DataFrame, month_events: DataFrame) -> DataFrame:
    """Add one period's counts to the stored counters; a null stored counter stays null."""
    counts = product_event_counts(month_events)
    joined = products.join(counts.select("product_id", *[F.col(c).alias(f"_d_{c}") for c in _COUNTER_OF]),
                           "product_id", "left")
    out = [F.col(c) for c in PRODUCT_COLUMNS if c not in _COUNTER_OF]
    out += [(F.col(c) + F.coalesce(F.col(f"_d_{c}"), F.lit(0))).cast("long").alias(c) for c in _COUNTER_OF]
    return joined.select(*out).select(*PRODUCT_COLUMNS)


def user_counters(users: DataFrame, events: DataFrame) -> DataFrame:
    """Recount each stored user's distinct sessions, events (any type) and purchase events.

    All three come from one aggregation of the events. Users without events get 0;
    unknown users are ignored, and so are stored counter values.
    """
    per_user = events.groupBy("user_id").agg(
        F.count_distinct("user_session").alias("total_sessions"),
        F.count(F.lit(1)).alias("total_events"), count_type("purchase").alias("total_purchases"))
    return users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                     for c in ("total_sessions", "total_events", "total_purchases")])


def users_with_counters(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The user dimension with its counters, from one aggregation of the events.

    First and last seen, events and purchase events come from a single grouping of
    the events by user; sessions are counted from the sessions table.
    """
    per_user = events.groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("total_events"), count_type("purchase").alias("total_purchases"))
    per_session = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("_sessions"))
    return per_user.join(per_session, "user_id", "left").select(
        "user_id", "first_seen", "last_seen",
        F.coalesce(F.col("_sessions"), F.lit(0)).cast("long").alias("total_sessions"),
        F.col("total_events").cast("long"), F.col("total_purchases").cast("long")).select(*USER_COLUMNS)


def product_totals(products: DataFrame) -> DataFrame:
    """Summed counters (nulls skipped) and the number of product rows."""
    return products.agg(
        *[F.sum(c).cast("long").alias(c) for c in _COUNTER_OF],
        F.count(F.lit(1)).alias("product_count"))


def user_totals(users: DataFrame) -> DataFrame:
    """Summed user counters, the number of users and of users with a purchase."""
    return users.agg(
        F.sum("total_sessions").cast("long").alias("total_sessions"),
        F.sum("total_events").cast("long").alias("total_events"),
        F.sum("total_purchases").cast("long").alias("total_purchases"),
        F.count(F.lit(1)).alias("user_count"),
        F.count_if(F.col("total_purchases") > 0).alias("users_with_purchase"))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the counter queries.

PRODUCT_COUNTERS_SQL = """
SELECT p.product_id, CAST(coalesce(c.v, 0) AS BIGINT) AS total_views, CAST(coalesce(c.c, 0) AS BIGINT) AS total_carts,
       CAST(coalesce(c.p, 0) AS BIGINT) AS total_purchases
FROM product_state p LEFT JOIN (
  SELECT product_id, count(*) FILTER (WHERE event_type = 'view') AS v, count(*) FILTER (WHERE event_type = 'cart') AS c,
         count(*) FILTER (WHERE event_type = 'purchase') AS p FROM shop_events GROUP BY product_id) c
ON c.product_id = p.product_id
"""

ACCUMULATE_PRODUCT_COUNTERS_SQL = """
SELECT p.product_id, p.category_id, p.brand_id, p.current_price,
       CAST(p.total_views + coalesce(c.v, 0) AS BIGINT) AS total_views,
       CAST(p.total_carts + coalesce(c.c, 0) AS BIGINT) AS total_carts,
       CAST(p.total_purchases + coalesce(c.p, 0) AS BIGINT) AS total_purchases
FROM product_state p LEFT JOIN (
  SELECT product_id, count(*) FILTER (WHERE event_type = 'view') AS v, count(*) FILTER (WHERE event_type = 'cart') AS c,
         count(*) FILTER (WHERE event_type = 'purchase') AS p FROM shop_events
  WHERE event_time >= TIMESTAMP '2019-10-01' AND event_time < TIMESTAMP '2019-11-01' GROUP BY product_id) c
ON c.product_id = p.product_id
"""

PRODUCT_TOTALS_SQL = """
SELECT CAST(sum(total_views) AS BIGINT) AS total_views, CAST(sum(total_carts) AS BIGINT) AS total_carts,
       CAST(sum(total_purchases) AS BIGINT) AS total_purchases, count(*) AS product_count FROM product_state
"""

USER_TOTALS_SQL = """
SELECT CAST(sum(total_sessions) AS BIGINT) AS total_sessions, CAST(sum(total_events) AS BIGINT) AS total_events,
       CAST(sum(total_purchases) AS BIGINT) AS total_purchases, count(*) AS user_count,
       count(*) FILTER (WHERE total_purchases > 0) AS users_with_purchase FROM user_state
"""


USER_COUNTERS_SQL = """
SELECT u.user_id, CAST(coalesce(c.s, 0) AS BIGINT) AS total_sessions, CAST(coalesce(c.e, 0) AS BIGINT) AS total_events,
       CAST(coalesce(c.p, 0) AS BIGINT) AS total_purchases
FROM user_state u LEFT JOIN (
  SELECT user_id, count(DISTINCT user_session) AS s, count(*) AS e, count(*) FILTER (WHERE event_type = 'purchase') AS p
  FROM shop_events GROUP BY user_id) c
ON c.user_id = u.user_id
"""

UPDATE_AGGREGATES_SQL = f"""
WITH pc AS ({PRODUCT_COUNTERS_SQL}), uc AS ({USER_COUNTERS_SQL})
SELECT (SELECT CAST(sum(total_views) AS BIGINT) FROM pc) AS total_views,
       (SELECT CAST(sum(total_carts) AS BIGINT) FROM pc) AS total_carts,
       (SELECT CAST(sum(total_purchases) AS BIGINT) FROM pc) AS total_purchases,
       (SELECT count(*) FROM pc) AS product_count,
       (SELECT CAST(sum(total_sessions) AS BIGINT) FROM uc) AS total_sessions,
       (SELECT CAST(sum(total_events) AS BIGINT) FROM uc) AS total_events,
       (SELECT CAST(sum(total_purchases) AS BIGINT) FROM uc) AS total_user_purchases,
       (SELECT count(*) FROM uc) AS user_count,
       (SELECT count(*) FILTER (WHERE total_purchases > 0) FROM uc) AS users_with_purchase
"""
