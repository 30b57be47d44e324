"""The five summary marts and the two daily statistics tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    FUNNEL_STAGES, count_type, event_date, event_month, percent, purchase_revenue,
)
from shoplens.operators.dimensions import enrich_products
from shoplens.schemas import MONEY_SUM

MART_NAMES = (
    "mv_sales_funnel",
    "mv_product_conversion_rates",
    "mv_abandoned_carts",
    "mv_user_session_analytics",
    "mv_brand_popularity_trends",
)


def _funnel_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type").isin(*FUNNEL_STAGES))


def _count_ids(events: DataFrame, *keys: str) -> DataFrame:
    """Events, distinct users and distinct products per ``keys``.

    Users and products are each reduced to distinct ids on their own, as there are far fewer of
    either than of pairs; counting the users' rows gives the events.
    """
    users = events.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*keys).agg(
        F.sum("n").alias("event_count"), F.count("user_id").alias("unique_users"))
    products = events.groupBy(*keys, "product_id").agg(F.lit(1)).groupBy(*keys).agg(F.count("product_id").alias("unique_products"))
    return users.join(products, list(keys))


def funnel_by_month(events: DataFrame) -> DataFrame:
    """Events, distinct users and distinct products per (month, stage)."""
    return _count_ids(_funnel_events(events).withColumn("event_month", event_month("event_time")), "event_month", "event_type")


def sales_funnel(events: DataFrame, distinct: str = "per_month") -> DataFrame:
    """Events, users and products per funnel stage; a stage without events has no row.

    ``distinct="per_month"`` counts uniques within each calendar month and sums the
    months, so a user active in three months counts three times (the stored mart's
    definition). ``distinct="global"`` counts true distinct ids over the whole period.
    Either way events are first counted by user and by product, which spreads a hot stage
    over all tasks.
    """
    if distinct == "global":
        return _count_ids(_funnel_events(events), "event_type")
    if distinct != "per_month":
        raise ValueError("distinct must be 'per_month' or 'global'")
    return funnel_by_month(events).groupBy("event_type").agg(
        F.sum("event_count").cast("long").alias("event_count"),
        F.sum("unique_users").cast("long").alias("unique_users"),
        F.sum("unique_products").cast("long").alias("unique_products"))


def approx_funnel_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Funnel with HyperLogLog++ estimates of distinct users and products.

    Each task keeps a fixed-size sketch per stage, so the cost is one scan and a
    tiny shuffle regardless of how many distinct ids there are.
    """
    return _funnel_events(events).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.approx_count_distinct("product_id", rsd).alias("approx_products"))


def _leaderboard(products, brands, categories, condition, order, cap, columns):
    ranked = products.where(condition)
    top = ranked.orderBy(*order).limit(cap)
    enriched = enrich_products(top, brands, categories)
    return enriched.orderBy(*order).select(*columns)


def product_conversion(products: DataFrame, brands: DataFrame, categories: DataFrame,
                       min_views: int = 100, cap: int = 1000) -> DataFrame:
    """Best-converting products among those with at least ``min_views`` views.

    Rates are exact percentages to two places. The cut is a distributed top-k
    (each task keeps its best ``cap`` rows); names are joined on only for the rows kept.
    """
    with_rates = products.withColumn("conversion_rate", percent("total_purchases", "total_views")) \
        .withColumn("cart_rate", percent("total_carts", "total_views"))
    order = [F.col("conversion_rate").desc(), F.col("total_purchases").desc(), F.col("product_id").asc()]
    cols = ["product_id", "brand_id", "brand_name", "category_id", "category_level_1", "category_level_2",
            "current_price", "total_views", "total_carts", "total_purchases", "conversion_rate", "cart_rate"]
    return _leaderboard(with_rates, brands, categories, F.col("total_views") >= min_views, order, cap, cols)


def abandoned_carts(products: DataFrame, brands: DataFrame, categories: DataFrame,
                    carts_above: int = 10, cap: int = 1000) -> DataFrame:
    """Products with the most carts not matched by purchases (can be negative)."""
    with_counts = products.withColumn(
        "abandoned_count", (F.col("total_carts") - F.col("total_purchases")).cast("long")) \
        .withColumn("abandonment_rate", percent("abandoned_count", "total_carts"))
    order = [F.col("abandoned_count").desc(), F.col("product_id").asc()]
    cols = ["product_id", "brand_id", "brand_name", "category_id", "category_level_1", "category_level_2",
            "current_price", "total_carts", "total_purchases", "abandoned_count", "abandonment_rate"]
    return _leaderboard(with_counts, brands, categories, F.col("total_carts") > carts_above, order, cap, cols)


def brand_daily_activity(events: DataFrame, with_users: bool = True) -> DataFrame:
    """Per (date, brand as stored): views, carts, purchases, distinct users, revenue.

    Revenue sums purchase prices, other events adding 0, so it is null only when
    every row of the group is a purchase without a price.
    """
    aggs = [count_type("view").alias("views"), count_type("cart").alias("carts"),
            count_type("purchase").alias("purchases")]
    if with_users:
        aggs.append(F.count_distinct("user_id").alias("unique_users"))
    aggs.append(F.sum(purchase_revenue()).cast(MONEY_SUM).alias("revenue"))
    return events.where(F.col("brand").isNotNull()).groupBy(
        event_date("event_time").alias("date"), "brand").agg(*aggs)


def with_brand_ids(daily: DataFrame, brands: DataFrame) -> DataFrame:
    """Daily brand activity with the stored brand id, if any."""
    ids = brands.select(F.col("brand_name").alias("brand"), "brand_id")
    return daily.join(ids, "brand", "left").select(
        "date", "brand", F.col("brand_id").cast("int").alias("brand_id"),
        "views", "carts", "purchases", "unique_users", "revenue")


def brand_trends(events: DataFrame, brands: DataFrame) -> DataFrame:
    """The brand trends mart: activity per day and brand, aggregated before brand ids are joined on."""
    return with_brand_ids(brand_daily_activity(events), brands)


def approx_daily_brand_users(events: DataFrame, lg_size: int = 14) -> DataFrame:
    """Per (date, brand): exact row count and an estimate of users.

    The HyperLogLog sketches of up to ``2 ** lg_size`` slots stay small in groups of few
    users, which most are; the standard error is below 1%.
    """
    return events.where(F.col("brand").isNotNull()).groupBy(
        event_date("event_time").alias("date"), "brand").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_size)).alias("approx_users"))


def daily_product_stats(events: DataFrame) -> DataFrame:
    """Views, carts and purchases per (date, product); other event types give zeros."""
    return events.groupBy(event_date("event_time").alias("date"), "product_id").agg(
        count_type("view").alias("views"), count_type("cart").alias("carts"),
        count_type("purchase").alias("purchases"))


def daily_brand_stats(events: DataFrame, brands: DataFrame) -> DataFrame:
    """Views, carts and purchases per (date, known brand name).

    Equivalent to joining events to brands by exact name first, but aggregated per
    (date, brand) before the join so only one row per group meets the brand table.
    """
    daily = events.where(F.col("brand").isNotNull()).groupBy(
        event_date("event_time").alias("date"), F.col("brand").alias("brand_name")).agg(
        count_type("view").alias("views"), count_type("cart").alias("carts"),
        count_type("purchase").alias("purchases"))
    names = (brands.select("brand_name").where(F.col("brand_name").isNotNull()).distinct())
    return daily.join(names, "brand_name", "left_semi").select(
        "date", "brand_name", "views", "carts", "purchases")


def session_conversion_by_month(events: DataFrame) -> DataFrame:
    """Per calendar month: sessions, and how many of them viewed, carted and purchased.

    Session-level conversion complements the event-count funnel: a session is a
    (session UUID, user) pair and counts in every month it has events in. Rates are
    exact percentages of the month's sessions.
    """
    per_session = events.where(F.col("user_session").isNotNull()).groupBy(
        event_month("event_time").alias("event_month"), "user_session", "user_id").agg(
        *[F.bool_or(F.col("event_type") == t).alias(t) for t in FUNNEL_STAGES])
    monthly = per_session.groupBy("event_month").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.col(t)).alias(f"{t}_sessions") for t in FUNNEL_STAGES])
    return monthly.select(
        "event_month", "sessions", "view_sessions", "cart_sessions", "purchase_sessions",
        percent("cart_sessions", "sessions").alias("cart_session_rate"),
        percent("purchase_sessions", "sessions").alias("purchase_session_rate"))


def category_daily_stats(events: DataFrame) -> DataFrame:
    """Per (date, top-level category): views, carts, purchases and purchase revenue.

    The top level is the first piece of the dotted code; events without a code are
    left out. Revenue follows the brand trends' rule (null only when every row is a
    purchase without a price).
    """
    level_1 = F.get(F.split(F.col("category_code"), "[.]"), 0)
    return events.where(F.col("category_code").isNotNull()).groupBy(
        event_date("event_time").alias("date"), level_1.alias("category_level_1")).agg(
        count_type("view").alias("views"), count_type("cart").alias("carts"),
        count_type("purchase").alias("purchases"),
        F.sum(purchase_revenue()).cast(MONEY_SUM).alias("revenue"))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the marts.

_FUNNEL_MONTHS = """
SELECT strftime(event_time, '%Y-%m') AS event_month, event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT product_id) AS unique_products
FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY 1, 2"""

FUNNEL_BY_MONTH_SQL = _FUNNEL_MONTHS

SALES_FUNNEL_SQL = f"""
SELECT event_type, CAST(sum(event_count) AS BIGINT) AS event_count, CAST(sum(unique_users) AS BIGINT) AS unique_users,
       CAST(sum(unique_products) AS BIGINT) AS unique_products FROM ({_FUNNEL_MONTHS}) GROUP BY event_type
"""

SALES_FUNNEL_GLOBAL_SQL = """
SELECT event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT product_id) AS unique_products
FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY event_type
"""


def _leaderboards_sql():
    from shoplens.functions.columns import sql_percent
    enrich = """FROM product_state p LEFT JOIN brand_state b ON b.brand_id = p.brand_id
LEFT JOIN category_state c ON c.category_id = p.category_id"""
    conv = f"""
SELECT p.product_id, p.brand_id, b.brand_name, p.category_id, c.category_level_1, c.category_level_2, p.current_price,
       p.total_views, p.total_carts, p.total_purchases,
       {sql_percent('p.total_purchases', 'p.total_views')} AS conversion_rate,
       {sql_percent('p.total_carts', 'p.total_views')} AS cart_rate
{enrich} WHERE p.total_views >= 100
ORDER BY conversion_rate DESC, p.total_purchases DESC, p.product_id LIMIT 1000
"""
    aband = f"""
SELECT p.product_id, p.brand_id, b.brand_name, p.category_id, c.category_level_1, c.category_level_2, p.current_price,
       p.total_carts, p.total_purchases, CAST(p.total_carts - p.total_purchases AS BIGINT) AS abandoned_count,
       {sql_percent('p.total_carts - p.total_purchases', 'p.total_carts')} AS abandonment_rate
{enrich} WHERE p.total_carts > 10
ORDER BY abandoned_count DESC, p.product_id LIMIT 1000
"""
    return conv, aband


PRODUCT_CONVERSION_SQL, ABANDONED_CARTS_SQL = _leaderboards_sql()

BRAND_DAILY_SQL = """
SELECT CAST(event_time AS DATE) AS date, brand,
       count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(DISTINCT user_id) AS unique_users,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(20,2)) AS revenue
FROM shop_events WHERE brand IS NOT NULL GROUP BY 1, 2"""

BRAND_TRENDS_SQL = f"""
SELECT t.date, t.brand, CAST(b.brand_id AS INTEGER) AS brand_id, t.views, t.carts, t.purchases, t.unique_users, t.revenue
FROM ({BRAND_DAILY_SQL}) t LEFT JOIN brand_state b ON b.brand_name = t.brand
"""

DAILY_PRODUCT_STATS_SQL = """
SELECT CAST(event_time AS DATE) AS date, product_id,
       count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM shop_events GROUP BY 1, 2
"""

DAILY_BRAND_STATS_SQL = """
SELECT CAST(e.event_time AS DATE) AS date, e.brand AS brand_name,
       count(*) FILTER (WHERE e.event_type = 'view') AS views, count(*) FILTER (WHERE e.event_type = 'cart') AS carts,
       count(*) FILTER (WHERE e.event_type = 'purchase') AS purchases
FROM shop_events e WHERE e.brand IN (SELECT brand_name FROM brand_state) GROUP BY 1, 2
"""


def _conversion_by_month_sql() -> str:
    from shoplens.functions.columns import sql_percent
    return f"""
WITH s AS (SELECT strftime(event_time, '%Y-%m') AS event_month, user_session, user_id,
                  bool_or(event_type = 'view') AS v, bool_or(event_type = 'cart') AS c,
                  bool_or(event_type = 'purchase') AS p
           FROM shop_events WHERE user_session IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT event_month, count(*) AS sessions, count(*) FILTER (WHERE v) AS view_sessions,
             count(*) FILTER (WHERE c) AS cart_sessions, count(*) FILTER (WHERE p) AS purchase_sessions
      FROM s GROUP BY event_month)
SELECT event_month, sessions, view_sessions, cart_sessions, purchase_sessions,
       {sql_percent('cart_sessions', 'sessions')} AS cart_session_rate,
       {sql_percent('purchase_sessions', 'sessions')} AS purchase_session_rate
FROM m
"""


SESSION_CONVERSION_BY_MONTH_SQL = _conversion_by_month_sql()

CATEGORY_DAILY_STATS_SQL = """
SELECT CAST(event_time AS DATE) AS date, string_split(category_code, '.')[1] AS category_level_1,
       count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(20,2)) AS revenue
FROM shop_events WHERE category_code IS NOT NULL GROUP BY 1, 2
"""
