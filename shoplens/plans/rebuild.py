"""Rebuilding derived tables and marts in dependency order.

    events -+- brands, categories -- products + counters -- conversion, abandoned carts
            +- sessions -+- session segments
            |            +- user counters (with users and events)
            +- sales funnel
            +- brand trends (with brands)

Every table is written as a new version through :class:`TableStore`, so readers
keep seeing the previous version until the new one is complete, and a failed step
leaves every earlier table intact.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.counters import (
    product_totals, products_with_counters, user_counters, user_totals, users_with_counters,
)
from shoplens.operators.dimensions import (
    build_brands, build_categories, build_users, products_from_events,
)
from shoplens.operators.marts import (
    MART_NAMES, abandoned_carts, brand_trends, product_conversion, sales_funnel,
)
from shoplens.operators.sessions import build_sessions, session_segments
from shoplens.plans.loading import load_events
from shoplens.schemas import USER_COLUMNS
from shoplens.sources.store import TableStore

log = logging.getLogger(__name__)


def create_tables(spark: SparkSession, root: str, database: str = "shop") -> DataFrame:
    """Create the database and the empty fact, dimension and session tables if absent.

    Tables are external Parquet tables under ``root``; existing ones are left as they are.
    """
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    ddl = {
        "events": ("event_time TIMESTAMP_NTZ, event_type STRING, product_id BIGINT, category_code STRING, "
                   "brand STRING, price DECIMAL(10,2), user_id BIGINT, user_session STRING, event_month STRING",
                   "PARTITIONED BY (event_month)"),
        "brands": ("brand_id INT, brand_name STRING", ""),
        "categories": ("category_id INT, category_code STRING, category_level_1 STRING, "
                       "category_level_2 STRING, category_level_3 STRING", ""),
        "users": ("user_id BIGINT, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, total_sessions BIGINT, "
                  "total_events BIGINT, total_purchases BIGINT", ""),
        "products": ("product_id BIGINT, category_id INT, brand_id INT, current_price DECIMAL(10,2), "
                     "total_views BIGINT, total_carts BIGINT, total_purchases BIGINT", ""),
        "sessions": ("session_id BIGINT, user_id BIGINT, session_start TIMESTAMP_NTZ, "
                     "session_duration_seconds BIGINT, event_count BIGINT, has_purchase BOOLEAN, "
                     "total_revenue DECIMAL(20,2), session_end TIMESTAMP_NTZ", ""),
    }
    for name, (cols, extra) in ddl.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet {extra} "
                  f"LOCATION '{root}/{database}/{name}'")
    return spark.sql(f"SHOW TABLES IN {database}").select(
        F.col("namespace").alias("database"), F.col("tableName").alias("table_name"))


def load_dimensions(events: DataFrame, store: TableStore) -> DataFrame:
    """Rebuild brands, categories, users and products from events, in that order.

    Products reference the brand and category ids just written, so they are always
    rebuilt after them, and stored sessions after the users they reference.
    Returns the stored products' keys and price.
    """
    brands = store.write(build_brands(events), "brands")
    categories = store.write(build_categories(events), "categories")
    store.write(build_users(events).select(
        "user_id", "first_seen", "last_seen",
        *[F.lit(0).cast("long").alias(c) for c in ("total_sessions", "total_events", "total_purchases")]),
        "users")
    products = store.write(products_from_events(events, brands, categories), "products")
    if store.exists("sessions"):
        # Sessions reference users; a stored sessions table is rebuilt after them.
        store.write(build_sessions(events), "sessions")
    return products.select("product_id", "category_id", "brand_id", "current_price")


def update_aggregates(events: DataFrame, store: TableStore) -> DataFrame:
    """Recount product and user counters from all events, store them, report totals.

    Needs stored ``products`` and ``users``; counters are replaced, never added to.
    """
    products = store.write(products_with_counters(store.read("products"), events), "products")
    seen = store.read("users").select("user_id", "first_seen", "last_seen")
    users = store.write(seen.join(user_counters(seen, events), "user_id").select(*USER_COLUMNS), "users")
    p = product_totals(products)
    u = user_totals(users).withColumnRenamed("total_purchases", "total_user_purchases")
    cols = ["total_views", "total_carts", "total_purchases", "product_count",
            "total_sessions", "total_events", "total_user_purchases", "user_count", "users_with_purchase"]
    # Two one-row summaries side by side: stacked, then each column's single value.
    stacked = p.unionByName(u, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def rebuild_inputs(events: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Dimensions, sessions and counters the marts depend on, always rebuilt from the events."""
    brands = store.write(build_brands(events), "brands")
    categories = store.write(build_categories(events), "categories")
    products = store.write(products_from_events(events, brands, categories, with_counts=True), "products")
    sessions = store.write(build_sessions(events), "sessions")
    users = store.write(users_with_counters(events, sessions), "users")
    return {"brands": brands, "categories": categories, "products": products,
            "sessions": sessions, "users": users}


def mart_builders(events: DataFrame, inputs: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The five marts as deferred plans over events and the rebuilt inputs."""
    b, c, p, s = inputs["brands"], inputs["categories"], inputs["products"], inputs["sessions"]
    return {
        "mv_sales_funnel": lambda: sales_funnel(events),
        "mv_product_conversion_rates": lambda: product_conversion(p, b, c),
        "mv_abandoned_carts": lambda: abandoned_carts(p, b, c),
        "mv_user_session_analytics": lambda: session_segments(s),
        "mv_brand_popularity_trends": lambda: brand_trends(events, b),
    }


# Sort order of each stored mart, so a stored file reads in report order.
_MART_ORDER = {
    "mv_brand_popularity_trends": [("date", "desc"), ("purchases", "desc"), ("brand", "asc")],
}


def _store_mart(store: TableStore, name: str, df: DataFrame) -> int:
    order = [getattr(F.col(c), d)() for c, d in _MART_ORDER.get(name, [])]
    stored = store.write(df, name, sort_within=order)
    return stored.count()


def build_marts(events: DataFrame, store: TableStore, inputs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild the marts' inputs, then store the five marts; one row count per mart."""
    inputs = inputs or rebuild_inputs(events, store)
    rows = [(name, _store_mart(store, name, plan())) for name, plan in mart_builders(events, inputs).items()]
    return store.spark.createDataFrame(rows, "mart_name string, row_count bigint")


def refresh_marts(events: DataFrame, store: TableStore, names=MART_NAMES,
                  inputs: dict[str, DataFrame] | None = None) -> DataFrame:
    """Recompute marts while their old versions stay readable; continue past failures.

    Dimensions, sessions and counters are rebuilt first. Each mart reports 'ok' or
    'failed', its row count (null when failed) and the seconds it took; a failed
    mart keeps its previous version.
    """
    inputs = inputs or rebuild_inputs(events, store)
    builders = mart_builders(events, inputs)
    rows = []
    for name in names:
        t0 = time.perf_counter()
        try:
            n, status = _store_mart(store, name, builders[name]()), "ok"
        except Exception:
            log.exception("mart %s keeps its previous version", name)
            n, status = None, "failed"
        rows.append((name, status, n, round(time.perf_counter() - t0, 3)))
    return store.spark.createDataFrame(rows, "mart_name string, status string, row_count bigint, seconds double")


def full_rebuild(lines: DataFrame, store: TableStore) -> DataFrame:
    """Everything from the raw files: fact table, dimensions, sessions, counters, marts.

    Returns one row count per table built.
    """
    events = load_events(lines, store)
    inputs = rebuild_inputs(events, store)
    counts = [("events", events.count())]
    for name in ("brands", "categories", "users", "products", "sessions"):
        counts.append((name, store.read(name).count()))
    marts = build_marts(events, store, inputs)
    counts += [(r["mart_name"], r["row_count"]) for r in marts.collect()]
    return store.spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the mart build: each mart's row count.

BUILD_MARTS_SQL = """
SELECT 'mv_sales_funnel' AS mart_name,
       CAST(count(DISTINCT event_type) FILTER (WHERE event_type IN ('view', 'cart', 'purchase')) AS BIGINT) AS row_count
FROM shop_events
UNION ALL
SELECT 'mv_product_conversion_rates', CAST(least(1000, count(*)) AS BIGINT) FROM (
  SELECT product_id FROM shop_events GROUP BY product_id HAVING count(*) FILTER (WHERE event_type = 'view') >= 100)
UNION ALL
SELECT 'mv_abandoned_carts', CAST(least(1000, count(*)) AS BIGINT) FROM (
  SELECT product_id FROM shop_events GROUP BY product_id HAVING count(*) FILTER (WHERE event_type = 'cart') > 10)
UNION ALL
SELECT 'mv_user_session_analytics', CAST(3 AS BIGINT)
UNION ALL
SELECT 'mv_brand_popularity_trends', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT CAST(event_time AS DATE), brand FROM shop_events WHERE brand IS NOT NULL)
"""
