"""Bringing all stored tables up to date with one month of events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import count_type
from shoplens.operators.counters import accumulate_product_counters
from shoplens.operators.incremental import insert_new_brands, insert_new_categories, insert_new_products, merge_users
from shoplens.operators.sessions import build_sessions, merge_sessions
from shoplens.schemas import USER_COLUMNS
from shoplens.sources.store import TableStore

# Each table's key, and the counters whose sum is reported.
STATE_TABLES = {
    "brand_state": ("brand_id", ()),
    "category_state": ("category_id", ()),
    "product_state": ("product_id", ("total_views", "total_carts", "total_purchases")),
    "user_state": ("user_id", ("total_events",)),
    "session_state": ("session_id", ("event_count",)),
}


def grow_user_counters(users: DataFrame, events: DataFrame, new_sessions: DataFrame) -> DataFrame:
    """Add a month's events, purchases and newly stored sessions to the users' counters; null stays null."""
    grown = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("_events"), count_type("purchase").alias("_purchases"))
    sessions = new_sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("_sessions"))
    joined = users.join(grown, "user_id", "left").join(sessions, "user_id", "left")
    added = {"total_sessions": "_sessions", "total_events": "_events", "total_purchases": "_purchases"}
    return joined.withColumns({c: (F.col(c) + F.coalesce(F.col(by), F.lit(0))).cast("long") for c, by in added.items()}).select(*USER_COLUMNS)


def describe_change(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """One row: how many rows of a table are new or changed, how many it has, and the sum of its counters."""
    key, counters = STATE_TABLES[name]
    values = F.struct(*[c for c in before.columns if c != key])
    old = before.select(key, values.alias("_old"), F.lit(True).alias("_known"))
    both = after.select(key, values.alias("_new"), *counters).join(old, key, "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    total = reduce(lambda a, b: a + b, [F.coalesce(F.sum(c), F.lit(0)) for c in counters]) if counters else F.lit(None)
    return both.agg(F.count_if(~known).alias("inserted"), F.count_if(known & ~F.col("_new").eqNullSafe(F.col("_old"))).alias("changed"),
                    F.count(F.lit(1)).alias("total_rows"), total.cast("long").alias("counted_events")).select(F.lit(name).alias("table_name"), "*")


def apply_month(state: dict[str, DataFrame], month_events: DataFrame, month: str, store: TableStore) -> DataFrame:
    """Merge the events of ``month`` into brands, categories, products, users and sessions.

    ``state`` holds the tables to start from where the store has none yet. New products refer
    to the brands and categories just added. All five tables, the report and the fact that the
    month was applied become visible in one commit: a run that stops before it changes nothing,
    and applying the month again only returns its report: inserted, changed and total rows of
    each table and the events it counts.
    """
    if month in store.tags("applied_months"):
        return store.read("applied_months").where(F.col("month") == month).drop("month")
    old = {name: store.read(name) if store.exists(name) else state[name] for name in STATE_TABLES}
    with store.change(tag=month) as changes:
        new = {"brand_state": changes.write(insert_new_brands(old["brand_state"], month_events), "brand_state"),
               "category_state": changes.write(insert_new_categories(old["category_state"], month_events), "category_state")}
        products = insert_new_products(old["product_state"], month_events, new["brand_state"], new["category_state"])
        new["product_state"] = changes.write(accumulate_product_counters(products, month_events), "product_state")
        delta = changes.write(build_sessions(month_events, duration="span"), "month_sessions")
        new["session_state"] = changes.write(merge_sessions(old["session_state"], delta), "session_state")
        added = delta.join(old["session_state"].select("session_id"), "session_id", "left_anti")
        users = merge_users(old["user_state"], month_events)
        new["user_state"] = changes.write(grow_user_counters(users, month_events, added), "user_state")
        report = reduce(DataFrame.unionByName, [describe_change(old[name], new[name], name) for name in STATE_TABLES])
        report = report.withColumn("month", F.lit(month))
        if store.exists("applied_months"):
            report = report.unionByName(store.read("applied_months"))
        report = changes.write(report, "applied_months")
    return report.where(F.col("month") == month).drop("month")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the monthly update.

def _apply_month_sql() -> str:
    from shoplens.functions.columns import sql_session_key
    from shoplens.operators.incremental import INSERT_NEW_BRANDS_SQL, INSERT_NEW_CATEGORIES_SQL, INSERT_NEW_PRODUCTS_SQL
    from shoplens.operators.sessions import MERGE_SESSIONS_SQL

    def october(sql: str) -> str:
        return sql.replace("shop_events", "october")

    new_products = october(INSERT_NEW_PRODUCTS_SQL).replace("brand_state", "brands").replace("category_state", "categories")

    def row(name: str, table: str, total: str) -> str:
        key = STATE_TABLES[name][0]
        return f"""
SELECT '{name}' AS table_name, count(*) FILTER (WHERE o.{key} IS NULL) AS inserted,
       count(*) FILTER (WHERE o.{key} IS NOT NULL AND n IS DISTINCT FROM o) AS changed, count(*) AS total_rows, {total} AS counted_events
FROM {table} n LEFT JOIN {name} o ON o.{key} = n.{key}"""

    return f"""
WITH october AS (SELECT * FROM shop_events WHERE event_time >= TIMESTAMP '2019-10-01' AND event_time < TIMESTAMP '2019-11-01'),
brands AS ({october(INSERT_NEW_BRANDS_SQL)}), categories AS ({october(INSERT_NEW_CATEGORIES_SQL)}),
known AS ({new_products}),
pc AS (SELECT product_id, count(*) FILTER (WHERE event_type = 'view') AS v, count(*) FILTER (WHERE event_type = 'cart') AS c,
              count(*) FILTER (WHERE event_type = 'purchase') AS p FROM october GROUP BY product_id),
products AS (SELECT k.product_id, k.category_id, k.brand_id, k.current_price, k.total_views + coalesce(v, 0) AS total_views,
                    k.total_carts + coalesce(c, 0) AS total_carts, k.total_purchases + coalesce(p, 0) AS total_purchases
             FROM known k LEFT JOIN pc ON pc.product_id = k.product_id),
sessions AS ({MERGE_SESSIONS_SQL}),
ns AS (SELECT user_id, count(*) AS s FROM (
         SELECT DISTINCT user_id, {sql_session_key('user_session', 'user_id')} AS session_id FROM october WHERE user_session IS NOT NULL)
       WHERE session_id NOT IN (SELECT session_id FROM session_state) GROUP BY user_id),
uc AS (SELECT user_id, min(event_time) AS f, max(event_time) AS l, count(*) AS e, count(*) FILTER (WHERE event_type = 'purchase') AS p
       FROM october GROUP BY user_id),
users AS (SELECT coalesce(u.user_id, uc.user_id) AS user_id, least(u.first_seen, uc.f) AS first_seen, greatest(u.last_seen, uc.l) AS last_seen,
                 CASE WHEN u.user_id IS NULL THEN 0 ELSE u.total_sessions END + coalesce(s, 0) AS total_sessions,
                 CASE WHEN u.user_id IS NULL THEN 0 ELSE u.total_events END + coalesce(e, 0) AS total_events,
                 CASE WHEN u.user_id IS NULL THEN 0 ELSE u.total_purchases END + coalesce(p, 0) AS total_purchases
          FROM user_state u FULL JOIN uc ON uc.user_id = u.user_id LEFT JOIN ns ON ns.user_id = coalesce(u.user_id, uc.user_id))
""" + "\nUNION ALL".join([
        row("brand_state", "brands", "CAST(NULL AS BIGINT)"), row("category_state", "categories", "CAST(NULL AS BIGINT)"),
        row("product_state", "products", "CAST(coalesce(sum(n.total_views), 0) + coalesce(sum(n.total_carts), 0) + coalesce(sum(n.total_purchases), 0) AS BIGINT)"),
        row("user_state", "users", "CAST(coalesce(sum(n.total_events), 0) AS BIGINT)"),
        row("session_state", "sessions", "CAST(coalesce(sum(n.event_count), 0) AS BIGINT)")])


APPLY_MONTH_SQL = _apply_month_sql()
