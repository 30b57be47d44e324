"""Reports served from the marts, and their JSON export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import FUNNEL_STAGES, purchase_revenue
from shoplens.operators.dimensions import add_labels
from shoplens.operators.marts import brand_daily_activity
from shoplens.operators.sessions import SEGMENTS
from shoplens.schemas import MONEY_SUM
from shoplens.sources.tables import ntz_literal

MAX_REPORT_LIMIT = 100


def _ordinal(col: str, values) -> F.Column:
    expr = None
    for i, v in enumerate(values, start=1):
        expr = (F.when(F.col(col) == v, F.lit(i)) if expr is None else expr.when(F.col(col) == v, F.lit(i)))
    return expr


def check_limit(limit: int) -> int:
    """Reject a report limit outside 1..100."""
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= MAX_REPORT_LIMIT:
        raise ValueError(f"limit must be an integer from 1 to {MAX_REPORT_LIMIT}, got {limit!r}")
    return limit


def funnel_report(funnel: DataFrame) -> DataFrame:
    """Stages in funnel order with position, event count and (monthly-summed) users."""
    pos = _ordinal("event_type", FUNNEL_STAGES)
    return funnel.where(F.col("event_type").isin(*FUNNEL_STAGES)).select(
        pos.cast("int").alias("position"), F.col("event_type").alias("stage"),
        "event_count", "unique_users").orderBy("position")


def top_converting(conversion: DataFrame, limit: int = 20) -> DataFrame:
    """Highest conversion rates from the conversion mart, with display labels."""
    check_limit(limit)
    order = [F.col("conversion_rate").desc(), F.col("total_purchases").desc(), F.col("product_id").asc()]
    top = add_labels(conversion.orderBy(*order).limit(limit))
    return top.orderBy(*order).select(
        "product_id", "product_name", "category", "brand",
        F.col("current_price").alias("price"), F.col("total_views").alias("views"),
        F.col("total_carts").alias("carts"), F.col("total_purchases").alias("purchases"),
        "conversion_rate")


def top_abandoned(abandoned: DataFrame, limit: int = 20) -> DataFrame:
    """Most abandoned carts (by count, not rate) from the abandoned-cart mart, labelled."""
    check_limit(limit)
    order = [F.col("abandoned_count").desc(), F.col("product_id").asc()]
    top = add_labels(abandoned.orderBy(*order).limit(limit))
    return top.orderBy(*order).select(
        "product_id", "product_name", "category", "brand",
        F.col("current_price").alias("price"), F.col("total_carts").alias("cart_adds"),
        F.col("total_purchases").alias("purchases"),
        F.col("abandoned_count").alias("abandonment_count"), "abandonment_rate")


def session_report(segments: DataFrame) -> DataFrame:
    """The three session segments in report order with their endpoint column names."""
    return segments.select(
        _ordinal("user_type", SEGMENTS).alias("_pos"),
        F.col("user_type").alias("user_segment"),
        "avg_session_duration_seconds", "avg_events_per_session",
        F.col("session_count").alias("total_sessions"), F.col("user_count").alias("total_users"),
    ).orderBy("_pos").drop("_pos")


def most_frequent_brand(events: DataFrame) -> str | None:
    """The brand value with the most rows (ties: smallest), or None without brands."""
    row = (events.where(F.col("brand").isNotNull()).groupBy("brand").count()
           .orderBy(F.col("count").desc(), F.col("brand").asc()).limit(1).collect())
    return row[0][0] if row else None


def _as_date(d):
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def brand_trend(source: DataFrame, brand: str, start_date=None, end_date=None) -> DataFrame:
    """One brand's daily rows, matched case-insensitively, by ascending date.

    ``source`` is either the stored brand-trends mart (served as is, filtered) or
    raw events (aggregated after filtering). Case variants stay separate rows, so
    one date can give several. Both dates are inclusive; on events the range is
    applied to ``event_time`` as a range so it reaches the Parquet scan. An unknown
    brand gives no rows (the JSON export reports it).
    """
    start, end = _as_date(start_date), _as_date(end_date)
    matched = source.where(F.lower(F.col("brand")) == F.lower(F.lit(brand)))
    if "event_time" not in source.columns:
        if start is not None:
            matched = matched.where(F.col("date") >= F.lit(start.isoformat()).cast("date"))
        if end is not None:
            matched = matched.where(F.col("date") <= F.lit(end.isoformat()).cast("date"))
        daily = matched
    else:
        if start is not None:
            matched = matched.where(F.col("event_time") >= ntz_literal(dt.datetime.combine(start, dt.time())))
        if end is not None:
            nxt = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
            matched = matched.where(F.col("event_time") < ntz_literal(nxt))
        daily = brand_daily_activity(matched)
    return daily.select(
        "date", "brand", "views", "carts", "purchases", "revenue", "unique_users").orderBy("date", "brand")


def brand_totals(events: DataFrame) -> DataFrame:
    """Purchases and revenue per brand (as stored) over the whole period."""
    return events.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count_if(F.col("event_type") == "purchase").alias("total_purchases"),
        F.sum(purchase_revenue()).cast(MONEY_SUM).alias("total_revenue"))


def top_brands(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` brands with the most purchases (ties: brand in code-point order)."""
    order = [F.col("total_purchases").desc(), F.col("brand").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "brand", "total_purchases", "total_revenue").orderBy("position")


def brand_trend_coverage(events: DataFrame) -> DataFrame:
    """Rows, distinct brands and first and last date of the daily brand trends."""
    daily = events.where(F.col("brand").isNotNull()).select(
        F.to_date("event_time").alias("date"), "brand").distinct()
    return daily.agg(F.count(F.lit(1)).alias("trend_rows"), F.count_distinct("brand").alias("brands"),
                     F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def preview_brand_trends(trends: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` brand-trend rows in the mart's order (date, purchases desc; brand)."""
    order = [F.col("date").desc(), F.col("purchases").desc(), F.col("brand").asc()]
    top = trends.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "date", "brand", "views", "carts", "purchases", "unique_users").orderBy("position")


_JSON_OPTS = {"ignoreNullFields": "false"}


def funnel_payload(report: DataFrame) -> DataFrame:
    """The funnel report as one JSON document ``{"funnel": [...]}`` (one row)."""
    items = F.sort_array(F.collect_list(F.struct("position", "stage", "event_count", "unique_users")))
    doc = F.struct(F.transform(items, lambda x: F.struct(
        x["stage"].alias("stage"), x["event_count"].alias("event_count"),
        x["unique_users"].alias("unique_users"))).alias("funnel"))
    return report.agg(F.to_json(doc, _JSON_OPTS).alias("payload"))


def _list_payload(report: DataFrame, name: str, order, counted: bool = False) -> DataFrame:
    position = F.row_number().over(Window.orderBy(*order)).alias("position")
    items = F.sort_array(F.collect_list(F.struct("position", F.struct(*report.columns).alias("item"))))["item"].alias(name)
    total = [F.count(F.lit(1)).alias("total_count")] if counted else []
    return report.select(position, "*").agg(F.to_json(F.struct(items, *total), _JSON_OPTS).alias("payload"))


def top_converting_payload(report: DataFrame) -> DataFrame:
    """The top-converting report as ``{"products": [...], "total_count": n}`` (one row)."""
    return _list_payload(report, "products", [F.desc("conversion_rate"), F.desc("purchases"), "product_id"], counted=True)


def top_abandoned_payload(report: DataFrame) -> DataFrame:
    """The abandoned-carts report as ``{"products": [...], "total_count": n}`` (one row)."""
    return _list_payload(report, "products", [F.desc("abandonment_count"), "product_id"], counted=True)


def session_payload(report: DataFrame) -> DataFrame:
    """The session report as ``{"segments": [...]}`` in report order (one row)."""
    return _list_payload(report, "segments", [_ordinal("user_segment", SEGMENTS)])


def brand_trend_payload(trend: DataFrame, brand: str, source: DataFrame | None = None) -> DataFrame:
    """One brand's trend as the endpoint's JSON document (one row).

    Without rows, ``LookupError`` tells that the brand was not found, unless ``source``
    (any table with a ``brand`` column) knows it: then the list is empty and ``date_range`` null.
    """
    if trend.isEmpty() and (source is None or source.where(F.lower("brand") == F.lower(F.lit(brand))).isEmpty()):
        raise LookupError(f"brand {brand!r} not found")
    items = F.sort_array(F.collect_list(F.struct(
        "date", "brand", "views", "carts", "purchases", "revenue", "unique_users")))
    rows = F.transform(items, lambda x: F.struct(
        F.date_format(x["date"], "yyyy-MM-dd").alias("date"), x["brand"].alias("brand"),
        x["views"].alias("views"), x["carts"].alias("carts"), x["purchases"].alias("purchases"),
        x["revenue"].alias("revenue"), x["unique_users"].alias("unique_users")))
    doc = F.struct(
        rows.alias("trends"), F.lit(brand).alias("brand"),
        F.count(F.lit(1)).alias("total_records"),
        F.when(F.count(F.lit(1)) > 0, F.struct(
            F.date_format(F.min("date"), "yyyy-MM-dd").alias("start"),
            F.date_format(F.max("date"), "yyyy-MM-dd").alias("end"))).alias("date_range"))
    return trend.agg(F.to_json(doc, _JSON_OPTS).alias("payload"))


def write_payload(payload: DataFrame, path: str) -> DataFrame:
    """Write a one-row payload as a JSON text file and return what was written."""
    payload.coalesce(1).write.mode("errorifexists").text(path)
    return payload.sparkSession.read.text(path).select(F.col("value").alias("payload"))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports.

def _reports_sql():
    from shoplens.operators.marts import (
        ABANDONED_CARTS_SQL, BRAND_DAILY_SQL, PRODUCT_CONVERSION_SQL, SALES_FUNNEL_SQL,
    )
    label = """'Product ' || CAST(product_id AS VARCHAR) AS product_name,
  CASE WHEN coalesce(category_level_1, '') <> '' AND coalesce(category_level_2, '') <> ''
         THEN category_level_1 || '/' || category_level_2
       WHEN coalesce(category_level_1, '') <> '' THEN category_level_1
       WHEN coalesce(category_level_2, '') <> '' THEN category_level_2
       ELSE 'Uncategorized' END AS category,
  CASE WHEN coalesce(brand_name, '') <> '' THEN brand_name ELSE 'Unknown' END AS brand"""
    funnel = f"""
SELECT CAST(CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 2 ELSE 3 END AS INTEGER) AS position,
       event_type AS stage, event_count, unique_users FROM ({SALES_FUNNEL_SQL})
"""
    conv = f"""
SELECT product_id, {label}, current_price AS price, total_views AS views, total_carts AS carts,
       total_purchases AS purchases, conversion_rate
FROM ({PRODUCT_CONVERSION_SQL}) ORDER BY conversion_rate DESC, total_purchases DESC, product_id LIMIT 20
"""
    aband = f"""
SELECT product_id, {label}, current_price AS price, total_carts AS cart_adds, total_purchases AS purchases,
       abandoned_count AS abandonment_count, abandonment_rate
FROM ({ABANDONED_CARTS_SQL}) ORDER BY abandoned_count DESC, product_id LIMIT 20
"""
    brand_param = """(SELECT upper(brand) FROM (SELECT brand, count(*) AS n FROM shop_events WHERE brand IS NOT NULL
   GROUP BY brand ORDER BY n DESC, brand LIMIT 1))"""
    trend = f"""
SELECT date, brand, views, carts, purchases, revenue, unique_users FROM ({BRAND_DAILY_SQL})
WHERE lower(brand) = lower({brand_param}) AND date BETWEEN DATE '2019-11-15' AND DATE '2020-01-31'
"""
    totals = """
SELECT brand, count(*) FILTER (WHERE event_type = 'purchase') AS total_purchases,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS DECIMAL(20,2)) AS total_revenue
FROM shop_events WHERE brand IS NOT NULL GROUP BY brand
"""
    top = f"""
SELECT CAST(row_number() OVER (ORDER BY total_purchases DESC, brand) AS INTEGER) AS position, brand,
       total_purchases, total_revenue FROM ({totals}) ORDER BY total_purchases DESC, brand LIMIT 10
"""
    coverage = """
SELECT count(*) AS trend_rows, count(DISTINCT brand) AS brands, min(d) AS first_date, max(d) AS last_date
FROM (SELECT DISTINCT CAST(event_time AS DATE) AS d, brand FROM shop_events WHERE brand IS NOT NULL)
"""
    preview = f"""
SELECT CAST(row_number() OVER (ORDER BY date DESC, purchases DESC, brand) AS INTEGER) AS position,
       date, brand, views, carts, purchases, unique_users
FROM ({BRAND_DAILY_SQL}) ORDER BY date DESC, purchases DESC, brand LIMIT 10
"""
    return funnel, conv, aband, trend, totals, top, coverage, preview


(FUNNEL_REPORT_SQL, TOP_CONVERTING_SQL, TOP_ABANDONED_SQL, BRAND_TREND_SQL, BRAND_TOTALS_SQL,
 TOP_BRANDS_SQL, BRAND_TREND_COVERAGE_SQL, PREVIEW_BRAND_TRENDS_SQL) = _reports_sql()
