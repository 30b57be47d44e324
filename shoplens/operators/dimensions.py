"""Dimension tables derived from events: brands, categories, users and products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    FUNNEL_STAGES, brand_label, count_type, category_label, category_level, event_month, mean_money,
    product_name, session_key,
)
from shoplens.operators.keys import number_dimension, number_rows
from shoplens.schemas import MONEY_SUM


# Product counter columns and the event type each counts.
PRODUCT_COUNTERS = dict(zip(("total_views", "total_carts", "total_purchases"), FUNNEL_STAGES))


def _brand_values(events: DataFrame) -> DataFrame:
    b = F.col("brand")
    return events.where(b.isNotNull() & (b != "")).select(b.alias("brand_name")).distinct()


def build_brands(events: DataFrame) -> DataFrame:
    """Distinct non-empty brands, compared exactly, numbered 1.. in code-point order."""
    numbered = number_dimension(_brand_values(events), [F.col("brand_name")], "brand_id")
    return numbered.select("brand_id", "brand_name")


def category_levels(code_col: str = "category_code"):
    """The three level columns of a dotted code."""
    return [category_level(code_col, i).alias(f"category_level_{i}") for i in (1, 2, 3)]


def _first_seen_codes(events: DataFrame) -> DataFrame:
    return (events.where(F.col("category_code").isNotNull())
            .groupBy("category_code").agg(F.min("event_time").alias("first_time")))


def build_categories(events: DataFrame) -> DataFrame:
    """Distinct codes numbered by (first event_time, code), then a last all-null member."""
    codes = number_dimension(_first_seen_codes(events),
                             [F.col("first_time"), F.col("category_code")], "category_id")
    known = codes.select("category_id", "category_code", *category_levels())
    null_member = known.agg(F.coalesce(F.max("category_id") + 1, F.lit(1)).cast("int").alias("category_id"))
    for c in ("category_code", "category_level_1", "category_level_2", "category_level_3"):
        null_member = null_member.withColumn(c, F.lit(None).cast("string"))
    return known.unionByName(null_member)


def build_users(events: DataFrame) -> DataFrame:
    """First and last event time of every user."""
    return events.groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


def _earliest(col: str):
    """Aggregate: the value of ``col`` that was seen first (ties: smallest); nulls never count."""
    return F.min(F.when(F.col(col).isNotNull(), F.struct("first_time", col)))[col].alias(col)


def build_products(events: DataFrame, scope: str = "first_period", with_counts: bool = False) -> DataFrame:
    """Describe each product by its category code, brand and mean price.

    ``scope="first_period"``: take everything from the product's first calendar month
    of events: code and brand from the earliest row where each is non-null (ties:
    smallest value) and the exact mean of that month's non-null prices; later months
    never change these values. ``scope="all"``: the same over all events. With
    ``with_counts`` the same pass also counts each product's views, carts and
    purchases over all months (``total_*`` columns), saving a second scan.

    One hash aggregation reads the events, down to a row for each product, month, code
    and brand; all later steps work on these few rows.
    """
    if scope not in ("first_period", "all"):
        raise ValueError("scope must be 'first_period' or 'all'")
    month = event_month("event_time") if scope == "first_period" else F.lit("all")
    totals = list(PRODUCT_COUNTERS) if with_counts else []
    variants = events.groupBy("product_id", month.alias("event_month"), "category_code", "brand").agg(
        F.min("event_time").alias("first_time"), F.sum("price").alias("price_sum"), F.count("price").alias("price_n"),
        *[count_type(PRODUCT_COUNTERS[c]).alias(c) for c in totals])
    described = ["category_code", "brand", "price_sum", "price_n"]
    months = variants.groupBy("product_id", "event_month").agg(
        _earliest("category_code"), _earliest("brand"), F.sum("price_sum").cast(MONEY_SUM).alias("price_sum"),
        F.sum("price_n").alias("price_n"), *[F.sum(c).alias(c) for c in totals])
    products = months.groupBy("product_id").agg(
        F.min_by(F.struct(*described), "event_month").alias("p"), *[F.sum(c).cast("long").alias(c) for c in totals])
    return products.select("product_id", "p.*", *totals).select(
        "product_id", "category_code", "brand", mean_money("price_sum", "price_n").alias("current_price"), *totals)


def null_category_id(categories: DataFrame):
    """Scalar subquery: the smallest id of a category whose code is null."""
    return categories.where(F.col("category_code").isNull()).select(F.min("category_id")).scalar()


def attach_dimension_keys(df: DataFrame, brands: DataFrame, categories: DataFrame,
                          code_col: str = "category_code", brand_col: str = "brand") -> DataFrame:
    """Add ``category_id`` and ``brand_id`` looked up by exact code and brand name.

    A null or unknown code gets the null member's id; an unknown brand stays null.
    """
    cats = (categories.where(F.col("category_code").isNotNull())
                              .select(F.col("category_code").alias("_code"), F.col("category_id").alias("_cid")))
    brs = (brands.select(F.col("brand_name").alias("_bname"), F.col("brand_id").alias("_bid")))
    out = (df.join(cats, F.col(code_col) == F.col("_code"), "left")
           .join(brs, F.col(brand_col) == F.col("_bname"), "left"))
    return out.withColumn("category_id", F.coalesce(F.col("_cid"), null_category_id(categories)).cast("int")) \
        .withColumn("brand_id", F.col("_bid").cast("int")) \
        .drop("_code", "_cid", "_bname", "_bid")


def resolve_product_keys(events: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Each product's first-month code and brand mapped to the stored dimension ids."""
    products = build_products(events)
    keyed = attach_dimension_keys(products, brands, categories)
    return keyed.select("product_id", "category_id", "brand_id")


def products_from_events(events: DataFrame, brands: DataFrame, categories: DataFrame,
                         with_counts: bool = False) -> DataFrame:
    """The product dimension keyed by dimension ids; counters 0, or counted when asked."""
    keyed = attach_dimension_keys(build_products(events, with_counts=with_counts), brands, categories)
    zero = F.lit(0).cast("long")
    counts = list(PRODUCT_COUNTERS) if with_counts else [zero.alias(c) for c in PRODUCT_COUNTERS]
    return keyed.select("product_id", "category_id", "brand_id", "current_price", *counts)


def enrich_products(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with ``brand_name`` and three category levels joined on by id; no row dropped."""
    brs = (brands.select("brand_id", "brand_name"))
    cats = (categories.select(
        "category_id", "category_level_1", "category_level_2", "category_level_3"))
    return products.join(brs, "brand_id", "left").join(cats, "category_id", "left").select(
        *products.columns, "brand_name", "category_level_1", "category_level_2", "category_level_3")


def label_products(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Display labels: 'Product <id>', 'l1/l2' or 'Uncategorized', brand or 'Unknown'."""
    return add_labels(enrich_products(products, brands, categories)).select(
        "product_id", "product_name", "category", "brand")


def add_labels(enriched: DataFrame) -> DataFrame:
    """Add ``product_name``, ``category`` and ``brand`` to products carrying names and levels."""
    return enriched.withColumn("product_name", product_name("product_id")) \
        .withColumn("category", category_label("category_level_1", "category_level_2")) \
        .withColumn("brand", brand_label("brand_name"))


# Order that numbers the normalized fact table; nulls sort first.
EVENT_ORDER = ("event_time", "user_id", "user_session", "product_id", "event_type",
               "price", "brand", "category_code")


def normalize_events(events: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """The fact table keyed by surrogate ids for events, categories, brands and sessions.

    ``event_id`` numbers every row (repeats kept) in :data:`EVENT_ORDER` without a
    single-partition window (see :func:`number_rows`).
    """
    keyed = attach_dimension_keys(events, brands, categories)
    keyed = keyed.withColumn("session_id", F.when(F.col("user_session").isNotNull(),
                                                  session_key("user_session", "user_id")))
    order = [F.col(c).asc_nulls_first() for c in EVENT_ORDER]
    numbered = number_rows(keyed, order, "event_id")
    return numbered.select("event_id", "event_time", "event_type", "product_id", "category_id",
                           "brand_id", "price", "user_id", "session_id")


def dimension_counts(events: DataFrame) -> DataFrame:
    """Distinct brands (non-empty), category codes, users and products."""
    counted = {"brands": F.when(F.col("brand") != "", F.col("brand")), "categories": F.col("category_code"),
               "users": F.col("user_id"), "products": F.col("product_id")}
    # Each count reads its own column; together in one aggregate they would copy every event four times.
    return events.sparkSession.range(1).select(
        *[events.select(values.alias(name)).distinct().agg(F.count(name)).scalar().alias(name) for name, values in counted.items()])


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the dimension queries, over tables named as stored.

BUILD_BRANDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY brand) AS INTEGER) AS brand_id, brand AS brand_name
FROM (SELECT DISTINCT brand FROM shop_events WHERE brand IS NOT NULL AND brand <> '')
"""

BUILD_CATEGORIES_SQL = """
WITH c AS (SELECT category_code, min(event_time) AS ft FROM shop_events
           WHERE category_code IS NOT NULL GROUP BY category_code),
n AS (SELECT CAST(row_number() OVER (ORDER BY ft, category_code) AS INTEGER) AS category_id, category_code FROM c)
SELECT category_id, category_code, string_split(category_code, '.')[1] AS category_level_1,
       string_split(category_code, '.')[2] AS category_level_2, string_split(category_code, '.')[3] AS category_level_3
FROM n
UNION ALL
SELECT CAST((SELECT count(*) FROM n) + 1 AS INTEGER), NULL, NULL, NULL, NULL
"""

BUILD_USERS_SQL = """
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen FROM shop_events GROUP BY user_id
"""

_FIRST_MONTH_EVENTS = """
e AS (SELECT *, strftime(event_time, '%Y-%m') AS m FROM shop_events),
f AS (SELECT product_id, min(m) AS fm FROM e GROUP BY product_id),
x AS (SELECT e.* FROM e JOIN f ON e.product_id = f.product_id AND e.m = f.fm)"""


def _describe_products_sql(src: str) -> str:
    from shoplens.functions.columns import sql_mean_cents
    return f"""
SELECT product_id,
  (min({{'t': event_time, 'v': category_code}}) FILTER (WHERE category_code IS NOT NULL)).v AS category_code,
  (min({{'t': event_time, 'v': brand}}) FILTER (WHERE brand IS NOT NULL)).v AS brand,
  {sql_mean_cents('sum(price)', 'count(price)')} AS current_price
FROM {src} GROUP BY product_id"""


BUILD_PRODUCTS_SQL = "WITH" + _FIRST_MONTH_EVENTS + _describe_products_sql("x")

BUILD_PRODUCTS_ALL_SQL = _describe_products_sql("shop_events")

_KEYED_PRODUCTS = f"""WITH {_FIRST_MONTH_EVENTS.strip()},
p AS ({_describe_products_sql('x')}),
k AS (SELECT p.*, coalesce(c.category_id, (SELECT min(category_id) FROM category_state WHERE category_code IS NULL)) AS category_id,
             b.brand_id AS brand_id
      FROM p LEFT JOIN category_state c ON c.category_code = p.category_code
             LEFT JOIN brand_state b ON b.brand_name = p.brand)"""

RESOLVE_PRODUCT_KEYS_SQL = _KEYED_PRODUCTS + """
SELECT product_id, CAST(category_id AS INTEGER) AS category_id, CAST(brand_id AS INTEGER) AS brand_id FROM k
"""

ENRICH_PRODUCTS_SQL = """
SELECT p.*, b.brand_name, c.category_level_1, c.category_level_2, c.category_level_3
FROM product_state p LEFT JOIN brand_state b ON b.brand_id = p.brand_id
LEFT JOIN category_state c ON c.category_id = p.category_id
"""

LABEL_PRODUCTS_SQL = """
SELECT p.product_id, 'Product ' || CAST(p.product_id AS VARCHAR) AS product_name,
  CASE WHEN coalesce(c.category_level_1, '') <> '' AND coalesce(c.category_level_2, '') <> ''
         THEN c.category_level_1 || '/' || c.category_level_2
       WHEN coalesce(c.category_level_1, '') <> '' THEN c.category_level_1
       WHEN coalesce(c.category_level_2, '') <> '' THEN c.category_level_2
       ELSE 'Uncategorized' END AS category,
  CASE WHEN coalesce(b.brand_name, '') <> '' THEN b.brand_name ELSE 'Unknown' END AS brand
FROM product_state p LEFT JOIN brand_state b ON b.brand_id = p.brand_id
LEFT JOIN category_state c ON c.category_id = p.category_id
"""


def _normalize_events_sql() -> str:
    from shoplens.functions.columns import sql_session_key
    return f"""
SELECT CAST(row_number() OVER (ORDER BY e.event_time NULLS FIRST, e.user_id NULLS FIRST, e.user_session NULLS FIRST,
         e.product_id NULLS FIRST, e.event_type NULLS FIRST, e.price NULLS FIRST, e.brand NULLS FIRST,
         e.category_code NULLS FIRST) AS BIGINT) AS event_id,
  e.event_time, e.event_type, e.product_id,
  CAST(coalesce(c.category_id, (SELECT min(category_id) FROM category_state WHERE category_code IS NULL)) AS INTEGER) AS category_id,
  CAST(b.brand_id AS INTEGER) AS brand_id, e.price, e.user_id,
  CASE WHEN e.user_session IS NOT NULL THEN {sql_session_key('e.user_session', 'e.user_id')} END AS session_id
FROM shop_events e LEFT JOIN category_state c ON c.category_code = e.category_code
LEFT JOIN brand_state b ON b.brand_name = e.brand
"""


NORMALIZE_EVENTS_SQL = _normalize_events_sql()

DIMENSION_COUNTS_SQL = """
SELECT count(DISTINCT CASE WHEN brand <> '' THEN brand END) AS brands, count(DISTINCT category_code) AS categories,
       count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products FROM shop_events
"""

LOAD_DIMENSIONS_SQL = _KEYED_PRODUCTS.replace(
    "FROM p LEFT JOIN category_state c ON c.category_code = p.category_code\n"
    "             LEFT JOIN brand_state b ON b.brand_name = p.brand)",
    "FROM p LEFT JOIN (" + BUILD_CATEGORIES_SQL + ") c ON c.category_code = p.category_code\n"
    "             LEFT JOIN (" + BUILD_BRANDS_SQL + ") b ON b.brand_name = p.brand)").replace(
    "(SELECT min(category_id) FROM category_state WHERE category_code IS NULL)",
    "(SELECT count(DISTINCT category_code) + 1 FROM shop_events)") + """
SELECT product_id, CAST(category_id AS INTEGER) AS category_id, CAST(brand_id AS INTEGER) AS brand_id, current_price FROM k
"""
