"""Declared schemas of the stored tables. Nothing is ever inferred."""

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
RATE = T.DecimalType(18, 2)

# The nine columns of a raw event file, in file order.
RAW_EVENT_COLUMNS = (
    "event_time", "event_type", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "user_session",
)

RAW_EVENT_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in RAW_EVENT_COLUMNS])

STAGED_EVENTS = T.StructType([
    T.StructField("event_time", T.TimestampNTZType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("user_session", T.StringType()),
])

FACT_EVENTS = T.StructType([
    T.StructField("event_time", T.TimestampNTZType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("product_id", T.LongType(), False),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("user_session", T.StringType()),
    T.StructField("event_month", T.StringType()),
])

# Data lines of raw files as loaded: fact columns, where they came from, and why a line was rejected.
LOADED_LINES = T.StructType([
    *[T.StructField(f.name, f.dataType) for f in FACT_EVENTS.fields],
    T.StructField("file_name", T.StringType()),
    T.StructField("file_time", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("is_header", T.BooleanType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("line", T.StringType()),
])

BRAND_DAYS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("brand", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("carts", T.LongType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("revenue", MONEY_SUM),
])

EVENT_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("file_time", T.TimestampNTZType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

LOAD_LOG = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("started_at", T.TimestampNTZType(), False),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("rows_loaded", T.LongType()),
])

BRANDS = T.StructType([
    T.StructField("brand_id", T.IntegerType(), False),
    T.StructField("brand_name", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("category_id", T.IntegerType(), False),
    T.StructField("category_code", T.StringType()),
    T.StructField("category_level_1", T.StringType()),
    T.StructField("category_level_2", T.StringType()),
    T.StructField("category_level_3", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("first_seen", T.TimestampNTZType()),
    T.StructField("last_seen", T.TimestampNTZType()),
    T.StructField("total_sessions", T.LongType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("total_purchases", T.LongType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType(), False),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("brand_id", T.IntegerType()),
    T.StructField("current_price", MONEY),
    T.StructField("total_views", T.LongType()),
    T.StructField("total_carts", T.LongType()),
    T.StructField("total_purchases", T.LongType()),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_duration_seconds", T.LongType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("has_purchase", T.BooleanType()),
    T.StructField("total_revenue", MONEY_SUM),
    T.StructField("session_end", T.TimestampNTZType()),
])

SESSION_COLUMNS = tuple(f.name for f in SESSIONS.fields)
PRODUCT_COLUMNS = tuple(f.name for f in PRODUCTS.fields)
USER_COLUMNS = tuple(f.name for f in USERS.fields)
FACT_COLUMNS = tuple(f.name for f in FACT_EVENTS.fields)
