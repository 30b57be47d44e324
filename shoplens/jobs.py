"""Runnable jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds the input tables as
``<name>.parquet`` (``shop_events``, ``event_lines``, ``load_log`` and the stored
``*_state`` tables). Jobs that store results write them to a fresh
:class:`~shoplens.sources.store.TableStore` under the shared folder named by the
session's ``spark.checkpoint.dir`` (or under ``store_root`` when given) and return
what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import SparkSession

from shoplens.functions import event_month
from shoplens.operators import audience, counters, customers, dimensions, incremental, journeys, marts, prices, quality, recommendations, reports, sessions
from shoplens.plans import exporting, loading, monthly, rebuild
from shoplens.session import apply_engine_conf, ensure_checkpoint_dir
from shoplens.sources.store import TableStore
from shoplens.sources.tables import read_table
from shoplens.sources.tables import scan_event_months as _scan_months

log = logging.getLogger(__name__)

# Parameters of the reports as the endpoints serve them.
REPORT_LIMIT = 20
TOP_BRANDS = 10
PREVIEW_ROWS = 10
TREND_START = dt.date(2019, 11, 15)
TREND_END = dt.date(2020, 1, 31)
RECOMMEND_FROM = "2020-04-01"
EXPORT_LIMIT = 50
EXPORT_END = dt.date(2019, 12, 31)
DELTA_MONTH = "2019-10"
SCAN_MONTHS = ("2019-11", "2020-02")


def open_store(spark: SparkSession, job: str, store_root: str | None = None) -> TableStore:
    """A store for one job run: ``store_root`` if given, else a fresh folder under
    the session's shared checkpoint folder."""
    apply_engine_conf(spark)
    if store_root is None:
        base = (spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)).rstrip("/")
        store_root = f"{base}/shoplens/{job}-{uuid.uuid4().hex[:12]}"
    return TableStore(spark, store_root)


def _t(spark, tables_dir, name):
    apply_engine_conf(spark)
    return read_table(spark, tables_dir, name)


def _events(spark, tables_dir):
    return _t(spark, tables_dir, "shop_events")


def _month_events(spark, tables_dir, month=DELTA_MONTH):
    return _scan_months(_events(spark, tables_dir), [month])


def _dims(spark, tables_dir):
    return _t(spark, tables_dir, "brand_state"), _t(spark, tables_dir, "category_state")


# -- dimensions ------------------------------------------------------------------

def build_brands(spark, tables_dir):
    """Distinct brands of the events, numbered in code-point order."""
    return dimensions.build_brands(_events(spark, tables_dir))


def build_categories(spark, tables_dir):
    """Distinct category codes numbered by first appearance, split into levels."""
    return dimensions.build_categories(_events(spark, tables_dir))


def build_users(spark, tables_dir):
    """First and last event time per user."""
    return dimensions.build_users(_events(spark, tables_dir))


def build_products(spark, tables_dir):
    """Each product described from its first month of events."""
    return dimensions.build_products(_events(spark, tables_dir))


def build_products_all(spark, tables_dir):
    """Each product described from all its events."""
    return dimensions.build_products(_events(spark, tables_dir), scope="all")


def resolve_product_keys(spark, tables_dir):
    """Products' first-month code and brand mapped to the stored dimension ids."""
    return dimensions.resolve_product_keys(_events(spark, tables_dir), *_dims(spark, tables_dir))


def enrich_products(spark, tables_dir):
    """Stored products with brand name and category levels."""
    return dimensions.enrich_products(_t(spark, tables_dir, "product_state"), *_dims(spark, tables_dir))


def label_products(spark, tables_dir):
    """Stored products with display labels."""
    return dimensions.label_products(_t(spark, tables_dir, "product_state"), *_dims(spark, tables_dir))


def normalize_events(spark, tables_dir, store_root=None):
    """The fact table keyed by surrogate ids, stored and read back."""
    store = open_store(spark, "normalize_events", store_root)
    df = dimensions.normalize_events(_events(spark, tables_dir), *_dims(spark, tables_dir))
    return store.write(df, "events_normalized")


def dimension_counts(spark, tables_dir):
    """Distinct brands, category codes, users and products of the events."""
    return dimensions.dimension_counts(_events(spark, tables_dir))


def load_dimensions(spark, tables_dir, store_root=None):
    """Rebuild and store brands, categories, users and products from the events."""
    store = open_store(spark, "load_dimensions", store_root)
    return rebuild.load_dimensions(_events(spark, tables_dir), store)


# -- incremental merges ----------------------------------------------------------

def merge_sessions(spark, tables_dir, store_root=None, month=DELTA_MONTH):
    """Upsert one month's sessions into the stored sessions; record the month with the new version."""
    store = open_store(spark, "merge_sessions", store_root)
    if month in store.tags("sessions"):
        return store.read("sessions")
    existing = store.read("sessions") if store.exists("sessions") else _t(spark, tables_dir, "session_state")
    delta = sessions.build_sessions(_month_events(spark, tables_dir, month), duration="span")
    return store.write(sessions.merge_sessions(existing, delta), "sessions", tag=month)


def fold_months_into_sessions(spark, tables_dir, store_root=None):
    """Apply every month of events to the stored sessions in calendar order.

    Each applied month is committed with its version, so a replay skips it and a
    restart resumes at the first month not yet applied.
    """
    store = open_store(spark, "fold_months_into_sessions", store_root)
    events = _events(spark, tables_dir)
    months = [r[0] for r in events.select(event_month("event_time").alias("m")).distinct().orderBy("m").collect()]
    done = store.tags("sessions")
    current = store.read("sessions") if store.exists("sessions") else _t(spark, tables_dir, "session_state")
    for m in months:
        if m in done:
            continue
        delta = sessions.build_sessions(_scan_months(events, [m]), duration="span")
        current = store.write(sessions.merge_sessions(current, delta), "sessions", tag=m)
    return current


def merge_users(spark, tables_dir, store_root=None, month=DELTA_MONTH):
    """Insert new users and widen known users' activity range from one month."""
    store = open_store(spark, "merge_users", store_root)
    merged = incremental.merge_users(_t(spark, tables_dir, "user_state"), _month_events(spark, tables_dir, month))
    return store.write(merged, "users")


def accumulate_product_counters(spark, tables_dir, store_root=None, month=DELTA_MONTH):
    """Add one month's counts to the stored product counters, once per month."""
    store = open_store(spark, "accumulate_product_counters", store_root)
    if month in store.tags("products"):
        return store.read("products")
    base = store.read("products") if store.exists("products") else _t(spark, tables_dir, "product_state")
    return store.write(counters.accumulate_product_counters(base, _month_events(spark, tables_dir, month)),
                       "products", tag=month)


def insert_new_brands(spark, tables_dir):
    """Stored brands plus brands first seen in the events."""
    return incremental.insert_new_brands(_t(spark, tables_dir, "brand_state"), _events(spark, tables_dir))


def insert_new_categories(spark, tables_dir):
    """Stored categories plus codes first seen in the events."""
    return incremental.insert_new_categories(_t(spark, tables_dir, "category_state"), _events(spark, tables_dir))


def insert_new_products(spark, tables_dir):
    """Stored products plus products first seen in the events."""
    return incremental.insert_new_products(_t(spark, tables_dir, "product_state"), _events(spark, tables_dir),
                                           *_dims(spark, tables_dir))


def apply_month(spark, tables_dir, store_root=None, month=DELTA_MONTH):
    """Merge one month of events into all stored tables at once; what changed in each."""
    store = open_store(spark, "apply_month", store_root)
    state = {name: _t(spark, tables_dir, name) for name in monthly.STATE_TABLES}
    return monthly.apply_month(state, _month_events(spark, tables_dir, month), month, store)


# -- loading -----------------------------------------------------------------------

def load_events(spark, tables_dir, store_root=None):
    """Load the raw event lines into the month-partitioned fact table."""
    store = open_store(spark, "load_events", store_root)
    return loading.load_events(_t(spark, tables_dir, "event_lines"), store)


def load_csv_files(spark, csv_dir, store_root=None):
    """Load all event CSV files of the folder ``csv_dir`` into the month-partitioned fact table."""
    store = open_store(spark, "load_csv_files", store_root)
    return loading.load_event_files(spark, csv_dir, store)


def resume_load_events(spark, tables_dir, store_root=None):
    """Load only the raw files the ledger does not show committed."""
    store = open_store(spark, "resume_load_events", store_root)
    return loading.resume_load_events(_t(spark, tables_dir, "event_lines"), _t(spark, tables_dir, "load_log"), store)


def catch_up_trends(spark, tables_dir, store_root=None):
    """Load the raw files that arrived since the last run and refresh the daily brand trends they touch."""
    store = open_store(spark, "catch_up_trends", store_root)
    return loading.catch_up_trends(_t(spark, tables_dir, "event_lines"), _t(spark, tables_dir, "load_log"),
                                   _t(spark, tables_dir, "brand_state"), store)


def validate_events(spark, tables_dir, store_root=None):
    """Rejected raw lines with the first rule each breaks, stored as the quarantine table."""
    store = open_store(spark, "validate_events", store_root)
    return loading.validate_events(_t(spark, tables_dir, "event_lines"), store)


def event_file_audit(spark, tables_dir):
    """Line counts and time range per delivered raw file."""
    return quality.event_file_audit(_t(spark, tables_dir, "event_lines"))


def write_event_partitions(spark, tables_dir, store_root=None):
    """Store staged events as the month-partitioned fact table."""
    store = open_store(spark, "write_event_partitions", store_root)
    return loading.write_event_partitions(_events(spark, tables_dir), f"{store.root}/events")


def partition_counts(spark, tables_dir):
    """Rows per month, expected empty months included."""
    return quality.partition_counts(_events(spark, tables_dir))


def scan_event_months(spark, tables_dir, months=SCAN_MONTHS):
    """The events of the chosen months only."""
    return _scan_months(_events(spark, tables_dir), months)


def create_tables(spark, tables_dir, store_root=None):
    """Create the database and empty tables (the listing of what exists)."""
    store = open_store(spark, "create_tables", store_root)
    return rebuild.create_tables(spark, store.root)


def full_rebuild(spark, tables_dir, store_root=None):
    """Rebuild everything from the raw lines and report row counts."""
    store = open_store(spark, "full_rebuild", store_root)
    return rebuild.full_rebuild(_t(spark, tables_dir, "event_lines"), store)


def build_marts(spark, tables_dir, store_root=None):
    """Rebuild inputs and store the five marts; row count per mart."""
    store = open_store(spark, "build_marts", store_root)
    return rebuild.build_marts(_events(spark, tables_dir), store)


def refresh_marts(spark, tables_dir, store_root=None):
    """Recompute the five marts while old versions stay readable; status per mart."""
    return rebuild.refresh_marts(_events(spark, tables_dir), open_store(spark, "refresh_marts", store_root))


def update_aggregates(spark, tables_dir, store_root=None):
    """Recount product and user counters from all events, store them, report totals."""
    store = open_store(spark, "update_aggregates", store_root)
    events = _events(spark, tables_dir)
    store.write(_t(spark, tables_dir, "product_state"), "products")
    store.write(_t(spark, tables_dir, "user_state"), "users")
    return rebuild.update_aggregates(events, store)


def mart_inventory(spark, tables_dir, store_root=None):
    """Build the marts, then list each with its rows and stored bytes."""
    store = open_store(spark, "mart_inventory", store_root)
    rebuild.build_marts(_events(spark, tables_dir), store)
    return quality.mart_inventory(store, marts.MART_NAMES)


# -- marts and reports -------------------------------------------------------------

def sales_funnel(spark, tables_dir, store_root=None):
    """Stored sales funnel mart (monthly uniques summed)."""
    store = open_store(spark, "sales_funnel", store_root)
    return store.write(marts.sales_funnel(_events(spark, tables_dir)), "mv_sales_funnel")


def sales_funnel_global(spark, tables_dir):
    """Sales funnel with true distinct users and products."""
    return marts.sales_funnel(_events(spark, tables_dir), distinct="global")


def funnel_by_month(spark, tables_dir):
    """Sales funnel per month and stage."""
    return marts.funnel_by_month(_events(spark, tables_dir))


def approx_funnel_users(spark, tables_dir):
    """Sales funnel with approximate distinct counts."""
    return marts.approx_funnel_users(_events(spark, tables_dir))


def approx_daily_brand_users(spark, tables_dir):
    """Approximate distinct users per date and brand."""
    return marts.approx_daily_brand_users(_events(spark, tables_dir))


def product_conversion(spark, tables_dir, store_root=None):
    """Stored conversion leaderboard from the stored product counters."""
    store = open_store(spark, "product_conversion", store_root)
    df = marts.product_conversion(_t(spark, tables_dir, "product_state"), *_dims(spark, tables_dir))
    return store.write(df, "mv_product_conversion_rates")


def abandoned_carts(spark, tables_dir, store_root=None):
    """Stored abandoned-cart leaderboard from the stored product counters."""
    store = open_store(spark, "abandoned_carts", store_root)
    df = marts.abandoned_carts(_t(spark, tables_dir, "product_state"), *_dims(spark, tables_dir))
    return store.write(df, "mv_abandoned_carts")


def brand_trends(spark, tables_dir, store_root=None):
    """Stored daily brand trends mart."""
    store = open_store(spark, "brand_trends", store_root)
    df = marts.brand_trends(_events(spark, tables_dir), _t(spark, tables_dir, "brand_state"))
    return store.write(df, "mv_brand_popularity_trends")


def daily_product_stats(spark, tables_dir):
    """Daily views, carts and purchases per product."""
    return marts.daily_product_stats(_events(spark, tables_dir))


def daily_brand_stats(spark, tables_dir):
    """Daily views, carts and purchases per known brand."""
    return marts.daily_brand_stats(_events(spark, tables_dir), _t(spark, tables_dir, "brand_state"))


def session_conversion_by_month(spark, tables_dir):
    """Sessions per month and how many viewed, carted and purchased."""
    return marts.session_conversion_by_month(_events(spark, tables_dir))


def category_daily_stats(spark, tables_dir):
    """Daily activity and revenue per top-level category."""
    return marts.category_daily_stats(_events(spark, tables_dir))


def funnel_report(spark, tables_dir):
    """The funnel endpoint's rows."""
    return reports.funnel_report(marts.sales_funnel(_events(spark, tables_dir)))


def top_converting(spark, tables_dir, limit=REPORT_LIMIT):
    """The top-converting endpoint's rows."""
    conv = marts.product_conversion(_t(spark, tables_dir, "product_state"), *_dims(spark, tables_dir))
    return reports.top_converting(conv, limit)


def top_abandoned(spark, tables_dir, limit=REPORT_LIMIT):
    """The abandoned-carts endpoint's rows."""
    ab = marts.abandoned_carts(_t(spark, tables_dir, "product_state"), *_dims(spark, tables_dir))
    return reports.top_abandoned(ab, limit)


def session_report(spark, tables_dir):
    """The session endpoint's rows."""
    return reports.session_report(sessions.session_segments(_t(spark, tables_dir, "session_state")))


def _trend_brand(events):
    top = reports.most_frequent_brand(events)
    return top.upper() if top is not None else ""


def brand_trend(spark, tables_dir, brand=None, start=TREND_START, end=TREND_END):
    """The brand-trends endpoint's rows for ``brand`` (default: the most frequent, upper-cased).

    An unknown brand gives no rows and is reported as not found in the log.
    """
    events = _events(spark, tables_dir)
    brand = _trend_brand(events) if brand is None else brand
    trend = reports.brand_trend(events, brand, start, end)
    if trend.isEmpty():
        log.warning("brand %r not found between %s and %s", brand, start, end)
    return trend


def brand_trend_payload(spark, tables_dir, store_root=None, brand=None, start=TREND_START, end=TREND_END):
    """The brand-trends endpoint's JSON document, written as a file and read back."""
    store = open_store(spark, "brand_trend_payload", store_root)
    events = _events(spark, tables_dir)
    brand = _trend_brand(events) if brand is None else brand
    payload = reports.brand_trend_payload(reports.brand_trend(events, brand, start, end), brand, events)
    return reports.write_payload(payload, f"{store.root}/brand_trend.json")


def funnel_payload(spark, tables_dir, store_root=None):
    """The funnel endpoint's JSON document, written as a file and read back."""
    store = open_store(spark, "funnel_payload", store_root)
    payload = reports.funnel_payload(reports.funnel_report(marts.sales_funnel(_events(spark, tables_dir))))
    return reports.write_payload(payload, f"{store.root}/funnel.json")


def top_converting_payload(spark, tables_dir, store_root=None, limit=REPORT_LIMIT):
    """The top-converting endpoint's JSON document, written as a file and read back."""
    store = open_store(spark, "top_converting_payload", store_root)
    return reports.write_payload(reports.top_converting_payload(top_converting(spark, tables_dir, limit)),
                                 f"{store.root}/top_converting.json")


def top_abandoned_payload(spark, tables_dir, store_root=None, limit=REPORT_LIMIT):
    """The abandoned-carts endpoint's JSON document, written as a file and read back."""
    store = open_store(spark, "top_abandoned_payload", store_root)
    return reports.write_payload(reports.top_abandoned_payload(top_abandoned(spark, tables_dir, limit)),
                                 f"{store.root}/top_abandoned.json")


def session_payload(spark, tables_dir, store_root=None):
    """The session endpoint's JSON document, written as a file and read back."""
    store = open_store(spark, "session_payload", store_root)
    return reports.write_payload(reports.session_payload(session_report(spark, tables_dir)), f"{store.root}/sessions.json")


def export_reports(spark, tables_dir, store_root=None, limit=EXPORT_LIMIT, brand=None, start=None, end=EXPORT_END):
    """All five reports as JSON files, from the marts in ``store_root``; marts are built first where one is missing.

    ``brand`` is by default the one with most events, in upper case.
    """
    reports.check_limit(limit)
    store, events = open_store(spark, "export_reports", store_root), _events(spark, tables_dir)
    if not all(store.exists(name) for name in marts.MART_NAMES):
        brands, categories = _dims(spark, tables_dir)
        rebuild.build_marts(events, store, {
            "brands": brands, "categories": categories,
            "products": _t(spark, tables_dir, "product_state"), "sessions": _t(spark, tables_dir, "session_state")})
    return exporting.export_reports(store, _trend_brand(events) if brand is None else brand, start, end, limit)


def brand_totals(spark, tables_dir):
    """Purchases and revenue per brand."""
    return reports.brand_totals(_events(spark, tables_dir))


def top_brands(spark, tables_dir, n=TOP_BRANDS):
    """The brands with the most purchases."""
    return reports.top_brands(reports.brand_totals(_events(spark, tables_dir)), n)


def brand_trend_coverage(spark, tables_dir):
    """Rows, brands and date range of the brand trends."""
    return reports.brand_trend_coverage(_events(spark, tables_dir))


def preview_brand_trends(spark, tables_dir, n=PREVIEW_ROWS):
    """First rows of the brand trends in the mart's order."""
    trends = marts.brand_trends(_events(spark, tables_dir), _t(spark, tables_dir, "brand_state"))
    return reports.preview_brand_trends(trends, n)


# -- sessions and counters ---------------------------------------------------------

def compute_sessions(spark, tables_dir, store_root=None):
    """Sessions with per-month durations, stored as the sessions table."""
    store = open_store(spark, "compute_sessions", store_root)
    return store.write(sessions.build_sessions(_events(spark, tables_dir)), "sessions")


def session_spans(spark, tables_dir):
    """Sessions with their true first-to-last duration."""
    return sessions.build_sessions(_events(spark, tables_dir), duration="span")


def sessions_by_inactivity(spark, tables_dir, minutes=30):
    """Visits separated by pauses in each user's activity."""
    return sessions.sessions_by_inactivity(_events(spark, tables_dir), minutes)


def session_key_collisions(spark, tables_dir):
    """Session ids shared by different (session, user) pairs."""
    return sessions.session_key_collisions(_events(spark, tables_dir))


def session_segments(spark, tables_dir, store_root=None):
    """Stored session analytics mart."""
    store = open_store(spark, "session_segments", store_root)
    return store.write(sessions.session_segments(_t(spark, tables_dir, "session_state")),
                       "mv_user_session_analytics")


def session_duration_quantiles(spark, tables_dir):
    """Approximate median and tail durations per session segment."""
    return sessions.session_duration_quantiles(_t(spark, tables_dir, "session_state"))


def product_counters(spark, tables_dir):
    """Stored products' counters recounted from all events."""
    return counters.product_counters(_t(spark, tables_dir, "product_state"), _events(spark, tables_dir))


def user_counters(spark, tables_dir):
    """Stored users' counters recounted from all events."""
    return counters.user_counters(_t(spark, tables_dir, "user_state"), _events(spark, tables_dir))


def product_totals(spark, tables_dir):
    """Totals of the stored product counters."""
    return counters.product_totals(_t(spark, tables_dir, "product_state"))


def user_totals(spark, tables_dir):
    """Totals of the stored user counters."""
    return counters.user_totals(_t(spark, tables_dir, "user_state"))


def check_keys(spark, tables_dir):
    """Key checks of the stored dimension and session tables."""
    t = {n: _t(spark, tables_dir, n) for n in
         ("brand_state", "category_state", "user_state", "product_state", "session_state")}
    return quality.check_keys(t["brand_state"], t["category_state"], t["user_state"],
                              t["product_state"], t["session_state"])


def purchase_propensity(spark, tables_dir):
    """Purchase propensity score of every session from its opening events."""
    from shoplens.operators import propensity
    return propensity.purchase_propensity(_events(spark, tables_dir))


# -- customers and their journeys ----------------------------------------------------

def viewed_together(spark, tables_dir):
    """For every product, the ten products most often viewed in the same sessions."""
    return journeys.viewed_together(_events(spark, tables_dir))


def open_carts(spark, tables_dir):
    """What every user has left in the cart, neither bought nor removed since."""
    return journeys.open_carts(_events(spark, tables_dir))


def ordered_funnel(spark, tables_dir, days=journeys.FUNNEL_DAYS):
    """Per product, how many users view it, then cart it, then buy it within some days, and how fast."""
    return journeys.ordered_funnel(_events(spark, tables_dir), days)


def user_retention(spark, tables_dir):
    """How many users of each monthly cohort return and buy in each later month."""
    return customers.user_retention(_t(spark, tables_dir, "user_state"), _events(spark, tables_dir))


def score_customers(spark, tables_dir):
    """Every buyer's scores by latest purchase, number of purchases and money spent."""
    return customers.score_customers(_events(spark, tables_dir))


def recommend_products(spark, tables_dir, store_root=None, cutoff=RECOMMEND_FROM):
    """Ten products for every user with events before ``cutoff``; lists and their share of hits are stored."""
    store = open_store(spark, "recommend_products", store_root)
    lists, hits = recommendations.recommend_products(_events(spark, tables_dir), dt.datetime.fromisoformat(cutoff))
    with store.change() as changes:
        stored = changes.write(lists, "recommendations")
        found = changes.write(hits, "recommendation_quality").first()
    log.info("of %s users, lists reach %s and the most popular products %s", *found)
    return stored


def audience_reach(spark, tables_dir, store_root=None):
    """People that each brand reaches a month and in all, and those who viewed but never bought, from stored summaries.

    The events' summaries are added to those in ``store_root``.
    """
    store = open_store(spark, "audience_reach", store_root)
    audience.add_audience(_events(spark, tables_dir), store)
    return audience.reach_by_month(audience.read_audience(store))


def fill_prices(spark, tables_dir, store_root=None):
    """Events with missing prices filled in from the price history, which is stored as well."""
    events = _events(spark, tables_dir)
    open_store(spark, "fill_prices", store_root).write(prices.price_history(events), "price_history")
    return prices.fill_prices(events)
