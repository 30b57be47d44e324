"""Reference SQL (DuckDB dialect) stating what the queries return, by query name.

Each statement is a constant beside the operator it describes; this module only
gathers them. The SQL reads the input tables as views named like the stored
tables (``shop_events``, ``product_state``, ...). Queries whose result SQL cannot
state (raw-line parsing, timings, stream progress, model scores) have no entry;
they are checked by round trips and brute-force comparisons in the tests.
"""

from shoplens.operators import counters, customers, dimensions, incremental, journeys, marts, prices, quality, reports, sessions
from shoplens.plans import monthly, rebuild

ORACLE_SQL: dict[str, str] = {
    "build_brands": dimensions.BUILD_BRANDS_SQL,
    "build_categories": dimensions.BUILD_CATEGORIES_SQL,
    "build_users": dimensions.BUILD_USERS_SQL,
    "build_products": dimensions.BUILD_PRODUCTS_SQL,
    "build_products_all": dimensions.BUILD_PRODUCTS_ALL_SQL,
    "resolve_product_keys": dimensions.RESOLVE_PRODUCT_KEYS_SQL,
    "enrich_products": dimensions.ENRICH_PRODUCTS_SQL,
    "label_products": dimensions.LABEL_PRODUCTS_SQL,
    "normalize_events": dimensions.NORMALIZE_EVENTS_SQL,
    "dimension_counts": dimensions.DIMENSION_COUNTS_SQL,
    "load_dimensions": dimensions.LOAD_DIMENSIONS_SQL,
    "compute_sessions": sessions.COMPUTE_SESSIONS_SQL,
    "session_spans": sessions.SESSION_SPANS_SQL,
    "merge_sessions": sessions.MERGE_SESSIONS_SQL,
    "fold_months_into_sessions": sessions.FOLD_MONTHS_INTO_SESSIONS_SQL,
    "session_key_collisions": sessions.SESSION_KEY_COLLISIONS_SQL,
    "session_segments": sessions.SESSION_SEGMENTS_SQL,
    "session_report": sessions.SESSION_REPORT_SQL,
    "product_counters": counters.PRODUCT_COUNTERS_SQL,
    "accumulate_product_counters": counters.ACCUMULATE_PRODUCT_COUNTERS_SQL,
    "product_totals": counters.PRODUCT_TOTALS_SQL,
    "user_totals": counters.USER_TOTALS_SQL,
    "user_counters": counters.USER_COUNTERS_SQL,
    "update_aggregates": counters.UPDATE_AGGREGATES_SQL,
    "build_marts": rebuild.BUILD_MARTS_SQL,
    "merge_users": incremental.MERGE_USERS_SQL,
    "insert_new_brands": incremental.INSERT_NEW_BRANDS_SQL,
    "insert_new_categories": incremental.INSERT_NEW_CATEGORIES_SQL,
    "insert_new_products": incremental.INSERT_NEW_PRODUCTS_SQL,
    "sales_funnel": marts.SALES_FUNNEL_SQL,
    "sales_funnel_global": marts.SALES_FUNNEL_GLOBAL_SQL,
    "funnel_by_month": marts.FUNNEL_BY_MONTH_SQL,
    "product_conversion": marts.PRODUCT_CONVERSION_SQL,
    "abandoned_carts": marts.ABANDONED_CARTS_SQL,
    "brand_trends": marts.BRAND_TRENDS_SQL,
    "daily_product_stats": marts.DAILY_PRODUCT_STATS_SQL,
    "daily_brand_stats": marts.DAILY_BRAND_STATS_SQL,
    "session_conversion_by_month": marts.SESSION_CONVERSION_BY_MONTH_SQL,
    "category_daily_stats": marts.CATEGORY_DAILY_STATS_SQL,
    "funnel_report": reports.FUNNEL_REPORT_SQL,
    "top_converting": reports.TOP_CONVERTING_SQL,
    "top_abandoned": reports.TOP_ABANDONED_SQL,
    "brand_trend": reports.BRAND_TREND_SQL,
    "brand_totals": reports.BRAND_TOTALS_SQL,
    "top_brands": reports.TOP_BRANDS_SQL,
    "brand_trend_coverage": reports.BRAND_TREND_COVERAGE_SQL,
    "preview_brand_trends": reports.PREVIEW_BRAND_TRENDS_SQL,
    "partition_counts": quality.PARTITION_COUNTS_SQL,
    "scan_event_months": quality.SCAN_EVENT_MONTHS_SQL,
    "check_keys": quality.CHECK_KEYS_SQL,
    "apply_month": monthly.APPLY_MONTH_SQL,
    "viewed_together": journeys.VIEWED_TOGETHER_SQL,
    "open_carts": journeys.OPEN_CARTS_SQL,
    "ordered_funnel": journeys.ORDERED_FUNNEL_SQL,
    "fill_prices": prices.FILL_PRICES_SQL,
    "user_retention": customers.USER_RETENTION_SQL,
    "score_customers": customers.SCORE_CUSTOMERS_SQL,
    "sessions_by_inactivity": sessions.SESSIONS_BY_INACTIVITY_SQL,
}
