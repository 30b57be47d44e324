"""Approximate queries within their error bounds, JSON exports, and job-level checks."""

import json

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators import counters, dimensions, incremental, marts, quality, sessions
from shoplens.sources.tables import read_table, scan_event_months


def test_approx_funnel_within_five_percent(spark, sf001):
    approx = {r.event_type: r for r in jobs.approx_funnel_users(spark, sf001).collect()}
    exact = {r.event_type: r for r in jobs.sales_funnel_global(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for t, e in exact.items():
        assert approx[t].event_count == e.event_count
        assert abs(approx[t].approx_users - e.unique_users) <= 0.05 * e.unique_users
        assert abs(approx[t].approx_products - e.unique_products) <= 0.05 * e.unique_products


def test_approx_daily_brand_users_within_bound(spark, sf001):
    events = read_table(spark, sf001, "shop_events")
    approx = marts.approx_daily_brand_users(events)
    exact = marts.brand_daily_activity(events).select("date", "brand", "unique_users")
    joined = approx.join(exact, ["date", "brand"], "full").collect()
    assert all(r.approx_users is not None and r.unique_users is not None for r in joined)
    for r in joined:
        assert abs(r.approx_users - r.unique_users) <= max(2, 0.05 * r.unique_users)


def test_duration_quantiles_rank_within_one_percent(spark, sf001):
    state = read_table(spark, sf001, "session_state")
    got = {r.user_type: r for r in sessions.session_duration_quantiles(state).collect()}
    assert list(got) == ["purchasers", "non_purchasers", "all_users"]
    segments = {"purchasers": "has_purchase", "non_purchasers": "NOT has_purchase", "all_users": "true"}
    for name, cond in segments.items():
        values = sorted(r[0] for r in state.where(cond).where("session_duration_seconds IS NOT NULL")
                        .select("session_duration_seconds").collect())
        n = len(values)
        assert got[name].session_count == n
        for q, v in ((0.5, got[name].p50), (0.9, got[name].p90), (0.99, got[name].p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_funnel_payload_is_the_report_as_json(spark, sf001):
    doc = json.loads(jobs.funnel_payload(spark, sf001).first().payload)
    report = jobs.funnel_report(spark, sf001).collect()
    assert doc == {"funnel": [{"stage": r.stage, "event_count": r.event_count, "unique_users": r.unique_users}
                              for r in report]}


def test_brand_trend_payload_matches_rows(spark, sf001):
    doc = json.loads(jobs.brand_trend_payload(spark, sf001).first().payload)
    rows = jobs.brand_trend(spark, sf001).collect()
    assert doc["total_records"] == len(rows) > 0
    assert doc["brand"] == doc["brand"].upper()
    assert [t["date"] for t in doc["trends"]] == [r.date.isoformat() for r in rows]
    assert doc["date_range"] == {"start": rows[0].date.isoformat(), "end": rows[-1].date.isoformat()}
    assert all("revenue" in t for t in doc["trends"])


def test_month_by_month_users_and_products_equal_batch(spark, sf001):
    events = read_table(spark, sf001, "shop_events")
    months = sorted(r[0] for r in events.select(F.date_format("event_time", "yyyy-MM")).distinct().collect())
    empty_users = spark.createDataFrame([], "user_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
                                            "total_sessions bigint, total_events bigint, total_purchases bigint")
    users = empty_users
    for m in months:
        users = incremental.merge_users(users, scan_event_months(events, [m])).checkpoint()
    batch = dimensions.build_users(events)
    assert sorted(users.select("user_id", "first_seen", "last_seen").collect()) == sorted(batch.collect())
    brands = read_table(spark, sf001, "brand_state")
    cats = read_table(spark, sf001, "category_state")
    products = spark.createDataFrame([], "product_id bigint, category_id int, brand_id int, "
                                         "current_price decimal(10,2), total_views bigint, total_carts bigint, "
                                         "total_purchases bigint")
    # Each month's result is checkpointed, as a monthly load stores it, so the plan
    # does not grow with the number of months.
    for m in months:
        month = scan_event_months(events, [m])
        products = incremental.insert_new_products(products, month, brands, cats)
        products = counters.accumulate_product_counters(products, month).checkpoint()
    whole = counters.products_with_counters(dimensions.products_from_events(events, brands, cats), events)
    assert sorted(products.collect()) == sorted(whole.collect())


def test_check_keys_can_fail_the_job(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in
         ("brand_state", "category_state", "user_state", "product_state", "session_state")}
    dup = t["brand_state"].unionByName(t["brand_state"].limit(1))
    result = {(r.table_name, r.check_name): r.violations for r in quality.check_keys(
        dup, t["category_state"], t["user_state"], t["product_state"], t["session_state"]).collect()}
    assert result[("brand_state", "duplicate_key")] == 1 and result[("brand_state", "duplicate_name")] == 1
    with pytest.raises(ValueError):
        quality.check_keys(dup, t["category_state"], t["user_state"], t["product_state"], t["session_state"],
                           fail=True)


def test_mart_inventory_lists_each_mart(spark, sf001, store_root):
    inv = {r.mart_name: r for r in jobs.mart_inventory(spark, sf001, store_root=store_root).collect()}
    assert set(inv) == set(marts.MART_NAMES)
    assert inv["mv_user_session_analytics"].row_count == 3
    assert all(r.size_bytes > 0 for r in inv.values())


def test_propensity_beats_chance_on_held_out_sessions(spark, sf001):
    from shoplens.operators.propensity import holdout_auc
    scored = jobs.purchase_propensity(spark, sf001).cache()
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    assert scored.select("session_id").distinct().count() == scored.count()
    assert holdout_auc(scored) > 0.55


def test_report_documents_list_their_rows_in_order(spark, sf0001):
    for document, report, name in ((jobs.top_converting_payload, jobs.top_converting, "products"),
                                   (jobs.top_abandoned_payload, jobs.top_abandoned, "products"),
                                   (jobs.session_payload, jobs.session_report, "segments")):
        found, rows = json.loads(document(spark, sf0001).first().payload), report(spark, sf0001).collect()
        assert [tuple(i) for i in found[name]] == [tuple(r.asDict()) for r in rows]
        key = next(iter(found[name][0])) if rows else None
        assert [i[key] for i in found[name]] == [r[key] for r in rows]
        assert found.get("total_count", len(rows)) == len(rows)


def test_command_line_arguments_reach_the_job():
    from shoplens.__main__ import job_arguments
    assert job_arguments("top_converting", ["limit=5"]) == {"limit": 5}
    assert job_arguments("brand_trend", ["brand=a=b", "start=2019-12-01"]) == {"brand": "a=b", "start": "2019-12-01"}
