"""Plan shape: filters reach the scan, no Python evaluation, and store versioning."""

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators import counters, marts, sessions
from shoplens.plans import rebuild
from shoplens.sources.store import TableStore
from shoplens.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_scan_pushes_time_range_to_parquet(spark, sf001):
    plan = _plan(jobs.scan_event_months(spark, sf001))
    assert "PushedFilters" in plan and "event_time" in plan.split("PushedFilters")[1].split("]")[0]


def test_brand_trend_filters_before_aggregating(spark, sf001):
    df = jobs.brand_trend(spark, sf001)
    plan = _plan(df)
    pushed = plan.split("PushedFilters")[1].split("]")[0]
    assert "event_time" in pushed and "IsNotNull(brand)" in pushed


def test_marts_prune_columns_and_run_in_the_jvm(spark, sf001):
    events = read_table(spark, sf001, "shop_events")
    for df in (marts.sales_funnel(events), marts.brand_trends(events, read_table(spark, sf001, "brand_state")),
               sessions.build_sessions(events), marts.daily_product_stats(events)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "category_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_failed_mart_keeps_previous_version(spark, sf001, store_root):
    events = read_table(spark, sf001, "shop_events")
    store = TableStore(spark, store_root)
    inputs = rebuild.rebuild_inputs(events, store)
    rebuild.build_marts(events, store, inputs)
    before = store.read("mv_sales_funnel").collect()
    broken = dict(inputs)
    broken["sessions"] = inputs["sessions"].withColumn(
        "has_purchase", F.raise_error(F.lit("simulated failure")).cast("boolean"))
    status = {r.mart_name: r for r in rebuild.refresh_marts(events, store, inputs=broken).collect()}
    assert status["mv_user_session_analytics"].status == "failed"
    assert status["mv_user_session_analytics"].row_count is None
    assert status["mv_sales_funnel"].status == "ok"
    assert store.read("mv_user_session_analytics").count() == 3
    assert sorted(store.read("mv_sales_funnel").collect()) == sorted(before)


def test_month_merges_are_not_applied_twice(spark, sf001, store_root):
    first = jobs.merge_sessions(spark, sf001, store_root=store_root).collect()
    again = jobs.merge_sessions(spark, sf001, store_root=store_root).collect()
    assert sorted(first) == sorted(again)
    once = jobs.accumulate_product_counters(spark, sf001, store_root=store_root).collect()
    twice = jobs.accumulate_product_counters(spark, sf001, store_root=store_root).collect()
    assert sorted(once) == sorted(twice)


def test_session_numbering_is_dense_and_ordered(spark, sf001, store_root):
    df = jobs.normalize_events(spark, sf001, store_root=store_root)
    stats = df.agg(F.min("event_id"), F.max("event_id"), F.count("*"), F.count_distinct("event_id")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_refresh_sees_events_replaced_in_place(spark, sf001, store_root):
    path = f"{store_root}/shop_events.parquet"
    all_events = read_table(spark, sf001, "shop_events")
    all_events.where("event_time < '2019-11-01'").coalesce(1).write.parquet(path)
    store = TableStore(spark, f"{store_root}/store")
    rebuild.build_marts(spark.read.parquet(path), store)
    fewer = store.read("sessions").count()
    all_events.write.mode("overwrite").parquet(path)
    status = rebuild.refresh_marts(spark.read.parquet(path), store).collect()
    assert all(r.status == "ok" for r in status)
    assert store.read("sessions").count() > fewer


def test_user_counters_by_hand(spark):
    # Made-up events for this test.
    events = spark.createDataFrame([(1, "s", "view"), (1, "s", "purchase"), (1, "t", "purchase"), (1, None, "wishlist"), (9, "x", "view")],
                                   "user_id bigint, user_session string, event_type string")
    users = spark.createDataFrame([(1, 50), (2, 60)], "user_id bigint, total_events bigint")
    found = counters.user_counters(users, events)
    assert found.columns == ["user_id", "total_sessions", "total_events", "total_purchases"]
    assert sorted(map(tuple, found.collect())) == [(1, 2, 4, 2), (2, 0, 0, 0)]
    assert counters.user_totals(found).first().asDict() == {
        "total_sessions": 2, "total_events": 4, "total_purchases": 2, "user_count": 2, "users_with_purchase": 1}


@pytest.mark.parametrize("job, table", [(jobs.merge_sessions, "sessions"), (jobs.fold_months_into_sessions, "sessions"),
                                        (jobs.accumulate_product_counters, "products")])
def test_a_rerun_of_a_monthly_job_changes_nothing(spark, sf0001, store_root, job, table):
    first = sorted(map(tuple, job(spark, sf0001, store_root=store_root).collect()), key=str)
    path = TableStore(spark, store_root).current_path(table)
    assert sorted(map(tuple, job(spark, sf0001, store_root=store_root).collect()), key=str) == first
    assert TableStore(spark, store_root).current_path(table) == path


def test_event_level_aggregations_are_hash_based(spark, sf001):
    events = read_table(spark, sf001, "shop_events")
    from shoplens.operators import dimensions
    plan = _plan(dimensions.build_products(events, with_counts=True))
    # The only sort-based aggregate works on per-(product, month) rows, above the
    # hash aggregation that reads the events.
    below_sort = plan.split("SortAggregate")[-1]
    assert "HashAggregate(keys=[product_id" in below_sort and "FileScan parquet" in below_sort
    merged = sessions.merge_sessions(read_table(spark, sf001, "session_state"), sessions.build_sessions(events))
    assert "SortAggregate" not in _plan(merged)
    assert "SortAggregate" not in _plan(sessions.session_segments(read_table(spark, sf001, "session_state")))


def test_distinct_counts_do_not_copy_events(spark, sf0001):
    events = read_table(spark, sf0001, "shop_events")
    from shoplens.operators import dimensions
    assert "Expand" not in _plan(dimensions.dimension_counts(events))
    below = _plan(marts.funnel_by_month(events)).split("Expand")[-1]
    assert "HashAggregate" in below and "FileScan" in below
