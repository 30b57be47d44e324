"""Audience sketches, customer scores and the export of all reports."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators import audience, customers
from shoplens.sources.store import TableStore
from shoplens.sources.tables import read_table


def exact_reach(events):
    """Users, and users who viewed but never bought, counted per brand and period."""
    seen = {}
    for r in events.where("brand IS NOT NULL").select("brand", "event_time", "event_type", "user_id").distinct().collect():
        for period in (r.event_time.strftime("%Y-%m"), "all"):
            users = seen.setdefault((r.brand, period), {})
            users.setdefault(r.user_id, set()).add(r.event_type)
    return {key: (len(users), sum("view" in t and "purchase" not in t for t in users.values())) for key, users in seen.items()}


def assert_near(rows, exact):
    found = {(r.brand, r.period): (r.users, r.viewed_only) for r in rows}
    assert found.keys() == exact.keys() and len(found) == len(rows)
    assert all(abs(a - b) <= 0.05 * b for key in exact for a, b in zip(found[key], exact[key], strict=True))


def test_reach_of_stored_events(spark, sf001):
    assert_near(jobs.audience_reach(spark, sf001).collect(), exact_reach(read_table(spark, sf001, "shop_events")))


def test_late_events_add_to_stored_summaries(spark, sf0001, store_root):
    store, events = TableStore(spark, store_root), read_table(spark, sf0001, "shop_events")
    late = F.col("user_id") % 3 == 0
    for part in (events.where(~late), events.where(late), events.where(late)):
        audience.add_audience(part, store)
    assert_near(audience.reach_by_month(audience.read_audience(store)).collect(), exact_reach(events))
    start, end = dt.date(2019, 11, 10), dt.date(2019, 12, 5)
    some = exact_reach(events.where(F.to_date("event_time").between(F.lit(start), F.lit(end))))
    found = {r.brand: r.users for r in audience.audience_reach(audience.read_audience(store, start, end)).collect()}
    assert found == {brand: users for (brand, period), (users, _) in some.items() if period == "all"}


def test_scores_of_few_and_equal_buyers(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    rows = [(1, "purchase", day(1), 5), (2, "purchase", day(2), None), (2, "purchase", day(1), None), (3, "purchase", day(2), 5), (4, "view", day(9), 9)]
    events = spark.createDataFrame(rows, "user_id bigint, event_type string, event_time timestamp_ntz, price int").withColumn("price", F.col("price").cast("decimal(10,2)"))
    found = {r.user_id: tuple(r)[-3:] for r in customers.score_customers(events).collect()}
    # Of three buyers, a value above one other scores 1 + 5 // 3, above two 1 + 10 // 3.
    assert found == {1: (1, 1, 2), 2: (2, 4, 1), 3: (2, 1, 2)}
    assert customers.score_customers(events.where("user_id = 4")).count() == 0


def test_export_holds_all_reports(spark, sf0001, store_root):
    rows = jobs.export_reports(spark, sf0001, store_root, limit=7).collect()
    found = {r.document: json.loads(r.payload) for r in rows}
    assert len(rows) == 5 and found["top_converting"] == json.loads(jobs.top_converting_payload(spark, sf0001, limit=7).first().payload)
    assert found["abandoned_carts"] == json.loads(jobs.top_abandoned_payload(spark, sf0001, limit=7).first().payload)
    assert found["session_analytics"] == json.loads(jobs.session_payload(spark, sf0001).first().payload)
    assert found["sales_funnel"] == json.loads(jobs.funnel_payload(spark, sf0001).first().payload)
    trend = jobs.brand_trend_payload(spark, sf0001, start=None, end=jobs.EXPORT_END).first().payload
    assert found["brand_trends"] == json.loads(trend)
    with pytest.raises(LookupError):
        jobs.export_reports(spark, sf0001, store_root, brand="no such brand")
    with pytest.raises(ValueError):
        jobs.export_reports(spark, sf0001, store_root, limit=101)
