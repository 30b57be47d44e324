"""Recommended products: whole lists, nothing bought, nothing learned from later events, and useful."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators.recommendations import recommend_products
from shoplens.sources.store import TableStore
from shoplens.sources.tables import read_table


def test_lists_are_whole_and_useful(spark, sf001, store_root):
    rows = jobs.recommend_products(spark, sf001, store_root).collect()
    history = read_table(spark, sf001, "shop_events").where(F.col("event_time") < F.lit("2020-04-01").cast("timestamp_ntz"))
    bought = {(r.user_id, r.product_id) for r in history.where("event_type = 'purchase'").collect()}
    lists = {}
    for r in sorted(rows, key=lambda r: r.position):
        lists.setdefault(r.user_id, []).append(r)
    assert lists.keys() == {r.user_id for r in history.select("user_id").distinct().collect()}
    for user, found in lists.items():
        assert [r.position for r in found] == list(range(1, 11)) and len({r.product_id for r in found}) == 10
        assert all(a.score >= b.score for a, b in zip(found, found[1:], strict=False))
        assert not any((user, r.product_id) in bought for r in found)
    quality = TableStore(spark, store_root).read("recommendation_quality").first()
    assert quality.users > 0 and quality.hit_share >= 0.7 * quality.popular_hit_share > 0


def test_few_products_and_later_events(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    rows = [(1, 10, "view", day(1)), (1, 11, "purchase", day(2)), (2, 10, "view", day(3)), (2, 12, "cart", day(3)), (1, 12, "view", day(20)), (3, 13, "view", day(21))]
    events = spark.createDataFrame(rows, "user_id bigint, product_id bigint, event_type string, event_time timestamp_ntz").withColumn("user_session", F.lit("s"))
    lists, quality = recommend_products(events, day(10))
    assert {(r.user_id, r.product_id) for r in lists.collect()} == {(1, 10), (1, 12), (2, 10), (2, 11), (2, 12)}
    assert tuple(quality.first()) == (1, 1.0, 1.0)
    lists, quality = recommend_products(events, dt.datetime(2019, 1, 1))
    assert lists.count() == 0 and tuple(quality.first()) == (0, None, None)
