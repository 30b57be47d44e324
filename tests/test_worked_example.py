"""Dimensions, sessions and marts of the worked example, against hand-derived values."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators import counters, dimensions, marts, reports, sessions
from tests.fixture import fixture_events


@pytest.fixture(scope="module")
def events(spark):
    return fixture_events(spark).cache()


def test_brands_are_exact_and_code_point_ordered(events):
    assert [tuple(r) for r in dimensions.build_brands(events).orderBy("brand_id").collect()] == [
        (1, "Acme"), (2, "acme"), (3, "zeta")]


def test_categories_by_first_appearance_with_null_member_last(events):
    got = [tuple(r) for r in dimensions.build_categories(events).orderBy("category_id").collect()]
    assert got == [
        (1, "electronics.smartphone", "electronics", "smartphone", None),
        (2, "home.kitchen.oven.gas", "home", "kitchen", "oven"),
        (3, "appliances", "appliances", None, None),
        (4, None, None, None, None)]


def test_products_use_first_month_only(events):
    brands, cats = dimensions.build_brands(events), dimensions.build_categories(events)
    prods = dimensions.products_from_events(events, brands, cats)
    got = {r.product_id: (r.category_id, r.brand_id, r.current_price) for r in prods.collect()}
    assert got == {1: (1, 2, Decimal("100.00")), 2: (2, 1, Decimal("50.00")),
                   3: (4, None, None), 4: (3, 3, None)}
    all_prices = {r.product_id: r.current_price for r in dimensions.build_products(events, "all").collect()}
    assert all_prices == {1: Decimal("95.00"), 2: Decimal("47.50"), 3: None, 4: None}


def test_sessions_per_month_part_and_span(events):
    got = {r.session_id: r for r in sessions.build_sessions(events).collect()}
    assert set(got) == {460168698946572253, 1056944992468903647, 654298684469899670,
                        513522591026766367, 1034424998078166132}
    a1 = got[460168698946572253]
    assert (a1.user_id, a1.session_duration_seconds, a1.event_count, a1.has_purchase, a1.total_revenue) == (
        1, 150, 3, True, Decimal("100.01"))
    b = got[654298684469899670]
    assert (b.session_duration_seconds, b.event_count, b.has_purchase, b.total_revenue) == (
        540, 4, False, Decimal("0.00"))
    assert got[1034424998078166132].total_revenue == Decimal("180.00")
    assert got[513522591026766367].total_revenue == Decimal("0.00")
    span = {r.session_id: r.session_duration_seconds for r in sessions.build_sessions(events, "span").collect()}
    assert span[654298684469899670] == 900


def test_funnel_sums_monthly_uniques(events):
    monthly = {r.event_type: tuple(r)[1:] for r in marts.sales_funnel(events).collect()}
    assert monthly == {"view": (5, 4, 4), "cart": (2, 2, 2), "purchase": (4, 3, 3)}
    glob = {r.event_type: tuple(r)[1:] for r in marts.sales_funnel(events, "global").collect()}
    assert glob == {"view": (5, 3, 3), "cart": (2, 2, 2), "purchase": (4, 2, 2)}
    report = [tuple(r) for r in reports.funnel_report(marts.sales_funnel(events)).collect()]
    assert [r[:2] for r in report] == [(1, "view"), (2, "cart"), (3, "purchase")]


def test_conversion_and_abandonment_rates(events):
    brands, cats = dimensions.build_brands(events), dimensions.build_categories(events)
    prods = counters.products_with_counters(dimensions.products_from_events(events, brands, cats), events)
    conv = [(r.product_id, r.conversion_rate, r.cart_rate)
            for r in marts.product_conversion(prods, brands, cats, min_views=1).collect()]
    assert conv == [(1, Decimal("150.00"), Decimal("50.00")), (2, Decimal("0.00"), Decimal("50.00")),
                    (3, Decimal("0.00"), Decimal("0.00"))]
    ab = [(r.product_id, r.abandoned_count, r.abandonment_rate)
          for r in marts.abandoned_carts(prods, brands, cats, carts_above=0).collect()]
    assert ab == [(2, 1, Decimal("100.00")), (1, -2, Decimal("-200.00"))]


def test_segments_always_three_rows(events):
    seg = {r.user_type: tuple(r)[1:] for r in sessions.session_segments(sessions.build_sessions(events)).collect()}
    assert seg["purchasers"] == (2, 3, Decimal("50.00"), Decimal("2.00"), Decimal("93.34"), Decimal("280.01"))
    assert seg["non_purchasers"] == (1, 2, Decimal("270.00"), Decimal("2.50"), Decimal("0.00"), Decimal("0.00"))
    assert seg["all_users"] == (3, 5, Decimal("138.00"), Decimal("2.20"), Decimal("56.00"), Decimal("280.01"))


def test_empty_purchaser_segment(spark, events):
    none_bought = sessions.build_sessions(events.where("event_type <> 'purchase'"))
    seg = {r.user_type: r for r in sessions.session_segments(none_bought).collect()}
    p = seg["purchasers"]
    assert (p.user_count, p.session_count, p.avg_session_duration_seconds, p.total_revenue) == (0, 0, None, None)


def test_brand_trends_and_case_insensitive_lookup(spark, events):
    trends = marts.brand_trends(events, dimensions.build_brands(events))
    rows = {(r.date, r.brand): (r.views, r.carts, r.purchases, r.unique_users, r.revenue) for r in trends.collect()}
    assert rows[(dt.date(2019, 10, 1), "acme")] == (0, 1, 1, 1, Decimal("100.01"))
    assert rows[(dt.date(2019, 11, 1), "Acme")] == (0, 0, 0, 1, Decimal("0.00"))
    assert rows[(dt.date(2019, 11, 2), "zeta")] == (0, 0, 1, 1, None)
    assert len(rows) == 7
    acme = reports.brand_trend(events, "ACME")
    assert acme.count() == 6
    one_day = reports.brand_trend(events, "acme", "2019-10-31", "2019-10-31").collect()
    assert [(r.date, r.brand) for r in one_day] == [(dt.date(2019, 10, 31), "Acme")]
    assert reports.brand_trend(events, "nobody").count() == 0
    with pytest.raises(LookupError):
        reports.brand_trend_payload(reports.brand_trend(events, "nobody"), "nobody")
    assert marts.daily_product_stats(events).count() == 8


def test_report_limits_are_checked():
    for bad in (0, 101, -1, 2.5):
        with pytest.raises(ValueError):
            reports.check_limit(bad)
    assert reports.check_limit(1) == 1 and reports.check_limit(100) == 100


def test_rounding_is_exact_half_away_from_zero(spark):
    from shoplens.functions import percent
    df = spark.createDataFrame([(23, 160), (1, 800), (-1, 800), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(percent("n", "d")).collect()]
    assert got == [Decimal("14.38"), Decimal("0.13"), Decimal("-0.13"), Decimal("0.00")]
    from shoplens.functions import duration_seconds
    t = spark.createDataFrame([(dt.datetime(2019, 10, 1), dt.datetime(2019, 10, 1, 0, 0, 2, 500000))],
                              "a timestamp_ntz, b timestamp_ntz")
    assert t.select(duration_seconds("a", "b")).first()[0] == 3


def test_brand_trend_from_mart_equals_from_events(events):
    trends = marts.brand_trends(events, dimensions.build_brands(events))
    from_mart = reports.brand_trend(trends, "ACME", "2019-10-01", "2019-11-01").collect()
    from_events = reports.brand_trend(events, "ACME", "2019-10-01", "2019-11-01").collect()
    assert from_mart == from_events and len(from_mart) == 5


def test_collision_report_counts_pairs_per_key(spark, events, monkeypatch):
    from pyspark.sql import functions as F
    # Every pair is forced onto one key to exercise the grouping; real md5 keys
    # of the example do not collide.
    assert sessions.session_key_collisions(events).count() == 0
    monkeypatch.setattr(sessions, "session_key", lambda uuid, user: F.lit(42).cast("long"))
    got = [tuple(r) for r in sessions.session_key_collisions(events).collect()]
    assert got == [(42, 5)]


def test_labels_treat_empty_levels_as_missing(spark):
    products = spark.createDataFrame(
        [(1, 1, 1), (2, 2, None), (3, 3, 2), (4, None, 3)],
        "product_id bigint, category_id int, brand_id int")
    brands = spark.createDataFrame([(1, "Acme"), (2, ""), (3, None)], "brand_id int, brand_name string")
    cats = spark.createDataFrame(
        [(1, "a..c", "a", "", "c"), (2, "x.y", "x", "y", None), (3, None, None, None, None)],
        "category_id int, category_code string, category_level_1 string, category_level_2 string, "
        "category_level_3 string")
    got = {r.product_id: (r.product_name, r.category, r.brand)
           for r in dimensions.label_products(products, brands, cats).collect()}
    assert got == {1: ("Product 1", "a", "Acme"), 2: ("Product 2", "x/y", "Unknown"),
                   3: ("Product 3", "Uncategorized", "Unknown"), 4: ("Product 4", "Uncategorized", "Unknown")}
