"""Carts, ordered funnels, similar products, visits and cohorts on small made-up events, against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import median

import pytest

from shoplens.operators import customers, journeys, prices, sessions
from shoplens.schemas import STAGED_EVENTS

START = dt.datetime(2019, 10, 30, 23)


def event(user, product, kind, minutes, price=None, session="s"):
    return (START + dt.timedelta(minutes=minutes), kind, product, None, None, None, None if price is None else Decimal(price), user, session)


def frame(spark, rows):
    return spark.createDataFrame(rows, STAGED_EVENTS)


def random_events(seed, n=600, users=6, products=5, step=7):
    rng = random.Random(seed)
    kinds = ["view"] * 5 + ["cart"] * 3 + ["purchase", "purchase", "remove_from_cart", "wishlist", "VIEW"]
    rows = [event(rng.randrange(users), rng.randrange(products), rng.choice(kinds), step * rng.randrange(9000), rng.choice([None, "1.00", "2.50"]),
                  rng.choice(["a", "b", "c", None])) for _ in range(n)]
    return rows + rows[:20]


def test_open_carts_by_hand(spark):
    rows = [
        event(1, 1, "cart", 0, "5.00"), event(1, 1, "cart", 9, "7.00", "other"), event(1, 1, "cart", 9, "6.00"), event(1, 1, "cart", 9),  # open, at the smallest price
        event(1, 2, "cart", 5, "1.00"), event(1, 2, "purchase", 5, "1.00"),  # bought at the same moment
        event(1, 3, "cart", 8), event(1, 3, "remove_from_cart", 3),  # removed before it was carted again, of unknown price
        event(2, 1, "cart", 1, "4.00"), event(2, 1, "cart", 2, "4.00"), event(2, 1, "purchase", 4, "4.00"),  # one purchase closes all
        event(2, 4, "purchase", 1), event(2, 5, "view", 30), event(1, 9, "wishlist", 11),
    ]
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    found = journeys.open_carts(frame(spark, rows + rows[:3])).collect()
    assert sorted(map(tuple, found)) == [(1, 1, at(9), Decimal("6.00"), at(11)), (1, 3, at(8), None, at(11))]
    assert journeys.open_carts(frame(spark, [])).collect() == []


def plain_funnel(rows, days):
    users = defaultdict(lambda: defaultdict(set))
    for when, kind, product, *_, user, _session in rows:
        users[product, user][kind].add(when)
    products, limit = defaultdict(lambda: [0, 0, []]), dt.timedelta(days=days)
    for (product, _), seen in users.items():
        if seen["view"]:
            products[product][0] += 1
            carts = [(v, c) for v in seen["view"] for c in seen["cart"] if v <= c <= v + limit]
            products[product][1] += bool(carts)
            ways = [(p - v).total_seconds() for v, c in carts for p in seen["purchase"] if c <= p <= v + limit]
            if ways:
                products[product][2].append(min(ways))
    return sorted((p, v, c, len(b), median(b) if b else None) for p, (v, c, b) in products.items())


@pytest.mark.parametrize("days", [1, 30])
def test_ordered_funnel_equals_trying_all_sequences(spark, days):
    rows = random_events(days) + [event(9, 1, "view", 0), event(9, 1, "cart", 0), event(9, 1, "purchase", 1440 * days),
                                  event(8, 2, "cart", 1), event(8, 2, "purchase", 2), event(7, 3, "view", 0), event(7, 3, "cart", 1), event(7, 3, "purchase", 1440 * days + 1)]
    assert sorted(map(tuple, journeys.ordered_funnel(frame(spark, rows), days).collect())) == plain_funnel(rows, days)


def plain_similar(rows, best):
    viewed = defaultdict(set)
    for _, kind, product, *_, user, session in rows:
        if kind == "view" and session:
            viewed[product].add((session, user))
    ranked = defaultdict(list)
    for a, b in combinations(viewed, 2):
        shared = len(viewed[a] & viewed[b])
        if shared > 1:
            for x, y in ((a, b), (b, a)):
                ranked[x].append((-shared / len(viewed[a] | viewed[b]), y, shared))
    return sorted((x, i, y, n, -s) for x, found in ranked.items() for i, (s, y, n) in enumerate(sorted(found)[:best], 1))


@pytest.mark.parametrize("block", [1, 3, 200])
def test_similar_products_do_not_depend_on_how_sessions_are_cut(spark, block):
    rows = random_events(3, 900, users=9, products=25)
    found = journeys.viewed_together(frame(spark, rows), best=4, block=block).collect()
    assert sorted(map(tuple, found)) == plain_similar(rows, 4)


def test_a_pause_of_exactly_the_limit_does_not_end_a_visit(spark):
    rows = random_events(4) + [event(50, 1, "view", m, session=None) for m in (0, 30, 60, 91)]
    by_user, expected = defaultdict(list), []
    for when, kind, *_, price, user, _session in sorted(rows, key=lambda r: r[0]):
        runs = by_user[user]
        if not runs or when - runs[-1][-1][0] > dt.timedelta(minutes=30):
            runs.append([])
        runs[-1].append((when, kind, price))
    for user, runs in by_user.items():
        for run in runs:
            bought = [price for _, kind, price in run if kind == "purchase"]
            expected.append((user, run[0][0], run[-1][0], len(run), bool(bought), sum((p for p in bought if p), Decimal("0.00"))))
    found = sessions.sessions_by_inactivity(frame(spark, rows)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert [r.event_count for r in sorted(found) if r.user_id == 50] == [3, 1]


def test_cohorts_by_hand(spark):
    october, november = 0, 60 * 24 * 5
    rows = [event(1, 1, "view", october), event(1, 1, "purchase", november, "3.00"), event(1, 1, "purchase", november, "3.00"),
            event(2, 1, "purchase", november), event(3, 1, "view", november)]
    # User 3 was known in September, user 4 never came back, and nothing is known of user 5.
    users = spark.createDataFrame([(3, dt.datetime(2019, 9, 1)), (4, dt.datetime(2019, 9, 30)), (5, None), (2, None)], "user_id bigint, first_seen timestamp_ntz")
    found = sorted(map(tuple, customers.user_retention(users, frame(spark, rows)).collect()))
    zero, all_of = Decimal("0.00"), Decimal("100.00")
    assert found == [("2019-09", "2019-11", 2, 1, 0, zero, Decimal("50.00")), ("2019-10", "2019-10", 1, 1, 0, zero, all_of),
                     ("2019-10", "2019-11", 1, 1, 1, Decimal("6.00"), all_of), ("2019-11", "2019-11", 1, 1, 1, zero, all_of)]
    assert sum(Counter({r[1]: r[3]})["2019-11"] for r in found) == 3


def test_price_history_has_one_interval_for_each_change(spark):
    rows = random_events(5, 300, products=3, step=60) + [event(1, 8, "view", 0)]
    known = defaultdict(dict)
    for when, _, product, _, _, _, price, *_ in rows:
        if price is not None:
            known[product][when] = min(price, known[product].get(when, price))
    expected = []
    for product, seen in known.items():
        times = sorted(seen)
        starts = [t for before, t in zip([None, *times], times) if before is None or seen[before] != seen[t]]
        expected += [(product, a, b, seen[a]) for a, b in zip(starts, [*starts[1:], None])]
    history = prices.price_history(frame(spark, rows))
    assert sorted(map(str, map(tuple, history.collect()))) == sorted(map(str, expected))
    lookups = frame(spark, rows).select("product_id", "event_time")
    for r in prices.prices_at(lookups, history).collect():
        times = [t for t in known[r.product_id] if t <= r.event_time]
        assert r.price == (known[r.product_id][max(times)] if times else None)


def test_session_keys_are_sent_once_per_session(spark, capsys):
    found = journeys.viewed_together(frame(spark, random_events(5)))
    found.collect()
    found.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0].splitlines()
    assert len([line for line in final if "hashpartitioning(user_session" in line and "ReusedExchange" not in line]) == 1


def test_events_are_sent_once_for_visits(spark, capsys):
    sessions.sessions_by_inactivity(frame(spark, random_events(5))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
