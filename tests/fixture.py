"""A twelve-event worked example covering the awkward cases.

Made-up events for the tests: a session crossing the October/November boundary,
one session UUID used by two users, brands differing only in case, missing brand,
code, price and session, a non-funnel event type and an exact duplicate row.
"""

import datetime as dt
from decimal import Decimal

from shoplens.schemas import STAGED_EVENTS

A = "00000000-0000-0000-0000-00000000000a"
B = "00000000-0000-0000-0000-00000000000b"
C = "00000000-0000-0000-0000-00000000000c"
D = "00000000-0000-0000-0000-00000000000d"


def _t(s):
    return dt.datetime.fromisoformat(s)


ROWS = [
    (_t("2019-10-01 00:00:00"), "view", 1, 10, "electronics.smartphone", None, Decimal("100.00"), 1, A),
    (_t("2019-10-01 00:01:00"), "cart", 1, 10, "electronics.smartphone", "acme", Decimal("100.00"), 1, A),
    (_t("2019-10-01 00:02:30"), "purchase", 1, 10, "electronics.smartphone", "acme", Decimal("100.01"), 1, A),
    (_t("2019-10-01 10:00:00"), "view", 2, 20, "home.kitchen.oven.gas", "Acme", Decimal("50.00"), 2, A),
    (_t("2019-10-02 09:00:00"), "view", 3, 30, None, None, None, 3, None),
    (_t("2019-10-31 23:50:00"), "view", 2, 20, "home.kitchen.oven.gas", "Acme", Decimal("50.00"), 2, B),
    (_t("2019-10-31 23:59:00"), "cart", 2, 20, "home.kitchen.oven.gas", "Acme", Decimal("50.00"), 2, B),
    (_t("2019-11-01 00:00:00"), "remove_from_cart", 2, 20, "home.kitchen.oven.gas", "Acme", Decimal("40.00"), 2, B),
    (_t("2019-11-01 00:05:00"), "view", 1, 10, "electronics.smartphone", "acme", Decimal("90.00"), 2, B),
    (_t("2019-11-02 12:00:00"), "purchase", 4, 40, "appliances", "zeta", None, 1, C),
    (_t("2019-11-03 08:00:00"), "purchase", 1, 10, "electronics.smartphone", "acme", Decimal("90.00"), 3, D),
    (_t("2019-11-03 08:00:00"), "purchase", 1, 10, "electronics.smartphone", "acme", Decimal("90.00"), 3, D),
]


def fixture_events(spark):
    return spark.createDataFrame(ROWS, STAGED_EVENTS)
