"""Raw-line parsing against a plain-Python reading of the same lines, and load behaviour."""

import csv
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

_UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
_INT = re.compile(r"-?[0-9]{1,19}")


def _int(s):
    if s is None or not _INT.fullmatch(s):
        return None
    v = int(s)
    return v if -2**63 <= v < 2**63 else None


def test_create_tables_is_idempotent(spark, store_root):
    from shoplens.plans import rebuild
    first = {r.table_name for r in rebuild.create_tables(spark, store_root, "shop_check").collect()}
    again = {r.table_name for r in rebuild.create_tables(spark, store_root, "shop_check").collect()}
    assert first == again == {"events", "brands", "categories", "users", "products", "sessions"}
    assert spark.table("shop_check.events").columns[-1] == "event_month"
