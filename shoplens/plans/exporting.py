"""All dashboard reports as JSON files, served from the stored marts."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import reports
from shoplens.sources.store import TableStore, new_version


def export_reports(store: TableStore, brand: str, start=None, end=None, limit: int = 20) -> DataFrame:
    """Write the five reports as JSON files under ``reports/`` of the store: document and payload.

    Only the stored marts are read. ``limit`` (1 to 100) holds for both product lists; the
    trend of ``brand`` covers ``start`` to ``end``, both inclusive, and None sets no bound.
    Raises ``ValueError`` for another limit and ``LookupError`` for a brand without any trend;
    then no file is written.
    """
    reports.check_limit(limit)
    trends = store.read("mv_brand_popularity_trends")
    payloads = {
        "brand_trends": reports.brand_trend_payload(reports.brand_trend(trends, brand, start, end), brand, trends),
        "sales_funnel": reports.funnel_payload(reports.funnel_report(store.read("mv_sales_funnel"))),
        "top_converting": reports.top_converting_payload(reports.top_converting(store.read("mv_product_conversion_rates"), limit)),
        "abandoned_carts": reports.top_abandoned_payload(reports.top_abandoned(store.read("mv_abandoned_carts"), limit)),
        "session_analytics": reports.session_payload(reports.session_report(store.read("mv_user_session_analytics"))),
    }
    folder = f"{store.root}/reports/{new_version()}"
    written = [reports.write_payload(payload, f"{folder}/{name}.json").select(F.lit(name).alias("document"), "payload")
               for name, payload in payloads.items()]
    return functools.reduce(DataFrame.unionByName, written)
