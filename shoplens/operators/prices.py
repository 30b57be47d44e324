"""Price history of products, and the price in force at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.schemas import MONEY


def known_prices(events: DataFrame) -> DataFrame:
    """The price of each product at every time it is known (product_id, event_time, price): the smallest of several."""
    return events.where(F.col("price").isNotNull()).groupBy("product_id", "event_time").agg(F.min("price").alias("price"))


def _beside(rows: DataFrame, value: str, name: str, later: bool = False) -> DataFrame:
    """Add the ``value`` of a product's row before (or after) each one, in time order.

    Rows are sorted by product and day; only a day's first and last values are sorted by
    product, so a product that holds many of the rows is spread over tasks.
    """
    step, edge = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    rows = rows.withColumn("_day", F.to_date("event_time"))
    days = rows.groupBy("product_id", "_day").agg(edge(value, "event_time").alias("_edge"))
    days = days.withColumn("_across", step("_edge").over(Window.partitionBy("product_id").orderBy("_day"))).drop("_edge")
    within = step(value).over(Window.partitionBy("product_id", "_day").orderBy("event_time"))
    return rows.withColumn("_within", within).join(days, ["product_id", "_day"]).withColumn(
        name, F.coalesce("_within", "_across")).drop("_day", "_within", "_across")


def price_history(events: DataFrame) -> DataFrame:
    """Intervals in which a product's price stays the same: product_id, valid_from, valid_to and price.

    An interval ends where the next one starts, which no longer belongs to it; the last one is
    open (null). Products without any known price have none.
    """
    changes = _beside(known_prices(events), "price", "before").where(F.col("before").isNull() | (F.col("before") != F.col("price")))
    return _beside(changes.drop("before"), "event_time", "valid_to", later=True).select(
        "product_id", F.col("event_time").alias("valid_from"), "valid_to", "price")


def latest_prices(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Add to ``rows`` (with product_id and event_time) the latest of the ``known`` prices at or before their time.

    The columns known_price and price_time are null where none is known by then. ``known`` has
    product_id, event_time and price. Both are sorted together by product and day, and each day
    starts with the last price of the days before: there is no join over ranges of time.
    """
    # Of equal times, the greatest negative price is the smallest price.
    facts = known.select("product_id", "event_time", F.struct("event_time", (-F.col("price")).alias("minus")).alias("_known"))
    both = rows.withColumn("_row", F.lit(True)).unionByName(facts, allowMissingColumns=True).withColumn("_day", F.to_date("event_time"))
    days = both.groupBy("product_id", "_day").agg(F.max("_known").alias("_last"))
    earlier = Window.partitionBy("product_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("product_id", "_day", F.max("_last").over(earlier).alias("_carried"))
    so_far = Window.partitionBy("product_id", "_day").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_found", F.max("_known").over(so_far)).where("_row").join(days, ["product_id", "_day"])
    latest = F.coalesce("_found", "_carried")
    return found.select(*rows.columns, (-latest["minus"]).cast(MONEY).alias("known_price"), latest["event_time"].alias("price_time"))


def prices_at(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """Add to ``lookups`` (product_id, event_time) the price that :func:`price_history` gives for that time."""
    starts = history.select("product_id", F.col("valid_from").alias("event_time"), "price")
    return latest_prices(lookups, starts).drop("price_time").withColumnRenamed("known_price", "price")


def fill_prices(events: DataFrame) -> DataFrame:
    """All events, with the price in force for those that have none, and the time of the event that gave it.

    That is the product's latest known price at or before the event, by any user and of any type;
    later prices are never used. Only events without a price are sorted; the others pass as they are.
    """
    events = events.drop("category_id")
    known = events.where(F.col("price").isNotNull()).withColumn("price_time", F.col("event_time"))
    missing = latest_prices(events.where(F.col("price").isNull()), known_prices(events))
    return known.unionByName(missing.withColumn("price", F.col("known_price")).drop("known_price"))


FILL_PRICES_SQL = """
WITH k AS (SELECT product_id, event_time AS t, min(price) AS p FROM shop_events WHERE price IS NOT NULL GROUP BY ALL)
SELECT e.event_time, e.event_type, e.product_id, e.category_code, e.brand, coalesce(e.price, k.p) AS price, e.user_id, e.user_session,
       CASE WHEN e.price IS NULL THEN k.t ELSE e.event_time END AS price_time
FROM shop_events e ASOF LEFT JOIN k ON k.product_id = e.product_id AND e.event_time >= k.t
"""
