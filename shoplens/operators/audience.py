"""How many people a brand reaches, estimated from small summaries stored for every day.

A summary holds theta sketches of the users of one brand on one date. Sketches of any dates can
be merged, and subtracted from each other, so questions about a date range never go back to
the events, and new or late events only add summaries of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import event_date, event_month
from shoplens.sources.pieces import PieceTable
from shoplens.sources.store import TableStore, new_version

# Up to 2^16 users of a group are counted exactly; beyond, the standard error is 0.4%.
SKETCH_BITS = 16
_SKETCHES = ["people", "viewers", "buyers"]
_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("part", T.StringType()), T.StructField("brand", T.StringType()),
                        *(T.StructField(name, T.BinaryType()) for name in _SKETCHES)])


def summarize_audience(events: DataFrame) -> DataFrame:
    """Per date and brand as stored: sketches of all users, of those who viewed and of those who bought.

    Events without a brand are left out.
    """
    of_type = lambda kind: F.when(F.col("event_type") == kind, F.col("user_id"))
    return events.where(F.col("brand").isNotNull()).groupBy(event_date("event_time").alias("date"), "brand").agg(
        F.theta_sketch_agg("user_id", SKETCH_BITS).alias("people"),
        F.theta_sketch_agg(of_type("view"), SKETCH_BITS).alias("viewers"),
        F.theta_sketch_agg(of_type("purchase"), SKETCH_BITS).alias("buyers"))


def _stored(store: TableStore) -> PieceTable:
    return PieceTable(store, "audience", _SCHEMA, ["date", "part"])


def add_audience(events: DataFrame, store: TableStore) -> None:
    """Add the summaries of ``events`` to the stored ones, in one commit and without touching those.

    Events added twice count once, so a run that stopped can simply be repeated.
    """
    table = _stored(store)
    batch, rows = table.add_batch(summarize_audience(events).withColumn("part", F.lit(new_version())))
    with store.change() as changes:
        table.publish(changes, batch, rows, gone=rows.select("date", "part").limit(0))


def read_audience(store: TableStore, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Stored summaries of the dates from ``start`` to ``end``, both inclusive; None sets no bound."""
    rows = _stored(store).read()
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end))
    return rows


def audience_reach(summaries: DataFrame, *period: str) -> DataFrame:
    """Per brand, and per value of the ``period`` columns: users, and viewed_only, those who viewed but never bought."""
    merged = summaries.groupBy("brand", *period).agg(*(F.theta_union_agg(name, SKETCH_BITS).alias(name) for name in _SKETCHES))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return merged.select("brand", *period, estimate("people").alias("users"),
                         estimate(F.theta_difference("viewers", "buyers")).alias("viewed_only"))


def reach_by_month(summaries: DataFrame) -> DataFrame:
    """:func:`audience_reach` of every calendar month, and of ``all`` dates together."""
    periods = F.explode(F.array(event_month("date"), F.lit("all")))
    return audience_reach(summaries.withColumn("period", periods), "period")
