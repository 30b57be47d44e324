"""Reading stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import event_month


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [first instant, first instant of next month) of a 'yyyy-MM' month."""
    start = dt.datetime.strptime(month, "%Y-%m")
    nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return start, nxt


def ntz_literal(value: dt.datetime):
    """A zone-free timestamp literal (built from text, so no driver time zone applies)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def months_predicate(months, time_col: str = "event_time"):
    """Predicate selecting the listed months as ranges on the time column.

    Written as ranges rather than a function of the column so Parquet min/max
    statistics can skip row groups and files of other months.
    """
    ts = F.col(time_col)
    cond = F.lit(False)
    for m in sorted(set(months)):
        start, end = month_bounds(m)
        cond = cond | ((ts >= ntz_literal(start)) & (ts < ntz_literal(end)))
    return cond


def scan_event_months(events: DataFrame, months) -> DataFrame:
    """Events of the listed 'yyyy-MM' months only, with ``event_month`` added.

    On a month-partitioned fact table (one that already has ``event_month``) the
    partition column is filtered too, so whole folders are pruned.
    """
    months = sorted(set(months))
    cond = months_predicate(months)
    if "event_month" in events.columns:
        return events.where(F.col("event_month").isin(*months) & cond)
    return events.where(cond).withColumn("event_month", event_month("event_time"))
