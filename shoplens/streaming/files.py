"""Streaming load of raw event files as they land."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import EVENT_LINES, FACT_COLUMNS
from shoplens.sources.raw_lines import accepted_events, parse_lines, rejected_lines
from shoplens.sources.store import TableStore
from shoplens.streaming.incremental import event_stream, run_until_caught_up


def stream_load_events(spark: SparkSession, landing_dir: str, store: TableStore) -> DataFrame:
    """Load raw-file deliveries continuously with the batch load's validation.

    A delivery's lines land together, in one file or several; a batch takes in all deliveries
    that have landed since the last one. A file name already taken in is ignored when delivered
    again; of several deliveries in one batch the earliest counts. Accepted rows are written under
    ``event_month=.../load_batch=...`` with dynamic partition overwrite, so replaying
    a batch rewrites exactly its own files; rejected lines go to a quarantine table
    the same way. The set of taken file names is committed last, tagged with the
    batch id, which is what marks the batch done. Returns the fact rows loaded.
    """
    fact = f"{store.root}/stream_events"
    quarantine = f"{store.root}/stream_quarantine"
    taken_name = "stream_taken_files"

    def on_batch(lines: DataFrame, batch_id: int):
        last = store.current_tag(taken_name)
        if last is not None and int(last) >= batch_id:
            return
        taken = store.read(taken_name) if store.exists(taken_name) else None
        deliveries = lines.groupBy("file_name").agg(F.min("file_time").alias("file_time"))
        if taken is not None:
            deliveries = deliveries.join(taken.select("file_name"), "file_name", "left_anti")
        deliveries = deliveries.persist(StorageLevel.MEMORY_AND_DISK)
        parsed = parse_lines(lines.join(deliveries, ["file_name", "file_time"], "left_semi")).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            tag = F.lit(batch_id).cast("long").alias("load_batch")
            (accepted_events(parsed).select("*", tag).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("event_month", "load_batch").parquet(fact))
            (rejected_lines(parsed).select("*", tag).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("load_batch").parquet(quarantine))
            now_taken = deliveries if taken is None else taken.unionByName(deliveries)
            store.write(now_taken, taken_name, tag=str(batch_id))
        finally:
            parsed.unpersist()
            deliveries.unpersist()

    run_until_caught_up(event_stream(spark, landing_dir, schema=EVENT_LINES), on_batch,
                        f"{store.root}/_streams/load_events", "stream_load_events")
    try:
        return spark.read.parquet(fact).select(*FACT_COLUMNS)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            from shoplens.schemas import FACT_EVENTS
            return spark.createDataFrame([], FACT_EVENTS)
        raise
