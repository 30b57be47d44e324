"""Streaming maintenance of the funnel, product counters, daily brands and sessions.

Events arrive as files in a landing folder. Each micro-batch is reduced to a small
partial aggregate and merged by key into a stored state table
(:class:`~shoplens.streaming.state.BucketedState`): only the hash buckets the batch
touches are read and replaced, in one commit that also records the batch. The stream's
checkpoint keeps source progress, so a restart resumes where it stopped, and a
replayed batch changes nothing, so nothing is lost or counted twice. Merges are by key, not by event time, so a late row simply updates its older
group; no row is dropped for lateness and no in-memory streaming state grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import FUNNEL_STAGES, count_type, event_date, purchase_revenue
from shoplens.operators.sessions import build_sessions, merge_sessions
from shoplens.schemas import MONEY_SUM, SESSION_COLUMNS, SESSIONS, STAGED_EVENTS
from shoplens.sources.store import TableStore
from shoplens.streaming.state import DEFAULT_BUCKETS, BucketedState


def event_stream(spark: SparkSession, landing_dir: str, schema=STAGED_EVENTS,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of Parquet files landing in ``landing_dir``, oldest first.

    A batch takes in all files that have landed since the last one, so the number of batches
    doesn't grow with that of files; ``max_files_per_trigger`` cuts a backlog into smaller ones.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_until_caught_up(stream: DataFrame, on_batch, checkpoint: str, name: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.queryName(name)
             .foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _merge_sum(current: DataFrame, partial: DataFrame, keys, measures) -> DataFrame:
    return current.unionByName(partial).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


# -- sales funnel ---------------------------------------------------------------------

def _funnel_partial(batch: DataFrame) -> DataFrame:
    ev = batch.where(F.col("event_type").isin(*FUNNEL_STAGES))
    counts = ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("n")).select(
        "event_type", F.lit("events").alias("kind"), F.lit(None).cast("long").alias("id"), "n")
    users = ev.select("event_type", F.lit("user").alias("kind"), F.col("user_id").alias("id"),
                      F.lit(0).cast("long").alias("n")).distinct()
    products = ev.select("event_type", F.lit("product").alias("kind"), F.col("product_id").alias("id"),
                         F.lit(0).cast("long").alias("n")).distinct()
    return counts.unionByName(users).unionByName(products)


def funnel_from_state(state: DataFrame) -> DataFrame:
    """Funnel rows from the stored state of distinct (stage, user/product) pairs and counts."""
    return state.groupBy("event_type").agg(
        F.sum(F.when(F.col("kind") == "events", F.col("n"))).cast("long").alias("event_count"),
        F.count_if(F.col("kind") == "user").alias("unique_users"),
        F.count_if(F.col("kind") == "product").alias("unique_products"))


def stream_sales_funnel(spark: SparkSession, landing_dir: str, store: TableStore,
                        buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Keep the funnel (true distinct users and products) current as events land."""
    name = "stream_funnel_state"
    keys = ["event_type", "kind", "id"]
    state = BucketedState(spark, f"{store.root}/{name}", "event_type string, kind string, id bigint, n bigint", keys, buckets)

    def on_batch(batch: DataFrame, batch_id: int):
        state.apply(_funnel_partial(batch), batch_id, lambda cur, part: _merge_sum(cur, part, keys, ["n"]))

    run_until_caught_up(event_stream(spark, landing_dir), on_batch, f"{store.root}/_streams/{name}", name)
    return funnel_from_state(state.read())


# -- product counters -------------------------------------------------------------------

_COUNTERS = {"total_views": "view", "total_carts": "cart", "total_purchases": "purchase"}


def stream_product_counters(spark: SparkSession, landing_dir: str, store: TableStore,
                            buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Keep per-product view, cart and purchase counters current as events land."""
    name = "stream_product_counters"
    schema = "product_id bigint, " + ", ".join(f"{c} bigint" for c in _COUNTERS)
    state = BucketedState(spark, f"{store.root}/{name}", schema, ["product_id"], buckets)

    def on_batch(batch: DataFrame, batch_id: int):
        partial = batch.groupBy("product_id").agg(*[count_type(t).alias(c) for c, t in _COUNTERS.items()])
        state.apply(partial, batch_id, lambda cur, part: _merge_sum(cur, part, ["product_id"], list(_COUNTERS)))

    run_until_caught_up(event_stream(spark, landing_dir), on_batch, f"{store.root}/_streams/{name}", name)
    return state.read().select("product_id", *[F.col(c).cast("long").alias(c) for c in _COUNTERS])


# -- daily brands -----------------------------------------------------------------------

def stream_brand_daily(spark: SparkSession, landing_dir: str, store: TableStore,
                       buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Keep daily brand views, carts, purchases and revenue current, late rows included.

    Each batch's changed (date, brand) groups are merged into the stored table; a
    group's revenue stays null only while all its rows are purchases without price.
    """
    name = "stream_brand_daily"
    measures = ["views", "carts", "purchases", "revenue"]
    schema = "date date, brand string, views bigint, carts bigint, purchases bigint, revenue decimal(20,2)"
    state = BucketedState(spark, f"{store.root}/{name}", schema, ["date", "brand"], buckets)

    def on_batch(batch: DataFrame, batch_id: int):
        partial = batch.where(F.col("brand").isNotNull()).groupBy(
            event_date("event_time").alias("date"), "brand").agg(
            count_type("view").alias("views"), count_type("cart").alias("carts"),
            count_type("purchase").alias("purchases"),
            F.sum(purchase_revenue()).cast(MONEY_SUM).alias("revenue"))
        state.apply(partial, batch_id, lambda cur, part: _merge_sum(cur, part, ["date", "brand"], measures))

    run_until_caught_up(event_stream(spark, landing_dir), on_batch, f"{store.root}/_streams/{name}", name)
    return state.read().select(
        "date", "brand", *[F.col(c).cast("long").alias(c) for c in ("views", "carts", "purchases")],
        F.col("revenue").cast(MONEY_SUM).alias("revenue"))


# -- sessions -----------------------------------------------------------------------------

def stream_sessions(spark: SparkSession, landing_dir: str, store: TableStore,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Maintain sessions as events land: each batch's sessions are upserted by id.

    Durations are the merged first-to-last span, so late events widen a session.
    """
    name = "stream_sessions"
    state = BucketedState(spark, f"{store.root}/{name}", SESSIONS, ["session_id"], buckets)

    def on_batch(batch: DataFrame, batch_id: int):
        state.apply(build_sessions(batch, duration="span"), batch_id,
                    lambda cur, part: merge_sessions(cur, part, duration="span"))

    run_until_caught_up(event_stream(spark, landing_dir), on_batch, f"{store.root}/_streams/{name}", name)
    return state.read().select(*SESSION_COLUMNS)
