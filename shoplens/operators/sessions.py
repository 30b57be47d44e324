"""Sessions: one row per (session UUID, user), built from events and merged by month."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    duration_seconds, event_month, mean_money, mean_of_count, session_key,
)
from shoplens.schemas import MONEY_SUM, SESSION_COLUMNS

def _session_parts(events: DataFrame, keys) -> DataFrame:
    """Per-group start, end, count, purchase flag and purchase revenue."""
    is_purchase = F.col("event_type") == "purchase"
    return events.where(F.col("user_session").isNotNull()).groupBy(*keys).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.bool_or(is_purchase).alias("has_purchase"),
        F.sum(F.when(is_purchase, F.col("price"))).alias("total_revenue"),
    )


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        session_key("user_session", "user_id").alias("session_id"),
        "user_id", "session_start",
        F.col("session_duration_seconds").cast("long"),
        "event_count", "has_purchase",
        F.coalesce(F.col("total_revenue"), F.lit(Decimal("0.00")).cast(MONEY_SUM)).cast(MONEY_SUM).alias("total_revenue"),
        "session_end",
    )


def build_sessions(events: DataFrame, duration: str = "max_part") -> DataFrame:
    """Sessions of all events with a session UUID.

    ``duration="max_part"`` measures each calendar month of a session separately
    and keeps the longest part, as a month-by-month load does; ``duration="span"``
    is the true first-to-last span. Partial aggregation on the (session, user[,
    month]) key keeps one hot session from landing whole in one task.
    """
    if duration == "span":
        parts = _session_parts(events, ["user_session", "user_id"])
        return _finish(parts.withColumn(
            "session_duration_seconds", duration_seconds("session_start", "session_end")))
    if duration != "max_part":
        raise ValueError("duration must be 'max_part' or 'span'")
    monthly = _session_parts(events.withColumn("event_month", event_month("event_time")),
                             ["user_session", "user_id", "event_month"])
    monthly = monthly.withColumn("part_seconds", duration_seconds("session_start", "session_end"))
    whole = monthly.groupBy("user_session", "user_id").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.max("part_seconds").alias("session_duration_seconds"),
        F.sum("event_count").alias("event_count"),
        F.bool_or("has_purchase").alias("has_purchase"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return _finish(whole)


def merge_sessions(existing: DataFrame, delta: DataFrame, duration: str = "max_part") -> DataFrame:
    """Upsert ``delta`` sessions into ``existing`` on ``session_id``.

    A match keeps the earlier start, the later end, summed counts and revenue and
    OR-ed purchase flags; its duration is the longer of the two (``"max_part"``) or
    the merged span (``"span"``). A null on one side yields the other side's value;
    unmatched rows pass through unchanged. One shuffle on ``session_id``; every
    aggregation buffer is a plain number, so it runs as a hash aggregation.
    """
    cols = list(SESSION_COLUMNS)
    both = existing.select(*cols, F.lit(0).alias("_side")).unionByName(
        delta.select(*cols, F.lit(1).alias("_side")))
    merged = both.groupBy("session_id").agg(
        F.min(F.when(F.col("_side") == 0, F.col("user_id"))).alias("_u_stored"),
        F.min(F.when(F.col("_side") == 1, F.col("user_id"))).alias("_u_delta"),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.max("session_duration_seconds").alias("_dur"),
        F.sum("event_count").alias("event_count"),
        F.bool_or("has_purchase").alias("has_purchase"),
        F.sum("total_revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("_rows"),
    )
    if duration == "span":
        dur = F.when(F.col("_rows") > 1, duration_seconds("session_start", "session_end")).otherwise(F.col("_dur"))
    else:
        dur = F.col("_dur")
    return merged.select(
        "session_id", F.coalesce("_u_stored", "_u_delta").alias("user_id"), "session_start",
        dur.cast("long").alias("session_duration_seconds"), "event_count", "has_purchase",
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"), "session_end")


def sessions_by_inactivity(events: DataFrame, minutes: int = 30) -> DataFrame:
    """Visits: runs of a user's events without a pause longer than ``minutes``; session UUIDs are ignored.

    Every event belongs to one visit, also those without a session. A pause of exactly
    ``minutes`` doesn't end a visit. Events are sent once, by user; each task sums up those of
    equal user and time before.
    """
    is_purchase = F.col("event_type") == "purchase"
    visits = events.groupBy("user_id", F.session_window("event_time", f"{minutes} minutes")).agg(
        F.min("event_time").alias("visit_start"), F.max("event_time").alias("visit_end"), F.count(F.lit(1)).alias("event_count"),
        F.bool_or(is_purchase).alias("has_purchase"),
        F.coalesce(F.sum(F.when(is_purchase, F.col("price"))), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"))
    return visits.drop("session_window")


def session_key_collisions(events: DataFrame) -> DataFrame:
    """Session ids reached by two or more distinct (session UUID, user) pairs."""
    pairs = events.where(F.col("user_session").isNotNull()).select("user_session", "user_id").distinct()
    keyed = pairs.select(session_key("user_session", "user_id").alias("session_id"))
    return keyed.groupBy("session_id").agg(F.count(F.lit(1)).alias("pair_count")).where(F.col("pair_count") > 1)


# Segment names in report order.
SEGMENTS = ("purchasers", "non_purchasers", "all_users")


def _segment_sums(sessions: DataFrame) -> DataFrame:
    """One row of additive per-segment measures, distinct counts done by grouping.

    Distinct users and sessions are counted by grouping on each id (partial
    aggregation, no Expand of the input per distinct column), then everything is a
    global sum of one small row per id.
    """
    hp = F.col("has_purchase")
    seg = {"p": hp == F.lit(True), "n": hp == F.lit(False), "a": F.lit(True)}

    def flags(key):
        return [F.bool_or(cond).alias(f"in_{s}") for s, cond in seg.items()] + [F.lit(key).alias("_kind")]

    measures = []
    for s, cond in seg.items():
        for m, c in (("dur", "session_duration_seconds"), ("ev", "event_count"), ("rev", "total_revenue")):
            measures.append(F.sum(F.when(cond, F.col(c))).alias(f"{m}_sum_{s}"))
            measures.append(F.count(F.when(cond, F.col(c))).alias(f"{m}_n_{s}"))
    by_session = sessions.groupBy(F.col("session_id").alias("_id")).agg(*flags("session"), *measures)
    by_user = sessions.groupBy(F.col("user_id").alias("_id")).agg(*flags("user"))
    stacked = by_session.unionByName(by_user, allowMissingColumns=True)
    is_s = (F.col("_kind") == "session") & F.col("_id").isNotNull()
    is_u = (F.col("_kind") == "user") & F.col("_id").isNotNull()
    aggs = []
    for s in seg:
        aggs.append(F.count_if(is_s & F.col(f"in_{s}")).alias(f"sessions_{s}"))
        aggs.append(F.count_if(is_u & F.col(f"in_{s}")).alias(f"users_{s}"))
        for m in ("dur", "ev", "rev"):
            aggs.append(F.sum(f"{m}_sum_{s}").alias(f"{m}_sum_{s}"))
            aggs.append(F.coalesce(F.sum(f"{m}_n_{s}"), F.lit(0)).alias(f"{m}_n_{s}"))
    return stacked.agg(*aggs)


def session_segments(sessions: DataFrame) -> DataFrame:
    """Purchasing vs non-purchasing sessions (and all): users, sessions and exact means.

    Always three rows. Non-purchaser revenue mean and total are 0 by definition; an
    empty segment has zero counts and null means (and a null total for purchasers
    and all users). A user can fall in both segments.
    """
    sums = _segment_sums(sessions)
    zero = F.lit(Decimal("0.00"))
    rows = []
    for name, s in zip(SEGMENTS, ("p", "n", "a")):
        avg_rev = zero.cast("decimal(18,2)") if s == "n" else mean_money(f"rev_sum_{s}", f"rev_n_{s}", "decimal(18,2)")
        total = zero.cast(MONEY_SUM) if s == "n" else F.col(f"rev_sum_{s}").cast(MONEY_SUM)
        rows.append(F.struct(
            F.lit(name).alias("user_type"),
            F.col(f"users_{s}").cast("long").alias("user_count"),
            F.col(f"sessions_{s}").cast("long").alias("session_count"),
            mean_of_count(f"dur_sum_{s}", f"dur_n_{s}").alias("avg_session_duration_seconds"),
            mean_of_count(f"ev_sum_{s}", f"ev_n_{s}").alias("avg_events_per_session"),
            avg_rev.alias("avg_revenue_per_session"),
            total.alias("total_revenue"),
        ))
    return sums.select(F.inline(F.array(*rows)))


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 session durations per segment (always three rows).

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the count), so no group is ever sorted whole in one task.
    """
    base = sessions.where(F.col("session_duration_seconds").isNotNull())
    hp = F.col("has_purchase")
    labelled = base.select(
        F.explode(F.array_compact(F.array(
            F.when(hp == F.lit(True), F.lit("purchasers")),
            F.when(hp == F.lit(False), F.lit("non_purchasers")),
            F.lit("all_users")))).alias("user_type"),
        F.col("session_duration_seconds").alias("d"))
    stats = labelled.groupBy("user_type").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("q"))
    labels = sessions.sparkSession.createDataFrame([(s, i) for i, s in enumerate(SEGMENTS)],
                                                   "user_type string, _pos int")
    return labels.join(F.broadcast(stats), "user_type", "left").orderBy("_pos").select(
        "user_type",
        F.coalesce(F.col("session_count"), F.lit(0)).cast("long").alias("session_count"),
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the session queries.

def _sessions_sql(duration: str) -> str:
    from shoplens.functions.columns import sql_session_key
    month = ", strftime(event_time, '%Y-%m') AS m" if duration == "max_part" else ", 'all' AS m"
    return f"""
WITH e AS (SELECT *{month} FROM shop_events WHERE user_session IS NOT NULL),
p AS (SELECT user_session, user_id, m, min(event_time) AS s, max(event_time) AS t, count(*) AS n,
             bool_or(event_type = 'purchase') AS hp, sum(CASE WHEN event_type = 'purchase' THEN price END) AS r
      FROM e GROUP BY user_session, user_id, m)
SELECT {sql_session_key('user_session', 'user_id')} AS session_id, user_id, min(s) AS session_start,
       CAST(max(epoch(t) - epoch(s)) AS BIGINT) AS session_duration_seconds, CAST(sum(n) AS BIGINT) AS event_count,
       bool_or(hp) AS has_purchase, CAST(coalesce(sum(r), 0) AS DECIMAL(20,2)) AS total_revenue, max(t) AS session_end
FROM p GROUP BY user_session, user_id
"""


COMPUTE_SESSIONS_SQL = _sessions_sql("max_part")
SESSION_SPANS_SQL = _sessions_sql("span")


def _merge_sessions_sql(month_filter: str) -> str:
    from shoplens.functions.columns import sql_session_key
    return f"""
WITH e AS (SELECT *, strftime(event_time, '%Y-%m') AS m FROM shop_events WHERE user_session IS NOT NULL {month_filter}),
d AS (SELECT {sql_session_key('user_session', 'user_id')} AS session_id, user_id, min(event_time) AS session_start,
             CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS session_duration_seconds,
             count(*) AS event_count, bool_or(event_type = 'purchase') AS has_purchase,
             coalesce(sum(CASE WHEN event_type = 'purchase' THEN price END), 0) AS total_revenue,
             max(event_time) AS session_end, 1 AS side
      FROM e GROUP BY user_session, user_id, m),
u AS (SELECT session_id, user_id, session_start, session_duration_seconds, event_count, has_purchase,
             total_revenue, session_end, 0 AS side FROM session_state UNION ALL SELECT * FROM d)
SELECT session_id, (min({{'s': side, 'u': user_id}}) FILTER (WHERE user_id IS NOT NULL)).u AS user_id,
       min(session_start) AS session_start, max(session_duration_seconds) AS session_duration_seconds,
       CAST(sum(event_count) AS BIGINT) AS event_count, bool_or(has_purchase) AS has_purchase,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue, max(session_end) AS session_end
FROM u GROUP BY session_id
"""


MERGE_SESSIONS_SQL = _merge_sessions_sql("AND event_time >= TIMESTAMP '2019-10-01' AND event_time < TIMESTAMP '2019-11-01'")
FOLD_MONTHS_INTO_SESSIONS_SQL = _merge_sessions_sql("")


def _collisions_sql() -> str:
    from shoplens.functions.columns import sql_session_key
    return f"""
SELECT session_id, count(*) AS pair_count FROM (
  SELECT DISTINCT user_session, user_id, {sql_session_key('user_session', 'user_id')} AS session_id
  FROM shop_events WHERE user_session IS NOT NULL) GROUP BY session_id HAVING count(*) > 1
"""


SESSION_KEY_COLLISIONS_SQL = _collisions_sql()

SESSIONS_BY_INACTIVITY_SQL = """
WITH g AS (SELECT *, CASE WHEN event_time <= lag(event_time) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
           FROM shop_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS event_count,
       bool_or(event_type = 'purchase') AS has_purchase,
       CAST(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(20,2)) AS total_revenue
FROM v GROUP BY user_id, visit
"""


def _segments_sql() -> str:
    from shoplens.functions.columns import sql_mean_cents, sql_rate
    def seg(name, cond, zero_revenue):
        rev_avg = "CAST(0 AS DECIMAL(18,2))" if zero_revenue else sql_mean_cents(
            "sum(total_revenue)", "count(total_revenue)", "DECIMAL(18,2)")
        rev_tot = "CAST(0 AS DECIMAL(20,2))" if zero_revenue else "CAST(sum(total_revenue) AS DECIMAL(20,2))"
        return f"""
SELECT '{name}' AS user_type, count(DISTINCT user_id) AS user_count, count(DISTINCT session_id) AS session_count,
  {sql_rate('sum(session_duration_seconds)', 'count(session_duration_seconds)', 1)} AS avg_session_duration_seconds,
  {sql_rate('sum(event_count)', 'count(event_count)', 1)} AS avg_events_per_session,
  {rev_avg} AS avg_revenue_per_session, {rev_tot} AS total_revenue
FROM session_state WHERE {cond}"""
    return (seg("purchasers", "has_purchase", False) + "\nUNION ALL" +
            seg("non_purchasers", "NOT has_purchase", True) + "\nUNION ALL" + seg("all_users", "true", False))


SESSION_SEGMENTS_SQL = _segments_sql()

SESSION_REPORT_SQL = f"""
SELECT user_type AS user_segment, avg_session_duration_seconds, avg_events_per_session,
       session_count AS total_sessions, user_count AS total_users FROM ({SESSION_SEGMENTS_SQL})
"""
