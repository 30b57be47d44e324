"""What users do with products across sessions: viewed together, left in carts, bought step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Products of one session that are compared with as many others at once.
SESSION_BLOCK = 200
MOST_SIMILAR = 10
FUNNEL_DAYS = 30


def _block_pairs(sessions: DataFrame, block: int) -> DataFrame:
    """Every pair of blocks of a session's ``products``, dealt out evenly; ``right`` is null for a block with itself."""
    part = lambda i: F.slice("products", F.col(i) * block + 1, F.lit(block))
    last = F.ceil(F.size("products") / block).cast("int") - 1
    lefts = sessions.select("products", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    both = lefts.select("products", "i", F.explode(F.sequence(F.col("i"), last)).alias("j"))
    tasks = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return both.select(part("i").alias("left"), F.when(F.col("i") < F.col("j"), part("j")).alias("right")).repartition(tasks)


def _pairs(blocks: DataFrame) -> DataFrame:
    """Pairs a < b of a product in ``left`` and one in ``right``, or of two in ``left`` where that is null."""
    firsts = blocks.select(F.posexplode("left").alias("at", "x"), "left", "right")
    others = F.coalesce("right", F.slice("left", F.col("at") + 2, F.size("left")))
    return firsts.select("x", F.explode(others).alias("y")).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def viewed_together(events: DataFrame, best: int = MOST_SIMILAR, least_shared: int = 2, block: int = SESSION_BLOCK) -> DataFrame:
    """For every product, the ``best`` products whose viewing sessions overlap most with its own.

    Similarity is the share of sessions viewing both among those viewing either (Jaccard); pairs
    with fewer than ``least_shared`` common sessions are left out, ties go to the smaller id.
    A session is one row with its products, so its key is sent once and not with each of them.
    A session of more than ``block`` products is cut into blocks, and every pair of blocks is dealt
    out by itself, so no task makes all its pairs. Pairs are counted before any grouping by
    product, and only the best of each task reach the ranking of a product.
    """
    views = events.where((F.col("event_type") == "view") & F.col("user_session").isNotNull())
    viewed = views.groupBy("user_session", "user_id").agg(F.collect_set("product_id").alias("products"))
    sessions_of = viewed.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    # Sessions without a user have no pairs. Told by value, not by a filter, so that both uses share one exchange.
    several = viewed.select(F.when(F.col("user_id").isNotNull(), F.col("products")).alias("products")).where(F.size("products") > 1)
    small = several.where(F.size("products") <= block).select(F.col("products").alias("left"), F.lit(None).cast("array<bigint>").alias("right"))
    pairs = _pairs(small.unionByName(_block_pairs(several.where(F.size("products") > block), block)))
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_sessions")).where(F.col("shared_sessions") >= least_shared)
    for side in "ab":
        pairs = pairs.join(sessions_of.select(F.col("product_id").alias(side), F.col("sessions").alias(f"of_{side}")), side)
    pairs = pairs.withColumn(
        "similarity", F.col("shared_sessions") / (F.col("of_a") + F.col("of_b") - F.col("shared_sessions")))
    sides = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("similar_product_id")),
                    F.struct(F.col("b").alias("product_id"), F.col("a").alias("similar_product_id")))
    listed = pairs.select(F.inline(sides), "shared_sessions", "similarity")
    position = F.row_number().over(Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), "similar_product_id"))
    return listed.withColumn("position", position).where(F.col("position") <= best).select(
        "product_id", "position", "similar_product_id", "shared_sessions", "similarity")


def open_carts(events: DataFrame) -> DataFrame:
    """Products that users put in the cart and neither bought nor removed at that time or later.

    One row per user and product: the latest time it was carted, the price then (the smallest of
    several, null if none is known) and when the user was last seen. One aggregation finds both
    the latest carting and the latest closing event, so events need no join with each other.
    """
    carted, closed = F.col("event_type") == "cart", F.col("event_type").isin("purchase", "remove_from_cart")
    # Of equal times, the greatest negative price is the smallest price; null comes last.
    latest = F.max(F.when(carted, F.struct("event_time", (-F.col("price")).alias("minus"))))
    pairs = events.where(carted | closed).groupBy("user_id", "product_id").agg(
        latest.alias("cart"), F.max(F.when(closed, F.col("event_time"))).alias("closed_at"))
    still_open = pairs.where(F.col("cart").isNotNull() & (F.col("closed_at").isNull() | (F.col("closed_at") < F.col("cart.event_time"))))
    seen = events.groupBy("user_id").agg(F.max("event_time").alias("last_seen"))
    return still_open.join(seen, "user_id").select(
        "user_id", "product_id", F.col("cart.event_time").alias("carted_at"), (-F.col("cart.minus")).cast("decimal(10,2)").alias("price"), "last_seen")


def ordered_funnel(events: DataFrame, days: int = FUNNEL_DAYS) -> DataFrame:
    """Per product: users who view it, then cart it, then buy it, all within ``days`` of the view.

    Steps at the same time count as in order. For a purchase, the latest view before the latest
    cart before it gives the shortest way, so one pass over each user's events of a product, in
    time order, finds both whether and how fast a user bought. ``median_seconds`` is taken over the
    buyers' shortest ways. Carts and purchases without a view before them count nothing.
    """
    steps = events.where(F.col("event_type").isin("view", "cart", "purchase")).select(
        "product_id", "user_id", "event_time", F.when(F.col("event_type") == "view", 0).when(F.col("event_type") == "cart", 1).otherwise(2).alias("step")).distinct()
    so_far = Window.partitionBy("product_id", "user_id").orderBy("event_time", "step").rowsBetween(Window.unboundedPreceding, 0)
    seconds = F.unix_micros(F.col("event_time").cast("timestamp_ltz")) / 1_000_000
    timed = steps.withColumn("at", seconds)
    timed = timed.withColumn("viewed", F.max(F.when(F.col("step") == 0, F.col("at"))).over(so_far))
    timed = timed.withColumn("start", F.max(F.when(F.col("step") == 1, F.col("viewed"))).over(so_far))
    limit = days * 86400
    users = timed.groupBy("product_id", "user_id").agg(
        F.bool_or(F.col("step") == 0).alias("views"),
        F.bool_or((F.col("step") == 1) & (F.col("at") - F.col("viewed") <= limit)).alias("carts"),
        F.min(F.when((F.col("step") == 2) & (F.col("at") - F.col("start") <= limit), F.col("at") - F.col("start"))).alias("took"))
    return users.where("views").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if("carts").alias("carters"), F.count("took").alias("buyers"), F.median("took").alias("median_seconds"))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB), which compares events with each other directly.

VIEWED_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT user_session, user_id, product_id FROM shop_events WHERE event_type = 'view' AND user_session IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM v GROUP BY product_id),
p AS (SELECT a.product_id, b.product_id AS similar_product_id, count(*) AS shared_sessions
      FROM v a JOIN v b ON a.user_session = b.user_session AND a.user_id = b.user_id AND a.product_id <> b.product_id
      GROUP BY 1, 2 HAVING count(*) > 1),
s AS (SELECT p.*, shared_sessions / (x.n + y.n - shared_sessions) AS similarity
      FROM p JOIN n x ON x.product_id = p.product_id JOIN n y ON y.product_id = similar_product_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_product_id) AS INTEGER) AS position,
       similar_product_id, shared_sessions, similarity
FROM s QUALIFY position <= 10
"""

OPEN_CARTS_SQL = """
WITH c AS (SELECT user_id, product_id, max(event_time) AS carted_at FROM shop_events WHERE event_type = 'cart' GROUP BY ALL)
SELECT c.user_id, c.product_id, carted_at,
       (SELECT min(price) FROM shop_events e WHERE e.event_type = 'cart' AND e.user_id = c.user_id AND e.product_id = c.product_id
        AND e.event_time = carted_at) AS price,
       (SELECT max(event_time) FROM shop_events e WHERE e.user_id = c.user_id) AS last_seen
FROM c WHERE NOT EXISTS (
  SELECT 1 FROM shop_events e WHERE e.event_type IN ('purchase', 'remove_from_cart') AND e.user_id = c.user_id
  AND e.product_id = c.product_id AND e.event_time >= carted_at)
"""

ORDERED_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT product_id, user_id, event_type, event_time FROM shop_events),
v AS (SELECT * FROM e WHERE event_type = 'view'), c AS (SELECT * FROM e WHERE event_type = 'cart'), p AS (SELECT * FROM e WHERE event_type = 'purchase'),
vc AS (SELECT v.product_id, v.user_id, v.event_time AS vt, c.event_time AS ct FROM v JOIN c USING (product_id, user_id)
       WHERE c.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 720 HOUR),
vcp AS (SELECT vc.product_id, vc.user_id, min(epoch(p.event_time) - epoch(vt)) AS took FROM vc JOIN p USING (product_id, user_id)
        WHERE p.event_time BETWEEN ct AND vt + INTERVAL 720 HOUR GROUP BY ALL)
SELECT a.product_id, a.viewers, coalesce(b.carters, 0) AS carters, coalesce(d.buyers, 0) AS buyers, d.median_seconds
FROM (SELECT product_id, count(DISTINCT user_id) AS viewers FROM v GROUP BY product_id) a
LEFT JOIN (SELECT product_id, count(DISTINCT user_id) AS carters FROM vc GROUP BY product_id) b USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS buyers, median(took) AS median_seconds FROM vcp GROUP BY product_id) d USING (product_id)
"""
