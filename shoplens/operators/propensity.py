"""Purchase propensity: score a session's chance of a purchase from its early events.

Features come only from a session's opening window (its first ``window_seconds``,
and only events before its first purchase), so the score is usable while the
session is still running. The window is found by joining events to per-session
start times (a grouped aggregate), not by numbering events in a per-session
window, so one very long session never has to be sorted in one task.

The model is a Spark ML logistic regression trained on sessions whose outcome is
known (ended at least ``settle_seconds`` before the last event of the data) and
that started before a time cut; known sessions after the cut are held out to
measure accuracy, and every session gets a score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import count_type, session_key
from shoplens.session import ensure_checkpoint_dir

FEATURES = ("early_events", "early_views", "early_carts", "early_removals", "early_wishlists",
            "early_products", "early_seconds", "log_mean_price", "log_max_price", "start_hour", "weekend")


def session_features(events: DataFrame, window_seconds: int = 300) -> DataFrame:
    """One row per session that has not bought when its opening window closes.

    Holds the later outcome, start/end and features of all events in the window. A session
    that bought within the window is decided, so it is neither learnt from nor scored.
    """
    ev = events.where(F.col("user_session").isNotNull())
    keys = ["user_session", "user_id"]
    bounds = ev.groupBy(*keys).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.min(F.when(F.col("event_type") == "purchase", F.col("event_time"))).alias("first_purchase"))
    limit = F.timestamp_add("SECOND", F.lit(window_seconds), F.col("session_start"))
    bounds = bounds.where(F.col("first_purchase").isNull() | (F.col("first_purchase") >= limit))
    early = ev.join(bounds, keys).where(F.col("event_time") < limit)
    feats = early.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("early_events"),
        count_type("view").alias("early_views"), count_type("cart").alias("early_carts"),
        count_type("remove_from_cart").alias("early_removals"), count_type("wishlist").alias("early_wishlists"),
        F.count_distinct("product_id").alias("early_products"),
        F.timestamp_diff("SECOND", F.min("event_time"), F.max("event_time")).alias("early_seconds"),
        F.log1p(F.avg(F.col("price").cast("double"))).alias("log_mean_price"),
        F.log1p(F.max(F.col("price").cast("double"))).alias("log_max_price"))
    out = bounds.join(feats, keys, "left")
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES[:-2]]
    return out.select(
        session_key("user_session", "user_id").alias("session_id"), "user_id", "session_start", "session_end",
        F.col("first_purchase").isNotNull().alias("has_purchase"),
        *filled,
        F.hour("session_start").cast("double").alias("start_hour"),
        F.dayofweek("session_start").isin(1, 7).cast("double").alias("weekend"))


def purchase_propensity(events: DataFrame, window_seconds: int = 300, settle_seconds: int = 86400,
                        train_fraction: float = 0.8) -> DataFrame:
    """Score every undecided session; train on early known sessions, hold out later known ones.

    Returns ``session_id, user_id, session_start, split, label, probability`` where
    split is 'train', 'holdout' (known outcome, not trained on) or 'open' (outcome
    not yet known) and label is null for open sessions.
    """
    ensure_checkpoint_dir(events.sparkSession)
    sessions = session_features(events, window_seconds).checkpoint()
    last = events.select(F.max("event_time")).scalar()
    known = F.col("session_end") <= F.timestamp_add("SECOND", F.lit(-settle_seconds), last)
    span = sessions.agg(F.min("session_start").alias("a"), F.max("session_start").alias("b"))
    cut = span.select(F.timestamp_add(
        "SECOND", (F.timestamp_diff("SECOND", F.col("a"), F.col("b")) * train_fraction).cast("long"),
        F.col("a"))).scalar()
    labelled = sessions.withColumn(
        "split", F.when(~known, F.lit("open")).when(F.col("session_start") <= cut, F.lit("train"))
        .otherwise(F.lit("holdout"))
    ).withColumn("label", F.when(known, F.col("has_purchase").cast("double")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(labelled.where(F.col("split") == "train"))
    scored = model.transform(labelled)
    return scored.select("session_id", "user_id", "session_start", "split", "label",
                         vector_to_array("probability")[1].alias("probability"))


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scores on the held-out known sessions."""
    held = scored.where(F.col("split") == "holdout").select("label", F.col("probability").alias("score"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                         metricName="areaUnderROC").evaluate(held)
