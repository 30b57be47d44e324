"""Products recommended to every user, learned from what all users viewed, carted and bought.

Three estimates of the chance that a user turns to a product compete, and the highest counts:
how many users the product has, how many of its users came back to it (for products that the
user already knows), and how far its viewing sessions overlap with those of such products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import event_date
from shoplens.operators.journeys import viewed_together
from shoplens.operators.keys import number_rows
from shoplens.sources.tables import ntz_literal

LIST_LENGTH = 10
# So many of the most popular products are sent to all tasks; places behind them are joined.
COMMON_PLACES = 100
# A product's share of returning users counts as if so many more users had not come back.
DOUBT = 10


def _best(candidates: DataFrame, bought: DataFrame, length: int) -> DataFrame:
    """Each user's ``length`` candidates of the highest score that the user hasn't bought; ties go to the smaller id.

    Candidates and purchases are dealt out by user once, which serves both the grouping and the ranking.
    """
    marked = candidates.withColumn("bought", F.lit(False)).unionByName(bought.select("*", F.lit(None).cast("double").alias("score"), F.lit(True).alias("bought")))
    left = marked.repartition("user_id").groupBy("user_id", "product_id").agg(F.max("score").alias("score"), F.bool_or("bought").alias("bought")).where("NOT bought")
    position = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id"))
    return left.withColumn("position", position).where(F.col("position") <= length).select("user_id", "position", "product_id", "score")


def recommend_products(events: DataFrame, cutoff: dt.datetime, length: int = LIST_LENGTH) -> tuple[DataFrame, DataFrame]:
    """Recommend ``length`` products to every user with events before ``cutoff``, and measure how well that works.

    Returns the lists (user_id, position, product_id, score) and one row with their quality. Later
    events take no part in the lists. Products that a user bought are left out; a list is shorter
    only if fewer products remain. Quality: of the users who later turn to a product they hadn't
    bought (``users``), the share whose list holds such a product (``hit_share``), and the same
    for lists of the most popular products (``popular_hit_share``); null without such users.
    """
    border = ntz_literal(cutoff)
    history = events.where(F.col("event_time") < border)
    day = event_date("event_time")
    pairs = history.groupBy("user_id", "product_id").agg(
        F.bool_or(F.col("event_type") == "purchase").alias("bought"), (F.min(day) < F.max(day)).alias("returned")).checkpoint()
    bought = pairs.where("bought").select("user_id", "product_id")
    users = pairs.groupBy("user_id").agg(F.count_if("bought").alias("bought"))
    products = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("users"), F.count_if("returned").alias("returned"))
    ranked = number_rows(products.withColumn("order", -F.col("users")), ["order", "product_id"], "place").select(
        "place", "product_id", (F.col("users") / F.lit(max(users.count(), 1))).alias("score"))

    # Of the first places, as many as a list has remain even if all that the user bought are among them.
    places = users.select("user_id", "bought", F.explode(F.sequence(F.lit(1).cast("long"), F.col("bought") + length)).alias("place"))
    first, behind = F.col("place") <= COMMON_PLACES, F.col("place") > COMMON_PLACES
    placed = places.where(first).join(F.broadcast(ranked.where(first)), "place").unionByName(
        places.where(behind).join(ranked.where(behind), "place"))
    popular = placed.select("user_id", "product_id", "score")
    # The last of these places bounds a user's list from below, so nothing under its score is sent on.
    least = placed.where(F.col("place") == F.col("bought") + length).select("user_id", F.col("score").alias("least"))
    known = pairs.select("user_id", "product_id").join(least, "user_id", "left")
    again = products.select("product_id", F.col("product_id").alias("offered"), (F.col("returned") / (F.col("users") + DOUBT)).alias("score"))
    similar = viewed_together(history).select("product_id", F.col("similar_product_id").alias("offered"), F.col("similarity").alias("score"))
    related = known.join(again.unionByName(similar), "product_id").where(F.col("least").isNull() | (F.col("score") >= F.col("least"))).select(
        "user_id", F.col("offered").alias("product_id"), "score")
    lists = _best(popular.unionByName(related), bought, length).checkpoint()

    later = events.where(F.col("event_time") >= border).select("user_id", "product_id").distinct()
    wanted = later.join(users, "user_id", "left_semi").join(bought, ["user_id", "product_id"], "left_anti")
    held = lambda found, name: found.select("user_id", "product_id", F.lit(True).alias(name))
    met = wanted.join(held(lists, "hit"), ["user_id", "product_id"], "left").join(
        held(_best(popular, bought, length), "popular_hit"), ["user_id", "product_id"], "left")
    by_user = met.groupBy("user_id").agg(F.count("hit").alias("hits"), F.count("popular_hit").alias("popular_hits"))
    share = lambda hits: F.avg((F.col(hits) > 0).cast("double"))
    return lists, by_user.agg(F.count(F.lit(1)).alias("users"), share("hits").alias("hit_share"), share("popular_hits").alias("popular_hit_share"))
