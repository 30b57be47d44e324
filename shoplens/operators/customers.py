"""Customers over time: monthly cohorts and how many of their users come back, and scores of buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import event_month, percent
from shoplens.functions.columns import sql_percent
from shoplens.operators.keys import number_rows
from shoplens.schemas import MONEY_SUM


def user_retention(users: DataFrame, events: DataFrame) -> DataFrame:
    """Cohort matrix: of the users first seen in a month, how many are active and buy in each month.

    A user belongs to the month of the earliest time known from the stored users or the events.
    Events are first reduced to a row for each user and month, which also gives the earliest event.
    """
    purchase = F.col("event_type") == "purchase"
    active = events.groupBy("user_id", event_month("event_time").alias("activity_month")).agg(
        F.min("event_time").alias("first_seen"), F.bool_or(purchase).alias("buys"), F.sum(F.when(purchase, F.col("price"))).alias("spent"))
    known = users.select("user_id", "first_seen").unionByName(active.select("user_id", "first_seen"))
    cohorts = known.groupBy("user_id").agg(F.min("first_seen").alias("first_seen")).where(F.col("first_seen").isNotNull()).select(
        "user_id", event_month("first_seen").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    matrix = active.drop("first_seen").join(cohorts, "user_id").groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_users"), F.count_if("buys").alias("buyers"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    return matrix.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month", "cohort_users", "active_users", "buyers", "revenue",
        percent("active_users", "cohort_users").alias("retention_rate"))


USER_RETENTION_SQL = f"""
WITH k AS (SELECT user_id, strftime(min(t), '%Y-%m') AS cohort_month FROM (
             SELECT user_id, first_seen AS t FROM user_state UNION ALL SELECT user_id, event_time FROM shop_events) WHERE t IS NOT NULL GROUP BY user_id),
n AS (SELECT cohort_month, count(*) AS cohort_users FROM k GROUP BY cohort_month),
m AS (SELECT cohort_month, strftime(event_time, '%Y-%m') AS activity_month, count(DISTINCT user_id) AS active_users,
             count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
             CAST(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(20,2)) AS revenue
      FROM shop_events JOIN k USING (user_id) GROUP BY 1, 2)
SELECT cohort_month, activity_month, cohort_users, active_users, buyers, revenue,
       {sql_percent('active_users', 'cohort_users')} AS retention_rate
FROM m JOIN n USING (cohort_month)
"""


def score_customers(events: DataFrame) -> DataFrame:
    """Score every buyer from 1 to 5 by latest purchase, number of purchases and money spent.

    A score is 1 plus the whole part of 5 * s / n, for n buyers of whom s have a smaller value.
    That is one more than the number of fifths of the buyers that lie below, so only the last
    value of each fifth is needed to score all. Missing prices add nothing.
    """
    buyers = events.where(F.col("event_type") == "purchase").groupBy("user_id").agg(
        F.max("event_time").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY_SUM).alias("revenue")).checkpoint()
    n = buyers.count()
    ends = [-(-fifth * n // 5) for fifth in range(1, 5)]

    def score(measure: str, name: str):
        numbered = number_rows(buyers.select(measure, "user_id"), [measure, "user_id"], "place")
        found = {r.place: r[measure] for r in numbered.where(F.col("place").isin(ends)).select("place", measure).collect()}
        as_stored = buyers.schema[measure].dataType
        below = [(F.col(measure) > F.lit(str(found[end])).cast(as_stored)).cast("int") for end in ends if end in found]
        return sum(below, F.lit(1)).alias(name)

    return buyers.select("*", score("last_purchase", "recency_score"), score("purchases", "frequency_score"), score("revenue", "monetary_score"))


SCORE_CUSTOMERS_SQL = """
WITH b AS (SELECT user_id, max(event_time) AS last_purchase, count(*) AS purchases, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS revenue
           FROM shop_events WHERE event_type = 'purchase' GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM b
"""
