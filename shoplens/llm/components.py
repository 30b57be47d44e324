"""Connected components of a graph of links, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import store


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    ``larger_only``: of all neighbours, move only those larger than the node; otherwise
    only neighbours smaller than the node take part, and the node moves too.
    """
    up = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    around = up.union(up.select("other", "node")) if larger_only else up
    least = around.groupBy(F.col("node").alias("of")).agg(F.min("other").alias("least"))
    moved = around.join(least, F.col("node") == F.col("of"))
    if larger_only:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.least("least", "node").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("other", "node")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (bigint columns a, b): columns node, component.

    A component is named by its smallest node. Each round halves the distances at least
    and is stored, so that the plan stays short; nothing is gathered on the driver but
    two numbers a round. Links to oneself and null ends are ignored; no links give no rows.
    """
    stars, state = store(links.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        stars = store(_towards_smallest(_towards_smallest(stars, True), False), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
