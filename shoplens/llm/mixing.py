"""Mixing sources to target weights.

Every source gets a budget of words. Its documents are put in a random but repeatable
order, their sizes are summed along it, and the source is read, again and again if need
be, until exactly its budget is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.shared import number_rows, running_start, store

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE, EPOCHS = 1.5, 2.0


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, epochs: float = EPOCHS) -> DataFrame:
    """Budget of each source (columns source, source_size, target) from rows of source and size.

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share``
    times the total size. No source gets more than ``epochs`` times its own size; what it
    cannot take is divided among the others by weight. One row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cap = F.col("source_size") * F.lit(epochs)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int")))
    # In order of cap by weight, each source either reaches its cap or all that follow share the rest.
    filled = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(Window.partitionBy()) * F.lit(share) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    levels = weighed.withColumn("level", rest / F.sum("weight").over(after)).withColumn("full", cap <= F.col("level") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.when(F.col("full"), cap).otherwise(common * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, epochs: float = EPOCHS) -> DataFrame:
    """How much of every document the mix takes.

    Returns one row for each row of ``docs``: doc_id, source, size (words; null text: 0),
    source_size, target, copies (how often the whole document is taken), extra (words taken
    of one more copy, fewer than size) and taken (all words). The words taken of a source
    are its target, rounded. The order within a source is a hash of doc_id, so reruns
    agree; only rows with the same doc_id and size can change places.
    """
    sizes = store(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = source_targets(sizes, weights, share, epochs).withColumnRenamed("source", "of")
    placed = running_start(sizes, "source", "size", ["doc_id"], "start").join(targets, F.col("source").eqNullSafe(F.col("of")))
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    more = F.greatest(F.lit(0), F.least(F.col("size"), budget - rounds * F.col("source_size") - F.col("start")))
    whole = (more == F.col("size")) & (F.col("size") > 0)
    return placed.withColumns({"copies": rounds + F.when(whole, 1).otherwise(0), "extra": F.when(whole, 0).otherwise(more)}).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "extra",
        (F.col("copies") * F.col("size") + F.col("extra")).alias("taken"))


def mixed_documents(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, epochs: float = EPOCHS) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``, each as often as it is taken.

    The one document of a source at which its budget ends is cut after the last word that
    fits, its words joined by single blanks; its n_chars, if there, follows. Documents without
    words belong to no budget and are left out. Rows with null or equal ids are told apart.
    """
    rows = number_rows(docs)
    plan = mix_sources(rows.select(F.col("row").alias("doc_id"), "doc.source", "doc.text"), weights, share, epochs).where("taken > 0")
    times = F.sequence(F.lit(1), (F.col("copies") + (F.col("extra") > 0).cast("int")).cast("int"))
    taken = rows.join(plan.select(F.col("doc_id").alias("row"), "copies", "extra"), "row").withColumn("copy", F.explode(times))
    words = F.slice(F.regexp_extract_all("doc.text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("extra").cast("int"))
    is_cut, text = F.col("copy") > F.col("copies"), F.concat_ws(" ", words)
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return taken.select(*[(F.when(is_cut, changed[c]).otherwise(F.col("doc")[c]) if c in changed else F.col("doc")[c]).alias(c) for c in docs.columns])
