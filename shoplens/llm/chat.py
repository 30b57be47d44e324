"""Dialogues seen by each of their speakers, for training an assistant on every role.

For each participant the whole dialogue is rendered once, with that participant as the
assistant and all others as named users; a mask marks the text that the assistant learns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unknown"
END = "<|end|>\n"
TURNS_PER_PART = 64


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render each dialogue of ``turns`` (conv_id, turn, role, text) for each of its speakers.

    Returns conv_id, speaker, part, text, mask, turns and learned. A long dialogue comes in
    parts, each with the turn numbers of one range of ``turns_per_part``; joined in order they
    are the whole. ``mask`` lists the spans [start, end) of the part's characters that the
    assistant learns, each an own turn with its end mark; ``learned`` is their length.

    Turns follow their number (null first, in part -1), then role and text. Repeated rows
    are repeated turns. The system's turns stay as they are and it is no participant; a
    null role is a user named "unknown", no participant either; a null text is empty. A
    dialogue without participants gives no rows. ``<|`` in a text or name is written ``< |``, so
    that no text can end its own turn.
    """
    safe = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    speakers = turns.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    views = said.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    own = F.col("role") == F.col("speaker")
    head = F.when(own, F.lit("<|assistant|>\n")).when(F.col("role") == SYSTEM, F.lit("<|system|>\n")).otherwise(
        F.concat(F.lit("<|user "), safe(F.col("role")), F.lit("|>\n")))
    body = F.concat(safe(F.col("text")), F.lit(END))
    views = views.withColumns({"part": F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1)), "own": own, "head": head, "body": body})

    place = Window.partitionBy("conv_id", "speaker", "part").orderBy("turn", "role", "text")
    so_far = place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    views = views.withColumns({"n": F.row_number().over(place), "end": F.sum(F.length("head") + F.length("body")).over(so_far)})
    span = F.struct((F.col("end") - F.length("body")).alias("start"), F.col("end").alias("end"))
    parts = views.groupBy("conv_id", "speaker", "part").agg(
        F.sort_array(F.collect_list(F.struct("n", F.concat("head", "body").alias("text")))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("own"), span))).alias("mask"),
        F.count("*").alias("turns"), F.coalesce(F.sum(F.when(F.col("own"), F.length("body"))), F.lit(0)).alias("learned"))
    return parts.select("conv_id", "speaker", "part", F.array_join("pieces.text", "").alias("text"), "mask", "turns", "learned")
