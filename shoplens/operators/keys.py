"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def number_dimension(df: DataFrame, order, name: str, start=1) -> DataFrame:
    """Number the rows of a deduplicated dimension from ``start`` in ``order``.

    ``start`` may be an int or a Column (for example a scalar subquery holding the
    current maximum id plus one). For dimension-sized inputs (distinct brands or
    category codes) a single ordered window is the simplest exact numbering; event-
    sized inputs use :func:`number_rows`.
    """
    w = Window.orderBy(*order)
    first = start if not isinstance(start, int) else F.lit(start)
    return df.withColumn(name, (F.row_number().over(w) + first - 1).cast("int"))


def number_rows(df: DataFrame, order, name: str, num_partitions: int | None = None) -> DataFrame:
    """Number event-sized rows 1..n in ``order`` without a single-partition window.

    Rows are range-partitioned on the order columns (so no one task holds all rows,
    even when a day or a user is hot), sorted within each partition and checkpointed
    to the shared checkpoint folder, which fixes each partition's contents even if an
    executor is lost. Each row's id is its position inside its partition plus the
    number of rows in all earlier partitions; the per-partition counts are one row
    per partition.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    with_pos = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    out = with_pos.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + local + 1)
    return out.drop("_part", "_mono", "_offset")
