"""Steps that several corpus operators use: stored intermediates and running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

# Whole texts travel to Python workers in Arrow batches of so many rows.
ROWS_PER_BATCH = "1000"
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Spark's bitmaps hold so many bits each.
BITMAP_BITS = 8 * 4096
BITS_PER_KEY, MOST_BITMAPS = 32, 1 << 14


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path for new files in the shared folder that the session names in ``spark.checkpoint.dir``."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder of ``spark.checkpoint.dir`` and read it back.

    Later steps then survive the loss of an executor without running Python stages
    again, and read only the columns they need. The files belong to the returned
    DataFrame, so they are left in place.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    rows = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, ROWS_PER_BATCH)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, rows)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(docs: DataFrame) -> DataFrame:
    """The stored rows of ``docs`` as a struct ``doc``, each with a ``row`` number of its own.

    Rows with null or equal ids can then be told apart, and no column of theirs clashes with another.
    """
    return store(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")


def possible_rows(rows: DataFrame, keys: DataFrame, key: str = "key") -> DataFrame:
    """Rows of ``rows`` whose ``key`` may be among ``keys``: all that are, and few others.

    ``key`` is a 64-bit hash. Every machine gets a bitmap of ``BITS_PER_KEY`` bits for each key, so
    wide rows can be left out where they are read, before a join shuffles them. Beyond
    ``MOST_BITMAPS`` parts (64 MB) the bitmap grows no more, and more of the other rows pass.
    """
    found = keys.agg(F.approx_count_distinct(key)).first()[0]
    bits = BITMAP_BITS * min(max(found * BITS_PER_KEY // BITMAP_BITS, 1), MOST_BITMAPS)
    spot = F.pmod(F.col(key), F.lit(bits))
    part, place = F.floor(spot / BITMAP_BITS), (spot % BITMAP_BITS).cast("int")
    bitmap = keys.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(place.cast("long")).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bitmap), part == F.col("_part")).where(F.getbit(byte, place % 8) == 1).select(*rows.columns)


def running_start(df: DataFrame, group: str, value: str, order: list[str], name: str,
                  ranges_bits: int = 12) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come before.

    Rows of a group are ordered by a hash of the ``order`` columns. The hash range is
    cut into ``2 ** ranges_bits`` slices whose totals are summed first, so one group may
    hold most of the rows without meeting in one task. Null groups form a group.
    """
    keyed = df.withColumns({"_key": F.xxhash64(*order)}).withColumn("_slice", F.shiftright("_key", 64 - ranges_bits))
    totals = keyed.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_of")).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_group", "_of", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, "_slice").orderBy("_key", *order, value).rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("_start", F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_of"))
    return placed.join(totals, same).withColumn(name, F.col("_base") + F.col("_start")).drop(
        "_key", "_slice", "_group", "_of", "_base", "_start")
