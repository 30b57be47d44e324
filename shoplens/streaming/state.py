"""Keyed stream state in hash buckets, of which a batch replaces only those that it lands in.

Buckets are the pieces of a :class:`~shoplens.sources.pieces.PieceTable`. For each micro-batch
the buckets of its keys are read, merged with the batch's partial aggregate and written anew
beside the old ones. One commit then puts all of them in place and records the batch, so a
stream that stops at any point has applied each batch wholly or not at all, and a replayed
batch changes nothing. A batch costs the size of the buckets it touches, not the whole state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.pieces import PieceTable
from shoplens.sources.store import TableStore

DEFAULT_BUCKETS = 64


class BucketedState:
    """State rows of ``schema`` keyed by ``keys``, stored under ``path`` in ``buckets`` hash buckets."""

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, keys, buckets: int = DEFAULT_BUCKETS):
        fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.fields, self.keys, self.buckets = fields.fields, list(keys), buckets
        self.store = TableStore(spark, path)
        self.table = PieceTable(self.store, "state", T.StructType([*fields.fields, T.StructField("_bucket", T.IntegerType())]), ["_bucket"])

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.fields])

    def apply(self, partial: DataFrame, batch_id: int,
              merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Merge one batch's partial rows into the buckets they fall into, unless that was done before."""
        last = self.store.current_tag(self.table.list_name)
        if last is not None and int(last) >= batch_id:
            return
        with self.store.change(tag=str(batch_id)) as changes:
            partial = changes.write(self._typed(partial), "batch")
            touched = partial.select(self._bucket().alias("_bucket")).distinct()
            # There are no more than ``buckets`` of them.
            numbers = [r[0] for r in touched.collect()]
            current = self.table.read().where(F.col("_bucket").isin(numbers)).drop("_bucket")
            merged = self._typed(merge(current, partial)).withColumn("_bucket", self._bucket())
            batch, _ = self.table.add_batch(merged.repartition("_bucket"), sort_within=["_bucket"])
            self.table.publish(changes, batch, touched, gone=touched)

    def read(self) -> DataFrame:
        """The current state rows."""
        return self.table.read().drop("_bucket")
