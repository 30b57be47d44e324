"""Versioned Parquet tables with a commit ledger.

Spark cannot overwrite a path it is reading, and plain Parquet has no transactions.
Each write therefore goes to a fresh version folder; only after the write job has
committed is one row appended to the ledger naming that folder as current. Readers
resolve a table through the ledger, so they see the previous version until the new
one is complete, and a failed write leaves nothing visible. A change of several tables
is one ledger row as well (:meth:`TableStore.change`), so readers see all of it or
nothing. The ledger is partitioned by table name, so a lookup reads only that table's
commits and the common ones.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import time
import uuid
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LEDGER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("tag", T.StringType()),
    T.StructField("paths", T.MapType(T.StringType(), T.StringType())),
])

# Ledger name of changes that publish several tables.
_TOGETHER = "_together"


class Changes:
    """Tables written for one common commit; nobody else sees them before it."""

    def __init__(self, store: TableStore):
        self._store = store
        self.paths: dict[str, str] = {}

    def write(self, df: DataFrame, name: str, partition_by=None, sort_within=None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the stored rows."""
        self.paths[name], stored = self._store.write_folder(df, name, partition_by, sort_within)
        return stored


class TableStore:
    """Named, versioned tables under one root folder (a shared file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._ledger = f"{self.root}/_ledger"

    def _commits(self, name: str) -> DataFrame | None:
        """Version, path and tag of all commits of a table, or None."""
        found = None
        for part, path in ((name, F.col("path")), (_TOGETHER, F.col("paths")[name])):
            try:
                ledger = self.spark.read.schema(_LEDGER_SCHEMA).option("basePath", self._ledger).parquet(f"{self._ledger}/table_name={part}")
            except AnalysisException as exc:  # the folder does not exist before the first commit
                if exc.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            rows = ledger.select("version", path.alias("path"), "tag").where("path IS NOT NULL")
            found = rows if found is None else found.unionByName(rows)
        return found

    def _latest(self, name: str):
        commits = self._commits(name)
        row = commits.orderBy(F.col("version").desc()).select("path", "tag").limit(1).collect() if commits else None
        return row[0] if row else None

    def current_path(self, name: str) -> str | None:
        """Folder of the latest committed version of ``name``, or None."""
        latest = self._latest(name)
        return latest[0] if latest else None

    def current_tag(self, name: str) -> str | None:
        """Tag committed with the latest version of ``name`` (for example a batch id)."""
        latest = self._latest(name)
        return latest[1] if latest else None

    def tags(self, name: str) -> set[str]:
        """Tags of all committed versions of ``name`` (for example the months applied to it)."""
        commits = self._commits(name)
        return set() if commits is None else {r.tag for r in commits.where("tag IS NOT NULL").select("tag").collect()}

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise LookupError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, name: str, partition_by=None, sort_within=None,
              tag: str | None = None) -> DataFrame:
        """Store ``df`` as the next version of ``name`` and return the stored rows.

        ``tag`` is committed in the same ledger row as the version, so a reader
        sees both or neither (streams record their last applied batch this way).
        """
        path, stored = self.write_folder(df, name, partition_by, sort_within)
        self._commit(name, path, tag)
        return stored

    def write_folder(self, df: DataFrame, name: str, partition_by=None, sort_within=None) -> tuple[str, DataFrame]:
        """Write ``df`` to a new folder of ``name`` without publishing it: the path and the stored rows."""
        path = f"{self.root}/{name}/v={new_version()}"
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path, self.spark.read.schema(out.schema).parquet(path)

    @contextlib.contextmanager
    def change(self, tag: str | None = None) -> Iterator[Changes]:
        """Write several tables and publish them in one commit when the block ends without an error."""
        changes = Changes(self)
        yield changes
        self._commit(_TOGETHER, "", tag, changes.paths)

    def _commit(self, name: str, path: str, tag: str | None, paths: dict[str, str] | None = None) -> None:
        # One row is one file, which appears whole or not at all.
        self._append(_LEDGER_SCHEMA, self._ledger, [(name, time.time_ns(), path, _now(), tag, paths)], partition_by="table_name")

    def _append(self, schema, path, rows, partition_by=None) -> None:
        writer = self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)


def new_version() -> str:
    """A name for a new folder; later ones sort behind earlier ones."""
    return f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)
