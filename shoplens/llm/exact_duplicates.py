"""Exact duplicates between a stored snapshot of a corpus and a batch of new documents.

The snapshot never changes, so its text hashes are kept in static binary fuse filters of
about nine bits a text. A new text is looked up there first; only those that the filters
let through are joined with the snapshot, and the bytes of the texts decide. Duplicates
within the new batch, and within the snapshot, are grouped apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import store
from shoplens.llm.words import mix

# Texts in one filter, on average: small enough for one task to build.
KEYS_PER_FILTER = 50_000


class FuseFilter:
    """Set of distinct 64-bit keys that never misses one and lets 1 in 256 others through."""

    def __init__(self, seed: int, segment: int, prints: np.ndarray):
        self.seed, self.segment, self.prints = seed, segment, prints

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
        """Three slots in neighbouring segments for each key, and its fingerprint."""
        h = mix(keys.astype(np.uint64) ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        starts = ((h >> np.uint64(32)) * np.uint64(slots // segment - 2) >> np.uint64(32)).astype(np.int64)
        inner = mix(h + np.uint64(1))
        within = [((inner >> np.uint64(20 * k)) % np.uint64(segment)).astype(np.int64) for k in range(3)]
        return np.stack([(starts + k) * segment + within[k] for k in range(3)]), (h & np.uint64(255)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Place every key so that the fingerprints in its three slots combine to its own."""
        n = max(len(keys), 2)
        segment = 1 << int(np.clip(np.log(n) / np.log(3.33) + 2.25, 2, 18))
        slots = (int(np.ceil(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n)) / segment)) + 2) * segment
        for seed in range(1, 100):
            places, prints = cls._places(keys, seed, segment, slots)
            load, owners = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
            for k in range(3):
                np.add.at(load, places[k], 1)
                np.bitwise_xor.at(owners, places[k], np.arange(len(keys)))
            order, single = [], np.flatnonzero(load == 1)
            while len(single):
                # A slot with one key left can be set last, so the key is taken out of its other slots.
                peeled, first = np.unique(owners[single], return_index=True)
                order.append((peeled, single[first]))
                for k in range(3):
                    np.add.at(load, places[k][peeled], -1)
                    np.bitwise_xor.at(owners, places[k][peeled], peeled)
                touched = np.unique(places[:, peeled])
                single = touched[load[touched] == 1]
            if sum(len(p) for p, _ in order) == len(keys):
                table = np.zeros(slots, np.uint8)
                for peeled, slot in reversed(order):
                    table[slot] = 0
                    table[slot] = prints[peeled] ^ np.bitwise_xor.reduce(table[places[:, peeled]], axis=0)
                return cls(seed, segment, table)
        raise ValueError("keys of a filter must be distinct")

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys, self.seed, self.segment, len(self.prints))
        return np.bitwise_xor.reduce(self.prints[places], axis=0) == prints


def build_filters(keys: DataFrame, filters: int) -> DataFrame:
    """Spread distinct ``key`` values over ``filters`` fuse filters: columns shard, seed, segment, prints."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(rows["key"].to_numpy())
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "seed": made.seed, "segment": made.segment, "prints": [made.prints.tobytes()]})

    sharded = keys.select("key", F.pmod("key", F.lit(filters)).alias("shard"))
    return sharded.groupBy("shard").applyInPandas(build, "shard bigint, seed bigint, segment bigint, prints binary")


def screen(keys: DataFrame, snapshot: DataFrame, filters: int) -> DataFrame:
    """Those of the distinct ``key`` values that the filters of a snapshot let through."""
    def look_up(stored: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or rows.empty:
            return rows[["key"]].iloc[:0]
        one = stored.iloc[0]
        made = FuseFilter(int(one["seed"]), int(one["segment"]), np.frombuffer(one["prints"], np.uint8))
        return rows.loc[made.may_hold(rows["key"].to_numpy()), ["key"]]

    sharded = keys.select("key", F.pmod("key", F.lit(filters)).alias("shard"))
    return snapshot.groupBy("shard").cogroup(sharded.groupBy("shard")).applyInPandas(look_up, "key bigint")


def exact_duplicates(docs: DataFrame, stored_until: int | None = None) -> DataFrame:
    """Group documents whose texts are identical, byte for byte; null counts as empty.

    Documents up to the id ``stored_until`` are the snapshot, all others the new batch; by
    default the batch is the upper half of the range of ids. The result does not depend on it.

    Returns one row for each row of ``docs``: doc_id, keep_id (the largest doc_id with that
    text, null only if all are), group_size, kept and text_sha256. Of repeated rows that have
    the largest id, one is kept. A ``row_id`` column that names the rows of ``docs`` is passed on.
    """
    text = F.coalesce("text", F.lit(""))
    if "row_id" not in docs.columns:
        docs = docs.withColumn("row_id", F.monotonically_increasing_id())
    rows = store(docs.select("doc_id", "row_id", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256")), "digests")
    if stored_until is None:
        low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
        stored_until = 0 if low is None else (low + high) // 2
    old = F.coalesce(F.col("doc_id") <= stored_until, F.lit(False))
    counted = lambda part: store(part.groupBy("key").agg(F.count("*").alias("n")), "keys")
    snapshot, batch = counted(rows.where(old)), counted(rows.where(~old))

    filters = snapshot.count() // KEYS_PER_FILTER + 1
    passed = screen(batch, build_filters(snapshot, filters), filters)
    shared = passed.join(snapshot, "key", "left_semi")
    repeated = store(shared.union(snapshot.where("n > 1").select("key")).union(batch.where("n > 1").select("key")).distinct(), "repeated")

    # Texts with a repeated hash are compared as they are: equal bytes fall into one group.
    whole = docs.select(text.alias("text")).withColumn("key", F.xxhash64("text")).join(repeated, "key", "left_semi")
    equal = whole.groupBy("text").agg(F.count("*").alias("n")).where("n > 1").select(F.sha2("text", 256).alias("sha"))
    last = F.max(F.struct("doc_id", "row_id")).alias("last")
    groups = rows.join(equal, F.col("text_sha256") == F.col("sha"), "left_semi").groupBy(F.col("text_sha256").alias("sha")).agg(
        last, F.count("*").alias("n"))
    found = rows.join(groups, F.col("text_sha256") == F.col("sha"), "left")
    alone = F.col("sha").isNull()
    return found.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"),
        (alone | (F.col("row_id") == F.col("last.row_id"))).alias("kept"), "text_sha256", "row_id")
