"""Bucketed stream state: merges by key, applies each batch once, replaces only touched buckets."""

import pytest
from pyspark.sql import functions as F

from shoplens.sources.store import TableStore
from shoplens.streaming.state import BucketedState


def _merge(current, partial):
    return current.unionByName(partial).groupBy("k").agg(F.sum("n").alias("n"))


def test_batches_merge_once_and_touch_only_their_buckets(spark, store_root, monkeypatch):
    state = BucketedState(spark, f"{store_root}/counts", "k bigint, n bigint", ["k"], buckets=8)
    batches = lambda: {r._bucket: r.batch for r in state.table.pieces().collect()}
    first = spark.createDataFrame([(k, 1) for k in range(100)], "k long, n long")
    state.apply(first, 0, _merge)
    state.apply(first, 0, _merge)  # a replay of batch 0 changes nothing
    assert sorted(tuple(r) for r in state.read().collect()) == [(k, 1) for k in range(100)]

    before, one_key = batches(), spark.createDataFrame([(7, 5)], "k long, n long")
    with monkeypatch.context() as patch, pytest.raises(KeyError):
        # A stop after all files are written, but before the commit, leaves the state as it was.
        patch.setattr(TableStore, "_commit", lambda *args: {}["stopped"])
        state.apply(one_key, 1, _merge)
    assert batches() == before and state.read().agg(F.sum("n")).first()[0] == 100
    state.apply(one_key, 1, _merge)
    after = batches()
    assert len(before) == len(after) == 8 and sum(before[b] != after[b] for b in before) == 1
    got = dict(tuple(r) for r in state.read().collect())
    assert got[7] == 6 and sum(got.values()) == 105
