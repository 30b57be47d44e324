"""Jobs that are stopped between their writes and run again give the tables of one clean run."""

import datetime as dt

import pytest

from shoplens import jobs
from shoplens.sources.store import TableStore


class Stopped(Exception):
    pass


def stop_at_commit(monkeypatch, number):
    """Let the store fail instead of making its ``number``-th commit."""
    commit, calls = TableStore._commit, []

    def failing(self, *args, **kwargs):
        calls.append(args[0])
        if len(calls) == number:
            raise Stopped
        commit(self, *args, **kwargs)

    monkeypatch.setattr(TableStore, "_commit", failing)


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_change_of_several_tables_is_seen_whole_or_not_at_all(spark, store_root):
    store, one, two = TableStore(spark, store_root), spark.range(1), spark.range(2)
    store.write(one, "a", tag="first")
    with pytest.raises(Stopped), store.change("second") as changes:
        changes.write(two, "a")
        changes.write(two, "b")
        raise Stopped
    assert store.read("a").count() == 1 and not store.exists("b") and store.tags("a") == {"first"}
    with store.change("second") as changes:
        changes.write(two, "a")
        changes.write(two, "b")
    assert store.read("a").count() == store.read("b").count() == 2 and store.tags("a") == {"first", "second"}
    store.write(one, "a")
    assert store.read("a").count() == 1 and store.current_tag("b") == "second"


def test_a_month_is_applied_once_even_after_a_stop(spark, sf0001, store_root, monkeypatch):
    clean, stopped = TableStore(spark, f"{store_root}/clean"), TableStore(spark, f"{store_root}/stopped")
    report = rows(jobs.apply_month(spark, sf0001, clean.root))
    with monkeypatch.context() as patch:
        stop_at_commit(patch, 1)
        with pytest.raises(Stopped):
            jobs.apply_month(spark, sf0001, stopped.root)
    assert not stopped.exists("user_state")
    for _ in range(2):
        assert rows(jobs.apply_month(spark, sf0001, stopped.root)) == report
    for name in ("brand_state", "category_state", "product_state", "user_state", "session_state"):
        assert rows(stopped.read(name)) == rows(clean.read(name)), name
    products = stopped.read("product_state")
    assert products.where("brand_id IS NOT NULL").join(stopped.read("brand_state"), "brand_id", "left_anti").isEmpty()
    later = jobs.apply_month(spark, sf0001, stopped.root, month="2019-11").collect()
    assert {r.table_name: r.total_rows for r in later}["user_state"] >= clean.read("user_state").count()
    assert rows(jobs.apply_month(spark, sf0001, stopped.root)) == report
