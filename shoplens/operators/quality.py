"""Data-quality checks and audits: keys, partitions, raw files and stored marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import event_month
from shoplens.sources.raw_lines import parse_lines

# Months the fact table is expected to cover.
EXPECTED_MONTHS = ("2019-10", "2019-11", "2019-12", "2020-01", "2020-02", "2020-03", "2020-04")


def _check(table: str, check: str, violations) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                             F.col("v").cast("long").alias("violations"))


def _null_key(df, table, key):
    return _check(table, "null_key", df.agg(F.count_if(F.col(key).isNull()).alias("v")))


def _duplicates(df, table, key, check="duplicate_key"):
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return _check(table, check, per_key.agg(F.count_if(F.col("n") > 1).alias("v")))


def _orphans(df, table, fk, parent, pk, check):
    missing = df.where(F.col(fk).isNotNull()).join(
        parent.select(F.col(pk).alias(fk)).distinct(), fk, "left_anti")
    return _check(table, check, missing.agg(F.count(F.lit(1)).alias("v")))


def check_keys(brands: DataFrame, categories: DataFrame, users: DataFrame, products: DataFrame,
               sessions: DataFrame, fail: bool = False) -> DataFrame:
    """Primary, unique and foreign key violations, one row per check (always present).

    A null foreign key passes. With ``fail=True`` the job raises when any check fails.
    """
    checks = [
        _null_key(brands, "brand_state", "brand_id"), _duplicates(brands, "brand_state", "brand_id"),
        _duplicates(brands, "brand_state", "brand_name", "duplicate_name"),
        _null_key(categories, "category_state", "category_id"),
        _duplicates(categories, "category_state", "category_id"),
        _null_key(users, "user_state", "user_id"), _duplicates(users, "user_state", "user_id"),
        _null_key(products, "product_state", "product_id"),
        _duplicates(products, "product_state", "product_id"),
        _orphans(products, "product_state", "brand_id", brands, "brand_id", "orphan_brand"),
        _orphans(products, "product_state", "category_id", categories, "category_id", "orphan_category"),
        _null_key(sessions, "session_state", "session_id"),
        _duplicates(sessions, "session_state", "session_id"),
        _orphans(sessions, "session_state", "user_id", users, "user_id", "orphan_user"),
    ]
    result = reduce(DataFrame.unionByName, checks)
    if fail:
        bad = result.where(F.col("violations") > 0).collect()
        if bad:
            raise ValueError("key checks failed: " + ", ".join(
                f"{r.table_name}.{r.check_name}={r.violations}" for r in bad))
    return result


def partition_counts(events: DataFrame, months=EXPECTED_MONTHS) -> DataFrame:
    """Rows per calendar month; every expected month is listed, with 0 when empty."""
    counts = events.groupBy(event_month("event_time").alias("event_month")).agg(
        F.count(F.lit(1)).alias("row_count"))
    listed = events.sparkSession.createDataFrame([(m,) for m in months], "event_month string")
    return listed.join(counts, "event_month", "full").select(
        "event_month", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))


def file_line_counts(parsed: DataFrame) -> DataFrame:
    """Per delivery: data lines, accepted and rejected lines, accepted time range."""
    data = ~F.col("is_header")
    ok = data & F.col("reject_reason").isNull()
    return parsed.groupBy("file_name", "file_time").agg(
        F.count_if(data).alias("data_lines"),
        F.count_if(ok).alias("accepted"),
        F.count_if(data & F.col("reject_reason").isNotNull()).alias("rejected"),
        F.min(F.when(ok, F.col("event_time"))).alias("first_event_time"),
        F.max(F.when(ok, F.col("event_time"))).alias("last_event_time"))


def event_file_audit(lines: DataFrame) -> DataFrame:
    """Line counts and accepted time range of every delivery of every raw file."""
    return file_line_counts(parse_lines(lines))


def mart_inventory(store, names) -> DataFrame:
    """Row count, stored bytes, version and folder of each stored mart."""
    parts = []
    for name in names:
        if not store.exists(name):
            continue
        df = store.read(name)
        files = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
        stats = files.groupBy("f").agg(F.count(F.lit(1)).alias("rows"), F.max("s").alias("s")).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("size_bytes"))
        parts.append(stats.select(F.lit(name).alias("mart_name"), "row_count", "size_bytes"))
    if not parts:
        return store.spark.createDataFrame([], "mart_name string, row_count bigint, size_bytes bigint")
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the checks.

PARTITION_COUNTS_SQL = """
WITH c AS (SELECT strftime(event_time, '%Y-%m') AS event_month, count(*) AS n FROM shop_events GROUP BY 1),
l AS (SELECT unnest(['2019-10', '2019-11', '2019-12', '2020-01', '2020-02', '2020-03', '2020-04']) AS event_month)
SELECT coalesce(l.event_month, c.event_month) AS event_month, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM l FULL JOIN c ON c.event_month = l.event_month
"""

SCAN_EVENT_MONTHS_SQL = """
SELECT *, strftime(event_time, '%Y-%m') AS event_month FROM shop_events
WHERE strftime(event_time, '%Y-%m') IN ('2019-11', '2020-02')
"""


def _check_keys_sql() -> str:
    def nulls(t, k):
        return f"SELECT '{t}' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE {k} IS NULL) AS violations FROM {t}"

    def dups(t, k, name="duplicate_key"):
        return (f"SELECT '{t}', '{name}', count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL "
                f"GROUP BY {k} HAVING count(*) > 1)")

    def orphans(t, fk, parent, pk, name):
        return (f"SELECT '{t}', '{name}', count(*) FROM {t} WHERE {fk} IS NOT NULL "
                f"AND {fk} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)")
    parts = [nulls("brand_state", "brand_id"), dups("brand_state", "brand_id"),
             dups("brand_state", "brand_name", "duplicate_name"),
             nulls("category_state", "category_id"), dups("category_state", "category_id"),
             nulls("user_state", "user_id"), dups("user_state", "user_id"),
             nulls("product_state", "product_id"), dups("product_state", "product_id"),
             orphans("product_state", "brand_id", "brand_state", "brand_id", "orphan_brand"),
             orphans("product_state", "category_id", "category_state", "category_id", "orphan_category"),
             nulls("session_state", "session_id"), dups("session_state", "session_id"),
             orphans("session_state", "user_id", "user_state", "user_id", "orphan_user")]
    return "SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations FROM (\n" + \
        "\nUNION ALL ".join(parts) + "\n)"


CHECK_KEYS_SQL = _check_keys_sql()
