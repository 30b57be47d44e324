"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects vectors onto a few random directions and cuts every projection into
cells of one width. A query visits its own cell and neighbouring ones, in the order of the
chance that they hold a near vector. Within a visited cell the distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.shared import store
from shoplens.llm.words import mix

NEAREST = 10
# Chosen for a recall of over 0.9 on vectors without clear clusters, the hardest case.
TABLES, DIRECTIONS, PROBES = 8, 4, 16
WIDTH = 1.5
# Vectors of one cell that a single task compares; larger cells are split.
BLOCK = 4096


def _cells(coordinates: np.ndarray, table: int) -> np.ndarray:
    key = np.full(coordinates.shape[:-1], table, np.uint64)
    for k in range(coordinates.shape[-1]):
        key = mix(key + coordinates[..., k].astype(np.int64).view(np.uint64))
    return key.view(np.int64)


def _hash(dimension: int, width: float, probes: int):
    """Map rows (vec_id, embedding) to one row for each table and cell that they live in or visit."""
    steps = np.stack(np.meshgrid(*[[0, -1, 1]] * DIRECTIONS, indexing="ij"), axis=-1).reshape(-1, DIRECTIONS)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(dimension)
        directions = random.normal(size=(TABLES, dimension, DIRECTIONS))
        shifts = random.uniform(size=(TABLES, DIRECTIONS))
        for batch in batches:
            vectors = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimension)
            for table in range(TABLES):
                place = vectors @ directions[table] / width + shifts[table]
                cell = np.floor(place)
                inside = (place - cell)[:, None, :]
                # Squared distance from the query's projection to each neighbouring cell.
                far = np.where(steps == 0, 0, np.where(steps < 0, inside, 1 - inside)) ** 2
                chosen = np.argsort(far.sum(axis=-1), axis=1, kind="stable")[:, :probes]
                keys = _cells(cell[:, None, :] + steps[chosen], table)
                rows = pa.array(np.repeat(np.arange(len(vectors)), keys.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), *(batch.column(c).take(rows) for c in ("vec_id", "embedding"))],
                                                 names=["cell", "vec_id", "embedding"])

    return visit


def _nearest_in_cell(nearest: int):
    def compare(points: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(points) and len(queries):
            ids = points["vec_id"].to_numpy()
            stack = lambda t: t["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(t), -1)
            vectors = stack(points)
            for query, vector in zip(queries["vec_id"].to_pylist(), stack(queries), strict=True):
                score = np.where(ids == query, np.inf, np.sqrt(((vectors - vector) ** 2).sum(axis=1)))
                limit = np.partition(score, nearest - 1)[nearest - 1] if len(score) > nearest else np.inf
                best = np.flatnonzero((score <= limit) & (score < np.inf))
                best = best[np.lexsort((ids[best], score[best]))][:nearest]
                found["query_id"] += [query] * len(best)
                found["vec_id"] += ids[best].tolist()
                found["score"] += score[best].tolist()
        return pa.table(found, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    return compare


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) with an id and finite components, not all zero, of the most common length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("embedding") == (common.n if common else 0))


def nearest_neighbours(vectors: DataFrame, is_query, nearest: int = NEAREST, probes: int = PROBES) -> DataFrame:
    """The ``nearest`` rows found for each row of ``vectors`` where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id. Rows with the query's own vec_id are no
    candidates, and repeated rows count once. Vectors that are null, zero, of another length
    or hold a null or non-finite number take no part. Queries whose cells hold too few
    vectors are compared with all vectors, in blocks.
    """
    points = store(usable_vectors(vectors), "vectors")
    size = points.select(F.max(F.size("embedding")), F.sqrt(F.avg(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))), F.count("*")).first()
    dimension, norm, total = size[0] or 1, size[1] or 1.0, size[2]
    queries = points.where(is_query)
    form = f"cell bigint, vec_id bigint, embedding {points.schema['embedding'].dataType.simpleString()}"
    at_home = points.mapInArrow(_hash(dimension, WIDTH * norm, 1), form)
    visits = queries.mapInArrow(_hash(dimension, WIDTH * norm, probes), form)

    blocks = store(at_home.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "cells")
    compare = _nearest_in_cell(nearest)
    result = "query_id bigint, vec_id bigint, score double"
    stored = at_home.join(blocks, "cell").select(
        F.col("cell").alias("in_cell"), F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), "vec_id", "embedding")
    visiting = visits.join(blocks, "cell").select(
        F.col("cell").alias("in_cell"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "vec_id", "embedding")
    found = store(stored.groupBy("in_cell", "block").cogroup(visiting.groupBy("in_cell", "block")).applyInArrow(compare, result).distinct(), "found")

    served = found.groupBy("query_id").count().where(F.col("count") >= nearest)
    short = store(queries.join(served, F.col("vec_id") == F.col("query_id"), "left_anti"), "short")
    if not short.isEmpty():
        spread = total // BLOCK + 1
        everywhere = short.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
        in_blocks = points.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(spread)).cast("int"))
        found = found.union(in_blocks.groupBy("block").cogroup(everywhere.groupBy("block")).applyInArrow(compare, result)).distinct()

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
