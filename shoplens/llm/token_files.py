"""Token ids stored as grammars: compact files that can be read from any position.

Documents are tokenized in order of their ids and gathered into shards. In each shard,
frequent pairs of neighbouring symbols are replaced by new symbols, round after round
(Re-Pair). A file row holds a shard: the rules, the length that each symbol expands to and
the remaining symbols, so that a range of ids is decoded without the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.token_ids import word_memory

SHARD_IDS = 1 << 20
LEAST_USES = 16
SLOT_BITS = 20
SHARD = "part int, shard int, doc_ids array<bigint>, sizes array<bigint>, first_rule bigint, rules binary, lengths binary, symbols binary"


def build_grammar(ids: np.ndarray, least_uses: int = LEAST_USES) -> tuple[int, np.ndarray, np.ndarray]:
    """Replace pairs of ``ids`` until none occurs ``least_uses`` times: the first new symbol, the pair behind each, and what remains."""
    symbols = ids.astype(np.uint64)
    first = int(symbols.max(initial=0)) + 1
    rules = [np.empty((0, 2), np.uint32)]
    while True:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        # Only pairs in crowded slots of a small hash table can be frequent; the others are not sorted.
        slot = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        crowded = np.flatnonzero((np.bincount(slot, minlength=1 << SLOT_BITS) >= least_uses)[slot])
        order = np.argsort(pairs[crowded])
        ordered = pairs[crowded[order]]
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(ordered) else np.zeros(1, int)
        uses = np.diff(edges)
        frequent = ordered[edges[:-1]][uses >= least_uses]
        if not len(frequent):
            break
        which = np.full(len(pairs), -1)
        number = np.where(uses >= least_uses, np.cumsum(uses >= least_uses) - 1, -1)
        which[crowded[order]] = np.repeat(number, uses)
        at = np.flatnonzero(which >= 0)
        # Of pairs that overlap in a row, every other one is replaced, from the left.
        row_starts = np.flatnonzero(np.concatenate([[True], np.diff(at) > 1]))
        step = np.arange(len(at)) - np.repeat(row_starts, np.diff(np.append(row_starts, len(at))))
        at = at[step % 2 == 0]
        used = np.bincount(which[at], minlength=len(frequent)) > 0
        symbols[at] = np.uint64(first + sum(map(len, rules)) - 1) + np.cumsum(used).astype(np.uint64)[which[at]]
        rules.append(np.column_stack([frequent[used] >> np.uint64(32), frequent[used] & np.uint64(0xFFFFFFFF)]).astype(np.uint32))
        symbols = np.delete(symbols, at + 1)
    return first, np.concatenate(rules), symbols.astype(np.uint32)


def expansion_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.zeros(len(rules), np.uint32)
    while (open_rules := np.flatnonzero(lengths == 0)).size:
        parts = [np.where(rules[open_rules, k] < first, 1, lengths[np.maximum(rules[open_rules, k].astype(np.int64) - first, 0)]) for k in (0, 1)]
        lengths[open_rules] = np.where((parts[0] > 0) & (parts[1] > 0), parts[0] + parts[1], 0)
    return lengths


def _replace_rules(first: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for, by replacing rules with their pairs until only ids are left."""
    while (replaced := symbols >= first).any():
        at = np.cumsum(replaced + 1) - 1
        pairs = rules[symbols[replaced] - first]
        out = np.empty(len(symbols) + int(replaced.sum()), np.uint32)
        out[at[~replaced]] = symbols[~replaced]
        out[at[replaced] - 1], out[at[replaced]] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols


def expand(first: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for; each different symbol is worked out once."""
    used = np.bincount(symbols, minlength=first + len(rules)) > 0
    lengths = np.where(used, np.concatenate([np.ones(first, np.int64), expansion_lengths(first, rules)]), 0)
    table = _replace_rules(first, rules, np.flatnonzero(used).astype(np.uint32))
    sizes = lengths[symbols]
    before = np.cumsum(sizes) - sizes
    return table[np.arange(sizes.sum()) + np.repeat((np.cumsum(lengths) - lengths)[symbols] - before, sizes)]


def read_range(shard, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard row, expanding only the symbols that cover them."""
    first, rules, lengths, symbols = shard["first_rule"], *_arrays(shard["rules"], shard["lengths"], shard["symbols"])
    sizes = np.ones(len(symbols), np.int64)
    sizes[symbols >= first] = lengths[symbols[symbols >= first] - first]
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[low - 1]) if low else 0
    return expand(first, rules, symbols[low:high])[start - before:stop - before]


def _arrays(rules: bytes, lengths: bytes, symbols: bytes):
    return np.frombuffer(rules, "<u4").reshape(-1, 2), np.frombuffer(lengths, "<u4"), np.frombuffer(symbols, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_ids: int = SHARD_IDS) -> None:
    """Tokenize ``docs`` (doc_id, text) and write all ids to ``path`` in ascending order of doc_id.

    Every document ends with ``end_id``; a null text is empty. A null doc_id comes first, and
    rows that share a doc_id stay together. A shard ends with the document that fills it.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, end = word_memory(tokenizer), np.uint32(end_id).tobytes()
        part, shard, doc_ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def row():
            first, rules, symbols = build_grammar(np.frombuffer(b"".join(texts), "<u4"))
            lengths = expansion_lengths(first, rules)
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "doc_ids": doc_ids, "sizes": [len(t) // 4 for t in texts], "first_rule": first,
                "rules": rules.tobytes(), "lengths": lengths.tobytes(), "symbols": symbols.tobytes()}], schema)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), memory.encode(batch.column("text").to_pylist()), strict=True):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= shard_ids:
                    yield row()
                    shard, doc_ids, texts, held = shard + 1, [], [], 0
        if texts:
            yield row()

    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                        ("first_rule", pa.int64()), ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARD).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of ``path``: doc_id, part, shard, offset (ids before it in the shard), n_tokens and ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, _, symbols = _arrays(row["rules"], row["lengths"], row["symbols"])
                ids, sizes = expand(row["first_rule"], rules, symbols).astype("<u4").tobytes(), np.array(row["sizes"], np.int64)
                ends, n = np.cumsum(sizes), len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int32()),
                     pa.array(ends - sizes), pa.array(sizes), pa.array([ids[4 * (e - s):4 * e] for s, e in zip(sizes, ends, strict=True)], pa.binary())],
                    names=["doc_id", "part", "shard", "offset", "n_tokens", "ids"])

    return spark.read.schema(SHARD).parquet(path).mapInArrow(
        decode, "doc_id bigint, part int, shard int, offset bigint, n_tokens bigint, ids binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """Columns part, shard and base: the number of ids in all shards before each."""
    sizes = spark.read.schema(SHARD).parquet(path).select("part", "shard", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("all"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("all").over(earlier.orderBy("part")), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("n").over(earlier.partitionBy("part").orderBy("shard")), F.lit(0))
    return sizes.withColumn("within", within).join(parts, "part").select("part", "shard", (F.col("before") + F.col("within")).alias("base"))
