"""Near-duplicate documents by weighted MinHash signatures.

Documents are compared as multisets of five-word shingles. BagMinHash gives each
document a short signature whose registers agree with exactly the weighted Jaccard
similarity as probability: every shingle starts a Poisson process for each range of
multiplicities (1, 2, 3-4, 5-8, ...), thinned to the multiplicity it really has, and a
register keeps its earliest point. Bands of registers propose pairs; the exact multiset
overlap of the whole texts decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.shared import possible_rows, store
from shoplens.llm.words import distinct_shingles, mix, overlap_table, overlaps, shingle_hashes, word_hashes

SIMILARITY = 0.8
REGISTERS, BAND_SIZE = 64, 4
SMALL_BUCKET = 64
# Texts of either side that one task compares at a time within a crowd.
BLOCK = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _nth(n: int) -> np.uint64:
    return np.uint64(n * int(_STEP) & 0xFFFFFFFFFFFFFFFF)


def bag_signatures(shingles: np.ndarray, offsets: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """BagMinHash signature of each multiset of shingles; rows of empty multisets are infinite."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    _, first, weight = np.unique(shingles ^ mix(owner.astype(np.uint64)), return_index=True, return_counts=True)
    total = np.diff(offsets)
    # Range 0 holds multiplicity 1, range j holds those above 2^(j-1) up to 2^j.
    ranges = np.where(weight > 1, np.ceil(np.log2(weight)).astype(np.int64) + 1, 1)
    element = np.repeat(np.arange(len(first)), ranges)
    level = np.arange(len(element)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    owner, weight = owner[first][element], weight[element]
    seed = mix(shingles[first][element] + (level.astype(np.uint64) + np.uint64(1)) * _STEP)
    below = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(below, 1)

    earliest = np.full(n * registers, np.inf)
    open_docs, patience = total > 0, 2.0
    while open_docs.any():
        horizon = (np.log(registers) + patience) / np.maximum(total, 1)
        now = np.flatnonzero(open_docs[owner])
        time, draw = np.zeros(len(now)), 0
        while len(now):
            draw += 2
            u = (mix(seed[now] + _nth(draw)) >> np.uint64(11)).astype(np.float64) * 2.0**-53
            time = time - np.log1p(-u) / (registers * width[now])
            going = time <= horizon[owner[now]]
            now, time = now[going], time[going]
            spot = mix(seed[now] + _nth(draw + 1))
            counts = below[now] + 1 + ((spot >> np.uint64(32)) % width[now].astype(np.uint64)).astype(np.int64) <= weight[now]
            at = owner[now] * registers + (spot & np.uint64(0xFFFFFFFF)).astype(np.int64) % registers
            np.minimum.at(earliest, at[counts], time[counts])
        open_docs &= np.isinf(earliest.reshape(n, registers)).any(axis=1)
        patience = 2 * patience + 2
    return earliest.reshape(n, registers)


def band_keys(signatures: np.ndarray, band_size: int = BAND_SIZE) -> np.ndarray:
    """One 64-bit key for each band of ``band_size`` registers."""
    bits = signatures.view(np.uint64).reshape(len(signatures), -1, band_size)
    keys = np.broadcast_to(np.arange(bits.shape[1], dtype=np.uint64), bits.shape[:2]).copy()
    for k in range(band_size):
        keys = mix(keys * _STEP + bits[:, :, k])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, offsets = shingle_hashes(*word_hashes(batch.column("text").to_pylist()))
        keys = band_keys(bag_signatures(shingles, offsets))
        filled = np.diff(offsets) > 0
        sizes = np.concatenate([[0], np.cumsum(filled * keys.shape[1])])
        bands = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(keys[filled].ravel(), pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("key"), bands], names=["key", "bands"])


def _shingles(texts: list[str], multiset: bool) -> tuple[np.ndarray, np.ndarray]:
    found = shingle_hashes(*word_hashes(texts))
    return found if multiset else distinct_shingles(*found)


def _compare(multiset: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [_shingles(batch.column(c).to_pylist(), multiset) for c in ("text_a", "text_b")]
            near = pa.array(overlaps(*sides), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), near], names=["a", "b", "similarity"])

    return compare


def verified_links(pairs: DataFrame, texts: DataFrame, similarity: float = SIMILARITY, multiset: bool = True) -> DataFrame:
    """Of ``pairs`` (a, b: keys of ``texts``), those whose exact overlap, of multisets or of sets, reaches ``similarity``."""
    left = texts.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_compare(multiset), "a bigint, b bigint, similarity double").where(F.col("similarity") >= similarity)


def _place(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``component`` to ``members``: that of ``groups``, or the key of a text without links."""
    return store(members.join(groups, F.col("key") == F.col("node"), "left").select(
        "bucket", "n", "key", F.coalesce("component", "key").alias("component")), "buckets")


def _merge(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more ``links`` join them; those known are stars, so few rounds are left."""
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def _links_in_crowds(placed: DataFrame, texts: DataFrame, similarity: float, multiset: bool) -> DataFrame:
    """Links (a, b) between texts of different components that share a bucket of ``placed``.

    Buckets whose largest component is the same form a crowd. Every text outside that
    component is compared with all texts of the crowd, in blocks of ``BLOCK`` by ``BLOCK``
    texts that spread over the tasks. Of the links between a text and a component one is kept.
    """
    def compare(outside: pa.Table, inside: pa.Table) -> pa.Table:
        sides = [_shingles(t["text"].to_pylist(), multiset) for t in (outside, inside)]
        own, other = outside["component"].to_numpy(), inside["component"].to_numpy()
        near = (overlap_table(*sides) >= similarity) & (own[:, None] != other)
        a, b = np.nonzero(near)
        _, first = np.unique(np.stack([a, np.unique(other, return_inverse=True)[1][b]]), axis=1, return_index=True)
        return pa.table({"a": outside["key"].to_numpy()[a[first]], "b": inside["key"].to_numpy()[b[first]]})

    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("held"))
    crowds = parts.groupBy(F.col("bucket").alias("of")).agg(
        F.max_by("component", F.struct("held", "component")).alias("crowd"), F.count("*").alias("parts")).where("parts > 1")
    crowd = store(placed.join(crowds, F.col("bucket") == F.col("of")).select("crowd", "key", "component").distinct(), "crowds")
    apart = F.col("component") != F.col("crowd")
    blocks = crowd.groupBy("crowd").agg(F.ceil(F.count_if(apart) / BLOCK).alias("rows"), F.ceil(F.count("*") / BLOCK).alias("columns"))
    whole = crowd.join(texts, "key").join(blocks, "crowd")
    own = lambda count: F.pmod(F.xxhash64("key"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    outside = whole.where(apart).withColumn("row", own("rows")).withColumn("column", every("columns"))
    inside = whole.withColumn("column", own("columns")).withColumn("row", every("rows"))
    at = ["crowd", "row", "column"]
    grouped = lambda side: side.select([F.col(c).alias(c) for c in (*at, "key", "component", "text")]).groupBy(at)
    return grouped(outside).cogroup(grouped(inside)).applyInArrow(compare, "a bigint, b bigint")


def shared_buckets(signed: DataFrame) -> DataFrame:
    """Members of all buckets that several texts are in, from ``signed`` (key, bands: the buckets of a text).

    Returns bucket, key, n (members of the bucket) and popularity (members of all buckets of the key).
    """
    members = signed.select("key", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = store(members.join(shared, "bucket"), "buckets")
    popular = members.groupBy("key").agg(F.sum("n").alias("popularity"))
    return store(members.join(popular, "key"), "buckets")


def near_groups(members: DataFrame, texts: DataFrame, similarity: float = SIMILARITY, multiset: bool = True) -> DataFrame:
    """Components (node, component) of the keys whose ``texts`` (key, text) are near each other.

    Of texts that share a bucket of ``members``, as :func:`shared_buckets` gives them, none that
    are near each other stay in different components. First all texts of a bucket are compared
    with the one that meets most others over all buckets, which in a group of edited copies is
    the text they come from. Only texts that are then still apart are compared with each other:
    pair by pair in buckets of up to ``SMALL_BUCKET`` different texts, and in larger ones block
    by block, where only the links found leave a task.
    """
    centre = members.groupBy(F.col("bucket").alias("of")).agg(F.max_by("key", F.struct("popularity", "key")).alias("centre"))
    pairs = members.join(centre, (F.col("bucket") == F.col("of")) & (F.col("key") != F.col("centre")))
    tried = store(pairs.select(F.least("key", "centre").alias("a"), F.greatest("key", "centre").alias("b")).distinct(), "pairs")
    links = store(verified_links(tried, texts, similarity, multiset).select("a", "b"), "links")
    groups = connected_components(links)

    placed = _place(members.where(F.col("n") <= SMALL_BUCKET), groups)
    other = placed.select(F.col("bucket").alias("of"), F.col("key").alias("b"), F.col("component").alias("elsewhere"))
    apart = placed.join(other, (F.col("bucket") == F.col("of")) & (F.col("key") < F.col("b")) & (F.col("component") != F.col("elsewhere")))
    rest = apart.select(F.col("key").alias("a"), "b").distinct().join(tried, ["a", "b"], "left_anti")
    groups = _merge(groups, verified_links(rest, texts, similarity, multiset).select("a", "b"))

    crowded = members.where(F.col("n") > SMALL_BUCKET)
    if not crowded.isEmpty():
        groups = _merge(groups, _links_in_crowds(_place(crowded, groups), texts, similarity, multiset))
    return groups


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose texts are near copies of each other, directly or in a chain.

    Returns one row for each row of ``docs``: doc_id, group_id (the smallest doc_id of its
    group), group_size and kept (true for the row that stays). Equal texts always share a
    group; a null text counts as empty, and documents without any word are near copies only
    of equal texts. Of repeated rows with the group's smallest doc_id all stay. Null ids are
    grouped like others, but a group is named by a null only if it has no other id.

    Of texts that share a bucket of a band, none that are near each other stay in different
    groups (see :func:`near_groups`).
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    signed = store(rows.select("key", "text").mapInArrow(_sign, "key bigint, bands array<bigint>").dropDuplicates(["key"]), "bands")
    members = shared_buckets(signed)
    # Most texts share no bucket and need no shuffle; the few of them that pass are never asked for.
    texts = store(possible_rows(rows.select("key", "text"), members).dropDuplicates(["key"]), "texts")
    groups = near_groups(members, texts, similarity)
    ids = rows.select("doc_id", "key").join(groups, F.col("key") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "key").alias("component"))
    ids = store(ids, "members")
    named = ids.groupBy(F.col("component").alias("of")).agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return ids.join(named, F.col("component") == F.col("of")).select(
        "doc_id", "group_id", "group_size", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))
