"""Ranked search for documents that share rare words with a set of items.

Documents are indexed as bit slices: a table of bits with a column for each document, in
which a word sets a few rows, and more rows the more often it occurs. The rows of a word show
every document that holds it, and by chance a few others, so that weighted sums of rows bound
the scores from above. Only documents whose bound could still reach the best ten are read and
scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.shared import store
from shoplens.llm.words import mix

BEST = 10
# The items are held by the driver and by every task, so there may not be more.
MOST_ITEMS = 100_000
ITEMS_AT_ONCE = 256
# Numbers of occurrences that have rows of their own, rows for each, and table size for each entry.
LEVELS = np.array([1, 2, 3, 4, 5, 6, 8, 10, 13, 17, 22, 29, 38, 50, 65, 85, 110, 143, 186, 242])
ROWS, SPARSITY = 4, 32
TABLE_BITS = 1 << 25
# Letters, digits and all bytes of other characters stay; only A-Z are lower-cased.
_TERM = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_INDEX = "bits int, doc_ids array<bigint>, keys array<bigint>, sizes array<bigint>, slices binary, holders array<bigint>"


class Items(NamedTuple):
    """Searched items: their ids, the distinct terms of all, and the numbers of each item's terms."""

    ids: list
    terms: list[bytes]
    held: list[list[int]]


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM).split()


def read_items(items: DataFrame) -> Items:
    """Items of equal id are one; items without terms are left out."""
    rows = items.select("item_id", F.col("text").cast("binary").alias("text")).limit(MOST_ITEMS + 1).collect()
    if len(rows) > MOST_ITEMS:
        raise ValueError(f"more than {MOST_ITEMS} items")
    found, numbers = defaultdict(set), {}
    for row in rows:
        found[row.item_id].update(numbers.setdefault(t, len(numbers)) for t in terms_of(row.text))
    found = {item: sorted(held) for item, held in found.items() if held}
    return Items(list(found), list(numbers), list(found.values()))


def _rows_of(hashes: np.ndarray, level: int, bits: int) -> list[np.ndarray]:
    """The rows that terms of these hashes set when they occur ``LEVELS[level]`` times."""
    return [(mix(hashes + np.uint64(ROWS * level + k)) & np.uint64((1 << bits) - 1)).astype(np.int64) for k in range(ROWS)]


def _hashes(terms) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64)


def build_index(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Bit-sliced tables of documents of similar size; ``holders`` counts those that hold each of ``terms``.

    Expects doc_id, key and text (binary).
    """
    numbers = {term: i for i, term in enumerate(terms)}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = defaultdict(list)

        def table(bits: int) -> pa.RecordBatch:
            found = waiting.pop(bits)
            width = -(-len(found) // 8) * 8
            flags, holders = np.zeros((1 << bits, width), bool), np.zeros(len(terms), np.int64)
            for column, (_, _, _, hashes, uses, known) in enumerate(found):
                holders[known] += 1
                for level, least in enumerate(LEVELS):
                    hashes, uses = hashes[uses >= least], uses[uses >= least]
                    if not len(hashes):
                        break
                    for rows in _rows_of(hashes, level, bits):
                        flags[rows, column] = True
            return pa.RecordBatch.from_arrays(
                [pa.array([bits], pa.int32()), *(pa.array([[doc[i] for doc in found]], pa.list_(pa.int64())) for i in range(3)),
                 pa.array([zstandard.compress(np.packbits(flags, axis=1).tobytes(), 1)], pa.binary()), pa.array([holders], pa.list_(pa.int64()))],
                names=["bits", "doc_ids", "keys", "sizes", "slices", "holders"])

        for batch in batches:
            for doc_id, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "key", "text")), strict=True):
                words = terms_of(text)
                if not words:
                    continue
                counts = Counter(words)
                uses = np.fromiter(counts.values(), np.int64, len(counts))
                entries = int(np.searchsorted(LEVELS, uses, "right").sum())
                bits = max(8, (SPARSITY * entries - 1).bit_length())
                waiting[bits].append((doc_id, key, len(words), _hashes(counts), uses, [numbers[t] for t in numbers.keys() & counts.keys()]))
                if len(waiting[bits]) << bits >= TABLE_BITS:
                    yield table(bits)
        for bits in list(waiting):
            yield table(bits)

    return docs.mapInArrow(index, _INDEX)


class Ranking(NamedTuple):
    """What scores depend on beside a document: its corpus and the weight of each term."""

    documents: int
    length: int
    weights: np.ndarray

    def damping(self, size):
        return 100 - 90 + (90 * size * self.documents) // self.length

    @staticmethod
    def share(uses, damping):
        return (1_000_000_000 * uses) // (1000 * uses + 8 * damping)


def learn_ranking(index: DataFrame, n_terms: int) -> Ranking:
    """Corpus size, total length and term weights from an index."""
    documents, length = index.select(F.explode("sizes").alias("n")).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(n_terms, np.int64)
    for row in index.select(F.posexplode("holders")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        holders[row.pos] = row.n
    return Ranking(documents, length, np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64))


def _bounds(table: dict, items: Items, ranking: Ranking, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For blocks of items, the first one's number and the highest possible score of each document (items by documents)."""
    sizes = np.array(table["sizes"], np.int64)
    slices = np.frombuffer(zstandard.decompress(table["slices"]), np.uint8).reshape(1 << table["bits"], -1)
    damping = ranking.damping(sizes)

    def holding(level: int, terms: np.ndarray) -> np.ndarray:
        rows = _rows_of(hashes[terms], level, table["bits"])
        return np.unpackbits(np.bitwise_and.reduce([slices[r] for r in rows]), axis=1, count=len(sizes)).astype(bool)

    for first in range(0, len(items.ids), ITEMS_AT_ONCE):
        block = items.held[first:first + ITEMS_AT_ONCE]
        terms = np.unique(np.concatenate(block))
        reached = np.zeros((len(terms), len(sizes)), np.uint8)
        left = np.arange(len(terms))
        for level in range(len(LEVELS)):
            held = holding(level, terms[left]) & (reached[left] == level)
            reached[left] += held
            left = left[held.any(axis=1)]
            if not len(left):
                break
        # A word that reaches a level occurs less often than the next one asks, or fills the document.
        most = np.append(LEVELS - 1, 0)[reached].astype(np.int64)
        most = np.minimum(np.where(reached == len(LEVELS), sizes, most), sizes)
        # All sums stay below 2 ** 53, so doubles are exact.
        parts = (ranking.weights[terms][:, None] * ranking.share(most, damping)).astype(float)
        member = np.zeros((len(block), len(terms)))
        for i, held in enumerate(block):
            member[i, np.searchsorted(terms, held)] = 1
        yield first, (member @ parts).astype(np.int64)


def _place(score: int, doc_id: int | None) -> tuple:
    """Sorts better results higher: by score, then by smaller doc_id, null first."""
    return score, doc_id is None, -(doc_id or 0)


def promising(index: DataFrame, items: Items, ranking: Ranking, reached: dict[int, tuple] | None = None, best: int = BEST) -> DataFrame:
    """Documents (key) to score for each item (item, its number).

    With ``reached``, the place of the last of the best results so far, all documents that could
    take a place as good; items without an entry take all that share a term. Otherwise the ones of highest bound.
    """
    hashes = _hashes(items.terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = defaultdict(list)
        for table in (row for batch in batches for row in batch.to_pylist()):
            keys, doc_ids = np.array(table["keys"], np.int64), table["doc_ids"]
            for first, bounds in _bounds(table, items, ranking, hashes):
                for item, row in enumerate(bounds, first):
                    if reached is None:
                        likely = np.argsort(-row, kind="stable")[:best]
                        tops[item] = heapq.nlargest(best, [*tops[item], *((_place(int(row[i]), doc_ids[i]), int(keys[i])) for i in likely if row[i])])
                        continue
                    least = reached.get(item, (1,))
                    near = np.flatnonzero(row >= least[0])
                    found = [int(keys[i]) for i in near if _place(int(row[i]), doc_ids[i]) >= least]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.int32()), pa.array(found, pa.int64())], names=["item", "key"])
        for item, top in tops.items():
            yield pa.RecordBatch.from_pylist([{"item": item, "key": key, "place": place[0]} for place, key in top],
                                             pa.schema([("item", pa.int32()), ("key", pa.int64()), ("place", pa.int64())]))

    if reached is not None:
        return index.mapInArrow(search, "item int, key bigint")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("place").desc(), "key"))
    return index.mapInArrow(search, "item int, key bigint, place bigint").withColumn("rank", rank).where(F.col("rank") <= best).select("item", "key")


def score_exactly(docs: DataFrame, chosen: DataFrame, items: Items, ranking: Ranking, best: int = BEST) -> DataFrame:
    """The ``best`` of the ``chosen`` documents for each item: item, rank, doc_id and score."""
    weights = ranking.weights.tolist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = defaultdict(list)
        for batch in batches:
            for doc_id, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "items")), strict=True):
                words = terms_of(text)
                counts, damping = Counter(words), ranking.damping(len(words))
                for item in wanted:
                    uses = ((weights[t], counts[items.terms[t]]) for t in items.held[item])
                    total = sum(w * ranking.share(n, damping) for w, n in uses if n)
                    if total:
                        top, entry = tops[item], (_place(total, doc_id), doc_id)
                        heapq.heappush(top, entry) if len(top) < best else heapq.heappushpop(top, entry)
        for item, top in tops.items():
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(top), pa.int32()), pa.array([d for _, d in top], pa.int64()),
                                              pa.array([p[0] for p, _ in top], pa.int64())], names=["item", "doc_id", "score"])

    wanted = chosen.groupBy("key").agg(F.collect_set("item").alias("items"))
    scored = docs.join(wanted, "key").select("doc_id", "text", "items").mapInArrow(score, "item int, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first()))
    return scored.withColumn("rank", rank).where(F.col("rank") <= best)


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item of ``items`` (item_id, text): item_id, rank, doc_id and score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A
    document scores more the rarer the item's terms in it are, the more often they occur and the
    shorter it is; equal scores go to the smaller doc_id, null first. Documents that share no term
    with an item aren't listed, so items, documents and tables without terms give no rows. Null
    texts are empty, repeated documents are ranked one by one, other columns are ignored.
    """
    items = read_items(items)
    spark = docs.sparkSession
    # Rows of one key have equal text, or by a rare chance are scored without need.
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("binary").alias("text"))
    index = store(build_index(docs, items.terms), "bit-slices")
    ranking = learn_ranking(index, len(items.terms))
    first = score_exactly(docs, promising(index, items, ranking, best=best), items, ranking, best)
    # At most ``best`` rows for each item.
    reached = {r["item"]: _place(r.score, r.doc_id) for r in first.where(F.col("rank") == best).collect()}
    found = score_exactly(docs, store(promising(index, items, ranking, reached, best), "promising"), items, ranking, best)
    names = spark.createDataFrame(list(enumerate(items.ids)), f"item int, item_id {_kind(items.ids)}")
    return found.join(names, "item").select("item_id", "rank", "doc_id", "score")


def _kind(ids: list) -> str:
    return "string" if any(isinstance(i, str) for i in ids) else "bigint"
