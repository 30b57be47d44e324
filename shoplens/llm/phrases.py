"""Phrases of two to four words that occur together more often than their parts suggest.

All phrases are counted with suffix trees of the corpus, cut off after four words. Prefixes
are extended word by word until each occurs rarely enough for one task's memory, and are then
gathered into groups of about that size. Every group's subtree is built by itself from the
words that follow its prefixes; how often a phrase occurs is the total of the leaves below it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.shared import running_start, store
from shoplens.llm.words import mix

LONGEST = 4
LEAST_USES, COVERED, BEST = 30, 0.8, 2000
# Text that a task encodes at once, and word positions that one group of prefixes may hold.
CHUNK_BYTES = 16 << 20
GROUP_POSITIONS = 4_000_000
# No word holds this byte: it stands for the signs that end a piece of text.
_END = b"\xff"
_PLAIN = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r" + bytes(range(65, 91)), b" " + 10 * _END + bytes(range(97, 123)))
_ENCODED = pa.schema([("chunk", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.binary())), ("uses", pa.list_(pa.int64())), ("places", pa.binary())])
_LEAVES = pa.schema([("lang", pa.string()), ("known", pa.int32()), ("part", pa.int64()), ("leaves", pa.binary())])


def _pack(numbers: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(numbers, np.uint32).T.tobytes(), 1)


def _unpack(data: bytes, columns: int = 1) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint32).reshape(columns, -1).T


def encode_words(docs: DataFrame) -> DataFrame:
    """Texts gathered into chunks of one language: distinct words, their uses, and the text as places in that list.

    Place 0 ends a piece of text. Expects lang and text (binary).
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, number, held = TaskContext.get().partitionId() << 33, 0, defaultdict(list)
        sizes = defaultdict(int)

        def chunk(lang: str) -> pa.RecordBatch:
            nonlocal number
            number += 1
            sizes.pop(lang)
            known = defaultdict()
            known.default_factory = known.__len__
            words = _END.join([b"", *held.pop(lang)]).translate(_PLAIN).replace(_END, b" \xff ").split()
            places = np.fromiter(map(known.__getitem__, words), np.uint32, len(words))
            return pa.RecordBatch.from_pylist([{"chunk": first + number, "lang": lang, "words": list(known)[1:],
                                                "uses": np.bincount(places)[1:].tolist(), "places": _pack(places)}], _ENCODED)

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                held[lang].append(text)
                sizes[lang] += len(text) + 1
                if sizes[lang] >= CHUNK_BYTES:
                    yield chunk(lang)
        for lang in list(held):
            yield chunk(lang)

    return docs.mapInArrow(encode, "chunk bigint, lang string, words array<binary>, uses array<bigint>, places binary")


def number_words(chunks: DataFrame, words: DataFrame) -> DataFrame:
    """The chunks with the numbers of ``words`` (lang, word, id) as ids; 0 is an end or any other word."""
    listed = chunks.select("chunk", "lang", F.posexplode("words").alias("place", "word"))
    listed = listed.withColumn("word", F.col("word").cast("string")).join(words.select("lang", "word", "id"), ["lang", "word"])
    numbers = listed.groupBy("chunk").agg(F.collect_list(F.struct(F.col("place") + 1, "id")).alias("numbers"))

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = []
            for places, pairs in zip(batch.column("places").to_pylist(), batch.column("numbers"), strict=True):
                places = _unpack(places)[:, 0]
                table = np.zeros(int(places.max(initial=0)) + 1, np.uint32)
                place, number = pairs.values.flatten()
                table[place.to_numpy()] = number.to_numpy()
                ids.append(_pack(table[places]))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(ids, pa.binary())], names=["lang", "ids"])

    return chunks.select("chunk", "lang", "places").join(numbers, "chunk").select("lang", "places", "numbers").mapInArrow(renumber, "lang string, ids binary")


def _suffixes(ids: bytes) -> np.ndarray:
    """The words from every position on, ``LONGEST`` at most, if there are two; 0 fills up shorter ones."""
    words = _unpack(ids)[:, 0]
    out = np.zeros((len(words), LONGEST), np.uint32)
    out[:, 0] = words
    for k in range(1, LONGEST):
        out[:len(words) - k, k] = np.where(out[:len(words) - k, k - 1] > 0, words[k:], 0)
    return out[out[:, 1] > 0]


def _prefix_keys(suffixes: np.ndarray) -> list[np.ndarray]:
    """A key of the first 0, 1, 2... words of every suffix."""
    keys = [np.zeros(len(suffixes), np.uint64)]
    for k in range(LONGEST):
        keys.append(mix(keys[-1] + suffixes[:, k] + np.uint64(1)))
    return keys


def _placed(keys: list[np.ndarray], crowded: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """How many words of each suffix form a crowded prefix, and the group that it belongs to."""
    depth, group = np.zeros(len(keys[0]), np.int32), np.zeros(len(keys[0]), np.uint64)
    within = np.ones(len(keys[0]), bool)
    for k, groups in enumerate(crowded):
        known = np.array(sorted(groups), np.uint64)
        parts = np.array([groups[int(key)] for key in known], np.uint64)
        at = np.minimum(np.searchsorted(known, keys[k]), len(known) - 1)
        within &= known[at] == keys[k]
        depth[within] = k
        group[within] = (keys[k] + keys[k + 1] % parts[at])[within]
    return depth, group


def crowded_prefixes(coded: DataFrame, positions: int, budget: int) -> list[dict[int, int]]:
    """Prefixes of 0, 1, 2... words with more than ``budget`` positions, and the number of groups for their extensions.

    There are at most ``positions / budget`` of each length, so the driver can hold them.
    """
    crowded = [{0: -(-2 * positions // budget) or 1}]
    while len(crowded) < LONGEST:
        def extended(batches: Iterator[pa.RecordBatch], crowded=tuple(crowded)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids in batch.column("ids").to_pylist():
                    keys = _prefix_keys(_suffixes(ids))
                    keys = keys[len(crowded)][_placed(keys, crowded)[0] == len(crowded) - 1]
                    key, uses = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(uses)], names=["key", "uses"])

        counted = coded.select("ids").mapInArrow(extended, "key bigint, uses bigint").groupBy("key").agg(F.sum("uses").alias("uses"))
        found = {r.key % (1 << 64): -(-2 * r.uses // budget) for r in counted.where(F.col("uses") > budget).collect()}
        if not found:
            break
        crowded.append(found)
    return crowded


def count_phrases(coded: DataFrame, positions: int, least: int = LEAST_USES, budget: int = GROUP_POSITIONS) -> DataFrame:
    """Phrases of two words or more that occur ``least`` times: lang, phrase (array of word ids) and uses."""
    crowded = crowded_prefixes(coded, positions, budget)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, ids in zip(batch.column("lang").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                suffixes = _suffixes(ids)
                depth, part = _placed(_prefix_keys(suffixes), crowded)
                rows, uses = _totals(suffixes, np.ones(len(suffixes), np.int64), np.lexsort((*suffixes.T[::-1], part)))
                depth, part = depth[rows], part[rows]
                edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(rows) else np.zeros(1, int)
                for a, b in zip(edges, edges[1:], strict=False):
                    packed = _pack(np.column_stack([suffixes[rows[a:b]], uses[a:b].astype(np.uint32)]))
                    yield pa.RecordBatch.from_pylist([{"lang": lang, "known": int(depth[a]), "part": int(part[a].astype(np.int64)), "leaves": packed}], _LEAVES)

    def subtree(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        found = np.concatenate([_unpack(part, LONGEST + 1) for part in group.column("leaves").to_pylist()])
        suffixes, uses = found[:, :LONGEST], found[:, LONGEST].astype(np.int64)
        order = np.lexsort(suffixes.T[::-1])
        phrases, totals = [], []
        for size in range(2, LONGEST + 1):
            rows, total = _totals(suffixes[:, :size], uses, order)
            # The leaves of a crowded prefix lie in several groups, so any part of its total counts.
            kept = (suffixes[rows, size - 1] > 0) & ((total >= least) | (size <= key[1].as_py()))
            phrases += suffixes[rows[kept], :size].tolist()
            totals.append(total[kept])
        return pa.table({"lang": pa.array([key[0].as_py()] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.list_(pa.int64())),
                         "uses": pa.array(np.concatenate(totals), pa.int64())})

    spread = coded.mapInArrow(leaves, "lang string, known int, part bigint, leaves binary").groupBy("lang", "known", "part")
    counted = spread.applyInArrow(subtree, "lang string, phrase array<bigint>, uses bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= least)


def _totals(suffixes: np.ndarray, uses: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of every distinct suffix, in the given sorted order, and the sum of its uses."""
    if not len(order):
        return order, uses
    ordered = suffixes[order]
    first = np.flatnonzero(np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)]))
    return order[first], np.add.reduceat(uses[order], first)


def score_phrases(phrases: DataFrame, words: DataFrame, covered: float = COVERED) -> DataFrame:
    """Score ``phrases`` at their weakest cut: adds l and r, the uses of its two sides, and score.

    Left out are phrases inside a longer one that has ``covered`` of their uses.
    """
    size = F.size("phrase")
    counts = phrases.unionByName(words.select("lang", F.array("id").alias("phrase"), "uses"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.slice("phrase", start, n))))
    longer = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "uses").groupBy("lang", "phrase").agg(F.max("uses").alias("longer"))
    percent = round(covered * 100)
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("uses") * percent))
    cuts = kept.select("lang", "phrase", "uses", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    for side, part in (("l", F.slice("phrase", F.lit(1), F.col("cut"))), ("r", F.slice("phrase", F.col("cut") + 1, size - F.col("cut")))):
        cuts = cuts.withColumn("part", part).join(counts.select("lang", F.col("phrase").alias("part"), F.col("uses").alias(side)), ["lang", "part"]).drop("part")
    # A long holds the score but not always the product.
    exact = F.expr("(cast(uses as decimal(19, 0)) * 2000000) div (cast(l as decimal(19, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "uses").agg(F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("w"))
    return weakest.select("lang", "phrase", "uses", "w.l", "w.r", "w.score")


def find_phrases(docs: DataFrame, least: int = LEAST_USES, covered: float = COVERED, best: int = BEST, budget: int = GROUP_POSITIONS) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words end at blanks and tabs, phrases at ``.,;:!?`` and line breaks; A-Z count as lower case.
    A phrase has two to four words and occurs a >= ``least`` times. It is cut in two where its
    score floor(2000000 a / (l + r)) is lowest, l and r being the uses of both sides; n is the
    number of words of its language. A phrase is left out if a longer one has ``covered`` of its
    uses. Equal scores are ordered by a, then by the phrase's bytes. A null lang is ``und``, a null
    text is empty, repeated rows count again, and other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    chunks = store(encode_words(texts), "words")
    listed = chunks.select("lang", F.explode(F.arrays_zip("words", "uses")).alias("w"))
    uses = listed.groupBy("lang", F.col("w.words").cast("string").alias("word")).agg(F.sum("w.uses").alias("uses"), F.lit(1).alias("one"))
    uses = store(uses, "word-uses")
    sizes = uses.groupBy("lang").agg(F.sum("uses").alias("n"))
    words = running_start(uses.where(F.col("uses") >= least), "lang", "one", ["word"], "before")
    words = store(words.select("lang", "word", "uses", (F.col("before") + 1).cast("long").alias("id")), "word-numbers")
    coded = store(number_words(chunks, words), "numbered-words")
    positions = words.agg(F.sum("uses")).first()[0] or 0
    scored = store(score_phrases(store(count_phrases(coded, positions, least, budget), "phrases"), words, covered), "scored-phrases")

    # The best of each of many parts of a language first, so that no task sorts a whole language.
    order = [F.col("score").desc(), F.col("uses").desc()]
    top = scored.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    for group in (["lang", "slice"], ["lang"]):
        top = top.withColumn("place", F.rank().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("place") <= best)
    spelled = top.select("*", F.posexplode("phrase").alias("at", "id")).join(words.select("lang", "id", "word"), ["lang", "id"])
    spelled = spelled.groupBy("lang", "phrase", "uses", "l", "r", "score").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "text")).cast("long")
    return spelled.withColumn("rank", rank).where(F.col("rank") <= best).join(sizes, "lang").select(
        "lang", "rank", F.col("text").alias("phrase"), F.col("uses").alias("a"), "l", "r", "n", "score")
