"""Passages that repeat across documents.

Near copies can begin anywhere, so paragraphs are found by content: a text is cut where a
hash of two neighbouring words is the smallest around. The same passage is cut at the same
words in every document. Bands of MinHash registers propose similar paragraphs, their exact
Jaccard similarity decides, and the components of the links are repeats. Runs of words that
documents share word by word show where passages really begin and end, and find those that are
shorter than a paragraph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.near_duplicates import band_keys, near_groups, shared_buckets
from shoplens.llm.passages import shared_runs
from shoplens.llm.shared import store
from shoplens.llm.words import SHINGLE, mix, shingle_hashes, words_in_place

SIMILARITY = 0.8
# A cut has the smallest hash among so many words to either side: paragraphs have some 65 words,
# so that one changed word leaves them similar.
REACH = 32
# With bands of two registers, paragraphs of similarity 0.8 share one of eight in 99.97% of cases.
REGISTERS, BAND_SIZE = 16, 2
# Repeated words that follow each other are a passage from this number on.
SHORTEST_PASSAGE = 16
PARAGRAPH = "doc_id bigint, place int, start bigint, stop bigint, words int, hash bigint, bands array<bigint>"

PASSAGE = "doc_id bigint, start bigint, stop bigint, words bigint, cluster_id bigint, first_doc_id bigint, kept boolean"
PASSAGE_COLUMNS = [column.split()[0] for column in PASSAGE.split(", ")]


def paragraph_ends(words: np.ndarray, offsets: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Index behind the last word of every paragraph, for texts as in :func:`word_hashes`."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    rank = words.copy()
    rank[:-1] = mix(words[:-1] ^ mix(words[1:] + np.uint64(1)))
    cut = np.ones(len(words), bool)
    for step in range(1, min(reach, len(words) - 1) + 1):
        same = text[step:] == text[:-step]
        lower = rank[:-step] < rank[step:]
        cut[:-step] &= lower | ~same
        cut[step:] &= ~lower & (rank[step:] != rank[:-step]) | ~same
    cut[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return np.flatnonzero(cut) + 1


def paragraph_bands(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Keys of the MinHash bands of every paragraph's set of shingles; none may be empty."""
    seeds = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64))
    registers = [np.minimum.reduceat(mix(shingles ^ seed), offsets[:-1]) for seed in seeds]
    return band_keys(np.stack(registers, axis=1), BAND_SIZE)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, first, last, offsets = words_in_place(batch.column("text").to_pylist())
        if not len(words):
            continue
        ends = paragraph_ends(words, offsets)
        starts = np.concatenate([[0], ends[:-1]])
        text = np.searchsorted(offsets, starts, "right") - 1
        shingles, held = shingle_hashes(words, np.append(starts, ends[-1]))
        total = np.add.reduceat(shingles, held[:-1]).view(np.int64)
        long = ends - starts >= SHINGLE
        keys = paragraph_bands(shingles, held)[long]
        bands = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel()))
        columns = [(starts - offsets[text]).astype(np.int32), first[starts], last[ends - 1], (ends - starts).astype(np.int32), total]
        ids = batch.column("doc_id").take(pa.array(text[long]))
        yield pa.RecordBatch.from_arrays([ids, *(pa.array(c[long]) for c in columns), bands],
                                         names=["doc_id", "place", "start", "stop", "words", "hash", "bands"])


def find_paragraphs(docs: DataFrame) -> DataFrame:
    """Paragraphs of at least five words: where they are (first word, and bytes of the UTF-8 text), their hashes and bands."""
    return docs.select("doc_id", "text").mapInArrow(_find, PARAGRAPH)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, pieces = [], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
            data = text.encode("utf-8", "replace")
            keys += [p["key"] for p in places]
            pieces += [data[p["start"]:p["stop"]].decode("utf-8", "replace") for p in places]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(pieces, pa.string())], names=["key", "text"])


def _passages(shortest: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first, last, offsets = words_in_place(batch.column("text").to_pylist())
            doc_ids, parts = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("parts")
            place, until, cluster, first_doc, near = (f.to_numpy(zero_copy_only=False) for f in parts.flatten().flatten())
            text = np.repeat(np.arange(len(doc_ids)), parts.value_lengths().to_numpy(zero_copy_only=False))
            begin, end, known = offsets[text] + place, offsets[text] + until, first_doc < doc_ids[text]

            count = lambda some: np.cumsum(np.bincount(begin[some], minlength=len(first) + 1) - np.bincount(end[some], minlength=len(first) + 1))
            # Near copies reach from the first to the last of their words that are shared word by word.
            exact = np.flatnonzero(count(~near))
            before, behind = np.searchsorted(exact, begin), np.searchsorted(exact, end)
            trimmed = near & (before < behind)
            begin[trimmed], end[trimmed] = exact[before[trimmed]], exact[behind[trimmed] - 1] + 1
            at = np.flatnonzero(count(slice(None)))
            owner, cut = np.searchsorted(offsets, at, "right") - 1, count(known)[at] > 0
            apart = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(owner) != 0)])[:len(at)]
            piece = np.flatnonzero(apart | np.concatenate([[True], cut[1:] != cut[:-1]])[:len(at)])
            words = np.diff(np.append(piece, len(at)))
            run = np.cumsum(apart)[piece] - 1
            long = np.bincount(run, words)[run] >= shortest
            piece, words = piece[long], words[long]

            # The part of the same kind that ends first behind the first word.
            leading = np.empty(len(piece), np.int64)
            for kind in (False, True):
                some = np.flatnonzero(known == kind)
                some = some[np.lexsort((cluster[some], end[some]))]
                mine = cut[piece] == kind
                leading[mine] = some[np.searchsorted(end[some], at[piece[mine]], "right")]
            columns = [doc_ids[owner[piece]], first[at[piece]], last[at[piece] + words - 1], words, cluster[leading], first_doc[leading], ~cut[piece]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=PASSAGE_COLUMNS)
    return join


def repeated_passages(docs: DataFrame, similarity: float = SIMILARITY, shortest: int = SHORTEST_PASSAGE) -> DataFrame:
    """Passages that occur in more than one document, one row for each occurrence.

    Returns doc_id, start and stop (bytes of the UTF-8 text), words, cluster_id (of the first
    part of it), first_doc_id (the smallest doc_id that has this part) and kept: true where the
    passage stays, as no document with a smaller doc_id has it. Passages are runs of repeated
    words, at least ``shortest`` of them, divided where ``kept`` changes. Every run of that length that documents share word by
    word is found to its ends; near copies join such runs across changed words. Case and punctuation are
    ignored. Repeats within a single document are no repeats here. Documents without repeats,
    text or id give no rows.
    """
    docs = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    paragraphs = store(find_paragraphs(docs), "paragraphs")
    hashes = store(paragraphs.groupBy(F.col("hash").alias("key")).agg(
        F.min(F.struct("doc_id", "start", "stop", "bands")).alias("at"), F.max("doc_id").alias("last")).select("key", "at.*", "last"), "hashes")

    members = shared_buckets(hashes)
    places = hashes.join(members, "key", "left_semi").groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("key", "start", "stop")).alias("places"))
    held = docs.join(places, F.col("doc_id") == F.col("_id")).select("text", "places")
    texts = store(held.mapInArrow(_cut_out, "key bigint, text string").dropDuplicates(["key"]), "texts")
    groups = near_groups(members, texts, similarity, multiset=False)

    placed = hashes.join(groups, F.col("key") == F.col("node"), "left").select(
        "key", "doc_id", "last", F.coalesce("component", "key").alias("cluster"))
    clusters = placed.groupBy(F.col("cluster").alias("of")).agg(F.min("doc_id").alias("first_doc_id"), F.max("last").alias("last")).where("first_doc_id < last")
    repeated = placed.join(clusters, F.col("cluster") == F.col("of")).select("key", "cluster", "first_doc_id")
    near = paragraphs.join(repeated, F.col("hash") == F.col("key")).select(
        "doc_id", "place", (F.col("place") + F.col("words")).alias("until"), "cluster", "first_doc_id", F.lit(True).alias("near"))

    # Stored first, so that the disk holding all windows is free before whole texts are sent.
    found = store(near.union(shared_runs(docs, shortest).withColumn("near", F.lit(False))), "parts")
    parts = found.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("place", "until", "cluster", "first_doc_id", "near")).alias("parts"))
    held = docs.join(parts, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "parts")
    return store(held.mapInArrow(_passages(shortest), PASSAGE), "passages")


def remove_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut all ``passages`` that are not kept out of the texts of ``docs``; other columns stay."""
    cuts = passages.where("not kept").groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_cuts"))

    @F.arrow_udf("string")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, cut in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            if text is not None and cut:
                data, at, kept = text.encode(), 0, []
                for span in cut:
                    kept.append(data[at:span["start"]])
                    at = span["stop"]
                text = b"".join([*kept, data[at:]]).decode("utf-8", "replace")
            out.append(text)
        return pa.array(out, pa.string())

    return docs.join(cuts, F.col("doc_id") == F.col("_id"), "left").withColumn("text", without("text", "_cuts")).select(*docs.columns)
