"""Runs of words that several documents have in common, found whole and to their real ends.

A run of ``shortest`` words, a window, is repeated if another document has it too. All
windows are compared, so the words in repeated windows are exactly the words of all shared
runs of at least that length. Neighbouring windows mostly have the same smallest shingle;
windows are sent to tasks by it, so they travel and come back in groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import SHINGLE, mix, word_hashes

# Bytes of text whose windows are compared at a time in one task.
SLICE_BYTES = 1 << 23
# Only windows of one slice are compared, for which six bytes of their hashes are enough.
WINDOW_BYTES = 6
SENT = "slice int, doc_ids binary, places binary, counts binary, windows binary"
FOUND = "doc_id bigint, place int, until int, cluster bigint, first_doc_id bigint"


def _over(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` all values of every run of ``size`` neighbours, by joining ever longer halves."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = join(values[:-step], values[step:])
        have += step
    return values


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left + mix(right + np.uint64(1)))


def _send(shortest: int, slices: int):
    size = min(SHINGLE, shortest)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = word_hashes(batch.column("text").to_pylist())
            if len(words) < shortest:
                continue
            windows = _over(words, shortest, _joined)
            smallest = _over(_over(words, size, _joined), shortest - size + 1, np.minimum)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(windows)]
            whole = np.flatnonzero(np.arange(len(windows)) + shortest <= offsets[text + 1])
            if not len(whole):
                continue
            target = (mix(smallest[whole]) % np.uint64(slices)).astype(np.int64)
            new = np.flatnonzero(np.concatenate([[True], (np.diff(target) != 0) | (np.diff(whole) != 1)]))
            counts = np.diff(np.append(new, len(whole)))
            order = np.argsort(target[new], kind="stable")
            new, counts = new[order], counts[order]
            ends = np.cumsum(counts)
            sent = windows[whole[np.arange(ends[-1]) + np.repeat(new - ends + counts, counts)]]
            sent = sent.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WINDOW_BYTES]
            owner = text[whole[new]]
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[owner]
            places = (whole[new] - offsets[owner]).astype(np.int32)
            targets, first = np.unique(target[new], return_index=True)
            cuts = np.append(first, len(new))
            pieces = [[c[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                      for c in (doc_ids, places, counts.astype(np.int32))]
            edges = np.append(0, ends)[cuts]
            pieces.append([sent[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)])
            yield pa.RecordBatch.from_arrays([pa.array(targets, pa.int32()), *(pa.array(p, pa.binary()) for p in pieces)],
                                             names=["slice", "doc_ids", "places", "counts", "windows"])
    return send


def _meet(shortest: int):
    def meet(sent: pa.Table) -> pa.Table:
        doc_ids, places, counts, short = (
            np.frombuffer(b"".join(sent[c].to_pylist()), kind)
            for c, kind in (("doc_ids", np.int64), ("places", np.int32), ("counts", np.int32), ("windows", np.uint8)))
        windows = np.zeros((len(short) // WINDOW_BYTES, 8), np.uint8)
        windows[:, :WINDOW_BYTES] = short.reshape(-1, WINDOW_BYTES)
        windows = windows.view("<u8").ravel()
        run = np.repeat(np.arange(len(counts)), counts)
        order = np.argsort(windows)
        ordered, docs = windows[order], doc_ids[run[order]]
        new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        lowest, highest = np.minimum.reduceat(docs, new), np.maximum.reduceat(docs, new)
        sizes = np.diff(np.append(new, len(order)))
        first, shared = np.empty(len(order), np.int64), np.empty(len(order), bool)
        first[order], shared[order] = np.repeat(lowest, sizes), np.repeat(lowest < highest, sizes)

        at = np.flatnonzero(shared)
        begins = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(run[at]) != 0) | (np.diff(first[at]) != 0)])[:len(at)]
        begins = np.flatnonzero(begins)
        held = np.diff(np.append(begins, len(at)))
        at = at[begins]
        cluster = mix(windows[at] ^ mix(np.full(1, sent["slice"][0].as_py() + 1, np.uint64))).view(np.int64)
        place = places[run[at]] + (at - (np.cumsum(counts) - counts)[run[at]])
        return pa.table({"doc_id": doc_ids[run[at]], "place": place.astype(np.int32),
                         "until": (place + held + shortest - 1).astype(np.int32), "cluster": cluster, "first_doc_id": first[at]})
    return meet


def shared_runs(docs: DataFrame, shortest: int) -> DataFrame:
    """Parts of all runs of at least ``shortest`` words that several documents have.

    Returns doc_id, place and until (first word and word behind the last, counted within the
    text), cluster (equal where the part begins with the same words) and first_doc_id, the
    smallest doc_id that has the words. Parts of a run overlap; together they cover it.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sent = docs.select("doc_id", "text").mapInArrow(_send(shortest, size // SLICE_BYTES + 1), SENT)
    return sent.groupBy("slice").applyInArrow(_meet(shortest), FOUND)
