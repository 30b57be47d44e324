"""Packing tokenized documents into training sequences of one length.

Documents are cut into pieces of at most a sequence, and the histogram of piece lengths is
packed, not the pieces: lengths are placed longest first, each into the pattern with the
most room. The patterns are then dealt out to the pieces by their rank among equal lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.shared import running_start, store
from shoplens.llm.token_ids import word_memory

SEQUENCE = 2048


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, sequence: int = SEQUENCE, id_bytes: int = 4) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) with the tokenizer file and cut them into full sequences and a rest.

    Every document ends with ``end_id``; a null text is empty, so it is that id alone.
    Returns doc_id, start (ids of the document before the piece), length, doc_tokens and ids
    (little-endian unsigned numbers of ``id_bytes`` bytes; 2 are enough for up to 65,536 different ids).
    """
    if Tokenizer.from_file(tokenizer).get_vocab_size() > 1 << 8 * id_bytes:
        raise ValueError(f"ids of {tokenizer} need more than {id_bytes} bytes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, end = word_memory(tokenizer), np.uint32(end_id).tobytes()
        for batch in batches:
            ids = [x + end for x in memory.encode(batch.column("text").to_pylist())]
            rows, starts, lengths = [], [], []
            for row, n in enumerate(len(x) // 4 for x in ids):
                full, rest = divmod(n, sequence)
                sizes = [s for s in (*[sequence] * full, rest) if s]
                rows += [row] * len(sizes)
                lengths += sizes
                starts += [0, *np.cumsum(sizes[:-1]).tolist()]
            if id_bytes != 4:
                ids = [np.frombuffer(x, "<u4").astype(f"<u{id_bytes}").tobytes() for x in ids]
            pieces = [ids[r][id_bytes * s:id_bytes * (s + n)] for r, s, n in zip(rows, starts, lengths, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array([len(ids[r]) // id_bytes for r in rows], pa.int64()), pa.array(pieces, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary")


def pack_histogram(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, list[int]]]:
    """Pack ``counts[length]`` pieces of each length: patterns as (how many sequences, lengths in them)."""
    open_patterns: dict[int, list[tuple[int, list[int]]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            used = min(open_patterns, default=sequence)
            if used + length > sequence:
                open_patterns.setdefault(length, []).append((left, [length]))
                break
            number, lengths = open_patterns[used].pop()
            taken = min(number, left)
            if taken < number:
                open_patterns[used].append((number - taken, lengths))
            if not open_patterns[used]:
                del open_patterns[used]
            open_patterns.setdefault(used + length, []).append((taken, [*lengths, length]))
            left -= taken
    return [pattern for patterns in open_patterns.values() for pattern in patterns]


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Give every row of ``pieces`` a place: sequence_id and offset, beside its own columns.

    ``pieces`` has doc_id, start and length (1 to ``sequence``). Offsets in a sequence have no
    gaps. Only the histogram, at most one number for each length, reaches the driver, and the
    patterns, whose number depends on the lengths and not on the rows, go to the workers.
    """
    columns = pieces.columns
    pieces = store(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    spark = pieces.sparkSession
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, given, first = [], dict.fromkeys(counts, 0), 0
    for number, lengths in pack_histogram(counts, sequence):
        offset = 0
        for length in lengths:
            slots.append((length, given[length], given[length] + number, first, offset))
            given[length] += number
            offset += length
        first += number
    slots = spark.createDataFrame(slots, "of bigint, from_rank bigint, to_rank bigint, first bigint, offset bigint")
    # Only these few numbers are sorted; the ids move once, to meet their places.
    narrow = pieces.select("_piece", "doc_id", "start", "length", F.lit(1).alias("_one"))
    ranked = running_start(narrow, "length", "_one", ["doc_id", "start", "_piece"], "_rank")
    fits = (F.col("length") == F.col("of")) & (F.col("_rank") >= F.col("from_rank")) & (F.col("_rank") < F.col("to_rank"))
    places = ranked.join(F.broadcast(slots), fits).select(
        "_piece", (F.col("first") + F.col("_rank") - F.col("from_rank")).alias("sequence_id"), "offset")
    return pieces.join(places, "_piece").select(*columns, "sequence_id", "offset")
