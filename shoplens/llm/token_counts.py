"""Token counts of whole texts, without producing the token ids.

Texts are cut into pre-tokens, which no token crosses. The tokenizer sees every distinct
pre-token once; its number of tokens is then joined to the pre-tokens of each document and
summed. Frequent pre-tokens are looked up in a table of bounded size, the others by a
shuffle join, in which no key is hot.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import store

TOKEN_LIMIT = 4096
# A pre-token is frequent if it makes up this share of all, so at most 4 million are, and short.
FREQUENT_SHARE = 1 / 4_000_000
FREQUENT_BYTES = 24
# Cut before a space behind anything else, before a line break, and before a sign behind a letter.
# U+2581 is how the tokenizer writes a space, so both are the same to it.
CUT = r"(?<=[^ ▁])(?=[ ▁])|(?=\n)|(?<=\p{L})(?=[^\p{L} ▁])"


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer of ``path``, if none of its tokens reaches across a cut; else a ValueError."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    for i in range(len(tokenizer)):
        token = tokenizer.id_to_piece(i)
        if tokenizer.is_control(i) or tokenizer.is_unknown(i) or tokenizer.is_byte(i):
            continue
        if "\n" in token or any(b == "▁" != a or a.isalpha() and not b.isalpha() for a, b in zip(token, token[1:], strict=False)):
            raise ValueError(f"token {token!r} can't be counted by parts")
    return tokenizer


def tokens_in(column: str, model: str):
    """Number of tokens of each pre-token."""
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(model)
        for batch in batches:
            # A text starts with a space of the tokenizer's own. The line break keeps it away
            # from the pre-token; these two tokens don't count.
            ids = tokenizer.encode(["\n" + piece for piece in batch.to_pylist()], num_threads=1)
            yield pa.array([len(i) - 2 for i in ids], pa.int64())

    return F.arrow_udf(count, "bigint")(column)


def count_tokens(docs: DataFrame, model: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Columns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens), a row for each of ``docs``.

    ``model`` is the path of a SentencePiece file, on every machine. Nothing is added at the
    start or end of a text, and the names of special tokens are ordinary text. Null texts are
    empty and have no tokens; rows with null or equal doc_id are counted one by one. Other
    columns of ``docs`` are ignored. Its rows are numbered in two scans, so they must come in
    the same partitions each time, as those of a stored table do.
    """
    # The tokenizer puts a space before every text that isn't empty.
    pieces = F.when(F.length("text") > 0, F.split(F.concat(F.lit(" "), "text"), CUT))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), pieces.alias("pieces"))
    used = rows.select(F.explode("pieces").alias("known")).groupBy("known").agg(F.count("*").alias("uses"))
    known = store(used.withColumn("tokens", tokens_in("known", model)), "pre-tokens")
    least = (known.agg(F.sum("uses")).first()[0] or 0) * FREQUENT_SHARE
    is_frequent = (F.col("uses") >= least) & (F.octet_length("known") <= FREQUENT_BYTES)
    frequent, rare = known.where(is_frequent).select("known", "tokens"), known.where(~is_frequent).select("known", "tokens")

    in_frequent = rows.select("row", "doc_id", "n_bytes", F.explode_outer("pieces").alias("piece")).join(
        F.broadcast(frequent), F.col("piece") == F.col("known"), "left").groupBy("row", "doc_id", "n_bytes").agg(F.sum("tokens").alias("tokens"))
    others = rows.select("row", F.explode("pieces").alias("piece")).join(F.broadcast(frequent), F.col("piece") == F.col("known"), "left_anti")
    frequencies = others.repartition("piece").groupBy("piece", "row").agg(F.count("*").alias("times"))
    in_rare = frequencies.join(rare, F.col("piece") == F.col("known")).groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("more"))
    total = F.coalesce("tokens", F.lit(0)) + F.coalesce("more", F.lit(0))
    return in_frequent.join(in_rare, "row", "left").select("doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit"))
