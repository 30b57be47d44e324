"""The corpus operators applied to a folder of tables: each takes (spark, tables_dir).

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    chat,
    exact_duplicates,
    lexical_search,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    paragraphs,
    phrases,
    quality,
    token_counts,
    token_files,
    url_rules,
)
from shoplens.llm.shared import fresh_path
from shoplens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; ``held_out`` marks those that no model learns from."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.learn_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", quality.is_held_out().alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "extra")


def speaker_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, rendered for each of its speakers as the assistant."""
    return chat.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every tokenized document in the training sequences."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    packed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the address of every page is allowed, and by which rule."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), url_rules.rule_table(spark))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of identical texts that every document belongs to."""
    return exact_duplicates.exact_duplicates(read_table(spark, tables_dir, "documents")).drop("row_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages that several documents share, where they are and which one stays."""
    return paragraphs.repeated_passages(read_table(spark, tables_dir, "documents"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, and describe what the files hold."""
    path = fresh_path(spark, "token-ids")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    docs = token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = docs.join(token_files.shard_starts(spark, path), ["part", "shard"])
    return placed.select("doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.find_phrases(read_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every document has, and whether that is more than 4096."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
