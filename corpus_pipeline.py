"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all documents that the stage before
kept and returns a DataFrame; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.exact_duplicates import exact_duplicates
from shoplens.llm.mixing import mixed_documents
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.packing import pack, token_pieces
from shoplens.llm.quality import learn_quality, score_quality
from shoplens.llm.queries import tokenizer_file
from shoplens.llm.shared import number_rows, store
from shoplens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts are judged like others, repeated rows alike. Without labels of both
    kinds all documents stay.
    """
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return score_quality(whole, model).where("predicted = 1").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text: the one with the largest id, of several such rows one.

    Null and empty texts are the same text. Null ids are smaller than all others.
    """
    rows = number_rows(docs)
    found = exact_duplicates(rows.select("doc.doc_id", "doc.text", F.col("row").alias("row_id")))
    return rows.join(found.where("kept").select(F.col("row_id").alias("row")), "row", "left_semi").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the first as stored.

    Ids play no part, so rows with null or equal ids are treated like others. Texts without
    any word are near copies of equal texts only; a null text is empty.
    """
    rows = number_rows(docs)
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return rows.join(found.where("not kept").select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of words; documents taken twice appear twice.

    A null source is a source of its own. Documents without words are left out.
    """
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences, with their ids in two bytes each.

    A null or empty text is an end sign alone. Rows with null or equal ids are packed one by one.
    """
    return pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json"), id_bytes=2))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
