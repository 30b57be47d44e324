"""Every stage of the corpus pipeline on rows with null and shared ids and columns of clashing names."""

from collections import Counter

import pytest

import corpus_pipeline
from shoplens.llm.packing import SEQUENCE

# Made-up texts: an exact copy, a near copy, and different texts that share an id or have none.
LONG = " ".join(f"word{i}" for i in range(120))
TEXTS = [(1, LONG), (1, LONG), (None, LONG.replace("word7 ", "other ")), (None, "quite another text of a few words"), (2, "one more of its kind"),
         (2, "and one that shares its id"), (3, None), (4, ""), (None, "")]
EXTRA = ["row", "row_id", "score", "predicted", "copies", "extra", "copy", "_id", "key", "doc", "n"]


@pytest.fixture
def docs(spark):
    rows = [(i, text, "en", None if i is None else "web", len(text or "")) for i, text in TEXTS]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return made.selectExpr("*", *[f"'{c}' as {c}" for c in EXTRA])


@pytest.fixture
def tables(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def kept(found, docs):
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r[c] == c for r in rows for c in EXTRA)
    return Counter((r.doc_id, r.text) for r in rows)


def test_stages_treat_every_row_by_itself(spark, docs, tables):
    assert kept(corpus_pipeline.keep_good(spark, docs, tables), docs) == Counter(TEXTS)
    exact = kept(corpus_pipeline.drop_exact_copies(spark, docs, tables), docs)
    assert exact == Counter([t for t in TEXTS if t[1]][1:] + [(4, "")])
    near = kept(corpus_pipeline.drop_near_copies(spark, docs, tables), docs)
    assert sum(near.values()) == 5 and sum(n for (_, text), n in near.items() if len(text or "") > 100) == 1
    mixed = corpus_pipeline.mix(spark, docs.where("length(text) < 100"), tables)
    # Two sources of 7 and 11 words; 150 % of all is 27, of which the first in order takes up to twice its own.
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    assert sum(words.values()) == 27 and mixed.columns == docs.columns


def test_stages_accept_empty_tables(spark, docs, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert packed and all(len(r.ids) == 2 * r.length for r in packed)
    used = Counter()
    for r in packed:
        used[r.sequence_id] += r.length
    assert max(used.values()) <= SEQUENCE
