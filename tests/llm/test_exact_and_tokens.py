"""Exact duplicates, token files, packing and neighbours against plain Python versions."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import exact_duplicates, neighbours, packing, token_files
from shoplens.llm.shared import fresh_path
from shoplens.llm.token_ids import WordMemory

ODD_TEXTS = ["Don't stop, x'sy!", "  two  blanks\n\n \nhere ", "tab\there\x1c!", "", None, "ā́b ÉCOLE·x l'été 12ab34", "<|endoftext|> is text", "a<|startoftext|>b <|ENDOFTEXT|> c<|endoftext|>", "a" * 5000, "word, " * 3000]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def whole(path, texts):
    plain = Tokenizer.from_file(path)
    return [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_remembered_words_give_the_ids_of_whole_texts(tokenizer):
    memory = WordMemory(tokenizer, words_kept=5)
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in memory.encode(ODD_TEXTS)] == whole(tokenizer, ODD_TEXTS)


def test_only_words_with_other_signs_take_the_whole_way_through_the_tokenizer(tokenizer):
    memory, asked = WordMemory(tokenizer), []
    encode = memory._encode
    memory._encode = lambda texts: asked.extend(texts) or encode(texts)
    text = "Plain words, élan Übermut and 4 more: Grüße"
    assert [np.frombuffer(x, "<u4").tolist() for x in memory.encode([text])] == whole(tokenizer, [text])
    assert sorted(asked) == [" 4", ",", ":"]


def test_words_met_lately_stay_known(tokenizer):
    memory = WordMemory(tokenizer, words_kept=20)
    for i in range(0, 200, 5):
        memory.encode([" ".join(["often", *(f"w{n}" for n in range(i, i + 5))])])
        assert b"often" in memory.known and len(memory.known) + len(memory.earlier) < 50


def test_fuse_filter_misses_no_key():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 10, 1000, 30_000):
        made = exact_duplicates.FuseFilter.build(rng.integers(-2**62, 2**62, n))
        assert (made.may_hold(rng.integers(-2**62, 2**62, 50_000)).mean()) < 0.008
        keys = rng.integers(-2**62, 2**62, n)
        assert exact_duplicates.FuseFilter.build(keys).may_hold(keys).all()


@pytest.mark.parametrize("stored_until", [None, -1, 4, 100])
def test_exact_duplicates(spark, stored_until):
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "a"), (7, "A"), (8, "x" * 200_000), (8, "x" * 200_000), (None, "b"), (9, "a ")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'k' as key", "1 as n", "2 as sha")
    ids = defaultdict(list)
    for i, t in rows:
        ids[t or ""].append(i)
    found = exact_duplicates.exact_duplicates(docs, stored_until).collect()
    expected = [(i, max((x for x in ids[t or ""] if x is not None), default=None), len(ids[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]
    order = lambda r: (str(r[0]), r[3])
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=order) == sorted(expected, key=order)
    assert sum(r.kept for r in found) == len(ids) and all(r.doc_id == r.keep_id for r in found if r.kept)
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def test_grammar_round_trip_and_ranges():
    rng = np.random.default_rng(2)
    for ids in ([], [7], [3] * 101, rng.zipf(1.4, 20_000) % 900):
        ids = np.array(ids, np.uint32)
        first, rules, symbols = token_files.build_grammar(ids, least_uses=4)
        assert token_files.expand(first, rules, symbols).tolist() == ids.tolist() and len(symbols) <= len(ids)
        lengths = token_files.expansion_lengths(first, rules)
        shard = {"first_rule": first, "rules": rules.tobytes(), "lengths": lengths.tobytes(), "symbols": symbols.tobytes()}
        for start, stop in ((0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids) // 2, len(ids) // 2 + 1)):
            if stop > start and stop <= len(ids):
                assert token_files.read_range(shard, start, stop).tolist() == ids[start:stop].tolist()


def test_each_symbol_of_a_grammar_is_worked_out_once(monkeypatch):
    ids = np.tile(np.arange(50, dtype=np.uint32), 400)
    first, rules, symbols = token_files.build_grammar(ids)
    replace, given = token_files._replace_rules, []
    monkeypatch.setattr(token_files, "_replace_rules", lambda f, r, s: given.extend(s.tolist()) or replace(f, r, s))
    twice = np.concatenate([symbols, symbols])
    assert token_files.expand(first, rules, twice).tolist() == [*ids.tolist()] * 2
    assert len(given) == len(set(given)) < len(twice)


def test_token_files_hold_all_documents_in_order(spark, tokenizer):
    texts = dict(enumerate(ODD_TEXTS * 5))
    docs = spark.createDataFrame(list(texts.items())[::-1], "doc_id bigint, text string").repartition(3)
    path = fresh_path(spark, "test-tokens")
    token_files.write_token_files(docs, path, tokenizer, shard_ids=3000)
    found = token_files.read_token_files(spark, path).join(token_files.shard_starts(spark, path), ["part", "shard"]).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(found, whole(tokenizer, texts.values()), strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 0] and row.base + row.offset == start
        start += len(ids) + 1
    empty = fresh_path(spark, "test-tokens")
    token_files.write_token_files(docs.limit(0), empty, tokenizer)
    assert token_files.read_token_files(spark, empty).count() == 0 == token_files.shard_starts(spark, empty).count()


def test_packed_pieces_restore_the_documents(spark, tokenizer):
    texts = ODD_TEXTS + [" ".join(random.Random(i).choices(["a", "bc", "def"], k=i * 7)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 as first", "2 as length")
    rows = packing.pack(packing.token_pieces(docs, tokenizer, sequence=512), 512).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        documents[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(whole(tokenizer, texts)):
        assert [x for _, part in sorted(documents[i]) for x in part] == [*ids, 1]
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, [*places[1:], (sum(n for _, n in places), 0)], strict=True)) and places[0][0] == 0
        assert sum(n for _, n in places) <= 512
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 512 + 1
    assert packing.pack(packing.token_pieces(docs.limit(0), tokenizer)).count() == 0


def brute_force(rows, query, nearest=10):
    vector = dict(rows)[query]
    near = sorted((float(np.sqrt(((np.array(v, float) - np.array(vector, float)) ** 2).sum())), i) for i, v in set((i, tuple(v)) for i, v in rows) if i != query)
    return near[:nearest]


def test_nearest_neighbours_find_what_brute_force_finds(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 16)).astype(np.float32))]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0] * 3), (9005, [None] * 16), (None, [1.0] * 16), (9006, []), rows[5]]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").selectExpr("*", "'x' as cell", "1 as block")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    hits = 0
    for query in range(0, 1500, 50):
        expected = brute_force(rows, query)
        assert len(found[query]) == 10 and found[query] == sorted(found[query])
        hits += len({i for _, i in expected} & {i for _, i in found[query]})
    assert hits >= 0.9 * 300


def test_few_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (1, [-5.0, 9.0]), (2, [-5.0, 9.0]), (3, [40.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.score, r.vec_id) for r in found] == brute_force(rows, 0)
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_checksums_are_of_little_endian_ids(spark):
    ids = np.array([1, 70_000], "<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
