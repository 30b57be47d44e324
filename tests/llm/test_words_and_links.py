"""Shingles, signatures, components and near duplicates against brute-force versions."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import near_duplicates, paragraphs, words
from shoplens.llm.components import connected_components
from shoplens.llm.shared import possible_rows


def plain_shingles(text):
    found = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return Counter(tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))) if found else Counter()


def plain_overlap(a, b):
    a, b = plain_shingles(a), plain_shingles(b)
    return (a & b).total() / max((a | b).total(), 1)


def invented_text(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


TEXTS = [None, "", " \n", "one", "One two, three!", "a b c d e " * 30, "a b c d e " * 20, invented_text(1), invented_text(1) + " more", "éa È b ç d e f"]


def test_overlap_equals_counting_shingles(monkeypatch):
    pairs = list(itertools.product(TEXTS, TEXTS))
    for size in (words.SLICE, 64):
        monkeypatch.setattr(words, "SLICE", size)
        sides = [words.shingle_hashes(*words.word_hashes([p[k] for p in pairs])) for k in (0, 1)]
        assert np.allclose(words.overlaps(*sides), [plain_overlap(*p) for p in pairs])


def test_overlap_table_equals_counting_shingles():
    sides = [words.shingle_hashes(*words.word_hashes(texts)) for texts in (TEXTS, TEXTS[::-1])]
    assert np.allclose(words.overlap_table(*sides), [[plain_overlap(a, b) for b in TEXTS[::-1]] for a in TEXTS])


def test_signature_agreement_estimates_weighted_similarity():
    agree, exact = [], []
    for seed in range(150):
        rng = random.Random(seed)
        a = [rng.randrange(40) + 1000 * seed for _ in range(100)]
        b = a[:75] + [rng.randrange(50, 90) + 1000 * seed for _ in range(25)]
        rows = near_duplicates.bag_signatures(words.mix(np.array(a + b, np.uint64)), np.array([0, 100, 200]))
        agree.append((rows[0] == rows[1]).mean())
        exact.append((Counter(a) & Counter(b)).total() / (Counter(a) | Counter(b)).total())
    assert abs(np.mean(agree) - np.mean(exact)) < 0.02


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 4), (9, 8), (8, 7), (5, 5), (20, 10), (10, 20), (4, 30)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (4, 1), (7, 7), (8, 7), (9, 7), (10, 10), (20, 10), (30, 1)]
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def edited(text, *places):
    changed = text.split()
    for p in places:
        changed[p] = "edited"
    return " ".join(changed)


def test_near_duplicates(spark):
    base = invented_text(5, 200)
    rows = [(1, base), (2, base), (3, edited(base, 50)), (4, edited(base, 100, 150)), (5, invented_text(6)), (6, None), (7, ""), (8, "short"), (None, "short"),
            (9, edited(base, *range(0, 200, 9)))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as key", "1 as bucket")
    found = {r.doc_id: (r.group_id, r.group_size, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: found[i][0] for i in (1, 2, 3, 4)} == dict.fromkeys((1, 2, 3, 4), 1)
    assert found[5] == (5, 1, True) and found[9] == (9, 1, True) and found[7] == (6, 2, False)
    assert found[8] == (8, 2, True) and found[None] == (8, 2, False)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_rows_of_other_keys_are_left_out_without_a_shuffle(spark):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) as key")
    keys = rows.where("id % 10 = 0").select("key")
    found = possible_rows(rows, keys.union(keys))
    ids = [r.id for r in found.collect()]
    assert len(ids) == len(set(ids)) and set(range(0, 20_000, 10)) <= set(ids)
    assert len(ids) < 2_000 + 18_000 * 0.1
    assert found.columns == rows.columns and possible_rows(rows, keys.limit(0)).count() == 0


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    # Edited copies of one text, near the limit: many are near each other but not near the centre.
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng, base = random.Random(3), invented_text(8, 150)
    texts = [edited(base, *rng.sample(range(150), rng.randint(1, 5))) for _ in range(60)]
    near = [(a, b) for a, b in itertools.combinations(range(60), 2) if plain_overlap(texts[a], texts[b]) >= 0.8]
    group = list(range(60))
    for _ in group:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert 1 < len(set(group)) and [found[i] for i in range(60)] == group


@pytest.fixture(scope="module")
def passages(spark):
    shared = invented_text(77, 60)
    rows = [(i, f"{invented_text(100 + i, 70)} {shared} {invented_text(200 + i, 30)}") for i in range(6)]
    rows += [(50, invented_text(300)), (51, None), (52, ""), (None, shared), (53, " ".join([invented_text(9, 40)] * 3))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "0 as start", "'x' as hash")
    return shared, docs, paragraphs.repeated_passages(docs)


def test_repeated_passages_inside_lines_are_found(passages):
    shared, docs, found = passages
    rows, texts = found.collect(), {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id for r in rows} == set(range(6)) and {r.doc_id for r in rows if r.kept} == {0}
    # A paragraph at the edge may hold a few words beside the passage and still be a near copy.
    for r in rows:
        assert len(set(texts[r.doc_id].encode()[r.start:r.stop].decode().split()) - set(shared.split())) <= 4


def test_removal_keeps_first_passage_and_other_text(passages):
    shared, docs, found = passages
    before, after = ({r.doc_id: r.text for r in d.collect()} for d in (docs, paragraphs.remove_repeats(docs, found)))
    assert all(after[i] == before[i] for i in (0, 50, 51, 52, 53, None))
    first_words = lambda seed, n: " ".join(invented_text(seed, n).split()[:n - 4])
    last_words = lambda seed, n: " ".join(invented_text(seed, n).split()[4:])
    assert all(after[i].startswith(first_words(100 + i, 70)) and after[i].endswith(last_words(200 + i, 30)) for i in range(1, 6))
    assert all(len(after[i]) <= len(before[i]) - len(shared) for i in range(1, 6))


def test_short_passages_are_found_to_their_ends(spark):
    # Two documents for each passage, of 16 to 55 words; one of 15 words is too short.
    shared = {n: invented_text(1000 + n, n) for n in range(15, 56)}
    rows = [(2 * n + k, f"{invented_text(2000 + 2 * n + k, 40)} {text}, {invented_text(3000 + 2 * n + k, 20)}") for n, text in shared.items() for k in (0, 1)]
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    spans = {r.doc_id: dict(rows)[r.doc_id].encode()[r.start:r.stop].decode() for r in found}
    assert len(found) == len(spans) == 2 * 40 and 30 not in spans
    assert all(shared[i // 2] in span and len(span.split()) <= i // 2 + 4 for i, span in spans.items())
    assert all(r.kept == (r.doc_id % 2 == 0) and r.first_doc_id == r.doc_id // 2 * 2 for r in found)


def test_run_with_kept_and_repeated_parts_counts_as_a_whole(spark):
    # Document 2 has the middle from document 1 and is the first to have what is around it.
    parts = [invented_text(4000 + i, 12).split() for i in range(3)]
    whole = " ".join(sum(parts, []))
    rows = [(1, f"{invented_text(4010, 30)} {' '.join(parts[0][-4:] + parts[1] + parts[2][:4])} {invented_text(4011, 30)}"),
            *((i, f"{invented_text(4010 + 2 * i, 30)} {whole} {invented_text(4011 + 2 * i, 30)}") for i in (2, 3))]
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    of = {i: sorted((r for r in found if r.doc_id == i), key=lambda r: r.start) for i in (1, 2, 3)}
    assert [r.kept for r in of[2]] == [True, False, True] and [r.first_doc_id for r in of[2]] == [2, 1, 2]
    for i in (2, 3):
        text = dict(rows)[i].encode()
        assert set(whole.split()) <= set(" ".join(text[r.start:r.stop].decode() for r in of[i]).split())


def test_similar_sets_share_a_band():
    rng, met = random.Random(4), []
    for _ in range(3000):
        a = rng.sample(range(1 << 40), rng.randint(1, 50))
        b = a[rng.randint(0, len(a) // 5):] + rng.sample(range(1 << 40), rng.randint(0, len(a) // 5))
        if len({*a} & {*b}) / len({*a} | {*b}) >= 0.8:
            left, right = paragraphs.paragraph_bands(words.mix(np.array(a + b, np.uint64)), np.array([0, len(a), len(a) + len(b)]))
            met.append(bool({*left} & {*right}))
    assert len(met) > 500 and np.mean(met) > 0.995


def test_near_copies_join_runs_across_changed_words(spark):
    # The passage is the same in all documents but for one word in each. That word is found
    # where its paragraph is long enough to stay similar.
    shared = invented_text(6000, 150)
    rows = [(i, f"{invented_text(6001 + i, 60)} {edited(shared, 30 + 22 * i)} {invented_text(6101 + i, 60)}") for i in range(5)]
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    joined = 0
    for i, text in rows:
        covered = " ".join(text.encode()[r.start:r.stop].decode() for r in found if r.doc_id == i).split()
        assert [w for w in covered if w != "edited"] == [w for w in edited(shared, 30 + 22 * i).split() if w != "edited"]
        joined += "edited" in covered
    assert joined >= 2


def test_common_phrase_hides_no_near_copy(spark):
    # Pairs of near copies; all texts begin with the same phrase, which often has their smallest shingles.
    phrase = invented_text(5000, 30)
    texts = [f"{phrase} {invented_text(5001 + i // 2, 45)}" for i in range(80)]
    texts = [edited(t, 50) if i % 2 else t for i, t in enumerate(texts)]
    bands = paragraphs.paragraph_bands(*words.shingle_hashes(*words.word_hashes(texts))).tolist()
    members = near_duplicates.shared_buckets(spark.createDataFrame(list(enumerate(bands)), "key bigint, bands array<bigint>"))
    groups = near_duplicates.near_groups(members, spark.createDataFrame(list(enumerate(texts)), "key bigint, text string"), 0.8, multiset=False)
    assert {r.node: r.component for r in groups.collect()} == {i: i // 2 * 2 for i in range(80)}


def test_no_documents_have_no_passages(spark):
    assert paragraphs.repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
