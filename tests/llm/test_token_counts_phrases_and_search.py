"""Token counts, phrases and ranked search against plain Python versions. All texts are made up."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shoplens.llm import lexical_search, phrases, token_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " ", "  ", "\n", " \n \n", "a", " a", "a ", "a  b", "a▁b ▁ c▁", "<s> is text </s><unk>", "tab\there\x1cand\x00there", "é́É ß ﬁ 　x y",
             "e.g. Don't, 12,5% (x)y...z", "日本語 テキスト。", "😀😀 ok", "z" * 30_000, "word, " * 20_000]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def docs_of(spark, rows, columns="doc_id bigint, text string"):
    """Rows with further columns, whose names the operators use themselves."""
    return spark.createDataFrame(rows, columns).selectExpr("*", "1 as row", "'x' as key", "2 as n", "3 as uses", "4 as rank", "'y' as phrase", "5 as item")


def test_token_counts_are_those_of_whole_texts(spark, model):
    rng = random.Random(1)
    signs = ["the", "There", "ing", "é", "ñ", "▁", " ", "  ", "\n", "\t", ",", ".", "-", "'", "7", "12", "x", "<s>", "語", "́"]
    texts = [*ODD_TEXTS, *("".join(rng.choices(signs, k=rng.randrange(1, 40))) for _ in range(500))]
    rows = [*enumerate(texts), (0, "same id"), (None, "no id"), (None, "no id")]
    found = token_counts.count_tokens(docs_of(spark, rows), model, limit=20).collect()
    plain = sentencepiece.SentencePieceProcessor(model_file=model)
    expected = [(i, len((t or "").encode()), len(plain.encode(t or ""))) for i, t in rows]
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == Counter(expected)
    assert all(r.over_limit == (r.n_tokens > 20) for r in found)
    assert token_counts.count_tokens(docs_of(spark, []), model).collect() == []


def test_rare_and_frequent_pre_tokens_count_alike(spark, model, monkeypatch):
    docs = docs_of(spark, list(enumerate(["to be or not to be", "to see, to be seen", "unheard-of words"] * 3)))
    expected = sorted(token_counts.count_tokens(docs, model).collect())
    for share in (0.05, 0.2, 2):
        monkeypatch.setattr(token_counts, "FREQUENT_SHARE", share)
        assert sorted(token_counts.count_tokens(docs, model).collect()) == expected


def plain_phrases(rows, least, best):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, known in counts.items():
        candidates = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            for part in {p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                longer[part] = max(longer[part], a)
        scored = []
        for p, a in candidates.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (known[p[:k]] + known[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def phrase_rows():
    rng = random.Random(2)
    words = ["The", "the", "of", "a", "ÉTÉ", "été", "x\x00", "new", "york", "city", "über", " ", "z'z"]
    rows = [(rng.choice(["en", "en", "en", None, "und", "fr"]), "".join(
        rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "?"]) for _ in range(rng.randrange(60)))) for _ in range(150)]
    return rows + [("en", "new york city hall")] * 40 + [("de", "ja ja ja ja ja")] * 9 + [("en", None), (None, ""), ("fr", " .,\n")]


@pytest.mark.parametrize("budget", [phrases.GROUP_POSITIONS, 400, 7])
def test_phrases_equal_a_plain_count_for_any_memory_budget(spark, budget, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 2000)
    rows = phrase_rows()
    docs = docs_of(spark, rows, "lang string, text string").drop("phrase").withColumn("word", F.lit(1))
    found = phrases.find_phrases(docs, least=5, best=25, budget=budget).collect()
    assert sorted(map(tuple, found)) == plain_phrases(rows, 5, 25)


def test_phrases_of_tables_without_any(spark):
    for rows in ([], [("en", None)], [("en", "only once here")]):
        assert phrases.find_phrases(spark.createDataFrame(rows, "lang string, text string")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 9_000_000_000_000_000, 9_000_000_000_000_001, 9_100_000_000_000_003
    words = spark.createDataFrame([("en", "b", l, 1), ("en", "c", r, 2)], "lang string, word string, uses bigint, id bigint")
    found = phrases.score_phrases(spark.createDataFrame([("en", [1, 2], a)], "lang string, phrase array<bigint>, uses bigint"), words).first()
    assert (found.l, found.r, found.score) == (l, r, 2_000_000 * a // (l + r))


def plain_search(docs, items, best=10):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(i, Counter(term.findall((t or "").translate(LOWER)))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n_docs, length = len(counted), sum(n for _, _, n in counted)
    holders, wanted, out = Counter(t for _, c, _ in counted for t in c), defaultdict(set), []
    for item, text in items:
        wanted[item].update(term.findall((text or "").translate(LOWER)))
    for item, terms in wanted.items():
        scores = []
        for i, c, n in counted:
            m = 100 - 90 + 90 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms & c.keys())
            if score:
                scores.append((-score, i is not None, i or 0))
        out += [(item, rank, i if known else None, -s) for rank, (s, known, i) in enumerate(sorted(scores)[:best], 1)]
    return out


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Été", "été", "ÉTÉ", "x_y", "A1"]
    odds = 1 / np.arange(1, len(words) + 1)
    docs = [(i, " ".join(rng.choices(words, odds, k=int(rng.paretovariate(0.7)) % 3000))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(None, docs[8][1]), (9, docs[9][1]), (700, None), (701, ""), (702, " ._"), (703, "w3 " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(25)]
    items += [(50, docs[7][1]), (51, "w3"), (52, None), (53, "unknown words"), (54, "w1 w1 W2"), (54, "w5"), (None, "w9, w10")]
    found = lexical_search.search_documents(docs_of(spark, docs), spark.createDataFrame(items, "item_id bigint, text string").withColumn("key", F.lit(1)))
    assert Counter(map(tuple, found.collect())) == Counter(plain_search(docs, items))


def test_search_of_empty_tables(spark):
    docs, none = docs_of(spark, [(1, "a b")]), docs_of(spark, [])
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical_search.search_documents(none, items).collect() == []
    assert lexical_search.search_documents(docs, items.limit(0)).collect() == []
    assert [tuple(r) for r in lexical_search.search_documents(docs, items).collect()] == plain_search([(1, "a b")], [(1, "a")])
