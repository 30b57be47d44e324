"""Quality scores, source mixes, dialogue views and address rules."""

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.llm import chat, mixing, quality, url_rules
from shoplens.sources.tables import read_table


def test_quality_of_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = quality.learn_quality(docs, labels)
    judged = quality.score_quality(docs, model).where(quality.is_held_out()).join(labels, "doc_id")
    right = {r.quality: r.right for r in judged.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.98 and right[0] > 0.85
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "é" * 300_000)], "doc_id bigint, text string").selectExpr("*", "'x' as score")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_without_labels_of_both_classes_all_score_alike(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, "b text")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (None, 0), (3, None)], "doc_id bigint, quality int")
    assert quality.learn_quality(docs, labels) is None
    assert {(r.score, r.predicted) for r in quality.score_quality(docs, None).collect()} == {(0.5, 1)}


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, epochs=2):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        each = left / sum(weight[s] for s in free)
        full = {s for s in free if epochs * sizes[s] <= each * weight[s]}
        targets |= {s: epochs * sizes[s] for s in full} or {s: each * weight[s] for s in free}
        left, free = left - sum(epochs * sizes[s] for s in full), free - full if full else set()
    return targets


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i * 37 % 50), ["a", "b", "B", None, "", "é"][i * i % 6]) for i in range(300)]
    rows += [(900, None, "a"), (901, "x\u00a0y  z", "only"), (902, "", "empty"), (5, "w w", "a"), (5, "w w", "a"), (None, "null id", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "length(text) as n_chars", "1 as size", "2 as start")
    found = mixing.mix_sources(docs).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for _, text, source in rows:
        sizes[source] += len(re.findall(mixing.WORD, text or ""))
    for r in found:
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.source_size == sizes[r.source] and r.taken == r.copies * r.size + r.extra <= 2 * r.size
    assert targets == pytest.approx(plain_targets(sizes)) and len(found) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    mixed = mixing.mixed_documents(docs.where("doc_id > 5"))
    assert mixed.columns == docs.columns
    words = mixing.mix_sources(docs.where("doc_id > 5")).agg(F.sum("taken")).first()[0]
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == words
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_each_speaker_becomes_the_assistant(spark):
    # Made-up chat turns for this test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye"),
            (1, 4, None, "?"), (2, 0, "system", "alone"), (None, None, "ann", "lost"), (3, 200, "bob", "late"), (3, 0, "ann", "early")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "'x' as speaker", "1 as part")
    found = {(r.conv_id, r.speaker, r.part): r for r in chat.rotate_perspectives(turns).collect()}
    assert set(found) == {(1, "ann", 0), (1, "bob", 0), (None, "ann", -1), (3, "ann", 0), (3, "ann", 3), (3, "bob", 0), (3, "bob", 3)}
    ann = found[1, "ann", 0]
    assert ann.text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |end|><|end|>\n<|user bob|>\n<|end|>\n"
                        "<|assistant|>\nBye<|end|>\n<|assistant|>\nBye<|end|>\n<|user unknown|>\n?<|end|>\n")
    assert [ann.text[m.start:m.end] for m in ann.mask] == ["Hi < |end|><|end|>\n", "Bye<|end|>\n", "Bye<|end|>\n"]
    bob = found[1, "bob", 0]
    assert [bob.text[m.start:m.end] for m in bob.mask] == ["<|end|>\n"] and bob.turns == 6 and bob.learned == 8
    assert found[3, "ann", 3].mask == [] and chat.rotate_perspectives(turns.limit(0)).count() == 0


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), v == "block", h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_urls_are_judged_like_rule_by_rule(spark):
    urls = [None, "", "no scheme.org/", "http://example.org", "HTTP://WWW.Example.ORG/es/x?y", "https://example.org/en/12#a", "https://a.example.org/en/2",
            "http://notexample.org/es/", "http://x.com/fr/1", "http://x.com/de/1", "http://x.com?u=http://y.org/", "a://b://c.org/", "http://ÄB.org/é", "http://.org/", "http://x.com/de"]
    rows = [(i, u) for i, u in enumerate(urls)] + [(1, ""), (None, "http://x.com/de/")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string").selectExpr("*", "'x' as host", "'y' as rule", "'z' as html")
    found = url_rules.judge_urls(pages, url_rules.rule_table(spark)).collect()
    key = lambda r: str(tuple(r))
    assert sorted(map(tuple, found), key=key) == sorted([(i, *plain_verdict(u, url_rules.RULES)) for i, u in rows], key=key)
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark)).count() == 0
