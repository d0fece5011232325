"""Ranked search against a scan of all documents, on texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from joinkit.llm.ranked_search import PostingList, SearchSettings, rank_documents

RNG = random.Random(9)
WORDS = [f"w{int(RNG.paretovariate(0.6))}" for _ in range(400)] + ["Éa", "éa", "42", "x_y"]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranking(docs, items, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    want = {}
    for item_id, text in set(items):
        scored = []
        for doc_id, counts in held:
            m = 75 + 25 * counts.total() * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m))
                for t in terms(text) if t in counts
            )
            if score > 0:
                scored.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1):
            want[item_id, rank] = (doc_id, -score)
    return want


@pytest.mark.parametrize("settings", [SearchSettings(), SearchSettings(results=3, shard_bytes=2000, block=3, window=16, queries=2)])
def test_equals_a_scan_of_all_documents(spark, settings):
    docs = [(i * 37 % 601, " ".join(RNG.choices(WORDS, k=RNG.choice([1, 5, 30, 120])))) for i in range(600)]
    docs += [(1000, None), (1001, ""), (1002, " ,;"), (1003, docs[5][1]), (1004, docs[5][1]), docs[5], (1005, "w1 " * 50_000)]
    items = [(f"q{i}", docs[i * 11][1][:200]) for i in range(12)] + [("same", "w1 W1 w2"), ("same", "w1 W1 w2"), ("none", "absent"), ("null", None)]
    found = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS term", "2 AS score").repartition(5)
    asked = spark.createDataFrame(items, "item_id string, text string").selectExpr("*", "1 AS item", "2 AS doc_id")
    got = rank_documents(found, asked, settings)
    rows = got.collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows} == ranking(docs, items, settings.results)
    assert len(rows) == len({(r.item_id, r["rank"]) for r in rows})


def test_postings_unpack():
    docs = np.array([0, 3, 4, 900, 901, 5000, 70_000])
    packed = PostingList.pack(docs, np.arange(1, 8), np.full(70_001, 5), 2)
    for start in range(4):
        for stop in range(start + 1, 5):
            got, frequencies = packed.unpack(start, stop, 2)
            assert got.tolist() == docs[start * 2 : stop * 2].tolist() and frequencies.tolist() == list(range(start * 2 + 1, min(8, stop * 2 + 1)))


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "text")], "item_id bigint, text string")
    assert rank_documents(docs.filter("false"), items).count() == 0
    assert rank_documents(docs, items.filter("false")).count() == 0
    assert [tuple(r) for r in rank_documents(docs, items).collect()] == ranking_rows([(1, "some text")], [(1, "text")])


def ranking_rows(docs, items):
    return [(item_id, rank, *found) for (item_id, rank), found in ranking(docs, items, 20).items()]
