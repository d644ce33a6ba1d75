"""Ranked search equals scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from topiclake.llm import ranked_search
from topiclake.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(documents, items, k):
    counts = {i: Counter(terms(text)) for i, text in documents}
    n = sum(bool(c) for c in counts.values())
    total = sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = {}
    for item_id, text in items:
        scores = {}
        for i, c in counts.items():
            m = 75 + 25 * c.total() * n // total if total else 0
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            scores[i] = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        if best:
            out[item_id] = [(i, -s) for s, i in best]
    return out


@pytest.mark.parametrize("block", [40, 1_500_000])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(ranked_search, "OPENED", 3)
    rng = random.Random(block)
    vocabulary = ["".join(rng.choice("abcdéÉZ7") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    prose = lambda n: rng.choice([" ", ", ", "_"]).join(rng.choice(vocabulary) for _ in range(n))
    documents = [(i * 3, prose(rng.randint(1, 60))) for i in range(150)]
    documents += [(1000 - i, documents[4][1]) for i in range(40)]  # many equal scores
    documents += [(2000, None), (2001, ""), (2002, " ... "), (2003, prose(5000))]
    items = [(i, prose(rng.randint(1, 12))) for i in range(20)] + [(50, None), (51, "?"), (52, "unheard"), (53, documents[4][1])]
    docs = spark.createDataFrame([(*d, 1) for d in documents] + [(None, "a", 1)], "doc_id long, text string, score long").repartition(3)
    got = {}
    for r in search(docs, spark.createDataFrame([(*i, 7) for i in items], "item_id long, text string, doc_id long"), 7).orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    assert got == score_all(documents, items, 7)


def test_searching_nothing_or_for_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "word"), (2, 2, None)], "doc_id long, item_id long, text string")
    assert search(empty, some).count() == search(some, empty).count() == 0
    assert [tuple(r) for r in search(some, some).collect()] == [(1, 1, 1, 287 * (10**9 // (1000 + 12 * 100)))]
