"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from txnrisk.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in x) for x in TERM.findall(text or "")]


def every_score(docs, items, top):
    words = {d: terms(t) for d, t in docs if terms(t)}
    total, length = len(words), sum(map(len, words.values()))
    holders = Counter(w for x in words.values() for w in set(x))
    out = {}
    for item in {i for i, _ in items}:
        own = {w for i, t in items if i == item for w in terms(t)}
        scores = []
        for d, x in words.items():
            m, times = 50 + 50 * len(x) * total // length, Counter(x)
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[w] + 1)))
                                * (10**9 * times[w] // (1000 * times[w] + 20 * m)) for w in own if times[w]), d))
        out |= {(item, k + 1): (d, -s) for k, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:top])}
    return out


@pytest.fixture(scope="module")
def tables():
    """Made-up texts in which few words are common and most are rare."""
    draw = random.Random(2)
    words = [f"W{k}é" if k % 7 == 0 else f"w{k}" for k in range(300)]
    text = lambda n: " ".join(draw.choices(words, [1 / (k + 1) for k in range(300)], k=n))
    docs = [(i, text(draw.randint(1, 120))) for i in range(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "?!\n"), (2003, text(20_000))]
    items = [(i, text(draw.randint(1, 30))) for i in range(25)]
    return docs, [*items, (30, None), (31, "unheard"), (32, "-"), (33, docs[5][1]), (3, "w7 w8"), (34, "w0")]


@pytest.mark.parametrize("queries", [2000, 9])
def test_ranks_equal_scoring_every_document(spark, tables, monkeypatch, queries):
    docs, items = tables
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", queries)
    found = ranked_search.rank_documents(
        spark.createDataFrame([(*x, 0, 0.5) for x in docs], "doc_id long, text string, rank int, score double").repartition(3),
        spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, doc_id long"), 10)
    assert {(r["item_id"], r["rank"]): (r.doc_id, r.score) for r in found.collect()} == every_score(docs, items, 10)


def test_reading_stops_before_the_lists_end(monkeypatch):
    rng = np.random.default_rng(1)
    doc, term = np.repeat(np.arange(5000), 3), np.tile(np.arange(3), 5000)
    impact = np.sort(rng.pareto(1.5, 5000) * 1000).astype(np.int64)[::-1].repeat(3)
    lists = ranked_search.ImpactLists.build(doc, term, impact, 5000, 3)
    touched = []
    index = ranked_search.ragged.ragged_index
    monkeypatch.setattr(ranked_search.ragged, "ragged_index", lambda a, n: touched.append(int(n.sum())) or index(a, n))
    found, scores = lists.best(np.arange(3), 10, 0)
    assert sorted(scores, reverse=True)[:10] == (3 * impact[::3][:10]).tolist()
    assert sum(touched) < 1000


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
