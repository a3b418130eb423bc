"""Best documents against scoring every document.  The small texts are made up."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from rookery.llm import lexical_search
from rookery.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def all_scores(docs, queries):
    """The ten best of all documents with a common term, by the formula alone."""
    terms = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    terms = [(i, c, sum(c.values())) for i, c in terms if c]
    n_docs, n_terms = len(terms), sum(n for *_, n in terms)
    held = Counter(t for _, c, _ in terms for t in c)
    out = {}
    for item, text in queries:
        asked = Counter(TERM.findall((text or "").translate(LOWER)))
        scored = []
        for doc, c, n in terms:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, k in asked.items() if t in c)
            scored += [(-score, doc is None, doc)] if score > 0 else []
        for rank, (score, _, doc) in enumerate(sorted(scored)[:10], 1):
            out[item, rank] = doc, -score
    return out


def found(docs, queries, folder):
    rows = search_documents(docs, queries, folder).collect()
    out = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows}
    assert len(out) == len(rows)
    return out


def test_real_documents(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    assert found(docs, items, scratch + "/s") == all_scores([*map(tuple, docs.collect())], [*map(tuple, items.collect())])


@pytest.mark.parametrize("query_terms", [1_000_000, 3])
def test_ties_and_odd_rows(spark, scratch, monkeypatch, query_terms):
    # Small blocks of queries give the same as large ones.
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", query_terms)
    texts = [None, "", "?!", "Rare fish", "rare FISH", "the fish Été été", "the " * 40_000 + "fish"] + ["the plain text"] * 300 + ["rare rare fish the"] * 14
    docs = [(1000 - i, t, 1) for i, t in enumerate(texts)] + [(None, "rare fish", 1)]
    items = [(1, "RARE fish fish"), (2, None), (3, "the"), (4, "Été"), (5, "unheard of"), (6, "plain-text_the"), (None, "fish")]
    df = spark.createDataFrame(docs, "doc_id long, text string, score int")
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    want = all_scores([d[:2] for d in docs], items)
    assert found(df, asked, scratch + "/s") == want and {1, 3, 4, 6, None} == {i for i, _ in want}
    assert found(df.limit(0), asked, scratch + "/none") == found(df, asked.limit(0), scratch + "/unasked") == {}


def test_lists_held_one_after_the_other():
    # Made-up impacts; a list that ends adds nothing to the bound, and ties are read to their end.
    rng = np.random.default_rng(1)
    none = np.zeros(0, np.int64)
    for size in (30, 700):
        table = rng.integers(0, 4, size=(6, size)) * (rng.random((6, size)) < 0.4)
        best = none, none
        for part in np.array_split(np.arange(size), 3):
            term, doc = np.nonzero(table[:, part])
            lists = lexical_search.ImpactLists(part + 100, doc, term, table[:, part][term, doc])
            best = lists.best(np.array([0, 2, 5, 9]), np.array([1, 3, 1, 2]), 10, *best)
        scores = table[0] + 3 * table[2] + table[5]
        want = sorted((-s, i + 100) for i, s in enumerate(scores) if s)[:10]
        assert [*zip(-best[1], best[0])] == want
