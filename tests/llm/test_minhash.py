"""Near duplicates against all pairs of word sets.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import rookery.llm.minhash as minhash
from rookery.llm.minhash import near_duplicates, shingle_set, signature


def true_components(texts: dict, percent: int = 85) -> tuple[dict, dict]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    label, ids = {}, sorted(texts)
    for root in ids:
        todo = [] if root in label else [root]
        while todo:
            i = todo.pop()
            if i not in label:
                label[i] = root
                todo += [j for j in ids if j not in label and sets[i]
                         and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    return label, {i: len(s) for i, s in sets.items()}


def family(n, words, seed, most):
    """A text and copies of it with up to ``most`` words changed."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(words)]
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randrange(most + 1)):
            copy[rng.randrange(words)] = f"x{rng.randrange(10 ** 6)}"
        yield " ".join(copy)


def test_components_equal_those_of_all_pairs(spark, monkeypatch):
    texts = [*family(150, 150, 1, 8), *family(30, 60, 2, 2), *family(60, 8, 3, 1), *family(4, 5000, 4, 60)]
    texts += [None, "", "  \n", "one", "ONE", "one two", "É x y z v w", "é x y z v w", *["same text of seven words it is"] * 40]
    random.Random(5).shuffle(texts)
    monkeypatch.setattr(minhash, "BLOCK", 40)
    df = spark.createDataFrame([(i * 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, band string")
    want, sizes = true_components({i * 7: t for i, t in enumerate(texts)})
    got = near_duplicates(df).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == sizes and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_rows_without_id_and_repeated_rows(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b"), (4, "A  b")], "doc_id long, text string")
    got = sorted(near_duplicates(df).collect(), key=str)
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)] * 2
    assert [r.component_id for r in got if r.doc_id] == [3, 3, 3]
    assert near_duplicates(df.limit(0)).count() == 0


def test_signatures_estimate_the_overlap():
    text = " ".join(next(family(1, 2000, 6, 0)).split())
    other = text[: len(text) // 2]
    a, b = shingle_set(text), shingle_set(other)
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs((signature(a) == signature(b)).mean() - true) < 0.2


@pytest.mark.parametrize("percent", [85, 80])
def test_real_documents(spark, data_root, percent):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    want, _ = true_components({r.doc_id: r.text for r in docs.collect()}, percent)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, percent).collect()} == want
