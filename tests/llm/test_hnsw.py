"""Vector links against all pairs.  The vectors of the odd rows are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

from rookery.llm.hnsw import BEAM, WIDEST_BEAM, Layer, audited, linked, near_duplicate_vectors, probed, unit


def true_links(ids, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = {}
    for root in np.argsort(ids):
        todo = [] if root in label else [root]
        while todo:
            i = todo.pop()
            if i not in label:
                label[i] = ids[root]
                todo += [j for j in np.flatnonzero(near[i]) if j not in label]
    return {ids[i]: (int(near[i].sum()) - 1, label[i]) for i in range(len(ids))}


def agreement(df, want):
    got = {r.vec_id: (r.n_links, r.component_id) for r in df.collect()}
    assert set(got) == set(want) and all(got[i][0] <= want[i][0] for i in want)
    found, true = sum(n for n, _ in got.values()), sum(n for n, _ in want.values())
    return found / true if true else 1.0, np.mean([got[i][1] == want[i][1] for i in want])


@pytest.mark.parametrize("each", [40, 100])  # 4,000 vectors enter through a scanned layer, 10,000 through a graph
def test_graph_search_finds_nearest(each):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(100, 32))
    v = np.repeat(centres, each, axis=0) + 0.1 * rng.normal(size=(100 * each, 32))
    v = rng.permutation((v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32))
    ids, _ = Layer(v).search(v[:300], 48)
    true = np.argsort(-(v[:300] @ v.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(ids, true)]) > 0.97


@pytest.mark.parametrize("reached", [0, 2000])
def test_links_of_small_groups_count_beside_a_large_one(reached):
    # Made-up vectors: a third in one group, the others in pairs; the graph's search reaches the large group only.
    rng = np.random.default_rng(4)
    pairs = np.repeat(rng.normal(size=(2000, 32)), 2, axis=0)
    v = unit(np.vstack([np.tile(rng.normal(size=32), (2000, 1)), pairs]) + 0.01 * rng.normal(size=(6000, 32)))

    class Partly(Layer):
        def search(self, queries, beam):
            cosines = queries @ self.vectors[:reached].T
            ids = np.argsort(-cosines, axis=1)[:, :beam]
            return ids, np.take_along_axis(cosines, ids, 1)

    layer = Partly.__new__(Partly)
    layer.vectors, layer.size = v.astype(np.float32), len(v)
    asked = np.arange(0, 6000, 10)
    found = audited(layer, v, v[asked], asked, BEAM)
    assert all(set(f) == set(np.flatnonzero(v @ v[q] >= 0.95)) for q, f in zip(asked, found))


@pytest.mark.parametrize("dim", [32, 128])
def test_graph_answers_where_links_are_rare(dim):
    # Made-up vectors: one in a hundred has a near copy.
    rng = np.random.default_rng(6)
    v = rng.normal(size=(10000, dim))
    v[-100:] = v[:100] + 0.2 * rng.normal(size=(100, dim))
    v = unit(v)
    layer = Layer(v.astype(np.float32))
    beam = probed(layer, v)
    assert beam <= WIDEST_BEAM  # the shard is not scanned
    asked = np.r_[0:100, 9900:10000]
    true = [np.flatnonzero(v @ v[q] >= 0.95) for q in asked]
    assert sum(map(len, true)) > 350
    for found in (linked(layer, v, v[asked], beam), audited(layer, v, v[asked], asked, beam)):
        assert np.mean([set(f) == set(t) for f, t in zip(found, true)]) >= 0.99


def test_probes_fail_where_the_graph_misses():
    v = unit(np.random.default_rng(7).normal(size=(3000, 16)))
    layer = Layer(v.astype(np.float32))
    layer.links[:] = -1
    assert probed(layer, v) > WIDEST_BEAM


def test_real_vectors(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = df.collect()
    recall, same = agreement(near_duplicate_vectors(df), true_links([r.vec_id for r in rows], np.array([r.embedding for r in rows], dtype=float)))
    assert recall > 0.98 and same > 0.98


def test_large_groups_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=16)
    v = np.vstack([np.tile(base, (300, 1)), base + 0.03 * rng.normal(size=(700, 16)), 2 * base[None], rng.normal(size=(500, 16))]).astype(np.float32)
    rows = [(i * 2, x.tolist(), 1) for i, x in enumerate(v)]
    odd = [(9001, None, 1), (9003, [0.0] * 16, 1), (9005, [float("nan")] + [1.0] * 15, 1), (9007, [None] + [1.0] * 15, 1), (9009, [], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, shard int")
    want = true_links([r[0] for r in rows], v.astype(float)) | {i: (0, i) for i, _, _ in odd}
    recall, same = agreement(near_duplicate_vectors(df), want)
    assert recall > 0.99 and same > 0.99
    assert near_duplicate_vectors(df.limit(0)).count() == 0
