"""Exact neighbours against brute force, and accuracy on labels that were held out.  All vectors are made up."""

from __future__ import annotations

import os

import numpy as np

from rookery.llm.toxicity import BlockMaxIndex, document_toxicity, toxicity_scores


def test_nearest_equals_brute_force():
    rng = np.random.default_rng(3)
    dense = rng.random((700, 30)) * (rng.random((700, 30)) < 0.1)
    dense[100:130] = dense[100]
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    vectors = [(np.flatnonzero(v), v[v > 0]) for v in dense]
    index = BlockMaxIndex(vectors, 30)
    for i in range(0, 700, 7):
        if len(vectors[i][0]):
            ids, cosines = index.nearest(*vectors[i], 10, without=i)
            want = np.delete(dense @ dense[i], i)
            want = np.sort(want[want > 0])[::-1][:10]
            assert np.allclose(cosines, want) and np.allclose(dense[ids] @ dense[i], cosines)


def test_held_out_labels_are_predicted(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    toxic, clean = [r.score for r in got if r.toxic], [r.score for r in got if not r.toxic]
    toxic, clean = np.array(toxic), np.array(clean)
    # About one toxic label in twenty here is on a text without any telling word.
    assert len(toxic) > 50 and np.mean(toxic >= 0.3) > 0.85 and np.mean(clean >= 0.3) < 0.03
    assert np.mean([(t > clean).mean() + (t == clean).mean() / 2 for t in toxic]) > 0.94


def test_a_rare_insult_counts(spark):
    # Made-up texts: 300 toxic examples share one insult, three others have a rare one of their own.
    texts = [f"you vile person{i}" for i in range(300)] + [f"what a snollygoster said{i}" for i in range(4)] + [f"a fine day{i}" for i in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 304)) for i in range(len(texts)) if i != 303], "doc_id long, toxic int")
    got = toxicity_scores(docs, labels).where("doc_id in (303, 1000)").orderBy("doc_id").collect()
    assert got[0].predicted == 1 and {e.doc_id for e in got[0].evidence} <= {300, 301, 302} and got[0].evidence
    assert got[1].predicted == 0


def test_odd_rows_get_scores(spark):
    texts = [t for n in range(20) for t in (f"you vile rotter number{n}", f"a fine day number{n}", None, "", "vile vile")]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 5 in (0, 4)), None) for i in range(0, 100, 3)] + [(1, None, None)], "doc_id long, toxic int, x int")
    got = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    assert len(got) == 100 and all(0 <= r.score <= 1 for r in got.values())
    assert got[5].predicted == got[14].predicted == 1 and got[5].evidence and not any(got[i].predicted for i in (6, 7, 8))
    assert toxicity_scores(docs, labels.limit(0)).count() == 100 and toxicity_scores(docs.limit(0), labels).count() == 0
