"""The mix against targets worked out by repeated sharing, and the words that documents keep.  Texts are made up."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from rookery.llm.mixing import mix_documents, mix_pieces, mix_report, source_targets, word_sizes


def rows():
    out = [(i, " ".join(f"w{i}x{j}" for j in range(i % 97 * 11)), ["b", "a", "c", None, "b", "b"][i % 6]) for i in range(600)]
    return out + [(600, "tiny source", "z"), (601, None, "a"), (602, "", "empty"), (603, "long\n" * 30_000, "d"), (604, " \t", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), "doc_id long, text string, source string")


def by_sharing(sizes):
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_targets_sizes_and_words_taken(spark, docs):
    sizes = defaultdict(int)
    for _, text, source in rows():
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = by_sharing(sizes)
    got = mix_report(docs).collect()
    source = {i: s for i, _, s in rows()}
    taken = defaultdict(int)
    assert len(got) == len(rows())
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(want[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_report(docs).collect()))


def test_mixed_texts_hold_the_words_taken(docs):
    report = {r.doc_id: r for r in mix_report(docs).collect()}
    text, words = {i: t for i, t, _ in rows()}, defaultdict(int)
    for r in mix_documents(docs).collect():
        found = r.text.split()
        words[r.doc_id] += len(found)
        if len(found) == report[r.doc_id].size:
            assert r.text == text[r.doc_id]
    assert words == {i: r.taken for i, r in report.items() if r.taken}


def test_rows_without_id_and_columns_of_any_name(spark):
    # Made-up rows: two documents without id, one id twice, and columns named like those used inside.
    texts = [(None, "a1 a2 a3"), (None, "b1 b2 b3 b4"), (7, "c1 c2"), (7, "d1 d2 d3")]
    df = spark.createDataFrame([(i, t, "s", 0, n, "w", "x") for n, (i, t) in enumerate(texts)],
                               "doc_id long, text string, source string, n_chars int, size int, words string, _row string")
    mixed = mix_documents(df)
    assert mixed.columns == df.columns
    assert sorted((r.text, r["size"], r.n_chars) for r in mixed.collect()) == sorted((t, n, len(t)) for n, (_, t) in enumerate(texts))
    report = mix_report(df).collect()
    assert sum(r.taken for r in report) == 12 and all(r.shards == [0] for r in report)


def test_shards_get_all_sources_and_nothing_comes_of_nothing(docs):
    sized = word_sizes(docs)
    shards = mix_pieces(sized, source_targets(sized), block=8).groupBy("shard").agg({"source": "count", "words": "sum"}).collect()
    assert len(shards) > 1
    sizes = [r["sum(words)"] for r in shards]
    assert max(sizes) < 1.5 * min(sizes)
    assert mix_report(docs.limit(0)).count() == 0 and mix_documents(docs.limit(0)).count() == 0
