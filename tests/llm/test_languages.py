"""Languages on documents that were held out, n-grams against plain Python, and odd rows.  The small texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np

from rookery.llm import languages
from rookery.llm.languages import document_languages, identify_languages, learn_profiles, ngram_counts


def plain_ngrams(text):
    found = Counter()
    for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
        padded = f" {word} "
        found.update(word)
        found.update(padded[i:i + 2] for i in range(len(padded) - 1))
        found.update(padded[i:i + 3] for i in range(len(padded) - 2))
    return found


def test_ngrams_equal_plain_ones(monkeypatch):
    text = "Été, 12 naïve Straßen-käfer!!  日本語 a b c  ab" * 40
    grams, counts = ngram_counts(text)
    assert sorted(counts) == sorted(plain_ngrams(text).values()) and len(set(grams)) == len(grams)
    monkeypatch.setattr(languages, "_SLICE", 7)  # a long text is counted in slices that lose nothing
    again = ngram_counts(text)
    assert np.array_equal(grams, again[0]) and np.array_equal(counts, again[1])


def test_held_out_languages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    true = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).join(true, "doc_id").collect()
    assert len(rows) == true.count() and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang == r.lang_pred for r in rows if r.held_out]) > 0.98


def test_odd_rows(spark):
    texts = [("en", "the cat and the dog went to the house"), ("de", "der hund und die katze sind in dem haus"), (None, "the house and the dog"),
             ("en", None), ("de", ""), ("en", "12 345 !!"), (None, "und das haus der katze " * 50_000)]
    docs = spark.createDataFrame([(i, t, lang, 7) for i, (lang, t) in enumerate(texts)] + [(0, texts[0][1], "en", 7), (None, "the dog", "en", 7)],
                                 "doc_id long, text string, lang string, score int")
    profiles = learn_profiles(docs)
    assert set(profiles) == {"de", "en"}
    found = identify_languages(docs, profiles)
    got = {r.doc_id: r.lang_pred for r in found.collect()}
    assert found.count() == 9 and found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert got == {0: "en", 1: "de", 2: "en", 3: "und", 4: "und", 5: "und", 6: "de", None: "en"}
    assert learn_profiles(docs.limit(0)) == {}
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}
    assert identify_languages(docs.limit(0), profiles).count() == 0
