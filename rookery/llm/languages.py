"""Languages of texts by rank-order profiles.

Each language has a profile: the n-grams of one to three characters that its
examples use most, by rank.  A document's own most frequent n-grams are ranked
the same way, and the language whose profile puts them in the nearest order
(the least sum of out-of-place distances) is the prediction.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.toxicity import held_out
from rookery.operators.joins import checked_broadcast, materialize
from rookery.sources.tables import read_table

# Documents per language that teach its profile, at most.
EXAMPLES = 1_000
# N-grams in a profile, the languages' and the documents'.
PROFILE = 400
UNKNOWN = "und"
# Characters whose n-grams are counted at a time; longer texts add up.
_SLICE = 1_000_000
# Stands for "no third character"; no code point is as large.
_NONE = (1 << 21) - 1


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Per code point: 2 for a letter, 1 for a mark that belongs to one, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], dtype=np.uint8)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of the words of ``text``, as numbers in ascending order, and how often each occurs.

    Case doesn't count.  All but letters and their marks parts words, and the
    blanks around a word belong to its n-grams.  Empty without a letter.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype=np.uint32)
    kinds = _kinds()[points]
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not (kinds == 2).any():
        return grams, counts
    points = np.concatenate([[0], np.where(kinds > 0, points, 0), [0]]).astype(np.int64)
    points = np.append(points[(points > 0) | (np.roll(points, 1) > 0)], [0, 0])  # one blank after each word
    points = np.append(0, points)
    for at in range(0, len(points) - 2, _SLICE):
        end = min(at + _SLICE, len(points) - 2)
        one, two, three = points[at:end], points[at + 1:end + 1], points[at + 2:end + 2]
        first, pair = one << 42, (one << 42) + (two << 21)
        new, n = np.unique(np.concatenate([first[one > 0], pair[(one > 0) | (two > 0)] + _NONE, (pair + three)[two > 0]]),
                           return_counts=True)
        grams, place = np.unique(np.concatenate([grams, new]), return_inverse=True) if at else (new, None)
        counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64) if at else n
    return grams, counts


def learn_profiles(texts: DataFrame, per_language: int = EXAMPLES) -> dict[str, np.ndarray]:
    """Per language, its most frequent n-grams in falling order, from ``texts`` (doc_id, text, lang).

    At most ``per_language`` documents of a language count, chosen by a hash
    of their ids; rows without text or language teach nothing.
    """
    known = texts.where("text is not null and lang is not null and doc_id is not null")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = materialize(known.select("doc_id", "lang").withColumn("place", F.row_number().over(first))
                         .where(F.col("place") <= per_language).select("doc_id", "lang").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                grams, n = ngram_counts(text.as_py())
                yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                                      names=["lang", "gram", "n"])

    counts = (known.select("doc_id", "lang", "text").join(checked_broadcast(chosen), ["doc_id", "lang"])
              .select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:  # PROFILE rows per language
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, dtype=np.int64) for lang, grams in profiles.items()}


class RankOrder:
    """Finds the language whose profile is nearest to a text's own."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = sorted(profiles)
        self.grams = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
        # The rank of each n-gram in each profile; those it lacks are a profile's length away.
        self.ranks = np.full((len(self.names), len(self.grams) + 1), -1, dtype=np.int64)
        for i, name in enumerate(self.names):
            self.ranks[i, np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language, and how much nearer it is than the second: from 0 for a tie to 1."""
        grams, counts = ngram_counts(text)
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        own = grams[np.lexsort((grams, -counts))[:PROFILE]]
        place = np.searchsorted(self.grams, own)
        place[self.grams[np.minimum(place, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[:, place]
        distance = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(own)))).sum(axis=1) / (PROFILE * len(own))
        best, second = np.argsort(distance, kind="stable")[[0, min(1, len(distance) - 1)]]
        far = distance[second] if second != best else 1.0
        return self.names[best], float(1 - distance[best] / far) if far else 0.0


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Adds lang_pred and score (0 to 1) to every row of ``docs`` from the whole of its ``text``.

    A text that is null or has no letter gets ``und`` and 0, as do all without
    profiles.  Languages at equal distance go to the first by name.  Columns of
    the two names are replaced, all others stay; repeated rows are scored each.
    """
    order = RankOrder(profiles)

    def predict(texts: pa.Array) -> pa.Array:
        found = [order.nearest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          names=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(*kept, F.arrow_udf(predict, "lang_pred string, score double")("text").alias("_language"))
    return found.select(*kept, "_language.lang_pred", "_language.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the known ones."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out("doc_id")))
    found = identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
