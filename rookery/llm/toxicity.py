"""Toxicity by the nearest labelled examples.

Documents are TF-IDF vectors over terms that tell the labels apart: words and
their openings, which also catch a word with a new ending.  An inverted index
over the labelled examples finds the nearest ones by exact cosine: examples lie
in blocks, the largest weight of each term in each block bounds every score in
it, and blocks are read from the highest bound down until none can hold a
nearer example.  The neighbours vote by similarity, and the votes are set to
the share of toxic documents that votes like them have among the examples.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rookery.operators.joins import materialize
from rookery.sources.tables import read_table

# Labelled documents that the terms are chosen from and that serve as examples, at most.
EXAMPLES = 20_000
OPENINGS = (4, 5, 6)
# A term must be in so many toxic examples, and this many times as frequent there as in the others.
LEAST_FOUND, LEAST_LIFT = 3, 4
# Terms found in so many toxic examples weigh half of what certain ones do: rare ones count, but don't outweigh others.
HALF_SURE = 40
NEIGHBOURS = 15
BLOCK = 64
THRESHOLD = 0.3
_LETTERS = re.compile(r"[^\W\d_]+")
_MEMO = 300_000


def terms_of(token: str) -> set[str]:
    """Terms of a lower-case token: its words, and their openings with a star."""
    return {t for w in _LETTERS.findall(token) for t in [w, *(w[:n] + "*" for n in OPENINGS if len(w) > n)]}


def _copy_key(tokens: list[str]) -> int:
    """Alike for most near copies of a text: its smallest hash of four tokens in a row."""
    return min((hash(t) for t in zip(tokens, tokens[1:], tokens[2:], tokens[3:])), default=hash(tuple(tokens)))


def choose_terms(examples: DataFrame) -> tuple[dict[str, int], np.ndarray]:
    """All terms that are far more frequent in toxic examples, rare ones too, numbered, and how sure each is (0 to 1).

    ``examples`` holds text and toxic.  Documents that look like copies of one
    another count once, or the chance words of a much-copied text would pass.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found[toxic].update({"", *(t for w in set(text.split()) for t in terms_of(w))})
        names = list(found[True] | found[False])
        yield pa.record_batch([pa.array(names, pa.string()), *(pa.array([found[k][n] for n in names], pa.int64())
                                                               for k in (True, False))], names=["term", "toxic", "clean"])

    key = F.arrow_udf(lambda texts: pa.array([_copy_key(t.as_py().split()) for t in texts], pa.int64()), LongType())
    # Python's string hashes differ between workers unless the cluster fixes PYTHONHASHSEED, as Spark does.
    once = examples.withColumn("key", key("text")).dropDuplicates(["key", "toxic"]).select("text", "toxic")
    counts = once.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = materialize(counts)
    total = counts.where("term = ''").first()
    if total is None or not total.toxic:
        return {}, np.zeros(0)
    lift = (F.col("toxic") / total.toxic) / ((F.col("clean") + 1) / (total.clean + 1))
    best = (counts.where((F.col("term") != "") & (F.col("toxic") >= LEAST_FOUND) & (lift >= LEAST_LIFT))
            .orderBy(F.desc("toxic"), "term").collect())  # bounded by the examples' words
    found = np.array([r.toxic for r in best], dtype=float)
    return {r.term: i for i, r in enumerate(best)}, found / (found + HALF_SURE)


def term_counts(docs: DataFrame, terms: dict[str, int]) -> DataFrame:
    """doc_id, terms and counts: how often each chosen term occurs in the whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, list[int]] = {}
        for batch in batches:
            numbers, counts = [], []
            for text in batch.column("text"):
                tokens = (text.as_py() or "").lower().split()
                new = set(tokens).difference(memo)
                if len(memo) + len(new) > _MEMO:
                    memo, new = {}, set(tokens)
                for t in new:
                    memo[t] = [terms[x] for x in terms_of(t) if x in terms]
                found = Counter(n for t in tokens if memo[t] for n in memo[t])
                numbers.append(sorted(found))
                counts.append([found[n] for n in numbers[-1]])
            yield pa.record_batch([batch.column("doc_id"), pa.array(numbers, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, terms array<int>, counts array<int>")


class BlockMaxIndex:
    """Inverted index over sparse unit vectors, in blocks, with the largest weight per term and block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        # Examples with the same first terms share blocks, so that bounds are tight.
        self.order = np.array(sorted(range(len(vectors)), key=lambda i: vectors[i][0].tolist()), dtype=np.int64)
        place = np.repeat(np.arange(len(vectors)), [len(vectors[i][0]) for i in self.order])
        term = np.concatenate([vectors[i][0] for i in self.order] or [np.zeros(0, np.int64)]).astype(np.int64)
        weight = np.concatenate([vectors[i][1] for i in self.order] or [np.zeros(0)])
        by = np.lexsort((place, term))
        self.place, self.weight, term = place[by], weight[by], term[by]
        self.blocks = len(vectors) // BLOCK + 1
        # A cell is a term's entries in one block; most terms are in few blocks.
        cells, starts = np.unique(term * self.blocks + self.place // BLOCK, return_index=True)
        self.block, self.starts = cells % self.blocks, np.append(starts, len(term))
        self.most = np.maximum.reduceat(self.weight, starts) if len(starts) else np.zeros(0)
        self.first = np.searchsorted(cells, np.arange(n_terms + 1) * self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` vectors with the highest cosine above 0, exactly, and their cosines; ties go to the first."""
        cells = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in terms] or [np.zeros(0, np.int64)])
        weights = np.repeat(weights, self.first[terms + 1] - self.first[terms])
        by = np.argsort(self.block[cells], kind="stable")
        cells, weights = cells[by], weights[by]
        bounds = np.bincount(self.block[cells], weights * self.most[cells], minlength=self.blocks)
        edges = np.searchsorted(self.block[cells], np.arange(self.blocks + 1))
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(scores) == k and bounds[block] < scores[-1] - 1e-12:
                break
            score = np.zeros(BLOCK)
            for c, w in zip(cells[edges[block]:edges[block + 1]], weights[edges[block]:edges[block + 1]]):
                a, b = self.starts[c], self.starts[c + 1]
                score[self.place[a:b] - block * BLOCK] += w * self.weight[a:b]
            hit = np.flatnonzero(score)
            hit = hit[self.order[block * BLOCK + hit] != without]
            ids, scores = np.concatenate([ids, self.order[block * BLOCK + hit]]), np.concatenate([scores, score[hit]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def rising_shares(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes, and the share of toxic examples at each, pooled where it would fall; ends of each pool."""
    pools: list[list[float]] = []  # toxic, all, lowest and highest vote
    for vote in np.unique(votes):
        at = votes == vote
        pools.append([toxic[at].sum(), at.sum(), vote, vote])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            t, n, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + t, pools[-1][1] + n, pools[-1][2], high]
    if not pools:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return (np.array([v for p in pools for v in p[2:]]),
            np.array([(p[0] + 0.1) / (p[1] + 0.2) for p in pools for _ in range(2)]))


class NeighbourVotes:
    """Scores term counts by their nearest examples."""

    def __init__(self, ids: list[int], toxic: list[bool], counts: list[tuple[list[int], list[int]]], idf: np.ndarray):
        self.idf, self.ids, self.toxic = idf, np.array(ids, dtype=np.int64), np.array(toxic, dtype=float)
        vectors = [self.vector(*c) for c in counts]
        self.index = BlockMaxIndex(vectors, len(idf))
        met = [i for i, v in enumerate(vectors) if len(v[0])]
        unmet = np.delete(self.toxic, met)
        self.base = (unmet.sum() + 0.5) / (len(unmet) + 1) if len(unmet) else 0.5
        # Calibration: the rising step curve that fits each example's vote without itself best.
        votes = np.array([self.vote(*self.index.nearest(*vectors[i], NEIGHBOURS, without=i)) for i in met])
        self.votes, self.shares = rising_shares(votes, self.toxic[met])

    def vector(self, terms: list[int], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array(terms, dtype=np.int64)
        weights = (1 + np.log(np.array(counts, dtype=float))) * self.idf[terms]
        return terms, weights / (np.linalg.norm(weights) or 1)

    def vote(self, near: np.ndarray, cosine: np.ndarray) -> float:
        return float((cosine * self.toxic[near]).sum() / cosine.sum()) if len(near) else 0.0

    def score(self, terms: list[int], counts: list[int]) -> tuple[float, list[dict]]:
        """Share of toxic documents among those like this one, and the neighbours that say so."""
        if not terms:
            return self.base, []
        near, cosine = self.index.nearest(*self.vector(terms, counts), NEIGHBOURS)
        if not len(near):
            return self.base, []
        evidence = [{"doc_id": int(self.ids[i]), "toxic": bool(self.toxic[i]), "cosine": float(c)}
                    for i, c in zip(near[:3], cosine)]
        return float(np.interp(self.vote(near, cosine), self.votes, self.shares)), evidence


def toxicity_scores(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from THRESHOLD on) and evidence for every row of ``docs``.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0/1; null rows
    are left out); other columns are not read.  At most ``examples`` labelled
    documents, chosen by a hash of their ids, teach the terms and serve as
    neighbours; term weights count all documents.  Documents without any
    chosen term, null and empty texts among them, get the share of toxic ones
    among such examples.  Without labels all scores are 0.5 of nothing known,
    which is above the threshold: give labels of both kinds.
    """
    spark = docs.sparkSession
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    chosen = materialize(chosen.select("doc_id", (F.col("toxic") > 0).alias("toxic")))  # bounded by ``examples``
    texts = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text")).join(F.broadcast(chosen), "doc_id")
    terms, sure = choose_terms(texts.select("text", "toxic"))

    counts = materialize(term_counts(docs, terms))
    n_docs = counts.count()
    idf = np.full(len(terms), np.log(1 + n_docs))
    for r in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per chosen term
        idf[r.term] = np.log(1 + n_docs / r["count"])
    weights = idf * sure
    known = counts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    votes = spark.sparkContext.broadcast(
        NeighbourVotes([r.doc_id for r in known], [r.toxic for r in known], [(r.terms, r.counts) for r in known], weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.bool_()), ("cosine", pa.float64())]))
        for batch in batches:
            rows = [votes.value.score(t, c) for t, c in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist())]
            scores = np.array([r[0] for r in rows])
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32)),
                                   pa.array([r[1] for r in rows], evidence)], names=["doc_id", "score", "predicted", "evidence"])

    return counts.mapInArrow(score, "doc_id long, score double, predicted int, "
                                    "evidence array<struct<doc_id: long, toxic: boolean, cosine: double>>")


def held_out(doc_id: str) -> Column:
    """True for the quarter of documents whose labels are kept for tests."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "evidence")
