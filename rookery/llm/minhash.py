"""Near-duplicate documents by circulant MinHash, every link confirmed on full shingle sets.

Signatures need two permutations only: the first scatters the shingles, the
second, shifted by one place for each coordinate, ranks them.  Documents that
agree on a band of coordinates are candidates.

A group of thousands of near copies must neither be written out as pairs nor
be judged by one of its members alone, as two copies can be alike without being
like a third.  So each candidate is compared once with the hub of its bucket,
the smallest id there, and keeps only the shingles in which the two differ.
From these differences the exact overlap of any two candidates of a hub
follows; they are compared in blocks of bounded size, and each block reports
the clusters it finds, one row per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators.graph import bipartite_components
from rookery.operators.joins import checked_broadcast, materialize
from rookery.sources.tables import read_table

WORDS = 5
# Of the pairs with 80 % in common, one in 3,000 agrees on no band.
BANDS, ROWS = 20, 5
# Two documents are linked if so much of their union is common, unless the caller says otherwise.
PERCENT_LINKED = 85
# Candidates of one hub that are compared in one block.
BLOCK = 2_000
_SIGNED = "doc_id long, n_shingles long, set_key binary, bands array<long>"


def _mix64(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers that scatters them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the runs of WORDS words; fewer words are one run, none give none.

    Words end at ASCII white space, and only A-Z are lower-cased.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    # Spark's workers all hash strings alike.
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    width = min(WORDS, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        runs = _mix64(runs + hashes[i:i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """BANDS * ROWS coordinates of a set that isn't empty."""
    scattered = (_mix64(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(scattered), 1000):
        x = scattered[None, start:start + 1000] + shifts
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):  # the ranking permutation
            x ^= x >> np.uint32(shift)
            x *= np.uint32(factor)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    odd = np.arange(1, 2 * ROWS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        sizes, keys, bands = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            if not len(shingles):
                keys.append(None)
                bands.append([])
                continue
            keys.append(np.array([shingles.sum(), _mix64(shingles).sum()]).tobytes())
            rows = signature(shingles).reshape(BANDS, ROWS).astype(np.uint64)
            rows = _mix64(_mix64(rows + odd).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
            bands.append(rows.view(np.int64))
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                               pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_key", "bands"])


def _differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each candidate's set differs from its hub's."""
    last, hub = None, None
    for batch in batches:
        columns: list[list] = [[], [], [], []]
        for hub_text, text in zip(batch.column("hub_text"), batch.column("text")):
            if (now := hub_text.as_py()) != last:
                last, hub = now, shingle_set(now)
            own = shingle_set(text.as_py())
            differ = np.setxor1d(hub, own, assume_unique=True)
            removed = (len(differ) + len(hub) - len(own)) // 2
            for column, value in zip(columns, (len(hub), len(own), removed, differ.tobytes())):
                column.append(value)
        yield pa.record_batch([batch.column("hub"), batch.column("doc_id"),
                               *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()]))],
                              names=["hub", "doc_id", "hub_size", "size", "removed", "differ"])


def clusters(hub_size: int, size: np.ndarray, removed: np.ndarray, differ: list[np.ndarray], percent: int) -> np.ndarray:
    """Cluster number of each set, linked directly or through others; sets are given by their difference from a hub."""
    owner = np.repeat(np.arange(len(size)), [len(d) for d in differ])
    element, number = np.unique(np.concatenate(differ), return_inverse=True)
    by = np.argsort(number, kind="stable")
    owner_by, starts = owner[by], np.searchsorted(number[by], np.arange(len(element) + 1))
    first = np.concatenate([[0], np.cumsum([len(d) for d in differ])])
    label, open_ = np.full(len(size), -1), np.ones(len(size), dtype=bool)
    for root in range(len(size)):
        if not open_[root]:
            continue
        open_[root], label[root], todo = False, root, [root]
        while todo and open_.any():
            i = todo.pop()
            own = number[first[i]:first[i + 1]]
            shared = np.concatenate([owner_by[starts[e]:starts[e + 1]] for e in own] or [np.zeros(0, dtype=np.int64)])
            common = hub_size - removed[i] - removed + np.bincount(shared, minlength=len(size))
            linked = np.flatnonzero(open_ & ((100 + percent) * common >= percent * (size[i] + size)))
            open_[linked], label[linked] = False, root
            todo += linked.tolist()
    return label


def _cluster(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Clusters of each run of rows with one hub and block; the hub takes part."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (hub, one, two), group in groupby(rows, key=lambda r: r[:3]):
        _, _, _, ids, hub_size, size, removed, differ = zip(*group)
        label = clusters(hub_size[0], np.array([hub_size[0], *size]), np.array([0, *removed]),
                         [np.zeros(0, dtype=np.uint64), *(np.frombuffer(d, dtype=np.uint64) for d in differ)], percent)
        several = np.bincount(label)[label] > 1
        if several.any():
            ids = np.array([hub, *ids])[several]
            yield pa.record_batch([pa.array(ids), pa.array([f"{hub}/{one}/{two}/{n}" for n in label[several]])],
                                  names=["doc_id", "cluster"])


def near_duplicates(docs: DataFrame, percent: int = PERCENT_LINKED) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest id reachable by links) and kept, for every row of ``docs``.

    Two documents are linked if at least ``percent`` of their shingles' union is
    common; from 80 on, hardly any link is missed.  Needs doc_id and text; other
    columns are left out.  Null texts and texts without words have no shingles and link with nothing.  Rows with equal sets
    are linked, repeated rows too.  A row without id takes part in no link and
    is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = materialize(docs.mapInArrow(_sign, _SIGNED))
    sets = materialize(signed.where("doc_id is not null and n_shingles > 0").groupBy("set_key")
                       .agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands")))
    banded = sets.select("first", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("first").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    pairs = materialize(banded.join(hubs, "band").where("first != hub").select("hub", F.col("first").alias("doc_id")).distinct())

    needed = pairs.select("doc_id").union(pairs.select("hub")).distinct()
    texts = docs.join(checked_broadcast(needed), "doc_id").dropDuplicates(["doc_id"])
    texts = materialize(texts)
    both = (pairs.join(texts, "doc_id")
            .join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")), "hub"))
    differing = materialize(both.select("hub", "doc_id", "hub_text", "text").mapInArrow(
        _differ, "hub long, doc_id long, hub_size long, size long, removed long, differ binary"))

    blocks = differing.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = differing.join(blocks, "hub").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("hub", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                         "doc_id", "hub_size", "size", "removed", "differ")
    key = ["hub", "one", "two"]
    linked = dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(
        lambda batches: _cluster(batches, percent), "doc_id long, cluster string")
    components = bipartite_components(linked, "doc_id", "cluster").withColumnRenamed("doc_id", "first")

    labels = sets.select("set_key", "first").join(components, "first", "left").select(
        "set_key", F.coalesce("component", "first").alias("component"))
    out = signed.join(labels, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents; one document of each is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"), PERCENT_LINKED)
