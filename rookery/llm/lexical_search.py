"""Ranked search for a set of queries over all documents, by term impacts.

Tasks keep their documents' terms in impact lists: per term, the documents in
falling order of what the term adds to their score.  A query reads the lists of
its terms from the top.  Each document met is looked up in all other lists
directly, which marks its places there as seen.  No document still unseen can
score more than the first unseen places of all lists together, so the search
ends once that sum is below the last of the best scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.jobs.common import union_all
from rookery.session import run_folder
from rookery.sources.tables import read_table

BEST = 10
# Different terms of the queries that are searched together; more queries take further passes.
QUERY_TERMS = 1_000_000
# Entries of the impact lists that a task holds at a time.
SHARD = 3_000_000
# Places read from each list at first; each further read is twice as long.
READ = 32
_NO_ID = (1 << 63) - 1
# ASCII letters in lower case and digits stay, other ASCII characters become blanks; UTF-8 bytes of all others stay.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes(range(256)).lower())


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or b"").translate(_TERM_BYTES).split()


def query_blocks(queries: DataFrame) -> Iterator[dict[int | None, Counter]]:
    """Terms per item_id, in blocks with about QUERY_TERMS different terms; several texts of one id count together."""
    block: dict[int | None, Counter] = {}
    terms: set[bytes] = set()
    for row in queries.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).distinct().orderBy("item_id").toLocalIterator():
        if len(terms) >= QUERY_TERMS and row.item_id not in block:
            yield block
            block, terms = {}, set()
        found = terms_of(row.text)
        block.setdefault(row.item_id, Counter()).update(found)
        terms.update(found)
    yield block


def write_term_counts(docs: DataFrame, numbers: dict[bytes, int], folder: str) -> None:
    """Writes doc_id, length (all terms), and number and occurrences of each query term, for documents with a term."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)  # bounded by QUERY_TERMS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = Counter(filter(known.__contains__, words))
                lengths.append(len(words))
                terms.append([known[t] for t in found])
                counts.append(list(found.values()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "length", "terms", "counts"])

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
     .mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")
     .where("length > 0").write.parquet(folder))


class ImpactLists:
    """Documents by term in falling order of impact, with direct access by term and document."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        by = np.lexsort((doc, -impact, term))
        self.ids, self.doc, self.impact = ids, doc[by], impact[by]
        keys = term[by] * len(ids) + self.doc
        self.place = np.argsort(keys)
        self.keys = np.append(keys[self.place], -1)
        self.terms, self.starts = np.unique(term[by], return_index=True)
        self.starts = np.append(self.starts, len(term))
        self.seen = np.zeros(len(term), bool)

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the given results and these documents; equal scores by ascending id."""
        held = np.isin(terms, self.terms)
        terms, times = terms[held], times[held]
        at = np.searchsorted(self.terms, terms)
        first, ends = self.starts[at], self.starts[at + 1]
        known = np.zeros(len(self.ids), bool)
        touched, read = [], READ
        while True:
            left = first < ends
            most = int((times[left] * self.impact[first[left]]).sum())
            if most <= 0 or len(scores) == k and most < scores[-1]:
                break
            docs = np.unique(np.concatenate([self.doc[a:min(a + read, b)] for a, b in zip(first[left], ends[left])]))
            docs = docs[~known[docs]]
            known[docs] = True
            keys = terms[:, None] * len(self.ids) + docs
            found = np.searchsorted(self.keys[:-1], keys)
            hit = self.keys[found] == keys
            places = self.place[found[hit]]
            self.seen[places] = True
            touched.append(places)
            parts = np.zeros(keys.shape, np.int64)
            parts[hit] = self.impact[places]
            score = times @ parts
            ids, scores = np.concatenate([ids, self.ids[docs[score > 0]]]), np.concatenate([scores, score[score > 0]])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            for i in np.flatnonzero(left):  # on to the first place not seen
                unseen = ~self.seen[first[i]:ends[i]]
                first[i] = first[i] + unseen.argmax() if unseen.any() else ends[i]
            read *= 2
        for places in touched:
            self.seen[places] = False
        return ids, scores


def search_block(docs: DataFrame, block: dict[int | None, Counter], folder: str, k: int) -> DataFrame:
    """item_id, doc_id and score: the best ``k`` documents of each part of ``docs`` for the queries of ``block``."""
    numbers = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
    write_term_counts(docs, numbers, folder)
    stored = docs.sparkSession.read.schema("doc_id long, length long, terms array<int>, counts array<long>").parquet(folder)
    n_docs, n_terms = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = np.zeros(len(numbers), dtype=np.int64)
    for row in stored.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():  # one row per query term
        held[row.term] = row["count"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
    asked = [(item, np.array([numbers[t] for t in terms], np.int64), np.array(list(terms.values()), np.int64)) for item, terms in block.items()]
    shared = docs.sparkSession.sparkContext.broadcast((weights, asked))

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[ImpactLists]:
        parts, size = [], 0
        for batch in batches:
            parts.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= SHARD:
                yield impact_lists(pa.Table.from_batches(parts))
                parts, size = [], 0
        if size:
            yield impact_lists(pa.Table.from_batches(parts))

    def impact_lists(rows: pa.Table) -> ImpactLists:
        rows = rows.combine_chunks()
        ids = rows["doc_id"].fill_null(_NO_ID).to_numpy()
        # Whole numbers of any size: length times count of documents can pass 64 bits.
        damping = np.array([100 - 75 + 75 * n * n_docs // n_terms for n in rows["length"].to_pylist()], dtype=np.int64)
        terms, counts = rows["terms"].combine_chunks(), rows["counts"].combine_chunks()
        doc = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
        term, tf = terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy()
        return ImpactLists(ids, doc, term, shared.value[0][term] * (1_000_000_000 * tf // (1000 * tf + 8 * damping[doc])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value[1]
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(asked)
        for part in lists(batches):
            found = [part.best(terms, times, k, *best) for (_, terms, times), best in zip(asked, found)]
        items = [item for (item, _, _), (ids, _) in zip(asked, found) for _ in ids]
        ids, scores = (np.concatenate([none, *(f[i] for f in found)]) for i in (0, 1))
        yield pa.record_batch([pa.array(items, pa.int64()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                              names=["item_id", "doc_id", "score"])

    return stored.mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, folder: str, k: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score: the ``k`` best documents for each item of ``queries``, or all that score above 0.

    ``docs`` needs doc_id and text, ``queries`` item_id and text; other columns
    are not read.  Null and empty texts have no terms: such documents don't
    count, such items find nothing.  Every row of ``docs`` is a document of its
    own, also with a repeated or null id; null ids rank last among equal scores.
    Term counts are stored below ``folder``.
    """
    found = union_all([search_block(docs, block, f"{folder}/{i}", k) for i, block in enumerate(query_blocks(queries))])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item, which show where a benchmark has leaked into the corpus."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), run_folder(spark, "search"))
