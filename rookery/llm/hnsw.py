"""Near-duplicate embeddings by hierarchical navigable small-world graphs.

The vectors are dealt into shards, and each shard gets a graph.  All vectors
are looked up in every shard by beam search, block by block.  Beams are widened
until they find known neighbours of a sample of the shard, and the true links of
a sample of each block; if no beam gets there, the block scans the shard, as do
lookups with more neighbours than a beam holds.  Links are confirmed by cosine
in double precision and leave a task only as counts and clusters, never as pairs.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators.graph import bipartite_components
from rookery.operators.joins import materialize
from rookery.sources.tables import read_table

COSINE = 0.95
# At least so many shards; more where one would hold over SHARD vectors.
SHARDS, SHARD = 4, 50_000
QUERIES = 2_048
LINKS, BUILD_BEAM, BEAM, WIDEST_BEAM = 24, 48, 48, 192
RECALL = 0.99
# Vectors of a shard that are asked for as a test, and queries of a block whose links are checked.
PROBES, AUDITED = 128, 16
# Queries that search the graph or scan the shard together; more of them fall out of the processor's cache.
SEARCHED, SCANNED = 256, 64
# Blocks that are looked up in one copy of a graph.
TOGETHER = 16
# Vectors of a layer for each one in the layer above; a layer this small is scanned.
FAN_OUT, TOP_LAYER = 16, 256
_SLACK = 1e-4  # single-precision cosines are looked at again from COSINE - _SLACK on


class Layer:
    """Navigable graph over unit vectors; the layer above holds every FAN_OUT-th of them."""

    def __init__(self, vectors: np.ndarray, stored: list[np.ndarray] | None = None):
        """Builds the graph, or takes the links of each layer that :meth:`stored` gave."""
        # Searches enter through the layer above, so all of its vectors are linked first.
        self.vectors, self.size = vectors, min(len(vectors), max(TOP_LAYER, len(vectors) // FAN_OUT))
        large = len(vectors) > TOP_LAYER
        self.above = Layer(vectors[:len(vectors) // FAN_OUT], stored and stored[1:]) if large else None
        if self.above is None:
            return
        if stored:
            self.links, self.size = stored[0], len(vectors)
            return
        self.links = np.full((len(vectors), LINKS), -1, dtype=np.int32)
        first = np.arange(self.size)
        self.connect(first, *self.scan(vectors[:self.size], BUILD_BEAM + 1))
        while self.size < len(vectors):
            new = np.arange(self.size, min(len(vectors), self.size + min(self.size, 512)))
            found, cosines = self.search(vectors[new], BUILD_BEAM)
            among = vectors[new] @ vectors[new].T
            near = np.argsort(-among, axis=1)[:, :LINKS + 1]
            self.size += len(new)
            self.connect(new, np.hstack([found, new[near]]), np.hstack([cosines, np.take_along_axis(among, near, 1)]))

    def stored(self) -> list[np.ndarray]:
        return [self.links, *self.above.stored()] if self.above else []

    def scan(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        cosines = queries @ self.vectors[:self.size].T
        ids = np.argsort(-cosines, axis=1)[:, :k]
        return ids, np.take_along_axis(cosines, ids, 1)

    def choose(self, points: np.ndarray, ids: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """LINKS candidates for each point: first those nearer to it than to any chosen one, then the nearest others."""
        cosines = np.where((ids < 0) | (ids == points[:, None]), -np.inf, cosines)
        order = np.argsort(-cosines, axis=1)
        ids, cosines = np.take_along_axis(ids, order, 1), np.take_along_axis(cosines, order, 1)
        vectors = self.vectors[ids]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, dtype=bool)
        for c in range(ids.shape[1]):
            blocked = (chosen & (between[:, c] > cosines[:, c, None])).any(axis=1)
            chosen[:, c] = ~blocked & (chosen.sum(axis=1) < LINKS)
        rank = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        ids = np.where(np.isinf(cosines), -1, ids)
        return np.take_along_axis(ids, rank, 1)

    def connect(self, points: np.ndarray, ids: np.ndarray, cosines: np.ndarray) -> None:
        """Links the points to their best candidates, and those back to the points."""
        parts = np.array_split(np.arange(len(points)), len(points) // 512 + 1)
        out = np.vstack([self.choose(points[p], ids[p], cosines[p]) for p in parts])
        self.links[points, :out.shape[1]] = out
        source, target = np.repeat(points, out.shape[1]), out.ravel()
        source, target = source[target >= 0], target[target >= 0]
        cosine = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        by = np.lexsort((-cosine, target))
        source, target = source[by], target[by]
        back, starts = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(starts, np.diff([*starts, len(target)]))
        offers = np.full((len(back), LINKS), -1)
        kept = place < LINKS
        offers[np.searchsorted(back, target[kept]), place[kept]] = source[kept]
        for part in np.array_split(np.arange(len(back)), len(back) // 512 + 1):
            ids = np.sort(np.hstack([self.links[back[part]], offers[part]]), axis=1)
            ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
            near = (self.vectors[ids] @ self.vectors[back[part]][:, :, None])[:, :, 0]
            self.links[back[part]] = self.choose(back[part], ids, near)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``beam`` near vectors for each query and their cosines, in no order; -1 and -inf fill the rest."""
        if self.above is None:
            return self.scan(queries, beam)
        start, cosines = self.above.search(queries, 4)
        n, rows = len(queries), np.arange(len(queries))
        ids = np.hstack([start, np.full((n, beam - start.shape[1]), -1)])
        best = np.hstack([cosines, np.full((n, beam - start.shape[1]), -np.inf)])
        seen = np.zeros((n, self.size + 1), dtype=bool)  # the last column stands for -1
        seen[rows[:, None], ids] = True
        open_ = ids >= 0
        while len(rows):
            value = np.where(open_[rows], best[rows], -np.inf)
            pick = np.argpartition(-value, 3, axis=1)[:, :4]
            going = np.take_along_axis(value, pick, 1) > -np.inf
            alive = going.any(axis=1)
            rows, pick, going = rows[alive], pick[alive], going[alive]
            if not len(rows):
                break
            open_[rows[:, None], pick] = False
            near = np.where(going[:, :, None], self.links[ids[rows[:, None], pick]], -1).reshape(len(rows), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows[:, None], near]] = -1
            seen[rows[:, None], near] = True
            cosine = (self.vectors[near] @ queries[rows][:, :, None])[:, :, 0]
            cosine[near < 0] = -np.inf
            all_ids, all_cosines = np.hstack([ids[rows], near]), np.hstack([best[rows], cosine])
            all_open = np.hstack([open_[rows], near >= 0])
            top = np.argpartition(-all_cosines, beam - 1, axis=1)[:, :beam]
            ids[rows], best[rows] = np.take_along_axis(all_ids, top, 1), np.take_along_axis(all_cosines, top, 1)
            open_[rows] = np.take_along_axis(all_open, top, 1)
        return ids, best


def unit(raw: np.ndarray) -> np.ndarray:
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def linked(layer: Layer, exact: np.ndarray, queries: np.ndarray, beam: int) -> list[np.ndarray]:
    """Per query, the vectors with a cosine of COSINE or more that a search of this width finds."""
    single = queries.astype(np.float32)
    parts = [layer.search(single[start:start + SEARCHED], beam) for start in range(0, len(single), SEARCHED)]
    ids, cosines = map(np.vstack, zip(*parts))
    out = [i[c >= COSINE - _SLACK] for i, c in zip(ids, cosines)]
    full = [q for q, found in enumerate(out) if len(found) == min(beam, layer.size)]
    if full and beam < WIDEST_BEAM:
        for q, found in zip(full, linked(layer, exact, queries[full], 4 * beam)):
            out[q] = found
        full = []
    for q in full:  # more neighbours than any beam holds
        out[q] = np.flatnonzero(layer.vectors @ single[q] >= COSINE - _SLACK)
    return [found[exact[found] @ query >= COSINE] for found, query in zip(out, queries)]


def probed(layer: Layer, exact: np.ndarray) -> int:
    """The narrowest beam that finds RECALL of known links; over WIDEST_BEAM if none does.

    Each of PROBES vectors is asked for by a made-up one whose cosine with it
    is just COSINE.  So there are links to judge by, however rare true ones are.
    """
    rng = np.random.default_rng(len(exact))
    places = np.unique(rng.integers(len(exact), size=PROBES))
    known = exact[places]
    aside = rng.normal(size=known.shape)
    aside -= (aside * known).sum(axis=1, keepdims=True) * known
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    near = COSINE + 1e-6
    probes = unit(near * known + np.sqrt(1 - near**2) * aside)
    beam = BEAM
    while beam <= WIDEST_BEAM:
        if np.mean([p in found for p, found in zip(places, linked(layer, exact, probes, beam))]) >= RECALL:
            break
        beam *= 2
    return beam


def audited(layer: Layer, exact: np.ndarray, queries: np.ndarray, itself: np.ndarray, beam: int) -> list[np.ndarray]:
    """:func:`linked` with ``beam``, or a wider one if sampled queries miss more than RECALL allows of their true links.

    ``itself`` is each query's own place in the layer, or -1; finding that says
    nothing.  Each query with links counts alike, however many it has.  If no
    beam is wide enough, all queries scan the layer.
    """
    sample = np.arange(0, len(queries), -(-len(queries) // AUDITED))
    true = [np.flatnonzero(exact @ queries[q] >= COSINE) for q in sample]
    others = [found[found != itself[q]] for q, found in zip(sample, true)]
    telling = [i for i, found in enumerate(others) if len(found)]
    while beam <= WIDEST_BEAM:
        found = linked(layer, exact, queries[sample[telling]], beam) if telling else []
        if not telling or np.mean([np.isin(others[i], f).mean() for i, f in zip(telling, found)]) >= RECALL:
            return linked(layer, exact, queries, beam)
        beam *= 2
    return [np.flatnonzero(near) for start in range(0, len(queries), SCANNED)
            for near in queries[start:start + SCANNED] @ exact.T >= COSINE]


def _pack(name: str, with_graph: bool):
    """Packs the vectors of a group into one row, for shards with their graph."""

    def pack(table: pa.Table) -> pa.Table:
        vectors = np.array(table.column("embedding").to_pylist(), dtype=np.float32)
        parts = [table.column("vec_id").to_numpy(), table.column("copies").to_numpy(), vectors]
        if with_graph:
            parts.append(Layer(unit(vectors.astype(np.float64)).astype(np.float32)).stored())
        return pa.table({name: table.column(name)[:1], "packed": pa.array([pickle.dumps(parts)], pa.binary())})

    return pack


def _look_up(index: pa.Table, asked: pa.Table) -> pa.Table:
    """Link counts of the vectors of some blocks in a shard, and the clusters that the links form."""
    ids, copies, raw, stored = pickle.loads(index.column("packed")[0].as_py())
    exact = unit(raw.astype(np.float64))
    layer = Layer(exact.astype(np.float32), stored)
    beam = probed(layer, exact)
    place = {v: i for i, v in enumerate(ids.tolist())}
    parts = [pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "cluster": pa.array([], pa.string())})]
    for block, queries in zip(asked.column("block"), asked.column("packed")):
        own, _, query_raw = pickle.loads(queries.as_py())
        itself = np.array([place.get(v, -1) for v in own.tolist()])
        found = audited(layer, exact, unit(query_raw.astype(np.float64)), itself, beam)
        label, n_links = np.arange(len(ids) + len(own)), np.zeros(len(own), dtype=np.int64)
        for q, near in enumerate(found):
            near = near[ids[near] != own[q]]
            n_links[q] = copies[near].sum()
            joined = np.unique(label[[*near, len(ids) + q]])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
        several = np.bincount(label, minlength=len(label))[label] > 1
        out = np.flatnonzero(several)
        links = np.concatenate([np.zeros(len(ids), dtype=np.int64), n_links])[out]
        shard = index.column("shard")[0]
        parts.append(pa.table({"vec_id": np.concatenate([ids, own])[out], "links": links,
                               "cluster": pa.array([f"{block}/{shard}/{n}" for n in label[out]], pa.string())}))
    return pa.concat_tables(parts)


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id (smallest id reachable by links) and kept for every row of ``vectors``.

    Needs vec_id and embedding (numbers, of one length); other columns are left
    out.  Vectors that are null, empty, zero, or hold null or non-finite
    components link with nothing.  Equal vectors are looked up once and linked
    with each other, repeated rows too.
    """
    rows = materialize(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("embedding")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    distinct = materialize(usable.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")))
    n = distinct.count()
    shards, blocks = max(SHARDS, -(-n // SHARD)), max(1, -(-n // QUERIES))

    named = distinct.select(F.col("first").alias("vec_id"), "copies", "embedding",
                            F.pmod(F.xxhash64("first"), F.lit(shards)).alias("shard"),
                            F.pmod(F.xxhash64("first", F.lit(1)), F.lit(blocks)).alias("block"))
    graphs = materialize(named.groupBy("shard").applyInArrow(_pack("shard", True), "shard long, packed binary"))
    queries = named.groupBy("block").applyInArrow(_pack("block", False), "block long, packed binary")
    # A graph is sent out once for every few blocks, so that lookups in one shard run in several tasks.
    copies = max(min(blocks, 4), -(-blocks // TOGETHER))
    sent = graphs.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    asked = queries.select("*", (F.col("block") % copies).cast("int").alias("copy"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    # Shards without vectors have no graph, and nothing to look up there.
    asked = asked.join(F.broadcast(graphs.select("shard")), "shard", "left_semi")
    found = materialize(sent.groupBy("shard", "copy").cogroup(asked.groupBy("shard", "copy"))
                        .applyInArrow(_look_up, "vec_id long, links long, cluster string"))

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = bipartite_components(found, "vec_id", "cluster")
    labels = (distinct.join(links.withColumnRenamed("vec_id", "first"), "first", "left")
              .join(components.withColumnRenamed("vec_id", "first"), "first", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "first").alias("component")))
    linked_rows = usable.join(labels, "embedding").select("vec_id", "links", "component")
    others = rows.where(~F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) | F.col("vec_id").isNull())
    out = linked_rows.unionByName(others.select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("component")))
    return out.select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"),
                      F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings; one vector of each is kept."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
