"""Whitened embeddings: projections on the leading eigenvectors of the covariance, scaled to unit variance.

Entries are rounded down to multiples of 1/256 and kept as whole numbers, so
counts and sums are exact.  Tasks gather covariances of their own vectors,
centred at their own mean, and these are merged.  The eigenvectors start in
single precision and are corrected by Ogita and Aishima's iterations, which
consist of matrix products in double precision; vectors whose eigenvalues lie
too close to be told apart that way are separated by a small problem of their own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.session import run_folder
from rookery.sources.tables import read_table

COMPONENTS = 4
# Entries from here on have no whole number of 64 bits.
TOO_LARGE = 2.0 ** 54
_ROUNDS = 20


def quantized(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the entries of ``embedding`` times 256, rounded down.

    Vectors that are null, empty, or hold null, non-finite or too large entries are left out.
    """
    fine = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False)))
    return vectors.where((F.size("embedding") > 0) & fine).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 256)).alias("x"))


def matrix(x: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)


class Moments:
    """Count, exact sums of x, and mean and scatter matrix of what ``values`` makes of it."""

    def __init__(self, n: int, sums: list[int], mean: np.ndarray, scatter: np.ndarray):
        self.n, self.sums, self.mean, self.scatter = n, sums, mean, scatter

    def add(self, other: Moments) -> None:
        """Merges two sets of vectors; what their means differ by adds to the scatter."""
        n, apart = self.n + other.n, other.mean - self.mean
        self.scatter = self.scatter + other.scatter + np.outer(apart, apart) * (self.n * other.n / n)
        self.mean = self.mean + apart * (other.n / n)
        self.sums, self.n = [a + b for a, b in zip(self.sums, other.sums)], n

    def batch(self) -> pa.RecordBatch:
        return pa.record_batch([pa.array([self.n]), pa.array([[str(s) for s in self.sums]]), pa.array([self.mean.tobytes()]),
                                pa.array([self.scatter.tobytes()])], names=["n", "sums", "mean", "scatter"])

    @staticmethod
    def of(n: int, sums: list[str], mean: bytes, scatter: bytes) -> Moments:
        centre = np.frombuffer(mean)
        return Moments(n, [int(s) for s in sums], centre, np.frombuffer(scatter).reshape(len(centre), -1))


def gather_moments(points: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> Moments | None:
    """Moments over all rows of ``points`` (x, all of one length); None without rows.

    A task sends one matrix, whatever it reads; groups of tasks are merged before the driver adds up the rest.
    """
    schema = "n long, sums array<string>, mean binary, scatter binary"

    def merged(parts: Iterator[Moments]) -> Iterator[pa.RecordBatch]:
        total = next(parts, None)
        if total is not None:
            for part in parts:
                total.add(part)
            yield total.batch()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[Moments]:
            for batch in batches:
                if batch.num_rows:
                    x = matrix(batch.column("x"))
                    v = values(x)
                    mean = v.mean(axis=0)
                    yield Moments(len(x), [int(s) for s in x.astype(object).sum(axis=0)] if np.abs(x).max() > 1 << 40 else x.sum(axis=0).tolist(),
                                  mean, (v - mean).T @ (v - mean))
        return merged(parts())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merged(Moments.of(**row) for batch in batches for row in batch.to_pylist())

    groups = math.isqrt(points.rdd.getNumPartitions()) + 1
    total = None
    for row in points.select("x").mapInArrow(gather, schema).repartition(groups).mapInArrow(merge, schema).toLocalIterator():
        part = Moments.of(**row.asDict())
        if total is None:
            total = part
        else:
            total.add(part)
    return total


def corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One iteration: better eigenvectors of ``a``, their values, the distance below which those count as equal, and the step."""
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(r))
    apart = 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r))
    gaps = values[None, :] - values[:, None]
    distinct = np.abs(gaps) > apart
    step = np.where(distinct, (s + values * r) / np.where(distinct, gaps, 1), r / 2)
    return x + x @ step, values, apart, float(np.abs(step).max())


def eigenvectors(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and its unit eigenvectors as columns, in double precision."""
    scale = float(np.abs(covariance).max()) or 1.0
    a = (covariance + covariance.T) / (2 * scale)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(_ROUNDS):
        x, values, apart, step = corrected(a, x)
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        ends = np.flatnonzero(np.append(values[:-1] - values[1:] > apart, True)) + 1
        for start, end in zip(np.append(0, ends[:-1]), ends):
            if end - start > 1:  # a cluster: its own small problem, shifted so that small differences count
                own = np.linalg.qr(x[:, start:end])[0]
                small = own.T @ (a @ own - values[start:end].mean() * own)
                x[:, start:end] = own @ np.linalg.eigh((small + small.T) / 2)[1][:, ::-1]
        if step < 1e-15 * len(a):
            break
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2  # upright to each other, also where gaps are small
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    x, values = x[:, order], values[order]
    return np.maximum(values, 0) * scale, x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(x))] < 0, -1, 1)


def whitened_vectors(vectors: DataFrame, folder: str, components: int = COMPONENTS) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error per vector and leading component.

    ``vectors`` needs vec_id and embedding; other columns are not read.  Rows
    left out by :func:`quantized` have no result, nor have vectors of another
    length than most.  Repeated rows all get one, but the covariance counts
    equal x once; these are stored below ``folder``.  Along a component without
    variance, as with a single distinct vector, whitened and explained are 0.  A
    deviation too large for 64 bits is null.
    """
    spark = vectors.sparkSession
    clean = quantized(vectors)
    clean.select("x").distinct().write.parquet(folder)
    fit = spark.read.schema("x array<long>").parquet(folder)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    length = fit.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        return spark.createDataFrame([], schema)
    fit = fit.where(F.size("x") == length.d)
    total = gather_moments(fit, lambda x: x.astype(np.float64))
    values, axes = eigenvectors(total.scatter / total.n)
    values, axes, share = values[:components], axes[:, :components], values[:components] / (values.sum() or 1)
    flat = values <= values.max() * 1e-14
    scaled = np.where(flat, 0, axes / np.sqrt(np.where(flat, 1, values)))
    n, mean = total.n, np.array([s / total.n for s in total.sums])
    error = gather_moments(fit, lambda x: (x - mean) @ scaled)
    error = float(np.abs(error.scatter / n - np.eye(len(values))).max())
    # Sums and deviations wrap around at 64 bits, which leaves every result that fits exact.
    sums = np.array([(s + (1 << 63)) % (1 << 64) - (1 << 63) for s in total.sums], dtype=np.int64)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"))
            centred = x - mean
            deviation = ((n * x - sums) ** 2).sum(axis=1)
            fits = (centred ** 2).sum(axis=1) * float(n) ** 2 < 2.0 ** 63 * (1 - 1e-9)
            rows = len(x) * k
            yield pa.record_batch([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(rows, n)),
                pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)), pa.array((centred @ scaled).ravel()),
                pa.array(np.tile(share, len(x))), pa.array(np.full(rows, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return clean.where(F.size("x") == length.d).select(F.col("vec_id").cast("long"), "x").mapInArrow(whiten, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on the four leading components of their covariance."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings"), run_folder(spark, "whitening"))
