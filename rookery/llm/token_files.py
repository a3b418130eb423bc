"""Token ids in ORC files that are sorted by document id.

ORC stores the ids with integer run-length encoding in stripes that tasks read
in parallel; row indexes and Bloom filters on ``doc_id`` let a reader skip
stripes and row groups that cannot hold the documents it asks for.  Each file
is one range of ids, and each row knows its place in the file's token stream,
so a token's place in the whole corpus needs only the totals of the files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rookery.llm.encoding import id_bytes, tokenizer_path
from rookery.session import run_folder
from rookery.sources.tables import read_table

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(32 * 1024 * 1024),
}
FILE_SCHEMA = "doc_id long, file_start long, n_tokens long, ids array<int>"
# Bytes of ids per Arrow batch handed back to Spark.
BATCH_BYTES = 16_000_000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes doc_id, file_start, n_tokens and ids of every document to ORC files below ``path``.

    Needs ``doc_id`` and ``text``; other columns are left out.  Files and the
    rows in them ascend by doc_id, null first; rows with one id are ordered by
    text.  A null or empty text has the end id alone.  An empty table gives
    files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for batch in batches:
            keys: list[int | None] = []
            chunks: list[bytes] = []
            size = 0

            def flush() -> pa.RecordBatch:
                nonlocal at
                n = np.array([len(c) // 4 for c in chunks], dtype=np.int64)
                ends = np.cumsum(n)
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                               pa.array(np.frombuffer(b"".join(chunks), dtype=np.int32)))
                out = pa.record_batch([pa.array(keys, pa.int64()), pa.array(at + ends - n), pa.array(n), ids],
                                      names=["doc_id", "file_start", "n_tokens", "ids"])
                at += int(ends[-1])
                return out

            texts = (x.as_py() for x in batch.column("text"))
            for key, ids in zip(batch.column("doc_id").to_pylist(), id_bytes(texts, tokenizer, end_id)):
                keys.append(key)
                chunks.append(ids)
                size += len(ids)
                if size >= BATCH_BYTES:
                    yield flush()
                    keys, chunks, size = [], [], 0
            if keys:
                yield flush()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    (ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, FILE_SCHEMA)
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of :func:`write_token_files` with ``start``: the ids of all documents before each one."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path).withColumn("_file", F.col("_metadata.file_path"))
    # One row per file, and the files are ranges of doc_id.
    files = rows.groupBy("_file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    return (rows.join(F.broadcast(files), "_file")
            .withColumn("start", F.col("_before") + F.col("file_start")).drop("_file", "_before"))


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned crc32 of the ids as little-endian unsigned 32-bit integers."""
    values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back and returns place, length and checksum per document."""
    path = run_folder(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
