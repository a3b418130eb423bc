"""Training sequences by power-of-two decomposition.

Each document's ids are cut into pieces whose lengths are powers of two, the
longest first: as many of the full sequence length as fit, then one for each
binary digit of the rest.  A piece is a sequence by itself, so no sequence
crosses documents and none has padding.  Sequences of one length are stored
together; a trainer draws each batch from one of these buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.llm.encoding import id_bytes, tokenizer_path
from rookery.session import run_folder
from rookery.sources.tables import read_table

SEQUENCE_TOKENS = 4096
PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary"
BATCH_BYTES = 8_000_000


def binary_lengths(n: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two up to ``longest`` (itself one) that add up to ``n``, descending."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def binary_pieces(docs: DataFrame, tokenizer: str, end_id: int, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, ids (little-endian unsigned 32-bit).

    Needs ``doc_id`` and ``text``; other columns are left out.  A null or empty
    text is the end id alone, one piece of length 1.  Repeated rows give their
    pieces each; an empty table gives none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "ids"]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            size = 0
            texts = (x.as_py() for x in batch.column("text"))
            for key, ids in zip(batch.column("doc_id").to_pylist(), id_bytes(texts, tokenizer, end_id)):
                start, total = 0, len(ids) // 4
                for length in binary_lengths(total, longest):
                    row = (key, start, length, total, ids[4 * start:4 * (start + length)])
                    for column, value in zip(columns, row):
                        column.append(value)
                    start += length
                size += len(ids)
                if size >= BATCH_BYTES:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)
                    columns, size = [[] for _ in names], 0
            if columns[0]:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                   longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Writes the sequences to Parquet, a folder ``length=N`` for each bucket, and returns them.

    ``sequence_id`` counts up without gaps, bucket by bucket; ``offset`` is the
    piece's place in its sequence, always 0.
    """
    binary_pieces(docs, tokenizer, end_id, longest).write.partitionBy("length").parquet(path)
    stored = docs.sparkSession.read.schema(PIECES).parquet(path)
    rows = stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # One row per file; a row's id follows from its place in the stored files.
    files = rows.groupBy("length", "_file").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("length", "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    return (rows.join(F.broadcast(files), "_file")
            .withColumns({"sequence_id": F.col("_before") + F.col("_row"), "offset": F.lit(0).cast("long"),
                          "length": F.col("length").cast("long")})
            .drop("_file", "_row", "_before"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents and returns place, length and checksum of every piece."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), run_folder(spark, "sequences"),
                            tokenizer_path("word_bpe_49k.json"), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
