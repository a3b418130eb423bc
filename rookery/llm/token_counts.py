"""Token counts of whole texts, without ever shipping the ids.

An Arrow function gets each batch of texts, deals it into groups of equal size
in characters, cuts very long texts where no token can cross, and returns only
lengths.  There is no shuffle: every task counts the rows it reads.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.encoding import balanced, length_encoder, tokenizer_path
from rookery.sources.tables import read_table


def token_count(path: str):
    """Column function: number of ids of a text by the tokenizer file ``path``; a null text has none."""

    def count(texts: pa.Array) -> pa.Array:
        totals = [0] * len(texts)
        encoder = length_encoder(path)
        for rows, pieces in balanced(x.as_py() for x in texts):
            for row, lengths in zip(rows, encoder.values(pieces)):
                totals[row] += sum(lengths)
        return pa.array(totals, pa.int64())

    return F.arrow_udf(count, "long")


def count_tokens(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """Adds n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) to ``docs``.

    Needs a ``text`` column; null counts as the empty text, with 0 bytes and
    tokens.  Columns that already have one of the three names are replaced, all
    others stay.  Repeated rows are counted each; an empty table stays empty.
    """
    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
        "n_tokens": token_count(path)("text"),
    }).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, flagging those over a 1,024-token window."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path("byte_bpe_50k.json")).drop("text")
