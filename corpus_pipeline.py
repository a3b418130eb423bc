"""From raw documents to training sequences.

Toxic documents go, one document of each group of near-duplicates stays, the
sources are mixed to target weights, and the mix is packed into sequences.
Each stage gets what its predecessor kept, written and read again as Parquet,
so a lost executor or a failed stage repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.encoding import tokenizer_path
from rookery.llm.minhash import near_duplicates
from rookery.llm.mixing import mix_documents
from rookery.llm.packing import pack_documents
from rookery.llm.toxicity import held_out, toxicity_scores
from rookery.operators.joins import checked_broadcast, materialize
from rookery.session import run_folder
from rookery.sources.tables import read_table

# Documents with so much of their shingles in common count as near-duplicates.
PERCENT_ALIKE = 80


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows of these ids; rows without an id stay."""
    return docs.join(checked_broadcast(materialize(ids)), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the nearest labelled examples don't call toxic.

    All of them, unless there are examples of both kinds to tell them apart by.
    """
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    if labels.where("toxic is not null").select(F.col("toxic") > 0).distinct().count() < 2:
        return docs
    return without(docs, toxicity_scores(docs, labels).where("predicted = 1").select("doc_id").distinct())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row of each id."""
    single = without(docs, near_duplicates(docs, PERCENT_ALIKE).where("not kept").select("doc_id").distinct())
    repeated = single.groupBy("doc_id").count().where("count > 1").select("doc_id")
    one_each = single.join(checked_broadcast(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without(single, repeated).unionByName(one_each)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often, and as far, as the target weights of their sources take them."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of up to 4,096 tokens with their ids."""
    return pack_documents(docs, run_folder(spark, "sequences"), tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir`` and returns the packed sequences."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
