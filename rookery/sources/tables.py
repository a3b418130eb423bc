"""Reading the landed tables of a data folder.

Tables are Parquet files named ``<table>.parquet`` in one folder.  Nothing is
read eagerly: column pruning and filter pushdown reach the scan because every
caller selects and filters through the DataFrame API.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stored_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def spread(df: DataFrame) -> DataFrame:
    """Repartition when the scan gives fewer tasks than the cluster has cores.

    Parquet splits at row groups, so a small landing file can arrive as one or
    two partitions while every row needs an expensive JSON parse.  A large
    landing (many files and row groups) already has enough partitions and is
    left alone.  Rows are hashed on their physical position (file and row
    index): that is deterministic when a task is retried, needs no sort, and
    spreads even a large group of identical re-landed copies, which a hash of
    fetch_id (or any column) would send to one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    position = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    return df.repartition(cores, *position)


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed HTTP responses, one row per landing (re-landed copies included)."""
    return spread(read_table(spark, data_dir, "api_payloads"))
