"""Extraction job: issue the queued requests and land the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.jobs.common import as_timestamp, scratch_warehouse, union_all
from rookery.plans import bronze as b
from rookery.session import run_folder
from rookery.sinks.warehouse import Warehouse
from rookery.sources import http
from rookery.sources.tables import read_table, table_path


def fetch_payloads(spark: SparkSession, data_dir: str, landing_dir: str | None = None,
                   partitions: int | None = None, **options) -> DataFrame:
    """GET every queued request once with the client header and a 10 s timeout; never raises.

    The responses are added to the table ``api_payloads`` of ``landing_dir``, a
    data folder that the load jobs read (by default a new one), and returned.
    ``options`` go to :func:`rookery.sources.http.fetch_payloads`.
    """
    landing = table_path(landing_dir or run_folder(spark, "landing"), "api_payloads")
    return http.land_responses(read_table(spark, data_dir, "fetch_requests"), landing,
                               partitions=partitions or spark.sparkContext.defaultParallelism, **options)


def fetch_land_load(spark: SparkSession, data_dir: str, as_of=None, warehouse: Warehouse | None = None, **options) -> DataFrame:
    """The whole extraction run, from queued requests to six bronze tables; returns batches and rows written per table.

    Requests are sent once, by :func:`fetch_payloads` with ``options``; the load
    reads the landed rows alone.  A request that fails lands without a body and
    stops nothing; if no batch has both document kinds, nothing is loaded.
    """
    wh = warehouse or scratch_warehouse(spark, "extraction")
    landed = fetch_payloads(spark, data_dir, **options)
    try:
        report = b.bronze_ingest(landed, wh, as_timestamp(as_of))
    except b.NoBatchAdmitted:
        report = b.IngestReport()
    written = report.rows_written
    loaded = [wh.read(b.BRONZE, t).select(F.lit(t).alias("table_name"), "batch_id") for t in b.ALL_TABLES if written.get(t)]
    batches = {}
    if loaded:  # a table may hold batches of other runs too
        of_run = union_all(loaded).distinct().join(report.gate, "batch_id", "left_semi")
        batches = dict(of_run.groupBy("table_name").count().collect())
    return spark.createDataFrame([(t, batches.get(t, 0), written.get(t, 0)) for t in b.ALL_TABLES],
                                 "table_name string, batches long, rows_written long")
