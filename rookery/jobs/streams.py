"""Streaming jobs over the landed-response table, each run until it has caught up.

Every job reads ``api_payloads`` of a data folder as a file stream, keeps its
progress in a checkpoint below a fresh run folder, runs with an available-now
trigger, and returns what its sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rookery.jobs.common import as_timestamp
from rookery.plans.bronze import default_as_of
from rookery.session import run_folder
from rookery.sources.tables import payloads
from rookery.streaming import payload_streams as ps

# A pattern, because a stream takes a plain path for a folder only, and the table may be one file or a folder of files.
PAYLOAD_TABLE = "{api_payloads}.parquet"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ps.payload_stream(spark, f"{data_dir.rstrip('/')}/{PAYLOAD_TABLE}")


def stream_payload_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new responses with parse flags, once per fetch_id, resumable from its checkpoint."""
    run = run_folder(spark, "landing")
    ps.run_to_end(ps.land_payloads(_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table").drop("epoch", "landed_day")


def stream_dedup_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass each response on once; copies are looked for on their landing day only."""
    run = run_folder(spark, "dedup")
    ps.run_to_end(ps.dedup_payloads(_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table").drop("epoch", "landed_day")


def stream_gate_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch once, when both document kinds have landed usable."""
    run = run_folder(spark, "gate")
    ps.run_to_end(ps.gate_admission(_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table")


def stream_fetch_errors_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly fetch-error counts by type on fetch time, with a two-hour watermark."""
    run = run_folder(spark, "errors")
    ps.run_to_end(ps.fetch_errors_windowed(_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint"))
    try:
        return spark.read.parquet(f"{run}/table").select("window_start", "window_end", "error", "responses")
    except Exception:
        return spark.createDataFrame(
            [], "window_start timestamp_ntz, window_end timestamp_ntz, error string, responses bigint")


def stream_latest_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's latest known ratings per mode, maintained from the stats stream."""
    run = run_folder(spark, "stats_latest")
    ps.run_to_end(ps.latest_player_stats(_stream(spark, data_dir), f"{run}/table", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table").drop("bucket")


def stream_board_latest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The silver latest-row-per-board-player table, kept current as responses stream in."""
    run = run_folder(spark, "board_stream")
    as_of = as_timestamp(as_of) or default_as_of(payloads(spark, data_dir))
    ps.run_to_end(ps.board_latest(_stream(spark, data_dir), run, f"{run}/checkpoint", as_of))
    return ps.read_board_latest(spark, run).select(
        "target_table", "player_id", "batch_id", "username", "score", "rank", "title",
        "account_status", "batches")
