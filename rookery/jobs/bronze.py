"""Bronze jobs: the load run and the checks that guard the bronze table contracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import contracts as C
from rookery.jobs.common import as_timestamp, scratch_warehouse, union_all
from rookery.operators import leaderboards as lb
from rookery.operators import payloads as pl
from rookery.operators.joins import materialize
from rookery.operators.keys import dense_ids
from rookery.operators.rows import keep_where
from rookery.plans import bronze as b
from rookery.sinks.warehouse import TARGET_BYTES, Warehouse, gathered, run_concurrently
from rookery.sources.tables import payloads


def _inputs(spark: SparkSession, data_dir: str, as_of) -> tuple[DataFrame, DataFrame, dt.datetime]:
    p = payloads(spark, data_dir)
    meta = b.load_meta(p)
    # The default load time is the newest landing, read from the materialized metadata.
    as_of = as_timestamp(as_of) or b.default_as_of(meta)
    return p, meta, as_of


def board_load(spark: SparkSession, data_dir: str, as_of=None, stored: DataFrame | None = None) -> b.BoardLoad:
    """The leaderboard load of one run, planned and checked but not written."""
    p, meta, as_of = _inputs(spark, data_dir, as_of)
    return b.plan_board_load(p, meta, as_of, stored)


def loaded_board_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rows a leaderboard load on empty targets writes, with the batch time of each row."""
    load = board_load(spark, data_dir, as_of)
    return b.board_rows(load.checked, load.as_of, with_batch_time=True)


def loaded_stats_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rows a player-stats load on empty targets writes, with their batch time and without serial ids."""
    p, meta, _ = _inputs(spark, data_dir, as_of)
    return b.chosen_stats_rows(p, meta)


def loaded_rows(spark: SparkSession, data_dir: str, as_of=None) -> tuple[DataFrame, DataFrame]:
    """The rows of both loads, leaderboards and player stats, from one pass over the metadata."""
    p, meta, as_of = _inputs(spark, data_dir, as_of)
    boards = b.board_rows(b.plan_board_load(p, meta, as_of).checked, as_of, with_batch_time=True)
    return boards, b.chosen_stats_rows(p, meta)


def leaderboard_bronze_load(spark: SparkSession, data_dir: str, as_of=None,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Load the routed leaderboards of admitted batches into the three board tables.

    Appends to daily_leaderboards, live_rapid_leaderboards and
    live_blitz_leaderboards; rows breaking the contract go to
    ``board_quarantine`` with reasons, rejected categories to
    ``board_rejected_categories``.  Returns the rows the three tables hold.
    """
    wh = warehouse or scratch_warehouse(spark, "board_load")
    p, meta, as_of = _inputs(spark, data_dir, as_of)
    load = b.plan_board_load(p, meta, as_of, b.stored_board_keys(wh))
    b.write_board_tables(load, wh)
    return b.read_board_tables(wh)


def player_stats_bronze_load(spark: SparkSession, data_dir: str, as_of=None,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Flatten chosen player-stats documents of admitted batches into kue_daily/rapid/blitz."""
    wh = warehouse or scratch_warehouse(spark, "stats_load")
    p, meta, as_of = _inputs(spark, data_dir, as_of)
    maxima, stored = b.stored_stats(wh)
    loaded = b.plan_stats_load(b.chosen_stats_rows(p, meta), as_of, maxima, stored)
    b.write_stats_tables(loaded, wh)
    return b.read_stats_tables(wh)


def bronze_ingest(spark: SparkSession, data_dir: str, as_of=None,
                  warehouse: Warehouse | None = None, since=None) -> DataFrame:
    """The whole load run; returns rows written per bronze table (always six rows).

    ``since`` makes the run incremental: only batches with landings after it.
    """
    wh = warehouse or scratch_warehouse(spark, "ingest")
    p = payloads(spark, data_dir)
    as_of = as_timestamp(as_of) or b.default_as_of(p)
    report = b.bronze_ingest(p, wh, as_of, since=as_timestamp(since))
    return b.report_frame(spark, report)


def bronze_rerun_idempotent(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Run the load twice over the same payloads and show the second run adds nothing."""
    wh = scratch_warehouse(spark, "rerun")
    p = payloads(spark, data_dir)
    as_of = as_timestamp(as_of) or b.default_as_of(p)
    b.bronze_ingest(p, wh, as_of)
    second = b.bronze_ingest(p, wh, as_of)
    rows = []
    for table in b.ALL_TABLES:
        total = wh.read(b.BRONZE, table)
        rows.append((table, int(second.rows_written.get(table, 0)),
                     0 if total is None else total.count()))
    return spark.createDataFrame(rows, "table_name string, rows_second_run bigint, rows_total bigint")


def incremental_batch_replay(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Load admitted batches one at a time, in batch order, each run appending to the last.

    Batch order is earliest requested_at, then batch_id.  The rows are numbered
    within their batch in one distributed pass and staged by batch position.
    Every append reads only its own batch's folder and continues from the
    highest id that its target tables hold by then: the ids have no gaps, so the
    rows written so far give it, and no append reads what earlier ones wrote.
    """
    wh = scratch_warehouse(spark, "replay")
    p, meta, as_of = _inputs(spark, data_dir, as_of)
    rows = b.chosen_stats_rows(p, meta)
    batches = rows.select("batch_id", "batch_time").distinct()
    batches = dense_ids(batches, "batch_seq", [], ["batch_time", "batch_id"])
    rows = rows.join(batches.select("batch_id", "batch_seq"), "batch_id")
    numbered = dense_ids(rows, "id", ["target_table", "batch_seq"], ["entity"])
    staged = numbered.select("target_table", "id", "batch_id", "entity", *b.STATS_VALUE_COLUMNS,
                             *b.as_of_columns(as_of), "batch_seq")
    staging = f"{wh.root}/stats_replay_input"
    gathered(staged, "batch_seq").write.partitionBy("batch_seq").parquet(staging)
    reader = spark.read.schema(staged.schema).option("basePath", staging)
    b.write_stats_tables(staged.limit(0), wh, extra=["batch_seq"])  # makes the tables
    highest = dict.fromkeys(C.STATS_TABLES.values(), 0)
    for (seq,) in batches.select("batch_seq").orderBy("batch_seq").toLocalIterator():
        before = F.create_map(*[F.lit(x) for entry in highest.items() for x in entry])
        batch = reader.parquet(f"{staging}/batch_seq={seq}").withColumn("id", F.col("id") + before[F.col("target_table")])
        for table, written in b.write_stats_tables(batch, wh, extra=["batch_seq"], append=wh.append_files).items():
            highest[table] += written
    for table in highest:
        wh.find_partitions(b.BRONZE, table)
    out = b.read_stats_tables(wh, extra=["batch_seq"])
    return out.select("target_table", "id", "batch_seq", "batch_id", "entity", "last_rating",
                      "best_rating", "record_win", "record_loss", "record_draw")


def latest_board_overwrite(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Overwrite current_<board> tables with each board's rows from its newest admitted batch."""
    wh = scratch_warehouse(spark, "current")
    rows = materialize(loaded_board_rows(spark, data_dir, as_of))
    newest = rows.groupBy("target_table").agg(F.max(F.struct("batch_time", "batch_id")).alias("_n"))
    latest = rows.join(newest.select("target_table", F.col("_n.batch_id").alias("batch_id")),
                       ["target_table", "batch_id"])
    cols = ["batch_id", "player_id", "username", "score", "rank", "title", "created_time"]
    frames = []
    for table in C.BOARD_TABLES:
        current = f"current_{table}"
        wh.overwrite_rows(latest.where(F.col("target_table") == table).select(*cols), "silver", current)
        frames.append(wh.read("silver", current).select(F.lit(table).alias("target_table"), *cols))
    return union_all(frames)


# ---------------------------------------------------------------------------
# Contract checks on the candidate rows of a load.
# ---------------------------------------------------------------------------


def check_board_primary_key(spark: SparkSession, data_dir: str, stored: DataFrame | None = None,
                            as_of=None) -> DataFrame:
    """Candidates breaking the board key: null_key, already_stored or duplicate_in_batch.

    ``stored`` holds (target_table, batch_id, player_id) keys already in the
    three tables; by default the targets are empty.
    """
    checked = board_load(spark, data_dir, as_of, stored).checked
    return checked.where(F.col("key_reason").isNotNull()).select(
        "fetch_id", "category", "position", "batch_id", "player_id",
        F.col("key_reason").alias("reason"))


def check_varchar_lengths(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Candidate text values longer than their declared VARCHAR(n)."""
    checked = board_load(spark, data_dir, as_of).checked
    return checked.select("fetch_id", "category", "position",
                          F.inline("varchar_violations"))


def contract_cast_violations(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Candidate integers that do not fit their declared INT (or BIGINT) column."""
    checked = board_load(spark, data_dir, as_of).checked
    return checked.select("fetch_id", "category", "position", F.inline("cast_violations"))


def required_nulls_report(spark: SparkSession, data_dir: str, as_of=None,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Missing values per board and NOT NULL column over all candidates (15 rows, zeros listed).

    The offending rows go to the table ``board_missing_values``, each once.
    """
    wh = warehouse or scratch_warehouse(spark, "required")
    checked = board_load(spark, data_dir, as_of).checked
    b.append_once(required_null_rows(checked), wh, b.BRONZE, "board_missing_values",
                  ["batch_id", "fetch_id", "category", "position"])
    missing = (checked.select("target_table", F.explode("required_missing").alias("column_name"))
               .groupBy("target_table", "column_name").agg(F.count(F.lit(1)).alias("null_rows")))
    grid = spark.createDataFrame(
        [(t, c) for t in C.BOARD_TABLES for c in C.BOARD_REQUIRED], "target_table string, column_name string")
    return (grid.join(missing, ["target_table", "column_name"], "left")
            .select("target_table", "column_name",
                    F.coalesce(F.col("null_rows"), F.lit(0)).cast("long").alias("null_rows")))


def required_null_rows(checked: DataFrame) -> DataFrame:
    """The candidate rows with a missing required value, for quarantine."""
    return checked.where(F.size("required_missing") > 0).select(
        "fetch_id", "batch_id", "category", "position", "player_id", "required_missing")


def leaderboard_category_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard documents and categories that cannot load, with the reason.

    Document-level problems give one row with a NULL category; otherwise each
    rejected category gives a row while the document's other categories load.
    Each body is parsed once: the document outcome and the category outcomes
    come from the same parsed value.
    """
    p = payloads(spark, data_dir).where(
        (F.col("kind") == pl.LEADERBOARDS) & (F.col("status") == 200) & F.col("body").isNotNull()
    ).select("fetch_id", "batch_id", "status", "body")
    flags = pl.parse_flags(p, keep_document=True)
    docs = flags.select("fetch_id", "batch_id", lb.document_reason(flags).alias("doc_reason"), "doc")
    # A document with a document-level problem is not opened; it keeps one row for its reason.
    docs = docs.withColumn("doc", F.when(F.col("doc_reason").isNull(), F.col("doc")))
    cats = lb.board_categories(docs, outer=True)
    out = cats.select("fetch_id", "batch_id", "category",
                      F.coalesce(F.col("doc_reason"), F.col("reason")).alias("reason"))
    return keep_where(out, F.col("reason").isNotNull()).dropDuplicates(["fetch_id", "category"])


def category_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player records per batch and accepted category in each batch's chosen leaderboard."""
    p = payloads(spark, data_dir)
    meta = b.load_meta(p)
    chosen = pl.choose_rows(meta).where(F.col("kind") == pl.LEADERBOARDS).select("fetch_id", "batch_id")
    docs = (p.where(F.col("kind") == pl.LEADERBOARDS).select("fetch_id", "status", "body")
            .join(chosen, "fetch_id"))
    cats = lb.board_categories(pl.with_document(docs).select("fetch_id", "batch_id", "doc"))
    ids = F.transform("recs", lambda x: F.try_variant_get(x["r"]["player_id"], "$", "bigint"))
    counted = cats.where(F.col("reason").isNull()).select(
        "batch_id", "category",
        F.size("recs").cast("long").alias("records"),
        F.size(F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))).cast("long").alias("distinct_players"),
    )
    return counted.dropDuplicates(["batch_id", "category"])


def ranked_board_export(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Loaded board rows in (batch, board, rank, player) order, written so files keep that order."""
    wh = scratch_warehouse(spark, "ranked")
    rows = loaded_board_rows(spark, data_dir, as_of).select(
        "batch_id", "target_table", "rank", "player_id", "score", "username")
    order = ["batch_id", "target_table", "rank", "player_id"]
    numbered = dense_ids(rows, "seq", [], order)
    out = numbered.select("seq", *[c for c in rows.columns])
    ranked = out.repartitionByRange("seq").sortWithinPartitions("seq")
    wh.replace(ranked, "gold", "ranked_boards")
    return wh.read("gold", "ranked_boards")


def board_quarantine_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Leaderboard rows held back by a load, per board and reason, with the batches affected.

    A row with several findings counts once under each of its reasons.
    """
    checked = board_load(spark, data_dir, as_of).checked.where("quarantined")
    reasons = checked.select("target_table", "batch_id", F.explode(b.quarantine_reasons(checked)).alias("reason"))
    return reasons.groupBy("target_table", "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("batch_id").alias("batches"))


def bronze_compaction(wh: Warehouse, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Pack the small files that appends left in the six bronze tables; returns rows and files per table.

    Rows are sorted by batch, so reads of a batch skip most row groups.
    """
    def pack(table: str) -> tuple:
        before = wh.compact(b.BRONZE, table, ["batch_id", "player_id" if table in C.BOARD_TABLES else "entity"], target_bytes)
        batches, rows = wh.read(b.BRONZE, table).agg(F.count_distinct("batch_id"), F.count(F.lit(1))).first()
        return table, batches, rows, before, *wh.files(b.BRONZE, table)

    packed = run_concurrently({t: (lambda t=t: pack(t)) for t in b.ALL_TABLES if wh.exists(b.BRONZE, t)})
    return wh.spark.createDataFrame([packed.get(t, (t, 0, 0, 0, 0, 0)) for t in b.ALL_TABLES],
                                    "table_name string, batches long, rows long, files_before long, files_after long, bytes_after long")
