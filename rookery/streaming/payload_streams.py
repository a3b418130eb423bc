"""Structured Streaming over the landing zone.

The landed-response table is read as a file stream.  Progress lives in a
checkpoint folder, so a stopped job resumes where it left off: the file sink
commits each micro-batch exactly once, and the ``foreachBatch`` upserts are
idempotent (a re-run micro-batch rewrites the same keys with the same values).

Re-landed copies of a response share its fetch_id and landed_at.  Landing tables
are partitioned by landing day, so a micro-batch finds the copies of its rows in
the few days that it touches, however late those rows arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rookery.operators import payloads as pl
from rookery.operators.joins import materialize, null_safe_join
from rookery.sources.tables import stored_or_none

# Plain constants for the Python state function, which runs on executors.
_LEADERBOARDS = pl.LEADERBOARDS
_PLAYER_STATS = pl.PLAYER_STATS

# Rows of an upserted partition that are written to one file.
ROWS_PER_FILE = 1_000_000


def payload_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses under ``folder`` as a stream (files matching ``file_glob``)."""
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    if schema is None:
        schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def event_time(df: DataFrame, column: str, name: str) -> DataFrame:
    """Adds ``name``, a zoned copy of a zone-less time column, for watermarks.

    Watermarks measure delays between event times, which a fixed zone offset
    does not change; the zone-less column itself is kept for the output.
    """
    return df.withColumn(name, F.col(column).cast("timestamp"))


def land_new(batch: DataFrame, epoch: int, path: str) -> DataFrame:
    """Adds the rows whose fetch_id has not landed before to the table at ``path``; returns them.

    Each micro-batch has a folder of its own and looks only at those of earlier
    ones, so a replayed micro-batch writes the same rows again.
    """
    spark = batch.sparkSession
    new = materialize(batch.dropDuplicates(["fetch_id"]).withColumn("landed_day", F.to_date("landed_at")))
    stored = stored_or_none(spark, path)
    if stored is not None:
        # One value per day that the micro-batch touches; literals let the scan skip all other days.
        days = [r.landed_day for r in new.select("landed_day").distinct().collect()]
        before = stored.where(F.col("landed_day").isin(days) & (F.col("epoch") < epoch))
        new = materialize(new.join(before.select("fetch_id"), "fetch_id", "left_anti"))
    new.write.mode("overwrite").partitionBy("landed_day").parquet(f"{path}/epoch={epoch}")
    return new.drop("landed_day")


def _land_in(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def sink(batch: DataFrame, epoch: int) -> None:
        land_new(batch, epoch, out_path)

    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has consumed its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_partitions(rows: DataFrame, path: str, keys: list[str], partition: dict) -> None:
    """Upsert ``rows`` by ``keys`` into a Parquet folder, rewriting only touched partitions.

    ``partition`` maps partition column names to the expressions that compute
    them from a row; it must depend only on the key, so a key always lives in
    one partition.  Stored rows of the touched partitions whose key is not
    incoming are kept.  Re-running the same rows writes the same partitions,
    so a micro-batch replayed after a failure changes nothing.
    """
    spark = rows.sparkSession
    incoming = rows.select("*", *[e.alias(n) for n, e in partition.items()])
    incoming = materialize(incoming)
    current = stored_or_none(spark, path)
    out = incoming
    if current is not None:
        parts = incoming.select(*partition).distinct()
        kept = null_safe_join(current.join(parts, list(partition), "left_semi"),
                              incoming.select(*keys), keys, "left_anti")
        out = materialize(kept.unionByName(incoming.select(*kept.columns)))  # before the files it reads are replaced
    _overwrite_partitions(out, path, keys, list(partition))


def _overwrite_partitions(df: DataFrame, path: str, keys: list[str], partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``, a materialized frame (dynamic partition overwrite).

    The rows of a partition are gathered first: else every task would write a
    small file to nearly every partition.  Tasks share a partition that is too
    large for one file.
    """
    largest = df.groupBy(*partition_by).count().agg(F.max("count")).first()[0] or 0
    share = F.pmod(F.xxhash64(*keys), F.lit(1 + largest // ROWS_PER_FILE))
    (df.repartition(*partition_by, share).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def key_bucket(*cols: str, buckets: int = 64) -> F.Column:
    """Hash bucket of a key, for partitioning tables that are upserted by key."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets))


# ---------------------------------------------------------------------------
# Stream jobs: each starts a query and returns it; callers wait with run_to_end.
# ---------------------------------------------------------------------------


def land_payloads(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land parsed responses, one row per fetch_id, into a Parquet folder (exactly once)."""
    flags = pl.parse_flags(stream.select("fetch_id", "batch_id", "kind", "status", "body", "landed_at"))
    out = flags.select("fetch_id", "batch_id", "kind", "is_json", "top_type", "top_keys",
                       "repeated_key", "usable", "landed_at")
    return _land_in(out, out_path, checkpoint, available_now)


def dedup_payloads(stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Pass each response on once, dropping re-landed copies, into a Parquet folder."""
    return _land_in(stream.select("fetch_id", "batch_id", "kind", "entity", "status", "error", "landed_at"),
                    out_path, checkpoint)


def fetch_errors_windowed(stream: DataFrame, out_path: str, checkpoint: str,
                          window: str = "1 hour", watermark: str = "2 hours") -> StreamingQuery:
    """Hourly error counts by type on fetch time; rows behind the watermark are dropped.

    A response that landed several times counts once.  Its copies share the
    fetch time, so they are remembered only until the watermark passes it.
    Windows are upserted as they change into a Parquet folder partitioned by
    day, rewriting only the days a micro-batch touched.
    """
    errors = (event_time(stream.where(F.col("error").isNotNull()), "fetched_at", "_fetched_et")
              .withWatermark("_fetched_et", watermark)
              .dropDuplicates(["fetch_id", "_fetched_et"])
              .groupBy(F.window("_fetched_et", window).alias("w"), "error")
              .agg(F.count(F.lit(1)).alias("responses")))
    rows = errors.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                         F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                         "error", "responses")

    def sink(batch: DataFrame, _epoch: int) -> None:
        upsert_partitions(batch, out_path, ["window_start", "error"],
                          {"day": F.to_date("window_start")})

    return (rows.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


GATE_OUT = "batch_id string, lb_landed_at timestamp_ntz, stats_landed_at timestamp_ntz, admitted_at timestamp_ntz"
GATE_STATE = "lb_first timestamp_ntz, stats_first timestamp_ntz, emitted boolean"


def _gate_state_fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    first, emitted = {_LEADERBOARDS: None, _PLAYER_STATS: None}, False
    if state.exists:
        first[_LEADERBOARDS], first[_PLAYER_STATS], emitted = state.get
    for pdf in batches:
        for kind, landed_at in pdf[pdf["usable"]].groupby("kind")["landed_at"].min().items():
            if kind in first and (first[kind] is None or landed_at < first[kind]):
                first[kind] = landed_at
    lb_first, stats_first = first[_LEADERBOARDS], first[_PLAYER_STATS]
    if not emitted and lb_first is not None and stats_first is not None:
        emitted = True
        yield pd.DataFrame([{"batch_id": key[0], "lb_landed_at": lb_first,
                             "stats_landed_at": stats_first,
                             "admitted_at": max(lb_first, stats_first)}])
    state.update((lb_first, stats_first, emitted))


def gate_admission(stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Emit each batch once, as soon as both document kinds have landed usable.

    The state of a batch, two times and a flag, never expires: the second kind
    may land months after the first, and a re-fetch of an admitted batch must
    not emit it again.
    """
    rows = pl.with_usable(stream.select("batch_id", "kind", "status", "body", "landed_at")).drop("body")
    admitted = rows.groupBy("batch_id").applyInPandasWithState(
        _gate_state_fn, GATE_OUT, GATE_STATE, "append", GroupStateTimeout.NoTimeout)
    return (admitted.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_player_stats(stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Each player's latest ratings per mode, upserted by (entity_key, mode).

    The state table is partitioned by a hash bucket of the handle, and each
    micro-batch rewrites only the buckets of the handles it changed.
    """
    from rookery.plans.bronze import mode_values

    docs = pl.with_document(stream.where(F.col("kind") == pl.PLAYER_STATS).select(
        "fetch_id", "entity", "fetched_at", "status", "body"))
    docs = docs.withColumn("entity_key", pl.normalize_handle(F.col("entity")))
    values = ["last_rating", "best_rating", "record_win", "record_loss", "record_draw"]
    modes = []
    for m in ["daily", "rapid", "blitz"]:
        present = F.try_variant_get(F.col("doc"), f"$.chess_{m}", "variant").isNotNull()
        of_mode = mode_values(F.col("doc"), m)
        # Taken out here, the values are all that is computed; behind the explode every field of the mode would be.
        modes.append(F.when(present, F.struct(F.lit(m).alias("mode"), *[of_mode[c].alias(c) for c in values])))
    per_mode = docs.select("entity_key", "fetch_id", "fetched_at",
                           F.explode(F.filter(F.array(*modes), lambda x: x.isNotNull())).alias("_m"))
    flat = per_mode.select("entity_key", "fetch_id", "fetched_at", "_m.*")
    latest = flat.groupBy("entity_key", "mode").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", *values), F.struct("fetched_at", "fetch_id")).alias("_l"))
    out = latest.select("entity_key", "mode", *[F.col(f"_l.{c}").alias(c) for c in ["fetch_id", "fetched_at"] + values])

    def sink(batch: DataFrame, _epoch: int) -> None:
        upsert_partitions(batch, out_path, ["entity_key", "mode"], {"bucket": key_bucket("entity_key")})

    return (out.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


SILVER_BUCKETS = 64


def board_latest(stream: DataFrame, root: str, checkpoint: str, as_of) -> StreamingQuery:
    """Keep the silver latest-row-per-board-player table current as responses land.

    Work per micro-batch follows what it touched, not everything landed so far:

    * the load batches that new responses belong to are reloaded from all their
      landed rows, so a later re-fetch that becomes a batch's chosen row
      replaces what it superseded;
    * their board rows are added as a new version, and a batch counts with its
      newest version only; nothing stored is ever replaced, so a micro-batch
      can be replayed from any point;
    * the silver rows of all players in any version of the touched batches are
      computed anew.  Players who are on no board any more stay as deleted
      rows, so that every partition with a change is rewritten.

    Read the result with :func:`read_board_latest`.
    """
    from rookery.jobs.analytics import LATEST_BOARD_VALUES, merge_latest
    from rookery.plans import bronze as b

    landed_path, rows_path, versions_path = f"{root}/landed", f"{root}/board_rows", f"{root}/versions"
    silver_path = f"{root}/board_latest"
    keys = ["target_table", "player_id"]

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        touched = materialize(land_new(batch, epoch, landed_path).select("batch_id").distinct())
        if touched.limit(1).count() == 0:
            return
        landed = spark.read.parquet(landed_path).where(F.col("epoch") <= epoch).drop("epoch", "landed_day")
        scope = landed.join(touched, "batch_id", "left_semi")
        fresh_rows = b.board_rows(b.plan_board_load(scope, b.load_meta(scope), as_of).checked, as_of, with_batch_time=True)
        fresh_rows.write.mode("overwrite").parquet(f"{rows_path}/epoch={epoch}")
        touched.write.mode("overwrite").parquet(f"{versions_path}/epoch={epoch}")

        versions = spark.read.parquet(versions_path).where(F.col("epoch") <= epoch)
        newest = versions.groupBy("batch_id").agg(F.max("epoch").alias("epoch"))
        rows = spark.read.schema(f"{_ddl(fresh_rows)}, epoch int").parquet(rows_path)
        affected = materialize(rows.where(F.col("epoch") <= epoch).join(touched, "batch_id", "left_semi")
                               .select(*keys).distinct())
        scoped = rows.join(affected, keys, "left_semi").join(newest, ["batch_id", "epoch"], "left_semi")
        latest = merge_latest(None, scoped, keys, ["batch_time", "batch_id"], LATEST_BOARD_VALUES)
        counts = scoped.groupBy(*keys).agg(F.count_distinct("batch_id").alias("batches"))
        fresh = (affected.join(latest.join(counts, keys).drop("batch_time"), keys, "left")
                 .withColumn("deleted", F.col("batch_id").isNull()))
        upsert_partitions(fresh, silver_path, keys, {"board": F.col("target_table"),
                                                     "bucket": key_bucket("player_id", buckets=SILVER_BUCKETS)})

    return (stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def read_board_latest(spark: SparkSession, root: str) -> DataFrame:
    """The silver table that :func:`board_latest` keeps below ``root``."""
    return spark.read.parquet(f"{root}/board_latest").where("not deleted").drop("deleted", "board", "bucket")
