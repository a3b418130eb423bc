"""The warehouse run week by week: bronze appended, silver and gold merged, each run logged.

The log says where to go on: weeks that it lists are done.  A run that stopped
half-way is the first one missing there, and running it again is safe at every
step.  Bronze rows are appended only if they aren't stored yet, and each silver
or gold row remembers the run that brought its key and the last one that
touched it, so a repeated merge changes nothing and is counted the same.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import contracts as C
from rookery.jobs import analytics as an
from rookery.jobs.common import as_timestamp, scratch_warehouse
from rookery.operators import payloads as pl
from rookery.operators.joins import materialize, null_safe_join
from rookery.operators.keys import dense_ids
from rookery.plans import bronze as b
from rookery.sinks.warehouse import Warehouse, run_concurrently
from rookery.sources.tables import payloads

# The merged tables with their layers and keys.
MERGED = {"board_latest": ("silver", ["target_table", "player_id"]),
          "player_dimension": ("silver", ["player_id"]),
          "rating_daily": ("gold", ["mode", "day"])}
RUN = ["inserted_in", "touched_in"]


def monday(day: F.Column) -> F.Column:
    """The first day of a date's week."""
    return F.trunc(day, "week")


def _not_stored(rows: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """Adds is_stored: whether the bronze tables hold the row's key already."""
    if stored is None:
        return rows.withColumn("is_stored", F.lit(False))
    keys = ["target_table", "batch_id", key]
    stored = b.stored_in_batches(stored, rows).select(*keys).distinct().withColumn("found", F.lit(True))
    return null_safe_join(rows, stored, keys, "left").withColumn("is_stored", F.coalesce("found", F.lit(False))).drop("found")


def stage_weeks(responses: DataFrame, wh: Warehouse, as_of: dt.datetime, done: list[dt.date]) -> list[dt.date]:
    """Parses and checks the batches of all weeks that aren't done, in one pass, into staging tables by week.

    Returns these weeks in time order.  Serial ids continue from the stored ones and follow the weeks.
    """
    meta = b.load_meta(responses)
    week = monday(F.to_date("batch_time")).alias("run_week")
    admitted = materialize(pl.gate_batches(meta).where("admitted").select("batch_id", week).where(~F.col("run_week").isin(done)))
    weeks = [r.run_week for r in admitted.select("run_week").distinct().orderBy("run_week").collect()]
    if not weeks:
        return weeks
    meta = materialize(meta.join(admitted.select("batch_id"), "batch_id", "left_semi"))
    load = b.plan_board_load(responses, meta, as_of)
    boards = b.board_rows(load.checked, as_of, with_batch_time=True)
    boards = _not_stored(boards, b.stored_board_keys(wh), "player_id").withColumn("run_week", week)
    highest, stored = b.stored_stats(wh)
    stats = _not_stored(b.chosen_stats_rows(responses, meta), stored, "entity").select("*", week, *b.as_of_columns(as_of))
    new = dense_ids(stats.where("not is_stored"), "id", ["target_table"], ["run_week", "batch_id", "entity"],
                    {t: highest.get(t, 0) + 1 for t in C.STATS_TABLES.values()})
    stats = new.unionByName(stats.where("is_stored"), allowMissingColumns=True)
    run_concurrently({
        "boards": lambda: wh.replace(boards.repartition("run_week"), "staging", "weekly_boards", ["run_week"]),
        "stats": lambda: wh.replace(stats.repartition("run_week"), "staging", "weekly_stats", ["run_week"]),
    } | b.finding_writes(load, wh))
    return weeks


def merge_boards(stored: DataFrame | None, rows: DataFrame, run: list[F.Column]) -> DataFrame:
    """Every player's latest row per board, and in how many batches the player was."""
    keys = MERGED["board_latest"][1]
    values = F.struct("batch_time", *an.LATEST_BOARD_VALUES)
    # ``before`` counts batches up to the previous run, so merging this run again starts from the same number.
    sides = rows.select(*keys, values.alias("row"), F.lit(0).cast("long").alias("before"), F.lit(1).cast("long").alias("now"), *run)
    if stored is not None:
        again = F.col("touched_in") == run[1]
        sides = sides.unionByName(stored.select(*keys, values.alias("row"), F.when(again, F.col("before")).otherwise(F.col("batches")).alias("before"),
                                                F.lit(0).cast("long").alias("now"), *RUN))
    return sides.groupBy(*keys).agg(
        F.max_by("row", F.struct("row.batch_time", "row.batch_id")).alias("row"), F.sum("before").alias("before"),
        (F.sum("before") + F.sum("now")).alias("batches"), F.min("inserted_in").alias("inserted_in"), F.max("touched_in").alias("touched_in"),
    ).select(*keys, "row.*", "before", "batches", *RUN)


def _merge_by_key(stored: DataFrame | None, merged: DataFrame, rows: DataFrame, keys: list[str], run: list[F.Column]) -> DataFrame:
    """``merged`` with the runs that brought and last touched each key."""
    runs = rows.select(*keys, *run).distinct()
    if stored is not None:
        runs = runs.unionByName(stored.select(*keys, *RUN))
    runs = runs.groupBy(*keys).agg(F.min("inserted_in").alias("inserted_in"), F.max("touched_in").alias("touched_in"))
    return merged.join(runs, keys)


def run_week(wh: Warehouse, week: dt.date) -> None:
    """One run: appends the week's staged rows to bronze, merges them into silver and gold, then logs it."""
    boards = wh.read("staging", "weekly_boards").where(F.col("run_week") == F.lit(week))
    stats = wh.read("staging", "weekly_stats").where(F.col("run_week") == F.lit(week))
    run = [F.lit(week).alias(c) for c in RUN]
    stored = {t: wh.read(layer, t) for t, (layer, _) in MERGED.items()}

    def append(table: str) -> int:
        if table in C.BOARD_TABLES:
            part = b.board_part(boards.where("not is_stored").drop("run_week", "is_stored", "batch_time"), table)
            return wh.append(part, b.BRONZE, table, [C.board_stamp_names(table)[0]])
        mode = C.STATS_MODE_OF_TABLE[table]
        return wh.append(b.stats_part(stats.where("not is_stored"), mode), b.BRONZE, table, [f"{mode}_created_date"])

    def players() -> DataFrame:
        rows = an.player_sightings(boards)
        known = stored["player_dimension"]
        return _merge_by_key(known, an.merge_player_dimension(known, rows), rows, ["player_id"], run)

    def ratings() -> DataFrame:
        days = an.daily_ratings(stats).select("*", *run)
        known = stored["rating_daily"]  # a day lies in one week, so its row comes from one run
        return days if known is None else days.unionByName(known.join(days, MERGED["rating_daily"][1], "left_anti"))

    merges: dict[str, Callable[[], DataFrame]] = {
        "board_latest": lambda: merge_boards(stored["board_latest"], boards, run), "player_dimension": players, "rating_daily": ratings}
    run_concurrently({t: (lambda t=t: append(t)) for t in b.ALL_TABLES}
                     | {t: (lambda t=t, m=m: wh.publish(m(), MERGED[t][0], t)) for t, m in merges.items()})
    brought, new = F.col("touched_in") == F.lit(week), F.col("inserted_in") == F.lit(week)
    counts = [wh.read(layer, t).agg(F.count_if(new).alias("inserted"), F.count_if(brought & ~new).alias("updated"), F.count(F.lit(1)).alias("total_rows"))
              .select(F.lit(week).alias("run_week"), F.lit(t).alias("table_name"), "*") for t, (layer, _) in MERGED.items()]
    # One file holds the three lines, so a run is logged in whole or not at all.
    wh.append(counts[0].union(counts[1]).union(counts[2]).coalesce(1), "gold", "run_log")


def warehouse_weekly_runs(spark: SparkSession, data_dir: str, as_of=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Runs every week with an admitted batch that the log doesn't list yet, in time order, and returns the log.

    A batch belongs to the week, Monday to Sunday, of its earliest request.  Run
    a week once it is over: batches that land later don't open it again.
    """
    wh = warehouse or scratch_warehouse(spark, "weekly")
    responses = payloads(spark, data_dir)
    log = wh.read("gold", "run_log")
    done = [] if log is None else [r.run_week for r in log.select("run_week").distinct().collect()]  # one row per week
    for week in stage_weeks(responses, wh, as_timestamp(as_of) or b.default_as_of(responses), done):
        run_week(wh, week)
    log = wh.read("gold", "run_log")
    return spark.createDataFrame([], "run_week date, table_name string, inserted long, updated long, total_rows long") if log is None else log
