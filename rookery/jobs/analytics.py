"""Silver and gold jobs over the loaded bronze rows.

Every job here starts from the rows a bronze load writes (leaderboards or
player stats) and aggregates, ranks or merges them.  Per-player series use
the bucketed operators of :mod:`rookery.operators.series`, and every "latest
row per key" is a partial aggregation (``max_by``), so a player present in
every snapshot never lands on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery import contracts as C
from rookery.functions import json as jf
from rookery.jobs.bronze import loaded_board_rows, loaded_rows, loaded_stats_rows
from rookery.jobs.common import scratch_warehouse
from rookery.operators import payloads as pl
from rookery.operators import series
from rookery.operators.joins import checked_broadcast, materialize
from rookery.operators.keys import dense_ids
from rookery.plans.bronze import append_once
from rookery.sinks.warehouse import Warehouse
from rookery.sources.tables import read_table


def mode_of_table(table: F.Column) -> F.Column:
    """Rating mode (daily, rapid, blitz) of a stats table name."""
    return F.create_map(*[F.lit(x) for kv in C.STATS_MODE_OF_TABLE.items() for x in kv])[table]


BOARD_OF_MODE = {"daily": "daily_leaderboards", "rapid": "live_rapid_leaderboards",
                 "blitz": "live_blitz_leaderboards"}


def _mode(df: DataFrame) -> DataFrame:
    return df.withColumn("mode", mode_of_table(F.col("target_table")))


def country_code(url: F.Column) -> F.Column:
    """Upper-cased text after the last slash of a country URL."""
    return F.upper(F.substring_index(url, "/", -1))


# ---------------------------------------------------------------------------
# Leaderboard reads
# ---------------------------------------------------------------------------


def top_players(rows: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` rows of each board snapshot by score desc, rank asc, player_id asc."""
    w = Window.partitionBy("batch_id", "target_table").orderBy(
        F.col("score").desc(), F.col("rank").asc(), F.col("player_id").asc())
    return rows.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)


def top_players_per_board(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The top ten players of each routed board in every loaded snapshot."""
    top = top_players(loaded_board_rows(spark, data_dir, as_of), k)
    return top.select("batch_id", "target_table", F.col("pos").cast("int"), "player_id", "username",
                      "score", "rank")


def multi_board_players(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Players on two or three of the loaded boards in the same snapshot."""
    rows = loaded_board_rows(spark, data_dir, as_of)
    agg = rows.groupBy("batch_id", "player_id").agg(
        F.sort_array(F.collect_set("target_table")).alias("board_list"))
    return (agg.withColumn("boards", F.size("board_list").cast("int"))
            .where(F.col("boards") >= 2).select("batch_id", "player_id", "boards", "board_list"))


def score_rank_consistency(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per board snapshot: equal ranks and rank-score inversions.

    A snapshot is one leaderboard array of one document, so its rows are
    gathered into one array and the pairs are counted inside the row with
    higher-order functions; no pair is ever materialized as a row.
    """
    rows = loaded_board_rows(spark, data_dir, as_of)
    boards = rows.groupBy("batch_id", "target_table").agg(
        F.collect_list(F.struct("rank", "score")).alias("rs"))
    ties = F.aggregate("rs", F.lit(0).cast("long"), lambda acc, x: acc + F.size(
        F.filter("rs", lambda y: y["rank"] == x["rank"])).cast("long") - 1)
    inversions = F.aggregate("rs", F.lit(0).cast("long"), lambda acc, x: acc + F.size(
        F.filter("rs", lambda y: (y["rank"] < x["rank"]) & (y["score"] < x["score"]))).cast("long"))
    out = boards.select("batch_id", "target_table", F.size("rs").cast("long").alias("players"),
                        (ties / 2).cast("long").alias("rank_ties"), inversions.alias("inversions"))
    return out.withColumn("consistent", (F.col("rank_ties") == 0) & (F.col("inversions") == 0))


def country_board_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Players and scores per country on each board, with country names."""
    rows = loaded_board_rows(spark, data_dir, as_of).withColumn(
        "country_code", country_code(F.col("country_api_url")))
    agg = rows.groupBy("target_table", "country_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("player_id").alias("players"),
        F.max("score").alias("best_score"), F.avg("score").alias("avg_score"))
    countries = checked_broadcast(read_table(spark, data_dir, "countries").select(
        F.col("code").alias("country_code"), F.col("name").alias("country_name")))
    return agg.join(countries, "country_code", "left").select(
        "target_table", "country_code", "country_name", "rows", "players", "best_score", "avg_score")


def title_mix_per_board(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Share of each title (NULL for untitled) on each board over all snapshots."""
    rows = loaded_board_rows(spark, data_dir, as_of)
    agg = rows.groupBy("target_table", "title").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("player_id").alias("players"))
    # One row per board and title: a window per board spans only the distinct titles.
    total = F.sum("rows").over(Window.partitionBy("target_table"))
    return agg.withColumn("share", F.col("rows") / total)


def _newest_batch_rows(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("target_table").agg(F.max(F.struct("batch_time", "batch_id")).alias("_n"))
    return rows.join(newest.select("target_table", F.col("_n.batch_id").alias("batch_id")),
                     ["target_table", "batch_id"])


def win_rate_leaders(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """Top players by win rate on each board's newest snapshot."""
    rows = _newest_batch_rows(loaded_board_rows(spark, data_dir, as_of))
    games = F.col("win_count").cast("long") + F.col("loss_count").cast("long") + F.col("draw_count").cast("long")
    rated = (rows.withColumn("games", games)
             .where(F.col("games").isNotNull() & (F.col("games") > 0))
             .withColumn("win_rate", F.col("win_count") / F.col("games")))
    w = Window.partitionBy("target_table").orderBy(
        F.col("win_rate").desc(), F.col("games").desc(), F.col("player_id").asc())
    top = rated.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    return top.select("target_table", F.col("pos").cast("int"), "batch_id", "player_id", "username",
                      "games", "win_rate")


# ---------------------------------------------------------------------------
# Board history: ordering of snapshots per board
# ---------------------------------------------------------------------------


def board_batches(rows: DataFrame) -> DataFrame:
    """(target_table, batch_id, seq, prev_batch_id): each board's snapshots in batch order."""
    batches = rows.select("target_table", "batch_id", "batch_time").distinct()
    numbered = materialize(dense_ids(batches, "seq", ["target_table"], ["batch_time", "batch_id"]))
    prev = numbered.select("target_table", (F.col("seq") + 1).alias("seq"),
                           F.col("batch_id").alias("prev_batch_id"))
    return numbered.join(prev, ["target_table", "seq"], "left").select(
        "target_table", "batch_id", "batch_time", "seq", "prev_batch_id")


def rank_movement(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each loaded row against the same player's rank in the board's previous snapshot."""
    rows = materialize(loaded_board_rows(spark, data_dir, as_of))
    order = board_batches(rows)
    cur = rows.join(order.select("target_table", "batch_id", "prev_batch_id"), ["target_table", "batch_id"])
    prev = rows.select("target_table", F.col("batch_id").alias("prev_batch_id"), "player_id",
                       F.col("rank").alias("prev_rank"))
    out = cur.join(prev, ["target_table", "prev_batch_id", "player_id"], "left")
    return out.select("batch_id", "target_table", "player_id", "rank", "prev_batch_id", "prev_rank",
                      (F.col("prev_rank") - F.col("rank")).alias("movement"),
                      F.col("prev_rank").isNull().alias("new_entry"))


def board_entries_exits(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Players entering, leaving and staying on each board between consecutive snapshots."""
    rows = materialize(loaded_board_rows(spark, data_dir, as_of))
    order = board_batches(rows)
    nxt = order.where(F.col("prev_batch_id").isNotNull()).select(
        "target_table", F.col("prev_batch_id").alias("batch_id"), F.col("batch_id").alias("next_batch_id"))
    now = rows.select("target_table", "batch_id", "player_id").distinct().withColumn("_now", F.lit(True))
    before = (rows.select("target_table", "batch_id", "player_id").distinct()
              .join(nxt, ["target_table", "batch_id"])
              .select("target_table", F.col("next_batch_id").alias("batch_id"), "player_id",
                      F.lit(True).alias("_before")))
    both = now.join(before, ["target_table", "batch_id", "player_id"], "full")
    counts = both.groupBy("target_table", "batch_id").agg(
        F.count_if(F.col("_now") & F.col("_before").isNull()).alias("entered"),
        F.count_if(F.col("_now").isNull() & F.col("_before")).alias("exited"),
        F.count_if(F.col("_now") & F.col("_before")).alias("stayed"))
    return order.select("target_table", "batch_id", "prev_batch_id").join(
        counts, ["target_table", "batch_id"], "left").select(
        "target_table", "batch_id", "prev_batch_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["entered", "exited", "stayed"]])


def top10_streaks(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """Longest run of consecutive board snapshots each player spent in the top ``k``.

    Runs are found as islands: within a player's top-``k`` snapshots, seq
    minus the running count is constant along a run.
    """
    rows = materialize(loaded_board_rows(spark, data_dir, as_of))
    order = board_batches(rows)
    top = top_players(rows, k).select("target_table", "batch_id", "player_id")
    top = top.join(order.select("target_table", "batch_id", "seq"), ["target_table", "batch_id"])
    keys = ["target_table", "player_id"]
    counted = series.with_running_count(top, keys, ["seq"], F.lit(True), series.block_bucket(F.col("seq")), "_n")
    islands = counted.groupBy(*keys, (F.col("seq") - F.col("_n")).alias("_island")).agg(
        F.count(F.lit(1)).alias("_len"), F.min_by("batch_id", "seq").alias("_start"),
        F.min("seq").alias("_start_seq"))
    best = islands.groupBy(*keys).agg(
        F.sum("_len").alias("appearances"),
        F.max(F.struct(F.col("_len"), (-F.col("_start_seq")).alias("_neg"), F.col("_start"))).alias("_b"))
    return best.select(*keys, F.col("appearances").cast("long"),
                       F.col("_b._len").cast("long").alias("longest_streak"),
                       F.col("_b._start").alias("streak_start"))


# ---------------------------------------------------------------------------
# Silver merges
# ---------------------------------------------------------------------------

LATEST_BOARD_VALUES = ["batch_id", "username", "score", "rank", "title", "account_status"]


def merge_latest(existing: DataFrame | None, incoming: DataFrame, keys: list[str],
                 order: list[str], values: list[str]) -> DataFrame:
    """Keep, per key, the values of the row latest in ``order`` across stored and incoming rows.

    An incoming row replaces the stored one only when it is later and inserts
    when the key is new; merging the same rows again, or in another order,
    gives the same table.  ``max_by`` aggregates partially, so a key present in
    many snapshots is combined on every executor before the shuffle.
    """
    values = [v for v in values if v not in order]
    cols = keys + order + values
    rows = incoming.select(*cols)
    if existing is not None:
        rows = existing.select(*cols).unionByName(rows)
    agg = rows.groupBy(*keys).agg(F.max_by(F.struct(*order, *values), F.struct(*order)).alias("_l"))
    return agg.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in order + values])


def board_latest_upsert(spark: SparkSession, data_dir: str, as_of=None,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the loaded snapshots into the silver table of every player's latest row per board.

    ``warehouse`` holds the table between runs; batches may come in any order
    and more than once.  ``board_sightings`` keeps which batches a player was in.
    """
    wh = warehouse or scratch_warehouse(spark, "board_latest")
    keys = ["target_table", "player_id"]
    rows = loaded_board_rows(spark, data_dir, as_of)
    append_once(rows.select(*keys, "batch_id"), wh, "silver", "board_sightings", [*keys, "batch_id"])
    latest = merge_latest(wh.read("silver", "board_latest"), rows, keys, ["batch_time", "batch_id"], LATEST_BOARD_VALUES)
    batches = wh.read("silver", "board_sightings").groupBy(*keys).agg(F.count(F.lit(1)).alias("batches"))
    wh.publish(latest.join(batches, keys), "silver", "board_latest")
    return wh.read("silver", "board_latest").select(
        "target_table", "player_id", "batch_id", "username", "score", "rank", "title",
        "account_status", "batches")


PROFILE_COLUMNS = ["username", "player_name", "title", "country_api_url", "account_status",
                   "avatar_url", "flair_code"]


def player_batch_profiles(rows: DataFrame) -> DataFrame:
    """One row per (player_id, batch_id): the profile from the first board in name order."""
    return rows.groupBy("player_id", "batch_id").agg(
        F.min("batch_time").alias("batch_time"),
        F.min_by(F.struct(*PROFILE_COLUMNS), F.col("target_table")).alias("_p"),
    ).select("player_id", "batch_id", "batch_time", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_COLUMNS])


def merge_player_dimension(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge dimension rows by player_id: latest profile, earliest first and latest last sighting.

    Both sides hold the dimension's columns; merging the same rows again, or
    in another order, gives the same table.
    """
    cols = ["player_id", *PROFILE_COLUMNS, "first_seen_at", "last_seen_at", "last_batch_id"]
    rows = incoming.select(*cols)
    if existing is not None:
        rows = existing.select(*cols).unionByName(rows)
    agg = rows.groupBy("player_id").agg(
        F.max_by(F.struct("last_batch_id", *PROFILE_COLUMNS),
                 F.struct("last_seen_at", "last_batch_id")).alias("_l"),
        F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"))
    return agg.select("player_id", *[F.col(f"_l.{c}").alias(c) for c in PROFILE_COLUMNS],
                      "first_seen_at", "last_seen_at", F.col("_l.last_batch_id").alias("last_batch_id"))


def player_sightings(rows: DataFrame) -> DataFrame:
    """Loaded board rows as dimension rows, one per player and batch."""
    return player_batch_profiles(rows).select(
        "player_id", *PROFILE_COLUMNS, F.col("batch_time").alias("first_seen_at"),
        F.col("batch_time").alias("last_seen_at"), F.col("batch_id").alias("last_batch_id"))


def player_dimension_upsert(spark: SparkSession, data_dir: str, as_of=None,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the loaded players into the dimension: latest profile per id, first and last sighting.

    ``warehouse`` holds the dimension between runs.
    """
    wh = warehouse or scratch_warehouse(spark, "player_dim")
    incoming = player_sightings(loaded_board_rows(spark, data_dir, as_of))
    wh.publish(merge_player_dimension(wh.read("silver", "player_dim"), incoming), "silver", "player_dim")
    return wh.read("silver", "player_dim").select(
        "player_id", "username", "player_name", "title", "country_api_url", "account_status",
        "avatar_url", "flair_code", "first_seen_at", "last_seen_at", "last_batch_id")


HISTORY_ATTRS = ["username", "title", "account_status", "country_api_url"]


def profile_versions(profiles: DataFrame) -> DataFrame:
    """Validity intervals from one profile per player and batch; a change back opens a version too."""
    keys, order = ["player_id"], ["batch_time", "batch_id"]
    bucket = series.day_bucket(F.col("batch_time"))
    with_prev = series.with_previous(profiles, keys, order, HISTORY_ATTRS + ["batch_id"], bucket)
    changed = F.col("prev_batch_id").isNull()
    for a in HISTORY_ATTRS:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"prev_{a}"))
    flagged = with_prev.withColumn("_starts", changed)
    numbered = series.with_running_count(flagged, keys, order, F.col("_starts"), bucket, "version")
    starts = numbered.where("_starts").select("player_id", F.col("version").cast("int"), *HISTORY_ATTRS,
                                              F.col("batch_time").alias("valid_from"))
    nxt = starts.select("player_id", (F.col("version") - 1).alias("version"),
                        F.col("valid_from").alias("valid_to"))
    return starts.join(nxt, ["player_id", "version"], "left").withColumn(
        "is_current", F.col("valid_to").isNull())


def player_dimension_history(spark: SparkSession, data_dir: str, as_of=None,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the loaded players into the type-2 history of handle, title, status and country.

    ``warehouse`` holds the history between runs, and in ``player_profiles`` the
    profile of each batch.  Only players of the incoming batches get their
    intervals anew, from all their profiles, so a batch that comes late splits
    an interval where it belongs.
    """
    wh = warehouse or scratch_warehouse(spark, "player_hist")
    incoming = materialize(player_batch_profiles(loaded_board_rows(spark, data_dir, as_of))
                           .select("player_id", "batch_id", "batch_time", *HISTORY_ATTRS))
    append_once(incoming, wh, "silver", "player_profiles", ["player_id", "batch_id"])
    touched = incoming.select("player_id").distinct()
    versions = profile_versions(materialize(wh.read("silver", "player_profiles").join(touched, "player_id", "left_semi")))
    stored = wh.read("silver", "player_history")
    if stored is not None:
        versions = versions.unionByName(stored.join(touched, "player_id", "left_anti"))
    wh.publish(versions, "silver", "player_history")
    return wh.read("silver", "player_history").select(
        "player_id", "version", *HISTORY_ATTRS, "valid_from", "valid_to", "is_current")


# ---------------------------------------------------------------------------
# Player stats reads
# ---------------------------------------------------------------------------


def stats_dates_readable(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Loaded stats dates as readable UTC timestamps."""
    rows = loaded_stats_rows(spark, data_dir, as_of)
    return rows.select("target_table", "batch_id", "entity",
                       jf.epoch_seconds_to_utc_text(F.col("last_date")).alias("last_seen"),
                       jf.epoch_seconds_to_utc_text(F.col("best_date")).alias("best_seen"))


def peak_rating_per_player(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Highest ratings each player reached per mode across loaded snapshots."""
    rows = _mode(loaded_stats_rows(spark, data_dir, as_of))
    agg = rows.groupBy("entity", "mode").agg(
        F.max("best_rating").alias("max_best_rating"), F.max("last_rating").alias("max_last_rating"),
        F.count("last_rating").alias("snapshots"))
    agg = agg.where(F.col("max_best_rating").isNotNull() | F.col("max_last_rating").isNotNull())
    return agg.withColumn("peak", F.greatest("max_best_rating", "max_last_rating"))


def rating_series(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per entity, mode and batch: current rating and the change since the previous snapshot."""
    rows = _mode(loaded_stats_rows(spark, data_dir, as_of)).where(F.col("last_rating").isNotNull())
    rows = rows.select("entity", "mode", "batch_id", "batch_time", "last_rating")
    prev = series.with_previous(rows, ["entity", "mode"], ["batch_time", "batch_id"], ["last_rating"],
                                series.day_bucket(F.col("batch_time")))
    return prev.select("entity", "mode", "batch_id", "batch_time", "last_rating",
                       (F.col("last_rating") - F.col("prev_last_rating")).alias("change"))


def rating_history(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Time series of each player's rating per mode with the change between snapshots."""
    return rating_series(spark, data_dir, as_of)


def rating_daily_gold(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Gold: per mode and day, the players fetched and their ratings (latest snapshot of the day)."""
    return daily_ratings(loaded_stats_rows(spark, data_dir, as_of))


def daily_ratings(stats: DataFrame) -> DataFrame:
    """Per mode and day, the players of loaded stats rows and the extremes and mean of their latest ratings that day."""
    hist = _mode(stats).where("last_rating is not null").withColumn("day", F.to_date("batch_time"))
    latest = hist.groupBy("entity", "mode", "day").agg(
        F.max_by("last_rating", F.struct("batch_time", "batch_id")).alias("last_rating"))
    return latest.groupBy("mode", "day").agg(
        F.count(F.lit(1)).alias("players"), F.avg("last_rating").alias("avg_rating"),
        F.min("last_rating").alias("min_rating"), F.max("last_rating").alias("max_rating"))


def board_stats_join(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each loaded board row beside the same player's stats of the same batch and mode."""
    boards, stats = loaded_rows(spark, data_dir, as_of)
    boards = boards.select("batch_id", "target_table", "player_id", "score",
                           pl.normalize_handle(F.col("username")).alias("entity"))
    stats = _mode(stats).select("batch_id", "entity", "mode", "last_rating")
    board_of = F.create_map(*[F.lit(x) for kv in BOARD_OF_MODE.items() for x in kv])
    stats = stats.withColumn("target_table", board_of[F.col("mode")])
    out = boards.join(stats, ["batch_id", "target_table", "entity"])
    return out.select("batch_id", "target_table", "player_id", "entity", "score", "last_rating",
                      (F.col("score") - F.col("last_rating")).alias("gap"))


def gold_player_profile(spark: SparkSession, data_dir: str, as_of=None,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Gold table with one row per leaderboard player: identity, country, places and own ratings.

    A place is the player's latest on that board and a rating the latest of the
    handle's stats; both are NULL where there is none.
    """
    wh = warehouse or scratch_warehouse(spark, "player_profile")
    boards, stats = loaded_rows(spark, data_dir, as_of)
    players = merge_player_dimension(None, player_sightings(boards))
    latest = merge_latest(None, boards, ["target_table", "player_id"], ["batch_time", "batch_id"], ["rank"])
    ranks = latest.groupBy("player_id").agg(
        *[F.max(F.when(F.col("target_table") == t, F.col("rank"))).alias(f"{m}_rank") for m, t in BOARD_OF_MODE.items()])
    newest = F.struct("batch_time", "batch_id")
    ratings = _mode(stats).where("last_rating is not null").groupBy("entity").agg(
        *[F.max_by("last_rating", F.when(F.col("mode") == m, newest)).alias(f"{m}_rating") for m in BOARD_OF_MODE])
    countries = read_table(spark, data_dir, "countries").groupBy(F.col("code").alias("country_code")).agg(
        F.min_by("name", "country_id").alias("country_name"))
    out = (players.withColumns({"country_code": country_code(F.col("country_api_url")),
                                "entity": pl.normalize_handle(F.col("username"))})
           .join(checked_broadcast(countries), "country_code", "left")
           .join(ranks, "player_id", "left").join(ratings, "entity", "left"))
    wh.publish(out.select("player_id", "username", "title", "account_status", "country_name",
                          *[f"{m}_rank" for m in BOARD_OF_MODE], *[f"{m}_rating" for m in BOARD_OF_MODE]),
               "gold", "player_profile")
    return wh.read("gold", "player_profile")
