"""Silver tables that live across runs: batches in any order, and again, give the table of one load."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import board_body, mode_stats, payload, payload_frame, record, stats_body
from pyspark.sql import functions as F

from rookery.jobs import analytics
from rookery.plans import bronze as b
from rookery.sinks.warehouse import Warehouse

# Made-up snapshots: player 1 takes a title in the second batch only, player 2 is in two batches.
BATCHES = {
    "b1": [record(1, 1), record(2, 2)],
    "b2": [record(1, 2, title="FM")],
    "b3": [record(1, 3), record(2, 1, username=" PLAYER_9 ")],
}


def _rows(batch: str) -> list[tuple]:
    n = int(batch[1:])
    return [payload(10 * n, batch, "leaderboards", board_body(daily=BATCHES[batch], live_blitz={}), minutes=60 * n),
            payload(10 * n + 1, batch, "player_stats", stats_body({"chess_daily": mode_stats(rating=1500 + n)}),
                    entity="player_9", minutes=60 * n)]


def _folder(spark, root: str, batches: list[str]) -> str:
    folder = os.path.join(root, "-".join(batches))
    payload_frame(spark, [r for x in batches for r in _rows(x)]).coalesce(1).write.parquet(f"{folder}/api_payloads.parquet")
    spark.createDataFrame([(2, "XA", "Later"), (1, "XA", "Xanadu")], "country_id long, code string, name string") \
        .coalesce(1).write.parquet(f"{folder}/countries.parquet")
    return folder


@pytest.mark.parametrize("job", [analytics.board_latest_upsert, analytics.player_dimension_upsert,
                                 analytics.player_dimension_history])
def test_runs_in_any_order_equal_one_load(spark, scratch, job):
    whole = sorted(map(str, job(spark, _folder(spark, scratch, ["b1", "b2", "b3"])).collect()))
    wh = Warehouse(spark, f"{scratch}/warehouse", prefix=f"m_{job.__name__}_")
    late, rest = _folder(spark, scratch, ["b2"]), _folder(spark, scratch, ["b3", "b1"])
    for folder in (rest, late, rest):
        got = job(spark, folder, warehouse=wh)
    assert sorted(map(str, got.collect())) == whole


def test_late_batch_splits_an_interval(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse", prefix="split_")
    analytics.player_dimension_history(spark, _folder(spark, scratch, ["b1", "b3"]), warehouse=wh)
    got = analytics.player_dimension_history(spark, _folder(spark, scratch, ["b2"]), warehouse=wh)
    assert [(r.version, r.title) for r in got.where("player_id = 1").orderBy("version").collect()] == [
        (1, None), (2, "FM"), (3, None)]


def test_reruns_leave_every_table_as_it_is(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse", prefix="again_")
    bad = [payload(90, "b9", "leaderboards", board_body(daily=[record(5, 1)]), minutes=900)]  # withheld: no stats
    twice = [payload(80, "b8", "leaderboards", board_body(daily=[record(3, 1), record(3, 2), record(4, 3)]), minutes=800),
             payload(81, "b8", "player_stats", stats_body({"chess_daily": mode_stats()}), entity="x", minutes=800)]
    rows = payload_frame(spark, _rows("b1") + twice + bad)
    tables = [*b.ALL_TABLES, "board_quarantine", "board_rejected_categories", "withheld_batches"]
    counts = []
    for _ in range(3):
        b.bronze_ingest(rows, wh, dt.datetime(2026, 2, 1))
        counts.append({t: wh.read("bronze", t).count() for t in tables})
    assert counts[0] == counts[1] == counts[2]
    assert (counts[0]["board_quarantine"], counts[0]["board_rejected_categories"], counts[0]["withheld_batches"]) == (2, 1, 1)


def test_player_profile_joins_country_places_and_ratings(spark, scratch):
    got = analytics.gold_player_profile(spark, _folder(spark, scratch, ["b1", "b2", "b3"]))
    rows = {r.player_id: r for r in got.select("*", F.trim("username").alias("handle")).collect()}
    assert set(rows) == {1, 2}
    one, two = rows[1], rows[2]
    assert (one.country_name, one.title, one.daily_rank, one.blitz_rank, one.daily_rating) == ("Xanadu", None, 3, None, None)
    assert (two.handle, two.daily_rank, two.daily_rating, two.rapid_rating) == ("PLAYER_9", 1, 1503, None)
