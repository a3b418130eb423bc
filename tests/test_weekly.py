"""Weekly runs against the same tables made in one go, and runs that stop half-way."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from rookery.jobs import analytics, weekly
from rookery.jobs.bronze import loaded_rows
from rookery.jobs.common import scratch_warehouse
from rookery.plans import bronze as b


def rows_of(df, columns=None):
    return sorted(map(str, df.select(*(columns or df.columns)).collect()))


def tables(wh):
    merged = {t: rows_of(wh.read(layer, t)) for t, (layer, _) in weekly.MERGED.items()}
    return merged | {t: rows_of(wh.read(b.BRONZE, t)) for t in b.ALL_TABLES}


def test_weeks_add_up_to_one_load(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.01")
    wh = scratch_warehouse(spark, "weekly")
    log = {(r.run_week, r.table_name): (r.inserted, r.updated, r.total_rows) for r in weekly.warehouse_weekly_runs(spark, folder, warehouse=wh).collect()}

    # The counts, from the keys of each week's rows.
    boards, stats = (x.toPandas() for x in loaded_rows(spark, folder))
    brought = defaultdict(set)
    for r in boards.itertuples():
        week = r.batch_time.date() - dt.timedelta(r.batch_time.weekday())
        brought[week, "board_latest"].add((r.target_table, r.player_id))
        brought[week, "player_dimension"].add(r.player_id)
    for r in stats[stats.last_rating.notna()].itertuples():
        week = r.batch_time.date() - dt.timedelta(r.batch_time.weekday())
        brought[week, "rating_daily"].add((r.target_table, r.batch_time.date()))
    want = {}
    for table in weekly.MERGED:
        held = set()
        for week in sorted({w for w, _ in log}):
            keys = brought[week, table]
            want[week, table] = len(keys - held), len(keys & held), len(keys | held)
            held |= keys
    assert log == want and {w for w, _ in brought} <= {w for w, _ in log}

    # After the last run each table is what one merge of everything gives.
    for table, job in (("board_latest", analytics.board_latest_upsert), ("player_dimension", analytics.player_dimension_upsert),
                       ("rating_daily", analytics.rating_daily_gold)):
        one = job(spark, folder)
        assert rows_of(wh.read(weekly.MERGED[table][0], table), one.columns) == rows_of(one)
    after = tables(wh)
    assert len(after["daily_leaderboards"]) == (boards.target_table == "daily_leaderboards").sum()

    # Nothing is left to do, and the log stays.
    again = weekly.warehouse_weekly_runs(spark, folder, warehouse=wh)
    assert again.count() == len(log) and tables(wh) == after


@pytest.mark.parametrize("stop_at", ["player_dimension", "run_log"])
def test_a_stopped_run_goes_on(spark, data_root, monkeypatch, stop_at):
    """Stops in the second week, between two tables or before the log, and runs again."""
    folder = os.path.join(data_root, "sf0.001")
    whole, wh = scratch_warehouse(spark, "whole"), scratch_warehouse(spark, "stopped")
    want = rows_of(weekly.warehouse_weekly_runs(spark, folder, warehouse=whole))
    calls = []
    for name in ("publish", "append"):
        def stopping(df, layer, table, *rest, kept=getattr(wh, name)):
            calls.append(table)
            if table == stop_at and calls.count(table) == 2:
                raise InterruptedError(table)
            return kept(df, layer, table, *rest)
        monkeypatch.setattr(wh, name, stopping)
    with pytest.raises(InterruptedError):
        weekly.warehouse_weekly_runs(spark, folder, warehouse=wh)
    assert rows_of(weekly.warehouse_weekly_runs(spark, folder, warehouse=wh)) == want
    assert tables(wh) == tables(whole)
