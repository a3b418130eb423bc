"""Corrections after re-fetches, against loads of the responses before and after.  All responses are made up."""

from __future__ import annotations

import os

import pytest
from helpers import board_body, mode_stats, payload, payload_frame, record, stats_body
from rookery.jobs.common import scratch_warehouse
from rookery.plans import bronze as b

ASIDE = ("id", "created_date", "created_time")


def stored(wh):
    """Rows of the six tables by table, batch and key: the values, and the columns that comparisons leave aside."""
    out = {}
    for rows, key in ((b.read_board_tables(wh).collect(), "player_id"), (b.read_stats_tables(wh).collect(), "entity")):
        for r in map(lambda r: r.asDict(), rows):
            k = r["target_table"], r["batch_id"], r[key]
            assert k not in out
            out[k] = {c: v for c, v in r.items() if c not in ASIDE}, {c: r.get(c) for c in ASIDE}
    return out


def differences(old, new):
    """(table, batch) -> rows added, changed and removed."""
    found = {}
    for k in old.keys() | new.keys():
        at = 0 if k not in old else 2 if k not in new else 1 if old[k][0] != new[k][0] else None
        if at is not None:
            found.setdefault(k[:2], [0, 0, 0])[at] += 1
    return found


def files(wh):
    folder = f"{wh.root}/{wh.database(b.BRONZE)}.db"
    return {os.path.join(d, f) for t in b.ALL_TABLES for d, _, fs in os.walk(f"{folder}/{t}") for f in fs if f.endswith(".parquet")}


def test_a_batch_partition_gets_one_file(spark):
    rows = []
    for n in range(3):
        board = board_body(daily=[record(i, i) for i in range(1, 9)])
        rows += [payload(10 * n, f"b{n}", "leaderboards", board, minutes=n),
                 payload(10 * n + 1, f"b{n}", "player_stats", stats_body({"chess_daily": mode_stats()}), entity="ann", minutes=n)]
    p, wh = payload_frame(spark, rows), scratch_warehouse(spark, "files")
    load = b.plan_board_load(p, b.load_meta(p), b.default_as_of(p))
    load.checked = load.checked.repartition(4)  # as large loads are
    b.write_board_tables(load, wh, partition_by="batch_id")
    assert len(files(wh)) == 3
