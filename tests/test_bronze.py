"""The bronze load run on small made-up payload tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import board_body, mode_stats, payload, payload_frame, record, stats_body
from rookery import contracts as C
from rookery.plans import bronze as b
from rookery.sinks.warehouse import Warehouse

AS_OF = dt.datetime(2026, 2, 1, 12, 0, 0)


def _payloads(spark):
    board1 = board_body(daily=[record(1, 1, 900), record(2, 2, 800), record(2, 3, 700),
                               record(3, 4, 600), record(3, 4, 600)],
                        live_rapid=[record(1, 1, 500, title="NaN")],
                        live_blitz="broken", tactics=[record(9, 1)])
    stats = stats_body({"chess_daily": mode_stats(1500), "chess_rapid": mode_stats(1400)})
    rows = [
        # batch b1: admitted; one stats retry after a timeout; one re-landed copy
        payload(1, "b1", "leaderboards", board1, minutes=0),
        payload(2, "b1", "player_stats", None, entity="Alice", status=None, error="timeout", minutes=0),
        payload(3, "b1", "player_stats", stats, entity="alice ", minutes=5),
        payload(3, "b1", "player_stats", stats, entity="alice ", minutes=5),
        payload(4, "b1", "player_stats", stats_body({"chess_blitz": mode_stats(1300, date="x")}),
                entity="bob", minutes=0),
        # batch b2: leaderboard is {} -> withheld
        payload(5, "b2", "leaderboards", "{}", minutes=60),
        payload(6, "b2", "player_stats", stats, entity="alice", minutes=60),
    ]
    return payload_frame(spark, rows)


def test_gate_and_choice(spark):
    meta = b.load_meta(_payloads(spark))
    from rookery.operators import payloads as pl
    gate = {r["batch_id"]: r for r in pl.gate_batches(meta).collect()}
    assert gate["b1"]["admitted"] and not gate["b2"]["admitted"]
    assert (gate["b1"]["stats_rows"], gate["b1"]["stats_usable"]) == (3, 2)
    chosen = {(r["batch_id"], r["entity_key"]): r for r in pl.choose_rows(meta).collect()}
    assert chosen[("b1", "alice")]["fetch_id"] == 3 and chosen[("b1", "alice")]["candidates"] == 2


def test_ingest_writes_contract_rows_and_rerun_adds_nothing(spark, scratch):
    wh = Warehouse(spark, scratch, prefix="t1_")
    p = _payloads(spark)
    first = b.bronze_ingest(p, wh, AS_OF)
    assert first.rows_written == {"kue_daily": 2, "kue_rapid": 2, "kue_blitz": 2,
                                  "daily_leaderboards": 2, "live_blitz_leaderboards": 0,
                                  "live_rapid_leaderboards": 1}
    boards = b.read_board_tables(wh).collect()
    # player 2 twice in daily (different ranks) is quarantined; identical player 3 rows count once.
    assert {(r["target_table"], r["player_id"]) for r in boards} == {
        ("daily_leaderboards", 1), ("daily_leaderboards", 3), ("live_rapid_leaderboards", 1)}
    rapid = [r for r in boards if r["target_table"] == "live_rapid_leaderboards"][0]
    assert rapid["title"] is None and rapid["created_time"] == AS_OF
    assert rapid["created_date"] == AS_OF.date()
    quarantine = wh.read("bronze", "board_quarantine").collect()
    assert sorted((r["player_id"], r["reasons"][0]) for r in quarantine) == [
        (2, "duplicate_in_batch"), (2, "duplicate_in_batch")]
    rejected = wh.read("bronze", "board_rejected_categories").collect()
    assert [(r["category"], r["reason"]) for r in rejected] == [("live_blitz", "not_array")]
    stats = b.read_stats_tables(wh)
    bob = stats.where((F.col("entity") == "bob") & (F.col("target_table") == "kue_blitz")).first()
    assert bob["last_rating"] == 1300 and bob["last_date"] == "x"
    alice_blitz = stats.where((F.col("entity") == "alice") & (F.col("target_table") == "kue_blitz")).first()
    assert alice_blitz["last_rating"] is None
    ids = sorted(r["id"] for r in stats.where(F.col("target_table") == "kue_daily").collect())
    assert ids == [1, 2]

    second = b.bronze_ingest(p, wh, AS_OF)
    assert all(v == 0 for v in second.rows_written.values())
    assert b.read_stats_tables(wh).count() == 6


def test_ids_continue_across_appends(spark, scratch):
    wh = Warehouse(spark, scratch, prefix="t2_")
    p = _payloads(spark)
    meta = b.load_meta(p)
    rows = b.chosen_stats_rows(p, meta)
    first = rows.where(F.col("entity") == "alice")
    b.write_stats_tables(b.plan_stats_load(first, AS_OF, {}), wh)
    maxima, stored = b.stored_stats(wh)
    assert maxima == {t: 1 for t in C.STATS_TABLES.values()}
    b.write_stats_tables(b.plan_stats_load(rows, AS_OF, maxima, stored), wh)
    got = sorted((r["target_table"], r["id"], r["entity"]) for r in b.read_stats_tables(wh).collect())
    assert [g[1] for g in got if g[0] == "kue_daily"] == [1, 2]
    assert [g[2] for g in got if g[0] == "kue_daily"] == ["alice", "bob"]


def test_partial_run_is_completed_by_rerun(spark, scratch):
    wh = Warehouse(spark, scratch, prefix="t3_")
    p = _payloads(spark)
    meta = b.load_meta(p)
    load = b.plan_board_load(p, meta, AS_OF)
    b.write_board_tables(load, wh)
    report = b.bronze_ingest(p, wh, AS_OF)
    assert report.rows_written["daily_leaderboards"] == 0
    assert report.rows_written["kue_daily"] == 2


def test_no_admitted_batch_fails_before_writing(spark, scratch):
    wh = Warehouse(spark, scratch, prefix="t4_")
    rows = [payload(1, "b9", "leaderboards", "{}"), payload(2, "b9", "player_stats", "{}", entity="x")]
    with pytest.raises(b.NoBatchAdmitted):
        b.bronze_ingest(payload_frame(spark, rows), wh, AS_OF)
    assert not wh.exists("bronze", "kue_daily")


def test_hot_group_of_copies_loads_like_one_copy(spark, scratch):
    base = [r for r in _payloads(spark).collect()]
    hot = [tuple(base[0])] * 300  # the leaderboard row re-landed 300 times
    many = payload_frame(spark, [tuple(r) for r in base] + hot)
    one = b.bronze_ingest(_payloads(spark), Warehouse(spark, scratch, prefix="h1_"), AS_OF)
    lots = b.bronze_ingest(many, Warehouse(spark, scratch, prefix="h2_"), AS_OF)
    assert one.rows_written == lots.rows_written


def test_incremental_run_adds_only_new_batches(spark, scratch):
    wh = Warehouse(spark, scratch, prefix="t5_")
    p = _payloads(spark)
    b.bronze_ingest(p, wh, AS_OF)
    later = [payload(20, "b3", "leaderboards", board_body(daily=[record(7, 1)]), minutes=600),
             payload(21, "b3", "player_stats", stats_body({"chess_daily": mode_stats()}), entity="zed",
                     minutes=600)]
    grown = p.unionByName(payload_frame(spark, later))
    since = dt.datetime(2026, 1, 1, 2, 0, 0)
    report = b.bronze_ingest(grown, wh, AS_OF, since=since)
    assert report.rows_written["daily_leaderboards"] == 1 and report.rows_written["kue_daily"] == 1
    ids = sorted(r["id"] for r in b.read_stats_tables(wh).where(F.col("target_table") == "kue_daily").collect())
    assert ids == [1, 2, 3]


def test_stats_row_without_handle_is_not_loaded_twice(spark, scratch):
    wh = Warehouse(spark, scratch, prefix="t6_")
    st = stats_body({"chess_daily": mode_stats()})
    rows = [payload(30, "b7", "leaderboards", board_body(daily=[record(1, 1)])),
            payload(31, "b7", "player_stats", st, entity=None)]
    p = payload_frame(spark, rows)
    first = b.bronze_ingest(p, wh, AS_OF)
    second = b.bronze_ingest(p, wh, AS_OF)
    assert first.rows_written["kue_daily"] == 1
    assert all(v == 0 for v in second.rows_written.values())


def test_replay_reads_no_stored_rows_between_appends(spark, scratch, monkeypatch):
    from rookery.jobs.bronze import incremental_batch_replay

    body, stats = board_body(daily=[record(1, 1)]), stats_body({"chess_daily": mode_stats()})
    rows = []
    for n, batch in enumerate("cab"):  # batches in time order, not by name
        rows += [payload(10 * n, batch, "leaderboards", body, minutes=n),
                 *[payload(10 * n + i, batch, "player_stats", stats, entity=f"p{i}", minutes=n) for i in (2, 1)]]
    payload_frame(spark, rows).write.parquet(f"{scratch}/api_payloads.parquet")
    reads, read = [], Warehouse.read
    monkeypatch.setattr(Warehouse, "read", lambda self, *table: reads.append(table) or read(self, *table))
    got = incremental_batch_replay(spark, scratch).where("target_table = 'kue_daily'").orderBy("id")
    assert [(r.id, r.batch_seq, r.batch_id, r.entity) for r in got.collect()] == [
        (2 * n + i, n + 1, batch, f"p{i}") for n, batch in enumerate("cab") for i in (1, 2)]
    assert len(reads) == len(set(reads))  # each table once, at the end


def test_board_elements_are_shuffled_once(spark):
    meta = b.load_meta(_payloads(spark))
    cats = b.materialize(b.routed_categories(b.chosen_board_documents(_payloads(spark), meta)))
    plan = b.board_candidates(cats)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_relanded_leaderboard_loads_once(spark):
    again = _payloads(spark).where("fetch_id = 1")
    rows = _payloads(spark).unionByName(again).unionByName(again)
    plain = b.plan_board_load(_payloads(spark), b.load_meta(_payloads(spark)), AS_OF)
    load = b.plan_board_load(rows, b.load_meta(rows), AS_OF)
    assert load.categories.count() == plain.categories.count() == 3
    key = ["target_table", "position", "player_id", "key_reason"]
    assert sorted(map(str, load.checked.select(*key).collect())) == sorted(map(str, plain.checked.select(*key).collect()))


def test_a_load_decides_once_which_batches_and_documents_it_takes(spark, scratch, monkeypatch):
    calls = []
    for step in ("payload_meta", "gate_batches", "choose_rows"):
        done = getattr(b.pl, step)
        monkeypatch.setattr(b.pl, step, lambda df, step=step, done=done: (calls.append(step), done(df))[1])
    report = b.bronze_ingest(_payloads(spark), Warehouse(spark, scratch, prefix="once_"))
    assert sum(report.rows_written.values()) > 0
    assert sorted(calls) == ["choose_rows", "choose_rows", "gate_batches", "payload_meta"]  # choices of each document kind
