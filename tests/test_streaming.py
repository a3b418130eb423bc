"""Stream jobs across micro-batches and restarts, on small made-up landings."""

from __future__ import annotations

import pytest
from helpers import board_body, mode_stats, payload, payload_frame, record, stats_body

from rookery.jobs import streams
from rookery.streaming import payload_streams as ps


def _land(spark, rows, folder, name):
    payload_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def test_landing_survives_restart_without_loss_or_repeats(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    lbd = board_body(daily=[record(1, 1)])
    st = stats_body({"chess_daily": mode_stats()})
    first = [payload(1, "b1", "leaderboards", lbd), payload(2, "b1", "player_stats", st, entity="a")]
    _land(spark, first, src, "part1")
    _land(spark, [payload(3, "b1", "player_stats", '{"broken', entity="b", minutes=1)], src, "part2")
    schema = payload_frame(spark, first).schema
    ps.run_to_end(ps.land_payloads(_stream(spark, src, schema), out, ckpt))
    assert spark.read.parquet(out).count() == 3
    # A re-landed copy of fetch 3 plus a new row arrive after a restart.
    again = [payload(3, "b1", "player_stats", '{"broken', entity="b", minutes=1),
             payload(4, "b1", "player_stats", st, entity="c", minutes=2)]
    _land(spark, again, src, "part3")
    ps.run_to_end(ps.land_payloads(_stream(spark, src, schema), out, ckpt))
    rows = spark.read.parquet(out).collect()
    assert sorted(r["fetch_id"] for r in rows) == [1, 2, 3, 4]
    flags = {r["fetch_id"]: (r["is_json"], r["usable"]) for r in rows}
    assert flags[3] == (False, False) and flags[4] == (True, True)


def test_gate_admission_emits_each_batch_once(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    lbd = board_body(daily=[record(1, 1)])
    st = stats_body({"chess_daily": mode_stats()})
    _land(spark, [payload(1, "b1", "leaderboards", lbd, landed_delay_s=10)], src, "p1")
    _land(spark, [payload(2, "b1", "player_stats", "{}", entity="a", landed_delay_s=20),
                  payload(3, "b1", "player_stats", st, entity="a", landed_delay_s=40)], src, "p2")
    _land(spark, [payload(4, "b1", "leaderboards", lbd, landed_delay_s=90)], src, "p3")
    schema = payload_frame(spark, [payload(1, "b1", "leaderboards", lbd)]).schema
    ps.run_to_end(ps.gate_admission(_stream(spark, src, schema), out, ckpt))
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["admitted_at"] == r["stats_landed_at"] > r["lb_landed_at"]


def test_board_latest_over_many_micro_batches_and_a_restart(spark, sf_small, scratch):
    import os

    from pyspark.sql import functions as F

    from rookery.jobs import analytics
    from rookery.plans.bronze import default_as_of
    from rookery.sources.tables import payloads

    src = f"{scratch}/src"
    p = payloads(spark, sf_small)
    ts = sorted(r["landed_at"] for r in p.select("landed_at").distinct().collect())
    cut1, cut2 = ts[len(ts) // 3], ts[2 * len(ts) // 3]
    parts = [p.where(F.col("landed_at") < cut1),
             p.where((F.col("landed_at") >= cut1) & (F.col("landed_at") < cut2)),
             p.where(F.col("landed_at") >= cut2)]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{src}/part{i}")
    as_of = default_as_of(p)
    schema = spark.read.parquet(os.path.join(sf_small, "api_payloads.parquet")).schema
    root, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    # First run sees two files, the restart the third.
    first = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
             .option("recursiveFileLookup", "true").parquet(f"{src}/part[01]"))
    ps.run_to_end(ps.board_latest(first, root, ckpt, as_of))
    rest = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(f"{src}/part[012]"))
    ps.run_to_end(ps.board_latest(rest, root, ckpt, as_of))
    got = ps.read_board_latest(spark, root)
    want = analytics.board_latest_upsert(spark, sf_small)
    cols = sorted(want.columns)
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in want.select(*cols).collect())


def _latest(spark, root):
    return {(r.target_table, r.player_id): (r.batch_id, r.score, r.batches) for r in ps.read_board_latest(spark, root).collect()}


def test_board_latest_follows_batches_and_refetches_of_one_day(spark, scratch):
    """Two batches of one day in separate micro-batches; then a re-fetch that removes a player; then an older file."""
    import datetime as dt

    src, root, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    b1, b2, b0 = "run_20260101T0000_aa", "run_20260101T0600_bb", "run_20251231T0000_cc"
    st = stats_body({"chess_daily": mode_stats()})

    def batch(name, first_id, players, minutes):
        body = board_body(**{c: [record(p, i + 1, score) for i, (p, score) in enumerate(players)]
                             for c in ("daily", "live_rapid", "live_blitz")})
        return [payload(first_id, name, "leaderboards", body, minutes=minutes),
                payload(first_id + 1, name, "player_stats", st, entity="a", minutes=minutes)]

    steps = [(batch(b1, 1, [(1, 900), (2, 800)], 0), {1: (b1, 900, 1), 2: (b1, 800, 1)}),
             (batch(b2, 3, [(1, 950)], 360), {1: (b2, 950, 2), 2: (b1, 800, 1)}),
             (batch(b1, 5, [(1, 910)], 700), {1: (b2, 950, 2)}),
             (batch(b0, 7, [(3, 700)], -1440), {1: (b2, 950, 2), 3: (b0, 700, 1)})]
    schema = payload_frame(spark, steps[0][0]).schema
    for i, (rows, want) in enumerate(steps):
        _land(spark, rows, src, f"p{i}")
        ps.run_to_end(ps.board_latest(_stream(spark, src, schema), root, ckpt, dt.datetime(2026, 2, 1)))
        got = _latest(spark, root)
        assert {p: v for (t, p), v in got.items()} == want and len(got) == 3 * len(want), i


def test_landing_keeps_rows_that_arrive_long_after_newer_ones(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    rows = [payload(i, "b1", "leaderboards", "{}", minutes=m) for i, m in ((1, 5000), (2, 9000), (3, 0))]
    for i, row in enumerate(rows):
        _land(spark, [row, row], src, f"p{i}")
        ps.run_to_end(ps.dedup_payloads(_stream(spark, src, payload_frame(spark, rows).schema), out, ckpt))
    _land(spark, rows, src, "again")
    ps.run_to_end(ps.dedup_payloads(_stream(spark, src, payload_frame(spark, rows).schema), out, ckpt))
    assert sorted(r.fetch_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_upsert_partitions_touches_only_incoming_partitions(spark, scratch):
    from pyspark.sql import functions as F

    path = f"{scratch}/t"
    part = {"bucket": F.col("k") % 3}
    first = spark.createDataFrame([(k, f"v{k}") for k in range(9)], "k long, v string")
    ps.upsert_partitions(first, path, ["k"], part)
    update = spark.createDataFrame([(1, "new1"), (10, "v10")], "k long, v string")
    ps.upsert_partitions(update, path, ["k"], part)
    ps.upsert_partitions(update, path, ["k"], part)  # a replayed micro-batch
    got = {r["k"]: r["v"] for r in spark.read.parquet(path).collect()}
    assert got == {**{k: f"v{k}" for k in range(9)}, 1: "new1", 10: "v10"}


@pytest.mark.parametrize(("rows_per_file", "files"), [(1000, [1, 1, 1]), (50, [2, 2, 2])])
def test_upserts_write_few_files_to_a_partition(spark, scratch, monkeypatch, rows_per_file, files):
    from pyspark.sql import functions as F

    monkeypatch.setattr(ps, "ROWS_PER_FILE", rows_per_file)
    rows = spark.range(270).withColumnRenamed("id", "k").repartition(4)  # rows of each partition in every task
    for n in (270, 90):
        ps.upsert_partitions(rows.where(F.col("k") < n), scratch, ["k"], {"bucket": F.col("k") % 3})
        stored = spark.read.parquet(scratch)
        assert sorted(r.k for r in stored.collect()) == list(range(270))
        in_bucket = stored.select("bucket", F.input_file_name().alias("file")).distinct().groupBy("bucket").count().collect()
        assert len(in_bucket) == 3 and all(r["count"] <= most for r, most in zip(in_bucket, files, strict=True))


def test_latest_player_stats_of_odd_documents(spark, scratch):
    """Handles in several spellings or missing, modes that are absent, null or no object, and values of other types."""
    def stats(fetch_id, entity, minutes, **modes):
        return payload(fetch_id, "b1", "player_stats", stats_body({f"chess_{m}": v for m, v in modes.items()}), entity=entity, minutes=minutes)

    odd = mode_stats(rating="1500", best=1600.5, win=2.0, loss=2**40, draw=None)
    newest = stats(3, "ann", 9, daily=mode_stats(1700))
    landed = [stats(1, " Ann", 0, daily=mode_stats(1500), rapid=mode_stats(1400)), newest, newest,
              stats(2, "ANN", 9, daily=mode_stats(1600), blitz=None), stats(4, None, 0, daily=odd), stats(5, "bob", 0, rapid=7),
              stats(6, "cy", 0, bullet=mode_stats()), payload(7, "b1", "player_stats", "{", entity="ann", minutes=20),
              payload(8, "b1", "leaderboards", stats_body({"chess_daily": mode_stats()}), entity="ann", minutes=20)]
    payload_frame(spark, landed).write.parquet(f"{scratch}/api_payloads.parquet")
    latest = streams.stream_latest_player_stats(spark, scratch).drop("fetched_at")
    assert latest.columns == ["entity_key", "mode", "fetch_id", "last_rating", "best_rating", "record_win", "record_loss", "record_draw"]
    assert sorted(map(tuple, latest.collect()), key=str) == sorted([
        ("ann", "daily", 3, 1700, 1600, 3, 2, 1), ("ann", "rapid", 1, 1400, 1600, 3, 2, 1), ("ann", "blitz", 2, *[None] * 5),
        (None, "daily", 4, None, None, 2, None, None), ("bob", "rapid", 5, *[None] * 5)], key=str)


def test_gate_never_emits_a_batch_twice_after_restarts(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    lbd = board_body(daily=[record(1, 1)])
    st = stats_body({"chess_daily": mode_stats()})
    schema = payload_frame(spark, [payload(1, "b1", "leaderboards", lbd)]).schema
    _land(spark, [payload(1, "b1", "leaderboards", lbd), payload(2, "b1", "player_stats", st, entity="a")],
          src, "p1")
    ps.run_to_end(ps.gate_admission(_stream(spark, src, schema), out, ckpt))
    # Much later landings (a new batch, then a re-fetch of b1) arrive after restarts.
    _land(spark, [payload(3, "b2", "leaderboards", lbd, minutes=3 * 24 * 60)], src, "p2")
    ps.run_to_end(ps.gate_admission(_stream(spark, src, schema), out, ckpt))
    _land(spark, [payload(4, "b1", "leaderboards", lbd, minutes=3 * 24 * 60 + 5),
                  payload(5, "b1", "player_stats", st, entity="a", minutes=3 * 24 * 60 + 5)], src, "p3")
    ps.run_to_end(ps.gate_admission(_stream(spark, src, schema), out, ckpt))
    assert [r["batch_id"] for r in spark.read.parquet(out).collect()] == ["b1"]


def test_error_windows_count_each_response_once(spark, scratch):
    rows = [payload(i, "b1", "player_stats", None, entity="p", status=None, error=error, minutes=minutes)
            for i, error, minutes in [(1, "timeout", 5), (2, "timeout", 20), (3, "http", 20), (4, "timeout", 70)]]
    for n, part in enumerate([rows[:3], rows[:2] + rows[3:] * 2]):  # copies land in the same file and in a later one
        payload_frame(spark, part).coalesce(1).write.parquet(f"{scratch}/in/{n}")
    stream = ps.payload_stream(spark, f"{scratch}/in/*", schema=payload_frame(spark, rows).schema, max_files_per_trigger=1)
    ps.run_to_end(ps.fetch_errors_windowed(stream, f"{scratch}/out", f"{scratch}/cp"))
    got = {(r.window_start.hour, r.error): r.responses for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {(0, "timeout"): 2, (0, "http"): 1, (1, "timeout"): 1}


@pytest.mark.parametrize(("job", "rows"), [
    ("stream_dedup_payloads", 3),
    ("stream_board_latest", 1),
    ("stream_fetch_errors_windowed", 1),
    ("stream_gate_admission", 1),
    ("stream_payload_landing", 3),
    ("stream_latest_player_stats", 1),
])
def test_stream_jobs_read_a_table_of_several_files(spark, scratch, job, rows):
    landed = [payload(1, "b1", "leaderboards", board_body(daily=[record(1, 1)])),
              payload(2, "b1", "player_stats", stats_body({"chess_daily": mode_stats()}), entity="a"),
              payload(3, "b1", "player_stats", None, entity="b", status=None, error="timeout")]
    payload_frame(spark, landed).repartition(3, "fetch_id").write.parquet(f"{scratch}/api_payloads.parquet")
    assert getattr(streams, job)(spark, scratch).count() == rows
