"""The fetch operator with a made-up transport: one landed row per request, never raising."""

from __future__ import annotations

import datetime as dt
import os
import sys
import uuid

from helpers import board_body, mode_stats, record, stats_body
from pyspark import cloudpickle

from rookery import contracts as C
from rookery.jobs import bronze
from rookery.jobs.common import scratch_warehouse
from rookery.jobs.fetch import fetch_land_load, fetch_payloads
from rookery.plans import bronze as plans
from rookery.sources import http

# The fake transport runs on executors, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

T = dt.datetime(2026, 1, 1)


def fake_transport(session, url, headers, timeout):
    # Answers made up for the test.
    assert headers["User-Agent"] and timeout == 10.0
    session.append(url)
    if url.endswith("/ok"):
        return 200, '{"a": 1}', None
    if url.endswith("/missing"):
        return 404, None, "http"
    if url.endswith("/slow"):
        return None, None, "timeout"
    return None, None, "connection"


def test_fetch_lands_every_request(spark):
    urls = ["https://api.example.test/ok", "https://api.example.test/missing",
            "https://api.example.test/slow", "https://api.example.test/down"]
    rows = [(i, "b1", "player_stats", f"p{i}", u, T) for i, u in enumerate(urls)]
    queued = spark.createDataFrame(
        rows, "request_id bigint, batch_id string, kind string, entity string, url string, requested_at timestamp_ntz")
    out = http.fetch_payloads(queued, partitions=2, transport=fake_transport, session_factory=list)
    got = {r["url"].rsplit("/", 1)[1]: (r["status"], r["body"], r["error"]) for r in out.collect()}
    assert got == {"ok": (200, '{"a": 1}', None), "missing": (404, None, "http"),
                   "slow": (None, None, "timeout"), "down": (None, None, "connection")}


def test_requests_transport_maps_connection_failures():
    import requests

    with requests.Session() as s:
        status, body, error = http.requests_transport(s, "http://127.0.0.1:9/none", {}, 2.0)
    assert (status, body, error) == (None, None, "connection")


def test_fetched_responses_land_once_and_load(spark, scratch):
    sent = f"{scratch}/sent"
    os.makedirs(sent)
    bodies = {"leaderboards": board_body(**{next(iter(C.BOARD_ROUTES)): [record(1, 1), record(2, 2)]}),
              "stats": stats_body({"chess_daily": mode_stats()})}

    def answer(session, url, headers, timeout):
        name = url.rsplit("/", 1)[1]
        open(f"{sent}/{name}-{uuid.uuid4().hex}", "w").close()
        return 200, bodies[name], None

    rows = [(7, "b1", "leaderboards", None, "https://api.example.test/leaderboards", T),
            (8, "b1", "player_stats", "p1", "https://api.example.test/stats", T)]
    (spark.createDataFrame(rows, "request_id bigint, batch_id string, kind string, entity string, url string, "
                                 "requested_at timestamp_ntz").write.parquet(f"{scratch}/fetch_requests.parquet"))
    landed = fetch_payloads(spark, str(scratch), f"{scratch}/landing", transport=answer, session_factory=list)
    got = landed.orderBy("fetch_id").collect()
    assert [(r.fetch_id, r.request_id) for r in got] == [(1, 7), (2, 8)]
    assert all(r.requested_at < r.fetched_at <= r.landed_at for r in got)

    written = {r.table_name: r.rows_written for r in bronze.bronze_ingest(spark, f"{scratch}/landing").collect()}
    assert sum(written[t] for t in C.BOARD_TABLES) == 2 and written["kue_daily"] == 1
    assert len(os.listdir(sent)) == 2

    again = fetch_payloads(spark, str(scratch), f"{scratch}/landing", transport=answer, session_factory=list)
    assert sorted(r.fetch_id for r in again.collect()) == [3, 4]


def test_extraction_from_recorded_responses(spark, data_root):
    """The tables equal a load of the same responses, whatever the order of requests and answers."""
    folder = os.path.join(data_root, "sf0.01")
    recorded = spark.read.parquet(f"{folder}/api_payloads.parquet")
    direct, wh = scratch_warehouse(spark, "direct"), scratch_warehouse(spark, "extraction")
    as_of = dt.datetime(2026, 7, 2)
    plans.bronze_ingest(recorded.where("request_id is not null"), direct, as_of)
    report = fetch_land_load(spark, folder, as_of=as_of, warehouse=wh, recorded=recorded.orderBy("body"), partitions=3,
                             transport=http.replay_transport).collect()
    for read in (plans.read_board_tables, plans.read_stats_tables):
        want = sorted(map(str, read(direct).drop("id").collect()))
        assert want and sorted(map(str, read(wh).drop("id").collect())) == want
    counts = {t: direct.read(plans.BRONZE, t).selectExpr("count(distinct batch_id)", "count(*)").first() for t in plans.ALL_TABLES}
    assert {r.table_name: (r.batches, r.rows_written) for r in report} == {t: tuple(c) for t, c in counts.items()}
    # The number of partitions follows the load dates, not the batches.
    partitions = [spark.sql(f"SHOW PARTITIONS {wh.qualified(plans.BRONZE, t)}").count() for t in plans.ALL_TABLES]
    assert partitions == [1] * 6 and counts["kue_daily"][0] > 1


def test_extraction_reports_the_batches_of_its_own_run(spark, scratch):
    """A warehouse that holds other batches already, and a batch whose leaderboards never arrived."""
    # Answers made up for the test.
    bodies = {"leaderboards": board_body(**{next(iter(C.BOARD_ROUTES)): [record(1, 1)]}),
              "player_stats": stats_body({"chess_daily": mode_stats()})}
    wh = scratch_warehouse(spark, "extraction")

    def run(batches: list[str], without: tuple = ()) -> dict:
        folder = f"{scratch}/{batches[0]}"
        requests = [(i, batch, kind, "p1" if kind == "player_stats" else None, f"https://api.example.test/{kind}", T)
                    for i, (batch, kind) in enumerate((b, k) for b in batches for k in bodies)]
        queued = spark.createDataFrame(requests, "request_id bigint, batch_id string, kind string, entity string, url string, "
                                                 "requested_at timestamp_ntz")
        queued.write.parquet(f"{folder}/fetch_requests.parquet")
        answers = queued.selectExpr("request_id as fetch_id", "request_id", "batch_id", "kind", "requested_at as fetched_at")
        recorded = spark.createDataFrame(
            [(r.fetch_id, r.request_id, 200, bodies[r.kind], None, r.fetched_at) for r in answers.collect()
             if (r.batch_id, r.kind) != without],
            "fetch_id bigint, request_id bigint, status int, body string, error string, fetched_at timestamp_ntz")
        report = fetch_land_load(spark, folder, warehouse=wh, recorded=recorded, transport=http.replay_transport)
        return {r.table_name: (r.batches, r.rows_written) for r in report.collect()}

    board = next(iter(C.BOARD_ROUTES.values()))
    first, second = run(["b1", "b2"]), run(["b3", "b4"], without=("b4", "leaderboards"))
    assert first[board] == first["kue_daily"] == (2, 2)
    assert second[board] == second["kue_daily"] == (1, 1)
    assert wh.read(plans.BRONZE, board).count() == 3


def test_extraction_without_answers_loads_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    none = spark.read.parquet(f"{folder}/api_payloads.parquet").limit(0)
    report = fetch_land_load(spark, folder, recorded=none, transport=http.replay_transport).collect()
    assert len(report) == 6 and not any(r.batches or r.rows_written for r in report)
