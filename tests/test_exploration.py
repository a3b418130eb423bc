"""Leaf values, hot handles and missing required values, on small made-up responses."""

from __future__ import annotations

from helpers import board_body, payload, payload_frame, record
from pyspark.sql import functions as F

from rookery.jobs import bronze, explore, landing
from rookery.plans.explore import document_leaves
from rookery.sinks.warehouse import Warehouse


def _folder(spark, scratch, rows) -> str:
    payload_frame(spark, rows).coalesce(1).write.parquet(f"{scratch}/api_payloads.parquet")
    return scratch


def test_leaves_keep_number_text(spark, scratch):
    body = '{"a": {"r": 1200.0, "n": -3, "s": "1200.0", "e": {}}, "l": [1, {"x": 2}], "t": true, "z": null, "big": 12345678901}'
    clash = '{"a.b": 1, "a": {"b": 2}}'
    folder = _folder(spark, scratch, [payload(1, "b1", "player_stats", body, entity="x"),
                                      payload(2, "b1", "player_stats", clash, entity="y")])
    got = {(r.fetch_id, r.path): (r.value, r.json_type) for r in explore.stats_leaf_paths(spark, folder).collect()}
    assert got == {(1, "a.r"): ("1200.0", "number"), (1, "a.n"): ("-3", "number"), (1, "a.s"): ('"1200.0"', "string"),
                   (1, "l"): ('[1,{"x":2}]', "array"), (1, "t"): ("true", "boolean"), (1, "z"): ("null", "null"),
                   (1, "big"): ("12345678901", "number"), (2, None): (None, "collision")}


def test_hot_handles_count_each_fetch_once(spark, scratch):
    names = ["Hot"] * 30 + [None] * 10 + [f"p{i}" for i in range(60)]
    rows = [payload(i, "b1", "player_stats", "{}", entity=n) for i, n in enumerate(names)]
    folder = _folder(spark, scratch, rows + rows[40:41] * 50)
    got = {r.entity_key: (r.est_rows, r.share) for r in landing.approx_hot_entities(spark, folder).collect()}
    assert got == {"hot": (30.0, 0.3), None: (10.0, 0.1)}


def test_rows_without_required_values_are_listed_once(spark, scratch):
    rows = [payload(1, "b1", "leaderboards", board_body(daily=[record(1, 1), record(2, None), record(3, 3, score=None)])),
            payload(2, "b1", "player_stats", '{"chess_daily": {}}', entity="x")]
    folder, wh = _folder(spark, scratch, rows), Warehouse(spark, f"{scratch}/warehouse", prefix="req_")
    for _ in range(2):
        report = bronze.required_nulls_report(spark, folder, warehouse=wh).collect()
    assert len(report) == 15
    assert {(r.target_table, r.column_name) for r in report if r.null_rows} == {
        ("daily_leaderboards", "rank"), ("daily_leaderboards", "score")}
    listed = wh.read("bronze", "board_missing_values").collect()
    assert sorted((r.player_id, r.required_missing) for r in listed) == [(2, ["rank"]), (3, ["score"])]


def test_numbers_keep_their_text(spark):
    # Made-up bodies: numbers in many forms, at every level, beside strings that look like them.
    long = 'x\\" 1.0, \\\\' * 20_000
    body = '{"a": 1.50, "b": {"c": 1e2, "d": [1.0, -0, "2.50", {"e": 3.10}], "5": "6.0"}, "f": "7.70: 8.80, \\" 9.90", "g": true, "h": "' + long + '", "i":-1.0E+5}'
    df = spark.createDataFrame([(1, body)], "fetch_id long, body string").withColumn("doc", F.try_parse_json("body"))
    got = {r.path: (r.value, r.json_type) for r in document_leaves(df).collect()}
    assert got == {"a": ("1.50", "number"), "b.c": ("1e2", "number"), "b.d": ('[1.0,-0,"2.50",{"e":3.10}]', "array"), "b.5": ('"6.0"', "string"),
                   "f": ('"7.70: 8.80, \\" 9.90"', "string"), "g": ("true", "boolean"), "h": (f'"{long}"', "string"), "i": ("-1.0E+5", "number")}
