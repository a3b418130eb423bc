"""Category outcomes, record explode and contract shaping of leaderboard documents."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from helpers import DROP, payload, payload_frame, record
from rookery.operators import leaderboards as lb
from rookery.operators import payloads as pl


def _categories(spark, body):
    df = pl.with_document(payload_frame(spark, [payload(1, "b1", "leaderboards", body)]))
    return lb.board_categories(df.select("fetch_id", "batch_id", "doc"))


def test_each_category_is_checked_alone(spark):
    body = json.dumps({
        "good": [record(1, 1), record(2, 2)],
        "empty": [],
        "scalar": "not a list",
        "object": {"rank": 1},
        "nothing": None,
        "norank": [{"player_id": 5, "score": 10}],
        "strscore": [record(3, 1, score="12")],
        "fraction": [record(4, 1, score=12.5)],
        "notobject": [record(6, 1), 7],
        "badtext": [record(8, 1, title=5)],
    })
    got = {r["category"]: r["reason"] for r in _categories(spark, body).collect()}
    assert got == {"good": None, "empty": "empty_array", "scalar": "not_array", "object": "not_array",
                   "nothing": "not_array", "norank": "no_rank", "strscore": "mistyped",
                   "fraction": "mistyped", "notobject": "mistyped", "badtext": "mistyped"}


def test_explode_keeps_positions_and_union_of_keys(spark):
    body = json.dumps({"daily": [record(1, 1, title="GM"), record(2, 2, title=DROP, name="Ann")],
                       "tactics": [record(3, 1, draw_count=DROP)]})
    elems = lb.accepted_elements(_categories(spark, body))
    rows = elems.select("category", "position", *lb.api_columns(F.col("r"))).collect()
    by = {(r["category"], r["position"]): r for r in rows}
    assert by[("daily", 0)]["title"] == "GM" and by[("daily", 0)]["name"] is None
    assert by[("daily", 1)]["title"] is None and by[("daily", 1)]["name"] == "Ann"
    assert by[("tactics", 0)]["draw_count"] is None
    assert by[("daily", 1)]["api_id"].endswith("/player_2")


def test_contract_shaping_defaults_nan_and_types(spark):
    body = json.dumps({"daily": [
        record(1, 1, win_count=DROP, loss_count=None, title="NaN", name="Nan"),
        record(2, 2, title="nan", name="nan", score=2_000_000_000),
    ]})
    elems = lb.accepted_elements(_categories(spark, body))
    rows = {r["player_id"]: r for r in elems.select(*lb.contract_columns(F.col("r"))).collect()}
    assert rows[1]["win_count"] == 0 and rows[1]["loss_count"] is None and rows[1]["draw_count"] == 1
    assert rows[1]["title"] is None and rows[1]["player_name"] == "Nan"
    assert rows[2]["title"] is None and rows[2]["player_name"] is None
    assert rows[2]["score"] == 2_000_000_000


def test_cast_and_length_violations(spark):
    body = json.dumps({"daily": [
        record(1, 1, score=3_000_000_000),
        record(2, 2, title="T" * 10),
        record(3, 3, title="T" * 11),
        record(4, 4, username="u" * 100 + "   "),
        record(5, 5, flair_code=" " + "f" * 50),
        record(6, 6, player_id=2 ** 63),
    ]})
    elems = lb.accepted_elements(_categories(spark, body)).select(
        "position", lb.cast_violations(F.col("r")).alias("c"), lb.varchar_violations(F.col("r")).alias("v"))
    got = {r["position"]: r for r in elems.collect()}
    assert [tuple(x) for x in got[0]["c"]] == [("score", "3000000000")]
    assert got[1]["v"] == [] and [x["column_name"] for x in got[2]["v"]] == ["title"]
    assert got[3]["v"] == []
    assert [(x["column_name"], x["length"]) for x in got[4]["v"]] == [("flair_code", 51)]
    assert [tuple(x) for x in got[5]["c"]] == [("player_id", str(2 ** 63))]


def test_document_level_problems_leave_no_categories(spark):
    for body in ['{"daily": [1,', "[]", "{}", '{"daily": [], "daily": []}']:
        df = pl.with_document(payload_frame(spark, [payload(1, "b1", "leaderboards", body)]))
        assert df.where(F.col("doc").isNotNull()).count() == 0
