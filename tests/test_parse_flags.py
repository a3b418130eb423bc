"""Parse flags of landed bodies: one bad body never affects another row."""

from __future__ import annotations

import pytest

from helpers import payload, payload_frame
from rookery.functions.json import json_shape_of_text
from rookery.operators import payloads as pl

# (body, is_json, top_type, top_keys, repeated_key); made-up bodies.
CASES = [
    ('{"a": 1}', True, "object", 1, False),
    ('  {"a": {"b": 1, "c": [1, 2]}}\n', True, "object", 1, False),
    ('{"a": 1, "a": 2}', True, "object", 2, True),
    ('{"a": {"b": 1, "b": 2}}', True, "object", 1, True),
    ('{"a": 1', False, None, None, None),
    ('{"a": 1} trailing', False, None, None, None),
    ('{"a": 1} {"b": 2}', False, None, None, None),
    ('{"a": 1}]', False, None, None, None),
    ('{"a": 1},5]', False, None, None, None),
    ("{}", True, "object", 0, False),
    ("[1, 2]", True, "array", None, False),
    ('[{"a": 1, "a": 1}]', True, "array", None, True),
    ('"text"', True, "string", None, False),
    ("123", True, "number", None, False),
    ("null", True, "null", None, False),
    ("true", True, "boolean", None, False),
    ('{"a": NaN}', False, None, None, None),
    ("{'a': 1}", False, None, None, None),
    ("", False, None, None, None),
]


@pytest.mark.parametrize("body,is_json,top_type,top_keys,repeated", CASES)
def test_python_shape(body, is_json, top_type, top_keys, repeated):
    assert json_shape_of_text(body) == (is_json, top_type, top_keys, repeated)


def test_spark_flags_match_strict_parser(spark):
    rows = [payload(i, "b1", "leaderboards", body) for i, (body, *_rest) in enumerate(CASES)]
    rows.append(payload(len(CASES), "b1", "leaderboards", None, status=None, error="timeout"))
    rows.append(payload(len(CASES) + 1, "b1", "leaderboards", '{"a": 1}', status=404, error="http"))
    got = {r["fetch_id"]: r for r in pl.parse_flags(payload_frame(spark, rows)).collect()}
    for i, (body, is_json, top_type, top_keys, repeated) in enumerate(CASES):
        r = got[i]
        assert (r["is_json"], r["top_type"], r["top_keys"], r["repeated_key"]) == \
            (is_json, top_type, top_keys, repeated), body
        assert r["usable"] == (is_json is True and top_type == "object" and top_keys >= 1
                               and not repeated)
    assert got[len(CASES)]["is_json"] is None and got[len(CASES)]["usable"] is False
    assert got[len(CASES) + 1]["is_json"] is True and got[len(CASES) + 1]["usable"] is False


def test_fast_usable_agrees_with_exact_flags(spark):
    rows = [payload(i, "b1", "player_stats", body, entity="x") for i, (body, *_r) in enumerate(CASES)]
    df = payload_frame(spark, rows)
    exact = {r["fetch_id"]: r["usable"] for r in pl.parse_flags(df).collect()}
    fast = {r["fetch_id"]: r["usable"] for r in pl.with_usable(df).collect()}
    assert exact == fast


def test_usable_bodies_that_hold_the_end_mark(spark):
    # Made-up bodies: the character that marks the end of a body, as it is and escaped, in and after a document.
    bodies = {'{"a": "\u2063"}': True, '{"a": "\\u2063"}': True, '{"a": 1},"\u2063"]': False,
              '{"a": 1},"\\u2063"] x': False, '{"a": 1, "a": "\u2063"}': False}
    rows = [payload(i, "b1", "player_stats", body, entity="x") for i, body in enumerate(bodies)]
    got = {r["fetch_id"]: r["usable"] for r in pl.with_usable(payload_frame(spark, rows)).collect()}
    assert [got[i] for i in range(len(bodies))] == list(bodies.values())


def test_entity_key_normalizes_case_and_padding(spark):
    df = spark.createDataFrame([("  MixedCase ",), ("mixedcase",), (None,)], "entity string")
    keys = [r["entity_key"] for r in pl.with_entity_key(df).collect()]
    assert keys == ["mixedcase", "mixedcase", None]
