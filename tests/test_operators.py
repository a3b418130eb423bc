"""Distributed operators checked against brute-force versions on small made-up data."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rookery.operators import series
from rookery.operators.graph import bipartite_components


def _series_rows(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else rng.choice(["x", "y", None])  # one key holds two thirds; NULL is a key
        rows.append((key, rng.randrange(40), i, rng.randrange(100), rng.random() < 0.3))
    return spark.createDataFrame(rows, "key string, day int, u int, v int, flag boolean")


def test_with_previous_matches_plain_lag(spark):
    df = _series_rows(spark)
    got = series.with_previous(df, ["key"], ["day", "u"], ["v"], F.col("day") / 10)
    want = df.withColumn("want", F.lag("v").over(Window.partitionBy("key").orderBy("day", "u")))
    g = {r["u"]: r["prev_v"] for r in got.collect()}
    assert all(g[r["u"]] == r["want"] for r in want.collect())


def test_running_count_matches_plain_sum(spark):
    df = _series_rows(spark)
    got = series.with_running_count(df, ["key"], ["day", "u"], F.col("flag"), F.floor(F.col("day") / 7), "n")
    w = Window.partitionBy("key").orderBy("day", "u").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("want", F.sum(F.col("flag").cast("long")).over(w))
    g = {r["u"]: r["n"] for r in got.collect()}
    assert all(g[r["u"]] == r["want"] for r in want.collect())


def test_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(60), f"h{rng.randrange(45)}") for _ in range(70)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, h in edges:
        parent[find(("p", a))] = find(("h", h))
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(("p", a)), set()).add(a)
    want = {a: min(g) for g in groups.values() for a in g}
    df = spark.createDataFrame(edges, "player_id long, handle string")
    got = {r["player_id"]: r["component"] for r in bipartite_components(df, "player_id", "handle").collect()}
    assert got == want


def test_player_dimension_merge_keeps_first_and_latest(spark):
    import datetime as dt

    from rookery.jobs.analytics import merge_player_dimension

    cols = "player_id long, username string, player_name string, title string, country_api_url string, " \
           "account_status string, avatar_url string, flair_code string, first_seen_at timestamp_ntz, " \
           "last_seen_at timestamp_ntz, last_batch_id string"
    t = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    old = spark.createDataFrame([(1, "a", None, None, None, "premium", None, None, t[1], t[2], "b2")], cols)
    new = spark.createDataFrame([(1, "A", None, "GM", None, "premium", None, None, t[0], t[0], "b1"),
                                 (1, "Ab", None, None, None, "closed:abuse", None, None, t[4], t[4], "b5")], cols)
    once = merge_player_dimension(old, new).collect()
    twice = merge_player_dimension(merge_player_dimension(old, new), new).collect()
    assert once == twice and len(once) == 1
    r = once[0]
    assert (r["username"], r["account_status"], r["first_seen_at"], r["last_seen_at"], r["last_batch_id"]) == \
        ("Ab", "closed:abuse", t[0], t[4], "b5")
