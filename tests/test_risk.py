"""Closure-risk model: learns a planted signal and scores with its own coefficients."""

from __future__ import annotations

import datetime as dt
import math
import random

from rookery.jobs.risk import FEATURES, closure_features, score_closure_risk


def test_model_separates_planted_closures_on_held_out_players(spark):
    # Made-up players: closed accounts lose score and rank quickly before closing.
    rng = random.Random(1)
    rows = []
    for pid in range(1, 1201):
        closed = pid % 7 == 0
        slope = rng.gauss(-6.0 if closed else 1.0, 1.5)
        rows.append((pid, float(rng.randint(5, 30)), 60.0, slope, -slope / 10, rng.uniform(10, 80),
                     rng.uniform(1, 50), rng.uniform(1500, 3000), float(rng.randint(1, 3)),
                     1.0 if closed else 0.0))
    df = spark.createDataFrame(rows, ["player_id", *FEATURES, "label"])
    scored, auc = score_closure_risk(df)
    assert auc is not None and auc > 0.9
    r = scored.first()["risk"]
    assert 0.0 <= r <= 1.0 and not math.isnan(r)
    assert scored.where("holdout").count() > 0


def test_open_cutoffs_are_scored_but_teach_nothing(spark):
    # Made-up players: every fourth closes; those from 400 on have no label yet.
    rng = random.Random(2)
    rows = [(p, *(rng.gauss(3.0 * (p % 4 == 0), 1.0) for _ in FEATURES), float(p % 4 == 0) if p < 400 else None) for p in range(500)]
    df = spark.createDataFrame(rows, ", ".join(["player_id long", *(f"{f} double" for f in FEATURES), "label double"]))
    scored, auc = score_closure_risk(df)
    with_label, auc_with_label = score_closure_risk(df.where("label is not null"))
    risk = {r.player_id: r.risk for r in scored.collect()}
    assert len(risk) == 500 and all(0 <= r <= 1 for r in risk.values()) and auc == auc_with_label
    assert all(abs(risk[r.player_id] - r.risk) < 1e-6 for r in with_label.collect())


def test_windows_and_labels_of_closures(spark):
    # Made-up players, seen weekly on two boards of different levels; every third closes at some time.
    start = dt.datetime(2026, 1, 1)
    closing = {p: 30 + 7 * (p % 10) for p in range(0, 60, 3)}
    rows = [(p, board, start + dt.timedelta(days=d), level + 2 * d, 100 - d,
             "closed:abuse" if d >= closing.get(p, 1000) else "basic")
            for p in range(60) for board, level in (("daily", 1000), ("live_blitz", 2000)) for d in range(0, 140, 7)]
    records = spark.createDataFrame(
        rows, "player_id bigint, category string, requested_at timestamp_ntz, score int, rank int, status string")
    every = closure_features(records).collect()
    last = start.date() + dt.timedelta(days=133)
    got = [r for r in every if r.label is not None]
    # The weeks after the newest records are still open for everyone who isn't closed.
    assert {r.player_id for r in every if r.cutoff >= last} == set(range(60)) - set(closing)
    assert all((last - r.cutoff).days < 14 for r in every if r.label is None)
    closed_on = {p: min(r[2] for r in rows if r[0] == p and r[5] != "basic").date() for p in closing}
    for r in got:
        ahead = (closed_on[r.player_id] - r.cutoff).days if r.player_id in closed_on else 1000
        assert ahead > 0 and r.label == (ahead <= 14) and (last - r.cutoff).days >= 14
        if r.snapshots > 1:
            assert abs(r.score_slope - 2) < 1e-9 and abs(r.rank_slope + 1) < 1e-9
    assert sum(r.label for r in got) == len(closing)
    # At any cutoff, players about to close have histories as long as all others.
    for cutoff in {r.cutoff for r in got}:
        assert len({(r.snapshots, r.span_days) for r in got if r.cutoff == cutoff}) == 1
