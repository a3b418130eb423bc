"""Jobs checked against each other and against exact brute-force versions at sf0.001."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from rookery.jobs import analytics, bronze, explore, landing, streams


def _rows(df, cols=None):
    cols = cols or sorted(df.columns)
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_board_latest_equals_batch_upsert(spark, sf_small):
    a = analytics.board_latest_upsert(spark, sf_small)
    b = streams.stream_board_latest(spark, sf_small)
    assert _rows(a) == _rows(b)


def test_stream_landing_equals_parse_flags(spark, sf_small):
    flags = landing.parse_payload_json(spark, sf_small)
    landed = streams.stream_payload_landing(spark, sf_small).drop("landed_at")
    assert _rows(flags) == _rows(landed)


def test_stream_gate_matches_batch_gate(spark, sf_small):
    gate = landing.batch_gate_report(spark, sf_small).where("admitted")
    streamed = streams.stream_gate_admission(spark, sf_small)
    assert sorted(r["batch_id"] for r in gate.collect()) == sorted(r["batch_id"] for r in streamed.collect())
    bad = streamed.where(F.col("admitted_at") != F.greatest("lb_landed_at", "stats_landed_at")).count()
    assert bad == 0


def test_replay_values_equal_single_load(spark, sf_small):
    cols = ["target_table", "batch_id", "entity", "last_rating", "best_rating", "record_win"]
    one = bronze.player_stats_bronze_load(spark, sf_small)
    replay = bronze.incremental_batch_replay(spark, sf_small)
    assert _rows(one, cols) == _rows(replay, cols)
    ids = replay.groupBy("target_table").agg(F.min("id").alias("lo"), F.max("id").alias("hi"),
                                             F.count(F.lit(1)).alias("n")).collect()
    assert all(r["lo"] == 1 and r["hi"] == r["n"] for r in ids)
    # within each table, ids follow batch order then entity
    ordered = [r["id"] for r in replay.where(F.col("target_table") == "kue_daily")
               .orderBy("batch_seq", "entity").collect()]
    assert ordered == sorted(ordered)


def test_approximations_within_bounds(spark, sf_small):
    rec = explore.explode_leaderboard_categories(spark, sf_small)
    exact = {r["category"]: r["n"] for r in rec.where(F.col("player_id").isNotNull())
             .groupBy("category").agg(F.count_distinct("player_id").alias("n")).collect()}
    for r in explore.approx_distinct_players(spark, sf_small).collect():
        assert abs(r["est_players"] - exact[r["category"]]) <= 0.05 * exact[r["category"]]
    scores = {}
    for r in rec.where(F.col("score").isNotNull()).select("category", "score").collect():
        scores.setdefault(r["category"], []).append(r["score"])
    for r in explore.approx_score_quantiles(spark, sf_small).collect():
        vals = sorted(scores[r["category"]])
        assert r["n"] == len(vals)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            want = next(v for i, v in enumerate(vals, start=1) if i >= q * len(vals))
            assert abs(r[name] - want) <= 0.01 * abs(want)


def test_ranked_export_is_in_order(spark, sf_small):
    rows = bronze.ranked_board_export(spark, sf_small).orderBy("seq").collect()
    keys = [(r["batch_id"], r["target_table"], r["rank"], r["player_id"]) for r in rows]
    assert keys == sorted(keys) and [r["seq"] for r in rows] == list(range(1, len(rows) + 1))


def test_quarantine_summary_agrees_with_the_checks(spark, data_root):
    import os

    sf = os.path.join(data_root, "sf0.01")
    summary = {(r["target_table"], r["reason"]): r["rows"] for r in
               bronze.board_quarantine_summary(spark, sf).collect()}

    def total(prefix):
        return sum(v for (_, reason), v in summary.items() if reason.startswith(prefix))

    keys = Counter(r["reason"] for r in bronze.check_board_primary_key(spark, sf).collect())
    for reason, n in keys.items():
        assert total(reason) == n
    assert total("too_long:") == bronze.check_varchar_lengths(spark, sf).count()
    assert total("out_of_range:") == bronze.contract_cast_violations(spark, sf).count()


def _board_history(spark, sf_small):
    rows = bronze.loaded_board_rows(spark, sf_small).select(
        "target_table", "batch_id", "batch_time", "player_id", "rank", "score").collect()
    boards = {}
    for r in rows:
        boards.setdefault(r["target_table"], {}).setdefault((r["batch_time"], r["batch_id"]), []).append(r)
    return {t: [b[k] for k in sorted(b)] for t, b in boards.items()}


def test_rank_movement_and_churn_match_python(spark, sf_small):
    history = _board_history(spark, sf_small)
    want_moves, want_churn = {}, {}
    for table, snaps in history.items():
        prev = None
        for snap in snaps:
            batch = snap[0]["batch_id"]
            now = {r["player_id"]: r["rank"] for r in snap}
            before = {} if prev is None else {r["player_id"]: r["rank"] for r in prev}
            for pid, rank in now.items():
                want_moves[(batch, table, pid)] = (before.get(pid), None if pid not in before else before[pid] - rank)
            want_churn[(table, batch)] = (len(now.keys() - before.keys()), len(before.keys() - now.keys()),
                                          len(now.keys() & before.keys()))
            prev = snap
    got_moves = {(r["batch_id"], r["target_table"], r["player_id"]): (r["prev_rank"], r["movement"])
                 for r in analytics.rank_movement(spark, sf_small).collect()}
    got_churn = {(r["target_table"], r["batch_id"]): (r["entered"], r["exited"], r["stayed"])
                 for r in analytics.board_entries_exits(spark, sf_small).collect()}
    assert got_moves == want_moves and got_churn == want_churn


def test_top10_streaks_match_python(spark, sf_small):
    history = _board_history(spark, sf_small)
    want = {}
    for table, snaps in history.items():
        runs = {}
        for seq, snap in enumerate(snaps, start=1):
            top = sorted(snap, key=lambda r: (-r["score"], r["rank"], r["player_id"]))[:10]
            for r in top:
                runs.setdefault(r["player_id"], []).append((seq, r["batch_id"]))
        for pid, seen in runs.items():
            best, start, cur, cur_start, last = 0, None, 0, None, None
            for seq, batch in seen:
                cur, cur_start = (cur + 1, cur_start) if last is not None and seq == last + 1 else (1, batch)
                if cur > best:
                    best, start = cur, cur_start
                last = seq
            want[(table, pid)] = (len(seen), best, start)
    got = {(r["target_table"], r["player_id"]): (r["appearances"], r["longest_streak"], r["streak_start"])
           for r in analytics.top10_streaks(spark, sf_small).collect()}
    assert got == want


def test_rating_history_matches_python(spark, sf_small):
    rows = bronze.loaded_stats_rows(spark, sf_small).where(F.col("last_rating").isNotNull()).collect()
    series = {}
    for r in rows:
        mode = r["target_table"].removeprefix("kue_")
        series.setdefault((r["entity"], mode), []).append((r["batch_time"], r["batch_id"], r["last_rating"]))
    want = {}
    for (entity, mode), pts in series.items():
        prev = None
        for t, batch, rating in sorted(pts):
            want[(entity, mode, batch)] = None if prev is None else rating - prev
            prev = rating
    got = {(r["entity"], r["mode"], r["batch_id"]): r["change"]
           for r in analytics.rating_history(spark, sf_small).collect()}
    assert got == want


def test_player_history_matches_python(spark, sf_small):
    rows = bronze.loaded_board_rows(spark, sf_small).collect()
    per_batch = {}
    for r in sorted(rows, key=lambda r: r["target_table"], reverse=True):
        per_batch[(r["player_id"], r["batch_time"], r["batch_id"])] = r  # first board name wins
    versions = {}
    for (pid, t, batch), r in sorted(per_batch.items()):
        attrs = (r["username"], r["title"], r["account_status"], r["country_api_url"])
        vs = versions.setdefault(pid, [])
        if not vs or vs[-1][0] != attrs:
            vs.append((attrs, t))
    want = {}
    for pid, vs in versions.items():
        for i, (attrs, start) in enumerate(vs, start=1):
            end = vs[i][1] if i < len(vs) else None
            want[(pid, i)] = (*attrs, start, end, i == len(vs))
    got = {(r["player_id"], r["version"]): (r["username"], r["title"], r["account_status"],
                                           r["country_api_url"], r["valid_from"], r["valid_to"], r["is_current"])
           for r in analytics.player_dimension_history(spark, sf_small).collect()}
    assert got == want


INT_KEYS = ["player_id", "score", "rank", "country_id", "win_count", "loss_count", "draw_count"]
STR_KEYS = ["@id", "url", "username", "country", "title", "name", "status", "avatar", "flair_code"]


def _python_accepted_elements(data_dir):
    """Elements of accepted categories of usable leaderboard bodies, copies once, in plain Python."""
    import json

    import pyarrow.parquet as pq

    seen, out = set(), []
    rows = pq.read_table(os.path.join(data_dir, "api_payloads.parquet"),
                         columns=["fetch_id", "kind", "status", "body"]).to_pylist()
    for r in rows:
        if r["kind"] != "leaderboards" or r["status"] != 200 or r["body"] is None or r["fetch_id"] in seen:
            continue
        seen.add(r["fetch_id"])
        dup = [False]

        def hook(pairs):
            if len({k for k, _ in pairs}) != len(pairs):
                dup[0] = True
            return dict(pairs)

        try:
            doc = json.loads(r["body"], object_pairs_hook=hook,
                             parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        if dup[0] or not isinstance(doc, dict) or not doc:
            continue
        for cat, value in doc.items():
            if not isinstance(value, list) or not value:
                continue
            if not any(isinstance(e, dict) and "rank" in e for e in value):
                continue

            def bad(e):
                if not isinstance(e, dict):
                    return True
                for k in INT_KEYS:
                    v = e.get(k)
                    if v is not None and (isinstance(v, bool) or not isinstance(v, int)):
                        return True
                return any(e.get(k) is not None and not isinstance(e.get(k), str) for k in STR_KEYS)

            if any(bad(e) for e in value):
                continue
            out.extend((cat, e) for e in value)
    return out


def test_category_acceptance_matches_python_on_real_bodies(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    elems = _python_accepted_elements(data_dir)
    want = Counter((cat, key) for cat, e in elems for key in e)
    got = {(r["category"], r["json_key"]): r["records"]
           for r in explore.schema_drift_report(spark, data_dir).collect()}
    assert got == dict(want)
    assert explore.explode_leaderboard_categories(spark, data_dir).count() == len(elems)


def _python_usable(body, status):
    import json

    if status != 200 or body is None:
        return False
    dup = [False]

    def hook(pairs):
        if len({k for k, _ in pairs}) != len(pairs):
            dup[0] = True
        return dict(pairs)

    try:
        doc = json.loads(body, object_pairs_hook=hook,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False
    return isinstance(doc, dict) and bool(doc) and not dup[0]


def test_document_choice_and_gate_match_python(spark, data_root):
    import pyarrow.parquet as pq

    data_dir = os.path.join(data_root, "sf0.01")
    rows = pq.read_table(os.path.join(data_dir, "api_payloads.parquet")).to_pylist()
    distinct = {r["fetch_id"]: r for r in rows}.values()
    groups, gate = {}, {}
    for r in distinct:
        key = (r["batch_id"], r["kind"], None if r["entity"] is None else r["entity"].strip().lower())
        usable = _python_usable(r["body"], r["status"])
        groups.setdefault(key, []).append((usable, r["fetched_at"], r["fetch_id"]))
        g = gate.setdefault(r["batch_id"], [0, 0, 0, 0])
        i = 0 if r["kind"] == "leaderboards" else 2
        g[i] += 1
        g[i + 1] += usable
    want_choice = {}
    for key, cands in groups.items():
        ok = [(t, f) for u, t, f in cands if u]
        if ok:
            t, f = max(ok)
            want_choice[key] = (f, t, len(cands))
    got_choice = {(r["batch_id"], r["kind"], r["entity_key"]): (r["fetch_id"], r["fetched_at"], r["candidates"])
                  for r in landing.payload_dedup(spark, data_dir).collect()}
    assert got_choice == want_choice
    want_gate = {b: (*g, g[1] >= 1 and g[3] >= 1) for b, g in gate.items()}
    got_gate = {r["batch_id"]: (r["lb_rows"], r["lb_usable"], r["stats_rows"], r["stats_usable"], r["admitted"])
                for r in landing.batch_gate_report(spark, data_dir).collect()}
    assert got_gate == want_gate
