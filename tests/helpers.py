"""Builders of small landed-response tables for tests.

All bodies, handles and ids here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

PAYLOAD_SCHEMA = (
    "fetch_id bigint, request_id bigint, batch_id string, kind string, entity string, url string, "
    "status int, body string, error string, requested_at timestamp_ntz, fetched_at timestamp_ntz, "
    "landed_at timestamp_ntz"
)
T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def record(pid, rank, score=1000, username=None, **extra) -> dict:
    """A made-up leaderboard record with the usual keys."""
    name = username if username is not None else f"player_{pid}"
    rec = {
        "player_id": pid, "@id": f"https://api.example.test/pub/player/{name.lower()}",
        "url": f"https://www.example.test/member/{name}", "username": name, "score": score,
        "rank": rank, "country": "https://api.example.test/pub/country/XA", "country_id": 101,
        "status": "premium", "avatar": "https://img.example.test/a.png", "flair_code": "nothing",
        "win_count": 10, "loss_count": 5, "draw_count": 1,
        "trend_score": {"direction": 0, "delta": 0}, "trend_rank": {"direction": 1, "delta": 2},
    }
    rec.update(extra)
    return {k: v for k, v in rec.items() if v is not _DROP}


class _Drop:
    pass


_DROP = _Drop()
DROP = _DROP


def board_body(**categories) -> str:
    return json.dumps(categories)


def stats_body(modes: dict) -> str:
    return json.dumps(modes)


def mode_stats(rating=1500, date=1700000000, best=1600, win=3, loss=2, draw=1, **extra) -> dict:
    out = {"last": {"rating": rating, "date": date, "rd": 50},
           "best": {"rating": best, "date": date - 1000 if isinstance(date, int) else date,
                    "game": "https://www.example.test/game/1"},
           "record": {"win": win, "loss": loss, "draw": draw}}
    out["record"].update(extra)
    return out


def payload(fetch_id, batch_id, kind, body, entity=None, status=200, error=None,
            minutes=0, fetched_delay_s=1, landed_delay_s=30, request_id=None) -> tuple:
    requested = T0 + dt.timedelta(minutes=minutes)
    fetched = requested + dt.timedelta(seconds=fetched_delay_s)
    landed = fetched + dt.timedelta(seconds=landed_delay_s)
    url = ("https://api.example.test/pub/leaderboards" if kind == "leaderboards"
           else f"https://api.example.test/pub/player/{entity}/stats")
    return (fetch_id, request_id if request_id is not None else fetch_id + 1000, batch_id, kind,
            entity, url, status, body, error, requested, fetched, landed)


def payload_frame(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)
