"""Declared table contracts of the chess bronze layer, kept as data.

The operators are generic; everything specific to the leaderboard and
player-statistics tables (routes, renames, types, lengths, defaults, required
columns and load-stamp names) lives here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Leaderboard categories that load, and the bronze table each one feeds.
BOARD_ROUTES: dict[str, str] = {
    "daily": "daily_leaderboards",
    "live_rapid": "live_rapid_leaderboards",
    "live_blitz": "live_blitz_leaderboards",
}
BOARD_TABLES: list[str] = sorted(BOARD_ROUTES.values())

# Player-statistics modes and their bronze tables.
STATS_MODES: list[str] = ["daily", "rapid", "blitz"]
STATS_TABLES: dict[str, str] = {m: f"kue_{m}" for m in STATS_MODES}
STATS_MODE_OF_TABLE: dict[str, str] = {t: m for m, t in STATS_TABLES.items()}

# Record keys that must be JSON integers, and those that must be JSON strings.
RECORD_INT_KEYS: list[str] = [
    "player_id", "score", "rank", "country_id", "win_count", "loss_count", "draw_count",
]
RECORD_STRING_KEYS: list[str] = [
    "@id", "url", "username", "country", "title", "name", "status", "avatar", "flair_code",
]
# Keys the API sends that the tables do not keep.
DROPPED_KEYS: list[str] = ["trend_score", "trend_rank"]

# API key -> table column, for the keys whose names change.
BOARD_RENAMES: dict[str, str] = {
    "@id": "api_id_url",
    "url": "profile_url",
    "name": "player_name",
    "status": "account_status",
    "country": "country_api_url",
    "avatar": "avatar_url",
}


def board_column(key: str) -> str:
    """Table column name of an API record key."""
    return BOARD_RENAMES.get(key, key)


# Table columns of a leaderboard table in declared order, with Spark SQL types.
BOARD_COLUMNS: list[tuple[str, str]] = [
    ("player_id", "bigint"),
    ("api_id_url", "string"),
    ("profile_url", "string"),
    ("username", "string"),
    ("score", "int"),
    ("rank", "int"),
    ("country_api_url", "string"),
    ("country_id", "int"),
    ("title", "string"),
    ("player_name", "string"),
    ("account_status", "string"),
    ("avatar_url", "string"),
    ("flair_code", "string"),
    ("win_count", "int"),
    ("loss_count", "int"),
    ("draw_count", "int"),
]
BOARD_REQUIRED: list[str] = ["player_id", "api_id_url", "username", "score", "rank"]
# VARCHAR(n) limits by table column.
BOARD_VARCHAR: dict[str, int] = {
    "username": 100,
    "title": 10,
    "player_name": 255,
    "account_status": 50,
    "flair_code": 50,
}
# Columns whose omitted value defaults to 0 (an explicit null stays NULL).
BOARD_DEFAULT_ZERO: list[str] = ["win_count", "loss_count", "draw_count"]
# Columns where the text markers NaN / nan stand for a missing value.
BOARD_NAN_TEXT: list[str] = ["title", "player_name"]
NAN_MARKERS: list[str] = ["NaN", "nan"]
# 32-bit integer columns, checked for overflow before casting.
BOARD_INT32: list[str] = ["score", "rank", "country_id", "win_count", "loss_count", "draw_count"]
# The key of every leaderboard table: one row per player per snapshot.
BOARD_KEY: list[str] = ["batch_id", "player_id"]


def board_stamp_names(table: str) -> tuple[str, str]:
    """Load-date and load-time column names; the daily board is unprefixed."""
    if table == "daily_leaderboards":
        return "created_date", "created_time"
    return "leaderboards_created_date", "leaderboards_created_time"


# Player-statistics leaf paths below chess_<mode>, with the column each fills.
STATS_FIELDS: list[tuple[str, str, str]] = [
    ("last.rating", "last_rating", "int"),
    ("last.date", "last_date", "date_text"),
    ("last.rd", "last_rd", "int"),
    ("best.rating", "best_rating", "int"),
    ("best.date", "best_date", "date_text"),
    ("best.game", "best_game", "string"),
    ("record.win", "record_win", "int"),
    ("record.loss", "record_loss", "int"),
    ("record.draw", "record_draw", "int"),
    ("record.time_per_move", "record_time_per_move", "int"),
    ("record.timeout_per_move", "record_timeout_per_move", "int"),
]
# Fields that only the daily mode carries.
STATS_DAILY_ONLY: list[str] = ["record_time_per_move", "record_timeout_per_move"]
STATS_KEY: list[str] = ["batch_id", "entity"]


@dataclass(frozen=True)
class Freshness:
    """A freshness rule: warn and error ages in seconds, compared strictly."""

    warn_after_s: int = 12 * 3600
    error_after_s: int = 24 * 3600


@dataclass(frozen=True)
class SourceSpec:
    """A logical source name resolved to a warehouse layer and table."""

    layer: str
    table: str
    loaded_at: str | None = None
    freshness: Freshness | None = None


@dataclass
class Sources:
    """Registry of logical sources, the warehouse's ``source()`` lookup."""

    specs: dict[str, SourceSpec] = field(default_factory=dict)

    def add(self, name: str, spec: SourceSpec) -> None:
        self.specs[name] = spec

    def get(self, name: str) -> SourceSpec:
        if name not in self.specs:
            raise KeyError(f"unknown source {name!r}")
        return self.specs[name]


def default_sources() -> Sources:
    """The two sources the warehouse models read."""
    s = Sources()
    s.add("the2014inc", SourceSpec(layer="staging", table="the2014inc"))
    s.add("orders", SourceSpec(layer="staging", table="orders", loaded_at="order_date",
                               freshness=Freshness()))
    return s
