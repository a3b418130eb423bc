"""Leaderboard documents: category validation, record explode and contract shaping.

A leaderboard document maps category names to arrays of player records.  Each
category is checked on its own, so one malformed category never stops the
others from loading.  All checks run inside each row with higher-order
functions over the category array; nothing here shuffles.

Records keep their raw JSON values in a struct of VARIANTs (``r``), one field
per contract key.  A missing key is a SQL NULL there, a JSON null is a VARIANT
null, so "omitted" and "explicitly null" stay distinguishable until the
contract decides what each becomes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery import contracts as C
from rookery.functions import json as jf

RECORD_KEYS = C.RECORD_INT_KEYS + C.RECORD_STRING_KEYS
RECORD_STRUCT = "struct<" + ", ".join(f"`{k}`: variant" for k in RECORD_KEYS) + ">"

CATEGORY_REASONS = ["not_array", "empty_array", "no_rank", "mistyped"]
DOCUMENT_REASONS = ["not_json", "repeated_key", "not_object", "empty_object"]


def _field(r: Column, key: str) -> Column:
    return r.getField(key)


def element_is_mistyped(r: Column) -> Column:
    """True when an element is not an object or a contract key has the wrong JSON type."""
    bad = r.isNull()
    for k in C.RECORD_INT_KEYS:
        v = _field(r, k)
        bad = bad | (v.isNotNull() & ~jf.is_json_integer(v) & ~jf.is_json_null(v))
    for k in C.RECORD_STRING_KEYS:
        bad = bad | ~jf.variant_type(_field(r, k)).isin("STRING", "VOID")
    return F.coalesce(bad, F.lit(False))


def board_categories(docs: DataFrame, categories: list[str] | None = None,
                     outer: bool = False) -> DataFrame:
    """One row per (document, category) with the category's outcome.

    ``docs`` carries ``doc`` (VARIANT of a usable leaderboard body).  Adds
    ``category``, ``reason`` (NULL when accepted) and ``recs``: the category's
    elements as structs (position, elem, r, mistyped).  When ``categories`` is
    given, other categories are dropped before any element is examined.  With
    ``outer``, a row whose ``doc`` is NULL is kept once with a NULL category.
    """
    keep = [c for c in docs.columns if c != "doc"]
    if categories is None:
        entries = F.try_variant_get(F.col("doc"), "$", "map<string,variant>")
        explode = F.explode_outer if outer else F.explode
        df = docs.select(*keep, explode(entries).alias("category", "_value"))
    else:
        # Only these members are taken out of the document; an absent one is NULL, a JSON null is not.
        members = F.try_variant_get(F.col("doc"), "$", "struct<" + ", ".join(f"`{c}`: variant" for c in categories) + ">")
        df = docs.select(*keep, members.alias("_members"))
        entries = F.array(*[F.struct(F.lit(c).alias("category"), F.col("_members")[c].alias("_value")) for c in categories])
        df = df.select(*keep, F.inline(entries)).where(F.col("_value").isNotNull())
    arr = F.try_variant_get(F.col("_value"), "$", "array<variant>")

    def shape(e: Column, i: Column) -> Column:
        r = F.try_variant_get(e, "$", RECORD_STRUCT)
        return F.struct(i.alias("position"), e.alias("elem"), r.alias("r"))

    df = df.select(*[c for c in df.columns if c != "_value"],
                   F.transform(arr, shape).alias("recs")).withColumn(
        "recs",
        F.transform("recs", lambda x: x.withField("mistyped", element_is_mistyped(x["r"]))),
    )
    recs = F.col("recs")
    reason = (
        F.when(recs.isNull(), "not_array")
        .when(F.size(recs) == 0, "empty_array")
        .when(~F.exists(recs, lambda x: x["r"]["rank"].isNotNull()), "no_rank")
        .when(F.exists(recs, lambda x: x["mistyped"]), "mistyped")
    )
    return df.withColumn("reason", reason)


def accepted_elements(categories: DataFrame) -> DataFrame:
    """One row per element of every accepted category: position, elem (VARIANT), r, elem_json."""
    keep = [c for c in categories.columns if c not in ("recs", "reason")]
    df = categories.select(*keep, F.explode(F.when(F.col("reason").isNull(), F.col("recs"))).alias("_x"))
    return df.select(
        *keep,
        F.col("_x.position").alias("position"),
        F.col("_x.elem").alias("elem"),
        F.col("_x.r").alias("r"),
        F.to_json(F.col("_x.elem")).alias("elem_json"),
    )


def document_reason(payload_flags: DataFrame) -> Column:
    """Document-level reason a 200 leaderboard body cannot load, from parse flags."""
    return (
        F.when(~F.col("is_json"), "not_json")
        .when(F.col("repeated_key"), "repeated_key")
        .when(F.col("top_type") != "object", "not_object")
        .when(F.col("top_keys") == 0, "empty_object")
    )


# ---------------------------------------------------------------------------
# Typed views of a record struct ``r``.
# ---------------------------------------------------------------------------


def api_columns(r: Column) -> list[Column]:
    """The record with the API's own names; integers as BIGINT, text unchanged."""
    cols = []
    for k in RECORD_KEYS:
        name = "api_id" if k == "@id" else k
        v = _field(r, k)
        if k in C.RECORD_INT_KEYS:
            cols.append(F.try_variant_get(v, "$", "bigint").alias(name))
        else:
            cols.append(F.try_variant_get(v, "$", "string").alias(name))
    return cols


API_COLUMN_ORDER = [
    "player_id", "api_id", "url", "username", "score", "rank", "country", "country_id",
    "title", "name", "status", "avatar", "flair_code", "win_count", "loss_count", "draw_count",
]


def nan_to_null(c: Column) -> Column:
    """NULL for the text markers NaN and nan, which stand for a missing value."""
    return F.when(~c.isin(*C.NAN_MARKERS) | c.isNull(), c)


def contract_columns(r: Column) -> list[Column]:
    """The record renamed and typed by the leaderboard table contract.

    Omitted win/loss/draw counts become 0, an explicit null stays NULL; the
    NaN text markers of title and name become NULL.  Integers that do not fit
    become NULL here and are reported by :func:`cast_violations`.
    """
    by_column = {}
    for k in RECORD_KEYS:
        col = C.board_column(k)
        v = _field(r, k)
        if k == "player_id":
            value = F.try_variant_get(v, "$", "bigint")
        elif k in C.RECORD_INT_KEYS:
            value = F.try_variant_get(v, "$", "int")
            if col in C.BOARD_DEFAULT_ZERO:
                value = F.when(v.isNull(), F.lit(0)).otherwise(value)
        else:
            value = F.try_variant_get(v, "$", "string")
            if col in C.BOARD_NAN_TEXT:
                value = nan_to_null(value)
        by_column[col] = value.alias(col)
    return [by_column[c] for c, _ in C.BOARD_COLUMNS]


def _found(checks: list[tuple[Column, Column]]) -> Column:
    """Array of the findings whose condition is true."""
    return F.concat(*[F.when(wrong, F.array(finding)).otherwise(F.array()) for wrong, finding in checks])


def cast_violations(r: Column) -> Column:
    """Array of (column_name, raw_value) for integers that overflow their declared column."""
    checks = []
    for k in ["score", "rank", "country_id", "win_count", "loss_count", "draw_count", "player_id"]:
        v = _field(r, k)
        too_large = F.try_variant_get(v, "$", "bigint" if k == "player_id" else "int").isNull() & jf.is_json_integer(v)
        checks.append((too_large, F.struct(F.lit(k).alias("column_name"), F.to_json(v).alias("raw_value"))))
    return _found(checks)


def varchar_violations(r: Column) -> Column:
    """Array of (column_name, length, max_length) for text longer than its VARCHAR(n).

    Length counts code points after removing trailing U+0020 spaces, which a
    VARCHAR accepts; NaN markers that load as NULL never fail.
    """
    checks = []
    for key, col in [("username", "username"), ("title", "title"), ("name", "player_name"),
                     ("status", "account_status"), ("flair_code", "flair_code")]:
        value = F.try_variant_get(_field(r, key), "$", "string")
        if col in C.BOARD_NAN_TEXT:
            value = nan_to_null(value)
        n = F.char_length(F.rtrim(value))
        limit = C.BOARD_VARCHAR[col]
        checks.append((n > limit, F.struct(
            F.lit(col).alias("column_name"), n.cast("int").alias("length"),
            F.lit(limit).alias("max_length"))))
    return _found(checks)


def required_missing(r: Column) -> Column:
    """Array of required contract columns whose key is absent or JSON null."""
    names = []
    for key in ["player_id", "@id", "username", "score", "rank"]:
        v = _field(r, key)
        names.append((v.isNull() | jf.is_json_null(v), F.lit(C.board_column(key))))
    return _found(names)


def route_column(category: Column) -> Column:
    """Target table of a routed category, NULL for categories that do not load."""
    mapping = F.create_map(*[x for kv in C.BOARD_ROUTES.items() for x in map(F.lit, kv)])
    return mapping[category]
