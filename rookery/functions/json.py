"""Column expressions over JSON text and parsed VARIANT values.

The fast path stays inside the JVM: ``try_parse_json`` builds a VARIANT and
rejects malformed text and repeated member names at any depth, and a second,
allocation-free Jackson pass (``json_array_length`` over the body wrapped in
brackets) rejects text after the first value.  A body passes both exactly when
it is one valid JSON value without repeated names.

Telling "not JSON" apart from "valid but with a repeated name" needs a parser
that accepts repeated names; :func:`json_shape_of_text` does that in Python and
is only ever fed the few bodies that the fast path rejected.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
_WS = " \t\n\r"
# Read after a body to see that the body has ended.  JSON has two ways to write it: as it is, or as the escape.
_END_MARK = "\u2063"
_ESCAPED_END_MARK = "\\u2063"

INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def one_json_value(body: Column) -> Column:
    """True when the text holds exactly one JSON value and nothing after it.

    The text is read as the only element of an array, and again with an element
    after it: a text that closes the array itself passes the first reading
    only.  Repeated member names are tolerated here; NULL text gives NULL.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]")))
    return (alone == 1) & (followed == 2)


def parse_document(body: Column) -> Column:
    """VARIANT of a body that is one valid JSON value without repeated names, else NULL."""
    return F.when(one_json_value(body), F.try_parse_json(body))


def is_document(body: Column) -> Column:
    """True when :func:`parse_document` gives a value, found in one pass over nearly every body.

    The body is parsed as the first of two elements.  Text that closes the array
    itself or holds several values has something else than the mark in second
    place; only a body that holds the mark needs the slower check.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END_MARK}"]')))
    ended = F.try_variant_get(pair, "$[1]", "string") == _END_MARK
    marked = body.contains(_END_MARK) | body.contains(_ESCAPED_END_MARK)
    return F.coalesce(F.when(marked, parse_document(body).isNotNull()).otherwise(ended), F.lit(False))


def text_top_type(body: Column) -> Column:
    """JSON type of a valid body, read from its first non-blank character."""
    text = F.ltrim(body, F.lit(_WS))
    return (
        F.when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.startswith('"'), "string")
        .when(text.startswith("t") | text.startswith("f"), "boolean")
        .when(text.startswith("n"), "null")
        .otherwise("number")
    )


def text_is_empty_object(body: Column) -> Column:
    """True for a valid body that is ``{}`` with any white space around or inside it."""
    return F.ltrim(body, F.lit(_WS + "{}")) == ""


def usable_document(status: Column, body: Column, is_doc: Column) -> Column:
    """A response that can load: HTTP 200, one valid non-empty JSON object, no repeated names.

    ``is_doc`` tells whether the body is valid and repeats no name.  Never NULL.
    """
    ok = (
        (status == 200)
        & (text_top_type(body) == "object")
        & ~text_is_empty_object(body)
        & is_doc
    )
    return F.coalesce(ok, F.lit(False))


def variant_type(v: Column) -> Column:
    """Type name of a VARIANT value, e.g. BIGINT, STRING, VOID, OBJECT<...>; NULL for SQL NULL."""
    return F.schema_of_variant(v)


def is_json_integer(v: Column) -> Column:
    """True when a present, non-null VARIANT holds an integer (no fraction or exponent)."""
    t = variant_type(v)
    return t.isin(*INTEGRAL_TYPES) | t.rlike("^DECIMAL\\(\\d+,0\\)$")


def is_json_null(v: Column) -> Column:
    """True for a JSON null (the member is present); false for an absent member."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def integer_text(v: Column) -> Column:
    """Plain decimal text of a JSON integer VARIANT, else NULL."""
    return F.when(is_json_integer(v), F.to_json(v))


def whole_number_as_int(v: Column) -> Column:
    """INT of a whole-valued JSON number; strings, fractions and out-of-range values give NULL."""
    t = variant_type(v)
    as_double = F.try_variant_get(v, "$", "double")
    integral = t.isin(*INTEGRAL_TYPES) | t.rlike("^DECIMAL\\(\\d+,0\\)$")
    fractional = t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
    return (
        F.when(integral, F.try_variant_get(v, "$", "int"))
        .when(fractional & (as_double == F.floor(as_double)),
              F.try_variant_get(v, "$", "int"))
    )


def string_value(v: Column) -> Column:
    """The text of a JSON string VARIANT, else NULL."""
    return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def date_text(v: Column) -> Column:
    """A date as sent, as text: an integer as plain digits, a string unchanged."""
    t = variant_type(v)
    return (
        F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .when(t.isin(*INTEGRAL_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE"), F.to_json(v))
    )


def epoch_seconds_to_utc_text(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (UTC) of an optionally signed integer count of seconds.

    Independent of the session time zone: the arithmetic is on a zone-less
    timestamp.  Anything that is not an integer gives NULL.
    """
    seconds = F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("bigint"))
    # Keep to the years 0001-9999 that a timestamp can hold.
    seconds = F.when(seconds.between(-62135596800, 253402300799), seconds)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")  # zone-less epoch
    return F.date_format(F.timestamp_add("SECOND", seconds, epoch), "yyyy-MM-dd HH:mm:ss")


# --------------------------------------------------------------------------
# Exact shape of bodies the fast path rejected (Python, rare rows only).
# --------------------------------------------------------------------------


class _Obj:
    __slots__ = ("size",)

    def __init__(self, size: int) -> None:
        self.size = size


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def json_shape_of_text(text: str | None) -> tuple:
    """(is_json, top_type, top_keys, repeated_key) of one body, RFC 8259 strict.

    Member names may repeat here, so a valid body with a repeated name is told
    apart from text that is not JSON at all.
    """
    if text is None:
        return (None, None, None, None)
    repeated = False

    def pairs_hook(pairs):
        nonlocal repeated
        if not repeated and len({k for k, _ in pairs}) != len(pairs):
            repeated = True
        return _Obj(len(pairs))

    try:
        value = json.loads(text, object_pairs_hook=pairs_hook, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return (False, None, None, None)
    if isinstance(value, _Obj):
        return (True, "object", value.size, repeated)
    if isinstance(value, list):
        kind = "array"
    elif isinstance(value, str):
        kind = "string"
    elif isinstance(value, bool):
        kind = "boolean"
    elif value is None:
        kind = "null"
    else:
        kind = "number"
    return (True, kind, None, repeated)


SHAPE_SCHEMA = T.StructType([
    T.StructField("is_json", T.BooleanType()),
    T.StructField("top_type", T.StringType()),
    T.StructField("top_keys", T.IntegerType()),
    T.StructField("repeated_key", T.BooleanType()),
])


@F.pandas_udf(SHAPE_SCHEMA)
def json_shape_udf(texts: pd.Series) -> pd.DataFrame:
    """Shapes of the non-NULL texts of a batch; NULL rows (almost all) cost no Python work."""
    n = len(texts)
    out = pd.DataFrame({
        "is_json": pd.array([None] * n, dtype="boolean"),
        "top_type": pd.Series([None] * n, dtype="object"),
        "top_keys": pd.array([None] * n, dtype="Int32"),
        "repeated_key": pd.array([None] * n, dtype="boolean"),
    })
    present = texts.notna().to_numpy().nonzero()[0]
    for i in present:
        is_json, top_type, top_keys, repeated = json_shape_of_text(texts.iat[i])
        out.iat[i, 0] = is_json
        out.iat[i, 1] = top_type
        out.iat[i, 2] = top_keys
        out.iat[i, 3] = repeated
    return out


# Starts a string that stands for a number, so that parsing keeps the number's text; U+FFFF is no character.
NUMBER_MARK = '"\uffff'
# What comes before a number: anything but digits, minus signs and quotes, and whole strings.  Nothing is tried twice.
_PLAIN_TEXT = '[^"0-9-]*+'
_BEFORE_NUMBER = f'{_PLAIN_TEXT}(?:"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"{_PLAIN_TEXT})*+'


def mark_numbers(text: Column) -> Column:
    """JSON text with each number, as written, in a string that starts with the mark."""
    return F.regexp_replace(text, f"(?s)\\G({_BEFORE_NUMBER})(-?[0-9][0-9.eE+-]*+)", f'$1{NUMBER_MARK}$2"')


def unmark_numbers(text: Column) -> Column:
    """JSON text with the marked numbers as they were."""
    return F.regexp_replace(text, f'{NUMBER_MARK}([^"]*+)"', "$1")
