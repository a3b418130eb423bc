"""Document fingerprints from closed syncmers.

A run of K characters is an anchor if the smallest hash among its inner
substrings of S characters lies at its first or last place.  Whether a run is
an anchor depends on its own characters only, so an edit changes no anchor that
it does not touch, and anchors of two texts can be matched by place.  A
fingerprint keeps the SKETCH anchors with the smallest hashes, each with its
place; texts of any length get fingerprints of one bounded size.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

K, S = 16, 8
SKETCH = 64
# Characters hashed at a time; bounds memory whatever the texts' lengths.
CHUNK = 250_000
_ANCHOR = np.dtype([("hash", "<u4"), ("place", "<u4")])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values of 64-bit values (in place)."""
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def _rolled(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` values, ``width`` a power of two, by doubling."""
    out, step = codes, 1
    while step < width:
        out = out[:-step] * np.uint64(0x100000001B3 + 2 * step) + out[step:]
        out ^= out >> np.uint64(27)
        step *= 2
    return out


def anchors(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the closed syncmers of a text's code points; a text under K characters is one anchor."""
    if len(codes) < K:
        h = np.uint64(len(codes) + 1)
        for c in codes.tolist():
            h = _mixed(np.array([h ^ np.uint64(c)], dtype=np.uint64))[0]
        return np.array([h]), np.zeros(1, dtype=np.int64)
    inner = _mixed(_rolled(codes.astype(np.uint64), S))
    edge = np.minimum(inner[:S - K or None], inner[K - S:])
    least, width = inner, 1
    while width < K - S + 1:  # smallest of every K - S + 1 inner hashes
        step = min(width, K - S + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    places = np.flatnonzero(edge <= least)
    # A run's first and last halves name it whole.
    return _mixed(inner[places] * np.uint64(3) + inner[places + K - S]), places


def fingerprint_of(text: str) -> str:
    """The SKETCH smallest distinct anchors, by hash; a repeated one counts at its first place."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    hashes, places = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    for start in range(0, max(1, len(codes) - K + 1), CHUNK):
        h, p = anchors(codes[start:start + CHUNK + K - 1])
        hashes, places = np.concatenate([hashes, h]), np.concatenate([places, p + start])
        kept, first = np.unique(hashes, return_index=True)
        hashes, places = kept[:SKETCH], places[first[:SKETCH]]
    out = np.zeros(len(hashes), dtype=_ANCHOR)
    out["hash"], out["place"] = hashes >> np.uint64(32), places
    return base64.b64encode(out.tobytes()).decode()


def likeness_of(a: str, b: str) -> float:
    """Share of the two texts that matches: 1 for equal ones, about 0.5 if half of each is common.

    Judged by the common anchors at matching places among the smallest of both.

    Places match if they are shifted alike: within K of the middle shift, or
    within 5 % of the text for texts edited at many places.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(base64.b64decode(f), dtype=_ANCHOR) for f in (a, b))
    union = np.union1d(x["hash"], y["hash"])[:SKETCH]
    common, i, j = np.intersect1d(x["hash"], y["hash"], return_indices=True)
    low = common <= union[-1]
    if not low.any():
        return 0.0
    shift = x["place"][i[low]].astype(np.int64) - y["place"][j[low]]
    reach = max(K, int(x["place"].max()) // 20)
    matched = (np.abs(shift - np.median(shift)) <= reach).sum()
    return float(2 * matched / (matched + len(union)))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text; null is the empty text."""
    return F.arrow_udf(lambda texts: pa.array([fingerprint_of(t.as_py() or "") for t in texts], pa.string()),
                       StringType())(text)


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: how much of two fingerprints matches by place; 0 where one is null."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs: Iterator = zip(left.to_pylist(), right.to_pylist())
        return pa.array([0.0 if x is None or y is None else likeness_of(x, y) for x, y in pairs], pa.float64())

    return F.arrow_udf(compare, DoubleType())(a, b)


def edit_report(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike each is to its edit and to another text.

    Needs doc_id, text, edited and other; further columns are left out.  Null
    texts count as empty, and all empty texts are alike.  Repeated rows give a
    row each.
    """
    prints = texts.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprint(F.col("other")).alias("_other"))
    return prints.withColumns({
        "near_edited": likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
        "near_next": likeness(F.col("fingerprint"), F.col("_other"))}).drop("_other")
