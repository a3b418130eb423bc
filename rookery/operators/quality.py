"""Data tests and rules: uniqueness, missing values, freshness and sampling.

Each test returns its failures as rows, so an empty result means the test
passed and a failing test says exactly which values broke it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.contracts import Freshness
from rookery.functions.time import ntz_literal
from rookery.operators import series


def check_unique(df: DataFrame, col: str, table_name: str | None = None) -> DataFrame:
    """Each non-NULL value of ``col`` occurring in more than one row, with its row count.

    Partial aggregation combines a hot value on every executor before the
    shuffle, so a value holding a large share of the rows is cheap.
    """
    counts = (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))
    out = counts.select(F.col(col).cast("long").alias("value"), "occurrences")
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
                         "value", "occurrences")
    return out


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """One-pass count of NULLs per column: (column_name, null_rows)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)")


def freshness(df: DataFrame, newest_col: str, as_of: dt.datetime,
              rule: Freshness = Freshness()) -> DataFrame:
    """Adds age_seconds (truncated) and status (pass, warn or error) for a newest-time column.

    The age is compared exactly, so a source exactly at the warn limit passes;
    a missing newest time is an error.
    """
    as_of_col = ntz_literal(as_of)
    newest = F.col(newest_col)
    age_us = F.timestamp_diff("MICROSECOND", newest, as_of_col)
    status = (F.when(newest.isNull(), "error")
              .when(age_us <= rule.warn_after_s * 1_000_000, "pass")
              .when(age_us <= rule.error_after_s * 1_000_000, "warn")
              .otherwise("error"))
    return df.select("*", F.timestamp_diff("SECOND", newest, as_of_col).cast("long").alias("age_seconds"),
                     status.alias("status"))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose key falls in a seeded hash fraction: a Bernoulli sample that is repeatable.

    The decision depends only on the key and the seed, never on partitioning
    or row order, so the same input and seed always give the same sample.
    """
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    return df.where(h < F.lit(int(fraction * buckets)))


def stale_periods(rows: DataFrame, event: str, loaded: str, rule: Freshness) -> DataFrame:
    """source, status, started_at and ended_at: each unbroken period in which a source was too old.

    At any moment a source's age is the time since its newest ``event`` loaded
    by then.  Past ``rule.warn_after_s`` it is warn, past ``rule.error_after_s``
    error.  ``rows`` holds source and the two times; rows without an event
    don't count.  A source is followed from its first load to its last.
    """
    key, at = ["source"], ["loaded_at"]
    loads = rows.where(F.col(event).isNotNull()).groupBy("source", F.col(loaded).alias("loaded_at")).agg(F.max(event).alias("event"))
    newest = series.with_running_max(loads, key, at, "event", series.day_bucket(F.col("loaded_at")), "newest")
    # Between two loads nothing changes but the age.
    spans = series.with_previous(newest, key, at, ["loaded_at", "newest"], series.day_bucket(F.col("loaded_at"))).where("prev_loaded_at is not null")
    warn, error = (F.timestamp_add("SECOND", F.lit(s), F.col("prev_newest")) for s in (rule.warn_after_s, rule.error_after_s))
    since, until = F.col("prev_loaded_at"), F.col("loaded_at")
    parts = spans.select("source", F.inline(F.array(
        F.struct(F.lit("warn").alias("status"), F.greatest(since, warn).alias("started_at"), F.least(until, error).alias("ended_at")),
        F.struct(F.lit("error").alias("status"), F.greatest(since, error).alias("started_at"), until.alias("ended_at"))))).where("started_at < ended_at")
    # A load that leaves the status as it was doesn't end the period.
    key, at, day = ["source", "status"], ["started_at"], series.day_bucket(F.col("started_at"))
    joined = series.with_previous(parts, key, at, ["ended_at"], day)
    new = ~F.col("prev_ended_at").eqNullSafe(F.col("started_at"))
    return (series.with_running_count(joined, key, at, new, day, "period").groupBy("source", "status", "period")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")).drop("period"))
