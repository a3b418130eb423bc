"""Ordered per-key series operators that stay balanced when one key is hot.

A window partitioned only by a player would send every row of a player that
appears in every snapshot to a single task.  These operators partition the
window by (key, bucket) instead, where the bucket is a coarse slice of the
order (a day, a block of sequence numbers).  A small table with one row per
(key, bucket) carries what crosses bucket borders (the last row of a bucket, a
bucket's count), and its own window per key only spans the number of buckets.
The results equal those of the plain per-key window, with NULL a key of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookery.operators.joins import null_safe_join


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + v`` for each value: its value on the preceding row of the key, in order.

    The first row of a key gets NULLs.  ``order`` must be unique within a key.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    inner = b.select("*", F.row_number().over(w).alias("_rn"),
                     *[F.lag(v).over(w).alias(f"_lag_{v}") for v in values])
    last = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    out = null_safe_join(inner, carried, keys + ["_bucket"], "left")
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col("_rn") == 1, F.col("_carry")[v])
                             .otherwise(F.col(f"_lag_{v}")))
    return out.drop("_bucket", "_rn", "_carry", *[f"_lag_{v}" for v in values])


def with_running_count(df: DataFrame, keys: list[str], order: list[str], flag: Column,
                       bucket: Column, name: str) -> DataFrame:
    """Adds ``name``: how many rows of the key up to and including this one have ``flag`` true."""
    b = df.withColumn("_bucket", bucket).withColumn("_flag", F.coalesce(flag.cast("long"), F.lit(0)))
    w = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = b.withColumn("_within", F.sum("_flag").over(w))
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.sum("_flag").alias("_n"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    out = null_safe_join(inner, before, keys + ["_bucket"], "left")
    return out.withColumn(name, F.col("_before") + F.col("_within")).drop(
        "_bucket", "_flag", "_within", "_before")


def with_running_max(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: Column, name: str) -> DataFrame:
    """Adds ``name``: the greatest ``value`` of the key up to and including this row."""
    b = df.withColumn("_bucket", bucket)
    w = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (b.groupBy(*keys, "_bucket").agg(F.max(value).alias("_most"))
              .select(*keys, "_bucket", F.max("_most").over(wb).alias("_before")))
    out = null_safe_join(b.withColumn("_within", F.max(value).over(w)), before, keys + ["_bucket"], "left")
    return out.withColumn(name, F.greatest("_before", "_within")).drop("_bucket", "_within", "_before")


def day_bucket(ts: Column) -> Column:
    """Bucket of a timestamp: its day."""
    return F.to_date(ts)


def block_bucket(seq: Column, size: int = 4096) -> Column:
    """Bucket of a sequence number: blocks of ``size``."""
    return F.floor(seq / F.lit(size))
