"""Materialized intermediates and a checked broadcast.

A side is broadcast only after it has been materialized and counted, and only
when the count is under a limit; beyond it the join stays a shuffle join, which
scales with the cluster.

Materializing is a reliable ``checkpoint()`` into the shared folder the
cluster names in ``spark.checkpoint.dir``: the rows are computed once, the
lineage is cut, and a lost executor never forces the expensive parse upstream
to rerun.  (Measured against writing and re-reading a Parquet table, the
checkpoint was faster for these mostly small intermediates.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.session import ensure_checkpoint_dir

# Rows under which a key set is broadcast to every executor (a few hundred MB at most).
BROADCAST_ROW_LIMIT = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checked_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` with a broadcast hint if it holds at most ``limit`` rows.

    ``small`` should be cheap to compute twice (materialized, or a small
    aggregate of materialized rows): it is counted, then read by the join.
    """
    if small.count() <= limit:
        return F.broadcast(small)
    return small


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once (from the left).

    Spark plans ``<=>`` keys as a hash or sort-merge join like plain equality.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])
