"""Shared pieces of the runnable jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rookery.session import run_folder, run_tag
from rookery.sinks.warehouse import Warehouse


def scratch_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse of its own for one run: fresh folder and catalog names."""
    return Warehouse(spark, run_folder(spark, label), prefix=f"{label}_{run_tag()}_")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def as_timestamp(value: dt.datetime | str | None) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)
