"""Relational sinks over JDBC: append or overwrite a layered table, reporting rows written.

Each partition opens one connection, so ``num_partitions`` bounds the load on
the database and ``batch_size`` the rows per round trip.  Overwrite with
``truncate`` keeps the table definition (constraints, indexes, grants) and
only replaces its rows.  Failures propagate after being logged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _write(df: DataFrame, url: str, table: str, layer: str, mode: str, properties: dict,
           truncate: bool, batch_size: int, num_partitions: int | None) -> int:
    obs = Observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if num_partitions:
        counted = counted.coalesce(num_partitions)
    target = f"{layer}.{table}"
    writer = (counted.write.format("jdbc").mode(mode).option("url", url).option("dbtable", target)
              .option("batchsize", str(batch_size)).option("truncate", str(truncate).lower()))
    for k, v in properties.items():
        writer = writer.option(k, v)
    try:
        writer.save()
    except Exception:
        log.exception("writing %s failed", target)
        raise
    rows = int(obs.get.get("rows", 0))
    log.info("wrote %d rows to %s (%s)", rows, target, mode)
    return rows


def jdbc_append(df: DataFrame, url: str, table: str, layer: str = "bronze",
                properties: dict | None = None, batch_size: int = 1000,
                num_partitions: int | None = None) -> int:
    """Append rows to ``<layer>.<table>``; returns rows written."""
    return _write(df, url, table, layer, "append", properties or {}, False, batch_size, num_partitions)


def jdbc_overwrite(df: DataFrame, url: str, table: str, layer: str = "bronze",
                   properties: dict | None = None, truncate: bool = False,
                   batch_size: int = 1000, num_partitions: int | None = None) -> int:
    """Replace the rows of ``<layer>.<table>``; with ``truncate`` the definition is kept."""
    return _write(df, url, table, layer, "overwrite", properties or {}, truncate, batch_size, num_partitions)
