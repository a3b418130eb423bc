"""Jobs over the landing zone: parse health, document choice, gating and monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.contracts import default_sources
from rookery.jobs.common import as_timestamp, union_all
from rookery.operators import payloads as pl
from rookery.operators import quality as q
from rookery.sources.tables import payloads, read_table

PARSE_COLUMNS = ["fetch_id", "batch_id", "kind", "is_json", "top_type", "top_keys",
                 "repeated_key", "usable"]


def parse_payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed body and flag whether it is a usable JSON document.

    One row per distinct fetch_id; a malformed body only flags its own row.
    """
    p = payloads(spark, data_dir).select("fetch_id", "batch_id", "kind", "status", "body")
    return pl.parse_flags(p).select(*PARSE_COLUMNS).dropDuplicates(["fetch_id"])


def payload_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen response per (batch_id, kind, entity_key) and how many candidates it had."""
    return pl.choose_rows(pl.payload_meta(payloads(spark, data_dir))).drop("relanded")


def batch_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: responses and usable responses per kind, and whether the batch may load."""
    gate = pl.gate_batches(pl.payload_meta(payloads(spark, data_dir)))
    return gate.select("batch_id", "lb_rows", "lb_usable", "stats_rows", "stats_usable", "admitted")


def fetch_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily extraction health per document kind: successes, HTTP errors, failures, unusable bodies."""
    meta = pl.payload_meta(payloads(spark, data_dir)).dropDuplicates(["fetch_id"])
    status, error = F.col("status"), F.col("error")
    agg = meta.groupBy(F.to_date("requested_at").alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(status == 200).alias("ok"),
        F.count_if((error == "http") & status.between(400, 499)).alias("http_4xx"),
        F.count_if((error == "http") & status.between(500, 599)).alias("http_5xx"),
        F.count_if(error == "connection").alias("connection"),
        F.count_if(error == "timeout").alias("timeout"),
        F.count_if((status == 200) & ~F.col("usable")).alias("unusable_ok"),
    )
    return agg.withColumn("ok_rate", F.col("ok") / F.col("landed"))


def fetch_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued requests that never landed, and whether their document arrived another way."""
    requests = read_table(spark, data_dir, "fetch_requests")
    p = payloads(spark, data_dir)
    landed_ids = p.select("request_id").where(F.col("request_id").isNotNull()).distinct()
    missing = requests.join(landed_ids, "request_id", "left_anti")
    missing = missing.withColumn("entity_key", pl.normalize_handle(F.col("entity")))
    got = (pl.payload_meta(p).groupBy("batch_id", "kind", "entity_key")
           .agg(F.max("usable").alias("_got")).where("_got"))
    cond = [missing.batch_id == got.batch_id, missing.kind == got.kind,
            missing.entity_key.eqNullSafe(got.entity_key)]
    joined = missing.join(got, cond, "left")
    return joined.select(
        missing.request_id, missing.batch_id, missing.kind, missing.entity, missing.attempt,
        F.coalesce(got._got, F.lit(False)).alias("answered_later"))


def late_payloads(spark: SparkSession, data_dir: str, lag: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Responses whose landing came more than ``lag`` after the fetch."""
    lag_us = int(lag.total_seconds() * 1_000_000)
    p = payloads(spark, data_dir).select("fetch_id", "batch_id", "kind", "fetched_at", "landed_at")
    late = p.where(F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at")) > lag_us)
    return late.dropDuplicates(["fetch_id"]).withColumn(
        "lag_seconds", F.timestamp_diff("SECOND", F.col("fetched_at"), F.col("landed_at")).cast("long"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document request chain with a failure: attempts, failures and whether it recovered."""
    meta = pl.payload_meta(payloads(spark, data_dir))
    fid = F.col("fetch_id")
    agg = meta.groupBy("batch_id", "kind", "entity_key").agg(
        F.count_distinct(fid).alias("attempts"),
        F.count_distinct(F.when(~F.col("usable"), fid)).alias("failed"),
        F.max("usable").alias("recovered"),
        F.min(F.when(F.col("usable"), F.col("fetched_at"))).alias("first_usable_at"),
    )
    return agg.where(F.col("failed") > 0)


def source_unique_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness data tests on the id column of each landed source."""
    tests = [("staged_orders", "order_id"), ("api_payloads", "fetch_id"),
             ("fetch_requests", "request_id")]
    frames = [q.check_unique(read_table(spark, data_dir, t), c, table_name=t) for t, c in tests]
    return union_all(frames)


def payload_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The 12/24 hour freshness rule applied to successful responses of each document kind."""
    p = payloads(spark, data_dir)
    as_of = as_timestamp(as_of) or p.agg(F.max("landed_at")).first()[0]
    newest = p.where(F.col("status") == 200).groupBy("kind").agg(F.max("fetched_at").alias("max_fetched_at"))
    kinds = spark.createDataFrame([(pl.LEADERBOARDS,), (pl.PLAYER_STATS,)], "kind string")
    per_kind = kinds.join(newest, "kind", "left")
    return q.freshness(per_kind, "max_fetched_at", as_of).select(
        "kind", "max_fetched_at", "age_seconds", "status")


def orders_source_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Freshness of the staged orders source: newest order_date against the 12/24 hour rule."""
    spec = default_sources().get("orders")
    orders = read_table(spark, data_dir, "staged_orders")
    as_of = as_timestamp(as_of) or orders.agg(F.max("loaded_at")).first()[0]
    newest = orders.agg(F.max(spec.loaded_at).alias("max_loaded_at"))
    return q.freshness(newest, "max_loaded_at", as_of, spec.freshness).select(
        "max_loaded_at", "age_seconds", "status")


def source_freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which the staged orders or the landed responses were older than the 12/24 hour rule allows."""
    orders = read_table(spark, data_dir, "staged_orders").select(
        F.lit("orders").alias("source"), F.col("order_date").alias("event"), F.col("loaded_at").alias("loaded"))
    responses = read_table(spark, data_dir, "api_payloads").where("status = 200").select(
        F.col("kind").alias("source"), F.col("fetched_at").alias("event"), F.col("landed_at").alias("loaded"))
    return q.stale_periods(orders.unionByName(responses), "event", "loaded", default_sources().get("orders").freshness)


def sample_payload_audit(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible random sample of landed responses for manual review.

    Each distinct fetch_id is kept with probability ``fraction`` decided by a
    seeded hash of the id, so the sample does not depend on partitioning.
    """
    p = payloads(spark, data_dir).select("fetch_id", "kind", "batch_id", "status", "error")
    return q.hash_sample(p, "fetch_id", fraction, seed).dropDuplicates(["fetch_id"])


SKETCH_ITEMS = 10_000


def approx_hot_entities(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """Players whose stats are fetched most often: the keys that make joins and writes skewed.

    After re-landed copies are dropped, one top-k sketch of fixed size counts
    the handles.  It follows SKETCH_ITEMS of them at a time, which keeps the
    counts of returned keys within 1%; it never counts a key too low, so every
    key with at least ``min_share`` of the fetches returns.
    """
    stats = payloads(spark, data_dir).where(F.col("kind") == pl.PLAYER_STATS)
    # The sketch skips NULL: a missing handle becomes the empty text, every other one starts with a mark.
    item = F.coalesce(F.concat(F.lit("="), pl.normalize_handle(F.col("entity"))), F.lit(""))
    once = stats.select("fetch_id", item.alias("item")).dropDuplicates(["fetch_id"])
    top = once.agg(F.expr(f"approx_top_k(item, {int(1 / min_share) + 1}, {SKETCH_ITEMS})").alias("top"),
                   F.count(F.lit(1)).alias("total"))
    rows = top.select("total", F.inline("top")).where(F.col("count") >= min_share * F.col("total"))
    return rows.select(F.when(F.col("item") != "", F.expr("substr(item, 2)")).alias("entity_key"),
                       F.col("count").cast("double").alias("est_rows"), (F.col("count") / F.col("total")).alias("share"))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the landed tables, used
# by the tests as an independent check.  The load time (as_of) defaults to the
# newest landing, as in the jobs above.
# ---------------------------------------------------------------------------

LATE_PAYLOADS_SQL = """
SELECT DISTINCT fetch_id, batch_id, kind, fetched_at, landed_at,
       CAST(trunc((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM api_payloads
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000
"""

SOURCE_UNIQUE_TESTS_SQL = """
SELECT 'staged_orders' AS table_name, 'order_id' AS column_name, CAST(order_id AS BIGINT) AS value,
       count(*) AS occurrences
FROM staged_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'api_payloads', 'fetch_id', CAST(fetch_id AS BIGINT), count(*)
FROM api_payloads WHERE fetch_id IS NOT NULL GROUP BY fetch_id HAVING count(*) > 1
UNION ALL
SELECT 'fetch_requests', 'request_id', CAST(request_id AS BIGINT), count(*)
FROM fetch_requests WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) > 1
"""

ORDERS_SOURCE_FRESHNESS_SQL = """
WITH a AS (SELECT max(loaded_at) AS as_of FROM staged_orders),
     m AS (SELECT max(order_date) AS max_loaded_at FROM staged_orders)
SELECT m.max_loaded_at,
       CAST(trunc((epoch_us(a.as_of) - epoch_us(m.max_loaded_at)) / 1000000.0) AS BIGINT) AS age_seconds,
       CASE WHEN m.max_loaded_at IS NULL THEN 'error'
            WHEN epoch_us(a.as_of) - epoch_us(m.max_loaded_at) <= 43200000000 THEN 'pass'
            WHEN epoch_us(a.as_of) - epoch_us(m.max_loaded_at) <= 86400000000 THEN 'warn'
            ELSE 'error' END AS status
FROM m CROSS JOIN a
"""

PAYLOAD_FRESHNESS_SQL = """
WITH a AS (SELECT max(landed_at) AS as_of FROM api_payloads),
     k AS (SELECT * FROM (VALUES ('leaderboards'), ('player_stats')) AS t(kind)),
     m AS (SELECT kind, max(fetched_at) AS max_fetched_at FROM api_payloads
           WHERE status = 200 GROUP BY kind)
SELECT k.kind, m.max_fetched_at,
       CAST(trunc((epoch_us(a.as_of) - epoch_us(m.max_fetched_at)) / 1000000.0) AS BIGINT) AS age_seconds,
       CASE WHEN m.max_fetched_at IS NULL THEN 'error'
            WHEN epoch_us(a.as_of) - epoch_us(m.max_fetched_at) <= 43200000000 THEN 'pass'
            WHEN epoch_us(a.as_of) - epoch_us(m.max_fetched_at) <= 86400000000 THEN 'warn'
            ELSE 'error' END AS status
FROM k LEFT JOIN m ON k.kind = m.kind CROSS JOIN a
"""

SOURCE_FRESHNESS_HISTORY_SQL = """
WITH r AS (SELECT 'orders' AS source, order_date AS event, loaded_at AS ts FROM staged_orders
           UNION ALL SELECT kind, fetched_at, landed_at FROM api_payloads WHERE status = 200),
     l AS (SELECT source, ts, max(event) AS event FROM r WHERE event IS NOT NULL GROUP BY source, ts),
     n AS (SELECT source, ts, lead(ts) OVER w AS until, max(event) OVER w AS newest FROM l WINDOW w AS (PARTITION BY source ORDER BY ts)),
     p AS (SELECT source, 'warn' AS status, greatest(ts, newest + INTERVAL 12 HOUR) AS a, least(until, newest + INTERVAL 24 HOUR) AS b FROM n
           WHERE until IS NOT NULL
           UNION ALL SELECT source, 'error', greatest(ts, newest + INTERVAL 24 HOUR), until FROM n WHERE until IS NOT NULL),
     s AS (SELECT *, CASE WHEN lag(b) OVER (PARTITION BY source, status ORDER BY a) = a THEN 0 ELSE 1 END AS starts FROM p WHERE a < b),
     g AS (SELECT *, sum(starts) OVER (PARTITION BY source, status ORDER BY a) AS period FROM s)
SELECT source, status, min(a) AS started_at, max(b) AS ended_at FROM g GROUP BY source, status, period
"""
