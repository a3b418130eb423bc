"""Jobs over every usable landed document: explode, drift, identity and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.jobs.analytics import country_code
from rookery.operators import payloads as pl
from rookery.operators.graph import bipartite_components
from rookery.operators.joins import checked_broadcast, materialize
from rookery.plans import explore as ex
from rookery.sources.tables import payloads, read_table


def explode_leaderboard_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player record of every accepted category of every usable leaderboard."""
    return ex.exploded_records(payloads(spark, data_dir)).select(*ex.EXPLODE_COLUMNS)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys each category carries, when each was seen, and whether the contract knows it."""
    keys = ex.element_keys(payloads(spark, data_dir))
    agg = keys.groupBy("category", "json_key").agg(
        F.count(F.lit(1)).alias("records"), F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"))
    return agg.withColumn("in_contract", F.col("json_key").isin(*ex.CONTRACT_KEYS))


def stats_leaf_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player-stats document flattened to (dotted path, JSON value, JSON type)."""
    docs = ex.usable_documents(payloads(spark, data_dir), pl.PLAYER_STATS, keep_body=True).dropDuplicates(["fetch_id"])
    return ex.document_leaves(docs.select("fetch_id", "doc", "body"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.exploded_records(payloads(spark, data_dir))


def username_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handles that, ignoring case and padding, belong to more than one player id."""
    rec = _records(spark, data_dir).where(F.col("player_id").isNotNull() & F.col("username").isNotNull())
    keyed = rec.select("player_id", pl.normalize_handle(F.col("username")).alias("handle_key"),
                       pl.strip_blank(F.col("username")).alias("spelling"))
    agg = keyed.groupBy("handle_key").agg(
        F.sort_array(F.collect_set("player_id")).alias("player_ids"),
        F.sort_array(F.collect_set("spelling")).alias("spellings"))
    return agg.where(F.size("player_ids") >= 2)


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player ids linked through shared handles over time, transitively, as clusters."""
    rec = _records(spark, data_dir).where(F.col("player_id").isNotNull() & F.col("username").isNotNull())
    edges = materialize(rec.select("player_id", pl.normalize_handle(F.col("username")).alias("handle_key"))
                        .distinct())
    comp = bipartite_components(edges, "player_id", "handle_key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    handles = (edges.join(comp, "player_id").groupBy("component")
               .agg(F.count_distinct("handle_key").alias("handles")))
    return (comp.join(sizes, "component").join(handles, "component")
            .select("player_id", F.col("component").alias("cluster_id"), "cluster_size", "handles"))


def closed_account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts shown as closed: first seen closed, last seen, and rows since the closure."""
    rec = _records(spark, data_dir).where(F.col("player_id").isNotNull())
    # One row per player and payload time first: the hot players shrink before any join.
    per_time = rec.groupBy("player_id", "requested_at").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("status").startswith("closed")).alias("closed"))
    firsts = per_time.groupBy("player_id").agg(
        F.min(F.when(F.col("closed"), F.col("requested_at"))).alias("first_closed_at"),
        F.max("requested_at").alias("last_seen_at")).where(F.col("first_closed_at").isNotNull())
    after = (per_time.join(firsts, "player_id")
             .where(F.col("requested_at") >= F.col("first_closed_at"))
             .groupBy("player_id", "first_closed_at", "last_seen_at")
             .agg(F.sum("n").alias("rows_after_close")))
    return after.select("player_id", "first_closed_at", "last_seen_at",
                        F.col("rows_after_close").cast("long"))


def country_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes used by leaderboard records that the lookup table does not know."""
    rec = _records(spark, data_dir).where(F.col("country").isNotNull()).withColumn(
        "country_code", country_code(F.col("country")))
    known = checked_broadcast(read_table(spark, data_dir, "countries").select(F.col("code").alias("country_code")))
    unknown = rec.join(known, "country_code", "left_anti")
    return unknown.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("player_id").alias("players"))


def approx_distinct_players(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct players per category estimated with a HyperLogLog++ sketch of bounded size."""
    rec = _records(spark, data_dir).where(F.col("player_id").isNotNull())
    return rec.groupBy("category").agg(
        F.approx_count_distinct("player_id", rsd).cast("double").alias("est_players"),
        F.count(F.lit(1)).alias("exact_rows"))


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile scores per category from a bounded-size quantile sketch."""
    rec = _records(spark, data_dir).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    agg = rec.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("category", "n", *[F.col("_q")[i].cast("double").alias(name)
                                         for i, name in enumerate(["p50", "p90", "p99"])])
