"""Operators over landed HTTP responses (one row per landed response).

A response is *usable* when it answered 200 with one valid, non-empty JSON
object that repeats no member name.  Responses are grouped into *documents* by
(batch_id, kind, entity_key); among retries, double-queued twins, manual
re-fetches and re-landed copies one *chosen* row represents each document.  A
load batch is *admitted* only when both document kinds arrived usable.

Everything here reduces the wide payload rows (bodies can be hundreds of KB)
to small metadata columns before any shuffle, and every grouping uses partial
(map-side) aggregation, so a hot batch or entity cannot pin one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.functions import json as jf

LEADERBOARDS = "leaderboards"
PLAYER_STATS = "player_stats"

_BLANK = "^[\\s]+|[\\s]+$"


def normalize_handle(c: Column) -> Column:
    """Handle key: surrounding white space removed, lower-cased."""
    # Capital sigma and dotted capital I lower-case by context or to two characters; map them one by one.
    return F.lower(F.translate(F.regexp_replace(c, _BLANK, ""), "\u03a3\u0130", "\u03c3i"))


def strip_blank(c: Column) -> Column:
    """Surrounding white space removed."""
    return F.regexp_replace(c, _BLANK, "")


def with_entity_key(df: DataFrame) -> DataFrame:
    """Adds entity_key: the case- and padding-insensitive player handle (NULL for leaderboards)."""
    return df.withColumn("entity_key", normalize_handle(F.col("entity")))


def with_usable(df: DataFrame) -> DataFrame:
    """Adds ``usable`` computed in the JVM; the parsed VARIANT is not kept."""
    body = F.col("body")
    return df.withColumn("usable", jf.usable_document(F.col("status"), body, jf.is_document(body)))


def with_document(df: DataFrame) -> DataFrame:
    """Adds ``doc`` (VARIANT, NULL unless usable) and ``usable``."""
    parsed = df.withColumn("_doc", jf.parse_document(F.col("body")))
    usable = jf.usable_document(F.col("status"), F.col("body"), F.col("_doc").isNotNull())
    return (parsed.withColumn("usable", usable)
            .withColumn("doc", F.when(F.col("usable"), F.col("_doc")))
            .drop("_doc"))


def parse_flags(payloads: DataFrame, keep_document: bool = False) -> DataFrame:
    """Per landed row: is_json, top_type, top_keys, repeated_key and usable.

    Bodies that parse on the JVM fast path are described there; only the rest
    (not JSON, or a repeated member name) go through the strict Python check,
    so the Python worker sees NULL for almost every row.  With
    ``keep_document`` the parsed VARIANT is kept as ``doc`` (NULL unless the
    body is one valid JSON value without repeated names), so callers parse
    each body once.
    """
    body = F.col("body")
    parsed = payloads.withColumn("_doc", jf.parse_document(body))
    fast = F.col("_doc").isNotNull()
    shaped = parsed.select(
        "*",
        F.when(fast, jf.text_top_type(body)).alias("_type"),
        F.when(fast & (jf.text_top_type(body) == "object"),
               F.size(F.json_object_keys(body))).alias("_keys"),
        F.when(~fast & body.isNotNull(), body).alias("_slow_body"),
    ).drop("body")
    shaped = shaped.withColumn("_shape", jf.json_shape_udf(F.col("_slow_body")))
    s = F.col("_shape")
    fast = F.col("_doc").isNotNull()
    keep = [c for c in payloads.columns if c != "body"]
    out = shaped.select(
        *keep,
        F.when(fast, F.lit(True)).otherwise(s["is_json"]).alias("is_json"),
        F.when(fast, F.col("_type")).otherwise(s["top_type"]).alias("top_type"),
        F.when(fast, F.col("_keys")).otherwise(s["top_keys"]).cast("int").alias("top_keys"),
        F.when(fast, F.lit(False)).otherwise(s["repeated_key"]).alias("repeated_key"),
        *([F.col("_doc").alias("doc")] if keep_document else []),
    )
    usable = (
        (F.col("status") == 200)
        & (F.col("top_type") == "object")
        & (F.col("top_keys") >= 1)
        & ~F.col("repeated_key")
    )
    return out.withColumn("usable", F.coalesce(usable, F.lit(False)))


def payload_meta(payloads: DataFrame) -> DataFrame:
    """Small per-row metadata with usability; bodies are dropped before any shuffle."""
    df = payloads.select(
        "fetch_id", "request_id", "batch_id", "kind", "entity", "url", "status", "error",
        "requested_at", "fetched_at", "landed_at", "body",
    )
    return with_entity_key(with_usable(df)).drop("body")


def choose_rows(meta: DataFrame) -> DataFrame:
    """One chosen row per (batch_id, kind, entity_key) that has a usable row.

    The chosen row is the usable one fetched last, ties to the higher fetch_id.
    candidates counts the distinct fetch_ids of the group, usable or not;
    relanded tells whether any of them landed more than once.
    """
    best = F.max(F.when(F.col("usable"), F.struct("fetched_at", "fetch_id")))
    agg = (meta.groupBy("batch_id", "kind", "entity_key")
           .agg(best.alias("_best"), F.count_distinct("fetch_id").alias("candidates"), F.count("fetch_id").alias("_landed")))
    return (agg.where(F.col("_best").isNotNull())
            .select("batch_id", "kind", "entity_key",
                    F.col("_best.fetch_id").alias("fetch_id"),
                    F.col("_best.fetched_at").alias("fetched_at"),
                    "candidates", (F.col("_landed") > F.col("candidates")).alias("relanded")))


def gate_batches(meta: DataFrame) -> DataFrame:
    """Per batch: distinct responses and usable ones per kind, and whether it is admitted."""
    fid = F.col("fetch_id")
    is_lb = F.col("kind") == LEADERBOARDS
    is_st = F.col("kind") == PLAYER_STATS
    agg = meta.groupBy("batch_id").agg(
        F.count_distinct(F.when(is_lb, fid)).alias("lb_rows"),
        F.count_distinct(F.when(is_lb & F.col("usable"), fid)).alias("lb_usable"),
        F.count_distinct(F.when(is_st, fid)).alias("stats_rows"),
        F.count_distinct(F.when(is_st & F.col("usable"), fid)).alias("stats_usable"),
        F.min("requested_at").alias("batch_time"),
    )
    return agg.withColumn("admitted", (F.col("lb_usable") >= 1) & (F.col("stats_usable") >= 1))


def admitted_choices(meta: DataFrame, kind: str, gate: DataFrame | None = None) -> DataFrame:
    """Chosen rows of one kind in admitted batches, with the batch time (earliest requested_at).

    ``gate`` is the outcome of :func:`gate_batches`, for callers that have it already.
    """
    gate = gate_batches(meta) if gate is None else gate
    chosen = choose_rows(meta).where(F.col("kind") == kind)
    return chosen.join(gate.where("admitted").select("batch_id", "batch_time"), "batch_id")


def chosen_bodies(payloads: DataFrame, chosen: DataFrame) -> DataFrame:
    """The landed rows of ``chosen``, a selection from :func:`admitted_choices`, with their ``body``."""
    return payloads.select("fetch_id", "body").join(chosen, "fetch_id")


def with_usable_document(bodies: DataFrame) -> DataFrame:
    """``doc`` (VARIANT) in place of ``body``, for bodies known to be usable: they are not checked again."""
    return bodies.withColumn("doc", F.try_parse_json("body")).drop("body")
