"""Exploration views of the landed documents, without gate or document choice.

These read every usable response (re-landed copies once) and keep the API's
own field names: the raw material for drift reports, identity checks and
approximate profiles of the leaderboards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery import contracts as C
from rookery.functions import json as jf
from rookery.operators import leaderboards as lb
from rookery.operators import payloads as pl


def usable_documents(payloads: DataFrame, kind: str, keep_body: bool = False) -> DataFrame:
    """Responses of one kind with their parsed document, NULL unless usable.

    No filter on the parse result: a filter on a computed column would be
    pushed below the projection (and below a repartition) and parse twice.
    Consumers explode the document, which drops the NULL ones by itself.
    """
    df = payloads.where(F.col("kind") == kind).select(
        "fetch_id", "batch_id", "requested_at", "status", "body")
    return pl.with_document(df).drop("status", "usable", *([] if keep_body else ["body"]))


def board_elements(payloads: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Elements of accepted categories of every usable leaderboard, copies once.

    Columns: fetch_id, batch_id, requested_at, category, position, elem, r, elem_json.
    Copies of a landed row share fetch_id, so (fetch_id, category, position)
    identifies an element; duplicates are dropped after the explode, where
    rows are compact.
    """
    cats = lb.board_categories(usable_documents(payloads, pl.LEADERBOARDS), categories)
    elems = lb.accepted_elements(cats)
    return elems.dropDuplicates(["fetch_id", "category", "position"])


def exploded_records(payloads: DataFrame) -> DataFrame:
    """One row per element of every accepted category, with the API's field names."""
    elems = board_elements(payloads)
    return elems.select("fetch_id", "batch_id", "requested_at", "category", "position",
                        *lb.api_columns(F.col("r")))


EXPLODE_COLUMNS = ["fetch_id", "batch_id", "category", "position", *lb.API_COLUMN_ORDER]


def element_keys(payloads: DataFrame) -> DataFrame:
    """(category, json_key, requested_at, fetch_id, position) for each member of each element."""
    elems = board_elements(payloads)
    members = F.map_keys(F.try_variant_get(F.col("elem"), "$", "map<string,variant>"))
    return elems.select("fetch_id", "category", "position", "requested_at",
                        F.explode(members).alias("json_key"))


CONTRACT_KEYS = C.RECORD_INT_KEYS + C.RECORD_STRING_KEYS


def json_type_name(v) -> F.Column:
    t = jf.variant_type(v)
    return (F.when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .when(t.startswith("ARRAY"), "array")
            .when(t.startswith("OBJECT"), "object")
            .otherwise("number"))


def document_leaves(docs: DataFrame, max_depth: int = 1000) -> DataFrame:
    """(fetch_id, path, value, json_type) for every non-object value of each document.

    Objects are opened one level per round; a round's frontier is
    checkpointed and the loop stops when no object is left, so any depth is
    handled up to the nesting the JSON parser itself accepts.  Arrays stay whole.
    A number keeps the text it has in ``body`` (1.50 stays 1.50, 1e2 stays 1e2).  A document
    in which two leaves share a path gives one row with json_type ``collision``
    instead.
    """
    from rookery.operators.joins import materialize

    marked = F.when(F.col("doc").isNotNull(), jf.parse_document(jf.mark_numbers(F.col("body"))))
    frontier = docs.select("fetch_id", F.lit(None).cast("string").alias("path"), marked.alias("v"))
    leaves = []
    for _ in range(max_depth):
        as_map = F.try_variant_get(F.col("v"), "$", "map<string,variant>")
        step = materialize(frontier.select("fetch_id", "path", "v", as_map.alias("_m")))
        text = F.to_json("v")
        kind = F.when(text.startswith(jf.NUMBER_MARK), "number").otherwise(json_type_name(F.col("v")))
        value = jf.unmark_numbers(text)
        leaves.append(step.where(F.col("_m").isNull() & F.col("path").isNotNull())
                      .select("fetch_id", "path", value.alias("value"), kind.alias("json_type")))
        frontier = step.where(F.col("_m").isNotNull()).select("fetch_id", "path", F.explode("_m").alias("_k", "v"))
        frontier = frontier.select(
            "fetch_id", F.when(F.col("path").isNull(), F.col("_k"))
            .otherwise(F.concat_ws(".", "path", "_k")).alias("path"), "v")
        if frontier.limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"documents nested deeper than {max_depth} levels")
    out = leaves[0]
    for part in leaves[1:]:
        out = out.unionByName(part)
    clashes = (out.groupBy("fetch_id", "path").count().where(F.col("count") > 1)
               .select("fetch_id").distinct())
    clean = out.join(clashes, "fetch_id", "left_anti")
    flagged = clashes.select("fetch_id", F.lit(None).cast("string").alias("path"),
                             F.lit(None).cast("string").alias("value"),
                             F.lit("collision").alias("json_type"))
    return clean.unionByName(flagged)
