"""Warehouse model jobs: CSV seeds, staging copies and the example models.

The company list arrives as CSV files.  ``inspect_csv`` is the quick look
(five records and a count); ``seed_load`` types the records by the declared
columns into the staging table ``the2014inc`` and quarantines malformed
lines; ``copy_source`` materializes a bronze table from a logical source name.
The two example models are a table built from a bag union of ids and a view
over it, with their unique and not-null data tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.contracts import Sources, default_sources
from rookery.jobs.common import scratch_warehouse, union_all
from rookery.sinks.warehouse import Warehouse, layer_name
from rookery.sources import csv_lines as cl
from rookery.sources.tables import read_table

# Declared columns of the company-list staging table, in header order.
INC_COLUMNS: list[tuple[str, str]] = [
    ("rank", "bigint"),
    ("name", "string"),
    ("city", "string"),
    ("state", "string"),
    ("industry", "string"),
    ("revenue", "double"),
    ("growth", "double"),
    ("workers", "int"),
    ("founded", "int"),
    ("metro", "string"),
]
INC_TABLE = "the2014inc"


# Text that a number column accepts.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def inspect_csv(spark: SparkSession, path: str, show: int = 5) -> DataFrame:
    """Show ``show`` records of the CSV files under ``path``, with inferred types, and count files and records."""
    if show:
        cl.csv_scan(spark, path).show(show, truncate=False)
    flagged = cl.with_record_flag(cl.read_lines(spark, path))
    return flagged.agg(F.count_distinct("file_name").alias("files"),
                       F.count_if("is_record").alias("total_rows"))


def typed_records(records: DataFrame, columns: list[tuple[str, str]] = INC_COLUMNS) -> DataFrame:
    """Records split into fields and typed; adds ``reason`` for malformed lines.

    An empty field is NULL and a field that does not parse as its numeric
    type is NULL; a line that breaks quoting or has another field count is
    malformed.
    """
    fields = cl.split_fields(F.col("line"))
    df = records.withColumn("_f", fields)
    reason = (F.when(F.col("_f").isNull(), "bad_quoting")
              .when(F.size("_f") != len(columns), F.concat(F.lit("field_count_"), F.size("_f").cast("string"))))
    df = df.withColumn("reason", reason)
    typed = []
    for i, (name, kind) in enumerate(columns):
        raw = F.col("_f")[i]
        value = F.when(raw != "", raw)
        if kind != "string":
            # Only plain numbers count: a cast would also take words like NaN and suffixes like 12d.
            value = F.when(value.rlike(PLAIN_NUMBER), value).try_cast(kind)
        typed.append(F.when(F.col("reason").isNull(), value).alias(name))
    return df.select("file_name", "line_no", "line", "reason", *typed)


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Type and fill of every column of the CSV files under ``path``, before table types are declared.

    Columns are those of the first file's header; malformed records don't
    count.  The type is the first of INT, BIGINT, DOUBLE and STRING that fits
    all values.  Equal values of a column are counted first, so each is looked
    at once and a column with few values moves few rows.
    """
    lines = cl.read_lines(spark, path)
    first = lines.where("line_no = 1").orderBy("file_name").select(cl.split_fields(F.col("line")).alias("names")).first()
    names = (first.names if first else None) or []
    fields = cl.csv_records(lines).select(cl.split_fields(F.col("line")).alias("fields")).where(F.size("fields") == len(names))
    values = (fields.select(F.posexplode("fields").alias("at", "text")).withColumn("text", F.when(F.col("text") != "", F.col("text")))
              .groupBy("at", "text").agg(F.count(F.lit(1)).alias("n")))
    text, held = F.col("text"), F.col("text").isNotNull()
    whole = F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("bigint"))
    kinds = values.select("*", held.alias("held"), text.rlike(PLAIN_NUMBER).alias("is_number"), whole.isNotNull().alias("is_long"),
                          F.coalesce(whole.between(-2**31, 2**31 - 1), F.lit(False)).alias("is_int"))
    found = kinds.groupBy("at").agg(
        (F.when(F.count_if("held") == 0, "STRING").when(F.every(~F.col("held") | F.col("is_int")), "INT")
         .when(F.every(~F.col("held") | F.col("is_long")), "BIGINT").when(F.every(~F.col("held") | F.col("is_number")), "DOUBLE")
         .otherwise("STRING")).alias("inferred_type"),
        F.sum(F.when(held, F.col("n")).otherwise(0)).alias("filled"), F.sum(F.when(held, 0).otherwise(F.col("n"))).alias("nulls"),
        F.sum(F.when(held & ~F.col("is_number"), F.col("n")).otherwise(0)).alias("not_numeric"), F.count_if("held").alias("distinct_values"))
    header = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "at int, column_name string")
    counts = ["filled", "nulls", "not_numeric", "distinct_values"]
    return header.join(found, "at", "left").select(
        (F.col("at") + 1).alias("position"), "column_name", F.coalesce("inferred_type", F.lit("STRING")).alias("inferred_type"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def seed_load(spark: SparkSession, path: str, wh: Warehouse, table: str = INC_TABLE,
              layer: str = "staging") -> DataFrame:
    """Replace the staging table from the CSV files; malformed lines go to ``<table>_quarantine``."""
    typed = typed_records(cl.csv_records(cl.read_lines(spark, path)))
    good = typed.where(F.col("reason").isNull()).select("file_name", "line_no", *[c for c, _ in INC_COLUMNS])
    bad = typed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    wh.replace(good, layer, table)
    wh.replace(bad, layer, f"{table}_quarantine")
    return wh.read(layer, table)


def copy_source(wh: Warehouse, source: str, target: str, target_layer: str = "bronze",
                sources: Sources | None = None) -> DataFrame:
    """Materialize ``target`` as an unchanged copy of a logical source; replaces it on rerun."""
    spec = (sources or default_sources()).get(source)
    src = wh.read(spec.layer, spec.table)
    if src is None:
        raise KeyError(f"source {source!r} resolves to {spec.layer}.{spec.table}, which does not exist")
    wh.ensure_layer(target_layer)
    wh.replace(src.select("*"), target_layer, target)
    return wh.read(target_layer, target)


# ---------------------------------------------------------------------------
# Example models over request ids
# ---------------------------------------------------------------------------


def first_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of request_id over every fetch_requests row and every api_payloads row."""
    a = read_table(spark, data_dir, "fetch_requests").select(F.col("request_id").cast("long").alias("id"))
    b = read_table(spark, data_dir, "api_payloads").select(F.col("request_id").cast("long").alias("id"))
    return a.unionAll(b)


def build_example_models(spark: SparkSession, data_dir: str, wh: Warehouse,
                         layer: str | None = None, not_null_filter: bool = False) -> tuple[str, str]:
    """Store first_model as a table and second_model as a view over it (id = 1).

    The layer is the configured name trimmed, or ``staging``.  The view reads
    the table by its catalog name, so it follows later changes to it.
    """
    target = layer_name(layer)
    rows = first_model_rows(spark, data_dir)
    if not_null_filter:
        rows = rows.where(F.col("id").isNotNull())
    wh.replace(rows, target, "first_model")
    first = wh.qualified(target, "first_model")
    second = wh.create_view(target, "second_model", f"SELECT id FROM {first} WHERE id = 1")
    return first, second


def example_models_build(spark: SparkSession, data_dir: str, layer: str | None = None) -> DataFrame:
    """Rows of both example models: (model, id), repeats kept."""
    wh = scratch_warehouse(spark, "models")
    first, second = build_example_models(spark, data_dir, wh, layer)
    return (spark.table(first).select(F.lit("first_model").alias("model"), "id")
            .unionAll(spark.table(second).select(F.lit("second_model").alias("model"), "id")))


def model_tests(model: str, df: DataFrame) -> DataFrame:
    """unique and not_null data tests on ``id``: failures and pass/fail status."""
    repeated = (df.where(F.col("id").isNotNull()).groupBy("id").count()
                .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("failures")))
    nulls = df.where(F.col("id").isNull()).agg(F.count(F.lit(1)).alias("failures"))
    out = (repeated.select(F.lit(model).alias("model"), F.lit("unique").alias("test"), "failures")
           .unionAll(nulls.select(F.lit(model).alias("model"), F.lit("not_null").alias("test"), "failures")))
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def example_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared unique and not-null tests on both example models (four rows)."""
    wh = scratch_warehouse(spark, "model_tests")
    first, second = build_example_models(spark, data_dir, wh)
    return union_all([model_tests("first_model", spark.table(first)),
                      model_tests("second_model", spark.table(second))])


def example_model_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first example model with its not-null filter on, stored as a table."""
    wh = scratch_warehouse(spark, "model_nn")
    first, _ = build_example_models(spark, data_dir, wh, not_null_filter=True)
    return spark.table(first).select(F.lit("first_model").alias("model"), "id")


# ---------------------------------------------------------------------------
# The example models stated in SQL (DuckDB dialect), used by the tests.
# ---------------------------------------------------------------------------

_FIRST_MODEL_CTE = """first_model AS (
    SELECT CAST(request_id AS BIGINT) AS id FROM fetch_requests
    UNION ALL
    SELECT CAST(request_id AS BIGINT) AS id FROM api_payloads)"""

EXAMPLE_MODELS_SQL = f"""
WITH {_FIRST_MODEL_CTE}
SELECT 'first_model' AS model, id FROM first_model
UNION ALL
SELECT 'second_model' AS model, id FROM first_model WHERE id = 1
"""

EXAMPLE_MODEL_TESTS_SQL = f"""
WITH {_FIRST_MODEL_CTE},
second_model AS (SELECT id FROM first_model WHERE id = 1),
t AS (
    SELECT 'first_model' AS model, 'unique' AS test,
           (SELECT count(*) FROM (SELECT id FROM first_model WHERE id IS NOT NULL
                                  GROUP BY id HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'first_model', 'not_null', (SELECT count(*) FROM first_model WHERE id IS NULL)
    UNION ALL
    SELECT 'second_model', 'unique',
           (SELECT count(*) FROM (SELECT id FROM second_model WHERE id IS NOT NULL
                                  GROUP BY id HAVING count(*) > 1))
    UNION ALL
    SELECT 'second_model', 'not_null', (SELECT count(*) FROM second_model WHERE id IS NULL))
SELECT model, test, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
"""

EXAMPLE_MODEL_NOT_NULL_SQL = f"""
WITH {_FIRST_MODEL_CTE}
SELECT 'first_model' AS model, id FROM first_model WHERE id IS NOT NULL
"""
