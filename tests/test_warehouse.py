"""Warehouse writes, views and sources."""

from __future__ import annotations

from pyspark.sql import functions as F

from rookery.jobs import warehouse as wj
from rookery.sinks.warehouse import Warehouse, layer_name


def test_layer_name_is_trimmed_or_staging():
    assert layer_name("  bronze ") == "bronze"
    assert layer_name("   ") == "staging" and layer_name(None) == "staging"


def test_view_follows_its_table(spark, scratch):
    wh = Warehouse(spark, scratch, prefix="v1_")
    wh.replace(spark.createDataFrame([(1,), (None,), (1,)], "id long"), "staging", "first_model")
    view = wh.create_view("staging", "second_model",
                          f"SELECT id FROM {wh.qualified('staging', 'first_model')} WHERE id = 1")
    assert spark.table(view).count() == 2
    wh.replace(spark.createDataFrame([(2,), (1,)], "id long"), "staging", "first_model")
    assert [r["id"] for r in spark.table(view).collect()] == [1]


def test_model_tests_report_failures(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (3,)], "id long")
    got = {r["test"]: (r["failures"], r["status"]) for r in wj.model_tests("m", df).collect()}
    assert got == {"unique": (1, "fail"), "not_null": (2, "fail")}


def test_append_counts_and_copy_source(spark, scratch):
    wh = Warehouse(spark, scratch, prefix="v2_")
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    assert wh.append(df, "staging", "the2014inc") == 5
    assert wh.append(df, "staging", "the2014inc") == 5
    copy = wj.copy_source(wh, "the2014inc", "incq")
    assert copy.count() == 10 and copy.columns == ["id", "x"]
    assert wj.copy_source(wh, "the2014inc", "incq").count() == 10
