"""Struct flattening, optional drops and the plain CSV scan."""

from __future__ import annotations

import pytest

from rookery.operators.nested import drop_if_present, flatten_struct
from rookery.sources.csv_lines import csv_scan


def test_flatten_keeps_every_leaf_and_arrays_whole(spark):
    df = spark.createDataFrame(
        [((1, (2, "x")), [1, 2], 5)],
        "a struct<b: int, c: struct<d: int, e: string>>, arr array<int>, z int")
    flat = flatten_struct(df)
    assert flat.columns == ["a.b", "a.c.d", "a.c.e", "arr", "z"]
    assert tuple(flat.first()) == (1, 2, "x", [1, 2], 5)


def test_flatten_reports_name_collisions(spark):
    df = spark.createDataFrame([(1, (2,))], "`a.b` int, a struct<b: int>")
    with pytest.raises(ValueError):
        flatten_struct(df)


def test_drop_if_present_ignores_absent(spark):
    df = spark.createDataFrame([(1, 2)], "x int, trend_score int")
    assert drop_if_present(df, ["trend_score", "trend_rank"]).columns == ["x"]


def test_csv_scan_infers_types(spark, scratch):
    with open(f"{scratch}/c.csv", "w") as fh:
        fh.write("Rank,Name,Revenue\n1,A,10.5\n2,B,\n")
    df = csv_scan(spark, scratch)
    assert dict(df.dtypes) == {"Rank": "int", "Name": "string", "Revenue": "double"}
    assert df.count() == 2
