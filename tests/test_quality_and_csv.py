"""Freshness, uniqueness, sampling and CSV record parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rookery.jobs import warehouse as wj
from rookery.operators import quality as q
from rookery.sources import csv_lines as cl

NEWEST = dt.datetime(2001, 8, 1, 0, 0, 0)


def test_freshness_boundaries_are_strict(spark):
    df = spark.createDataFrame([(NEWEST,)], "newest timestamp_ntz")
    cases = [(dt.datetime(2001, 8, 1, 12, 0, 0), "pass", 43200),
             (dt.datetime(2001, 8, 1, 12, 0, 1), "warn", 43201),
             (dt.datetime(2001, 8, 2, 0, 0, 0), "warn", 86400),
             (dt.datetime(2001, 8, 2, 0, 0, 1), "error", 86401)]
    for as_of, status, age in cases:
        r = q.freshness(df, "newest", as_of).first()
        assert (r["status"], r["age_seconds"]) == (status, age), as_of
    empty = spark.createDataFrame([(None,)], "newest timestamp_ntz")
    r = q.freshness(empty, "newest", NEWEST).first()
    assert r["status"] == "error" and r["age_seconds"] is None


def test_unique_ignores_nulls_and_lists_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id long")
    rows = q.check_unique(df, "id", "t").collect()
    assert [(r["value"], r["occurrences"]) for r in rows] == [(1, 2)]


def test_hash_sample_is_repeatable_and_near_rate(spark):
    df = spark.range(0, 200_000).withColumnRenamed("id", "k")
    a = q.hash_sample(df, "k", 0.01, 42)
    b = q.hash_sample(df.repartition(13), "k", 0.01, 42)
    assert sorted(r["k"] for r in a.collect()) == sorted(r["k"] for r in b.collect())
    n = a.count()
    assert abs(n - 2000) <= 4 * (2000 * 0.99) ** 0.5 + 1


def test_split_fields(spark):
    # Made-up company lines.
    lines = [
        ('1,"Acme, Inc.",City', ["1", "Acme, Inc.", "City"]),
        ('2,"Say ""hi""",  Town  \r', ["2", 'Say "hi"', "Town"]),
        ("3,,", ["3", "", ""]),
        ('4,"open,quote', None),
        ('5,"closed"junk,x', None),
        ('6,a"b,c', None),
    ]
    df = spark.createDataFrame([(s,) for s, _ in lines], "line string")
    got = [r["f"] for r in df.select(cl.split_fields(F.col("line")).alias("f")).collect()]
    assert got == [want for _, want in lines]


def test_records_skip_blank_and_repeated_headers(spark, scratch):
    header = "Rank,Name,City,State,Industry,Revenue,Growth,Workers,Founded,Metro"
    content = "\n".join([header, "1,A,B,C,D,10,1.5,3,1999,M", "   \r", header + " \r",
                         "2,E,F,G,H,n/a,,,2001,", "1,A,B,C,D,10,1.5,3,1999,M", "bad,line"]) + "\n"
    with open(f"{scratch}/one.csv", "w") as fh:
        fh.write(content)
    records = cl.csv_records(cl.read_lines(spark, scratch))
    assert sorted(r["line_no"] for r in records.collect()) == [2, 5, 6, 7]
    typed = {r["line_no"]: r for r in wj.typed_records(records).collect()}
    assert typed[5]["revenue"] is None and typed[5]["workers"] is None and typed[5]["metro"] is None
    assert typed[5]["founded"] == 2001 and typed[2]["growth"] == 1.5
    assert typed[7]["reason"] == "field_count_2" and typed[6]["rank"] == 1


def test_as_of_literal_ignores_session_zone(spark):
    from rookery.functions.time import ntz_literal

    value = NEWEST.replace(hour=12, minute=34, second=56, microsecond=789)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = spark.range(1).select(ntz_literal(value).alias("t")).first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == value


def test_epoch_text_ignores_session_zone(spark):
    from rookery.functions.json import epoch_seconds_to_utc_text

    df = spark.createDataFrame([("1700000000",), ("-1",), ("+5",), ("1.5",), ("x",), (None,)], "d string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = [r["t"] for r in df.select(epoch_seconds_to_utc_text(F.col("d")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2023-11-14 22:13:20", "1969-12-31 23:59:59", "1970-01-01 00:00:05", None, None, None]


def test_empty_first_field_and_words_that_cast_to_numbers(spark):
    lines = [",Acme,City,S,I,NaN,12d,3,2001,M", "4,Bolt,City,S,I,Infinity,-1.5e1,3,2001,M"]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no int, line string")
    a, b = wj.typed_records(df).orderBy("line_no").collect()
    assert (a["rank"], a["name"], a["revenue"], a["growth"], a["reason"]) == (None, "Acme", None, None, None)
    assert (b["rank"], b["revenue"], b["growth"]) == (4, None, -15.0)
