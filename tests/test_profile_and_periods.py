"""Column types of CSV files, stale periods at their exact limits, and pair counts.  All values are made up."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from rookery.contracts import Freshness
from rookery.jobs.archive import rising_pairs
from rookery.jobs.warehouse import profile_csv, typed_records
from rookery.operators.quality import stale_periods


def test_column_types_come_from_all_files(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/a.csv", "w") as f:
        f.write("Id,Big,Part,Mixed,None,Far\r\n1,3000000000,1.5,7,,1e3\r\n-2147483648,+1,.5,7,,99999999999999999999\r\n\r\nId,Big,Part,Mixed,None,Far\r\n")
    with open(f"{scratch}/csv/b.csv", "w") as f:
        f.write('Id,Big,Part,Mixed,None,Far\n"2147483647",2,-3e-2," n/a ",,2\n1,2\nopen "quote,2,3,4,5,6\n2,2,2,N/A,,\n2,2,2,12d,,2\n')
    got = {r.column_name: tuple(r)[2:] for r in profile_csv(spark, f"{scratch}/csv").orderBy("position").collect()}
    assert got == {"Id": ("INT", 5, 0, 0, 4), "Big": ("BIGINT", 5, 0, 0, 3), "Part": ("DOUBLE", 5, 0, 0, 4),
                   "Mixed": ("STRING", 5, 0, 3, 4), "None": ("STRING", 0, 5, 0, 0), "Far": ("DOUBLE", 4, 1, 0, 3)}


def test_long_quoted_fields_pass(spark):
    long = "x,y " * 25_000 + '""' * 10_000
    lines = spark.createDataFrame([("a", 2, f'1,"{long}",b,c,d,1,2,3,4,m'), ("a", 3, f'1,"{long},b,c,d,1,2,3,4,m')], "file_name string, line_no int, line string")
    good, bad = typed_records(lines).orderBy("line_no").collect()
    assert good.name == long.replace('""', '"').strip() and good.reason is None and bad.reason == "bad_quoting"


def test_periods_start_and_end_at_the_limits(spark):
    t = dt.datetime(2026, 1, 1)

    def hours(*at):
        return [t + dt.timedelta(hours=h) for h in at]

    # (event, load): exactly 12 hours at the second load passes; a late row there brings nothing newer.
    rows = [("a", *hours(0, 0)), ("a", *hours(-9, 12)), ("a", *hours(12, 12)), ("a", *hours(13, 40)), ("a", *hours(13, 41)),
            ("a", *hours(45, 46)), ("a", None, hours(400)[0]), ("b", *hours(0, 5))]
    df = spark.createDataFrame([r for r in rows for _ in range(2)], "source string, e timestamp_ntz, l timestamp_ntz")
    got = sorted((r.status, r.started_at, r.ended_at) for r in stale_periods(df, "e", "l", Freshness()).collect())
    assert got == [("error", *hours(36, 46)), ("warn", *hours(24, 36))]


def test_pair_counts_equal_all_pairs():
    rng = np.random.default_rng(6)
    for n in (0, 1, 2, 7, 300):
        for top in (1, 3, 1000):
            a, b = rng.integers(0, top, n), rng.integers(-top, top, n)
            assert rising_pairs(a, b) == ((a[:, None] < a) & (b[:, None] < b)).sum()
