"""Zone-less time helpers.

All times in the landed tables are wall-clock TIMESTAMP_NTZ values.  A Python
``datetime`` passed to ``F.lit`` becomes a zoned timestamp through the Python
process's zone and is read back through the session's zone, which shifts it
when the two differ; building the literal from text keeps it exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal equal to ``value`` (naive, microsecond precision)."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def days_since_epoch(ts: Column) -> Column:
    """Fractional days between 1970-01-01 00:00:00 and a zone-less timestamp."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)
    return micros / F.lit(86_400_000_000.0)
