"""Row filters that keep an expensive condition where it is computed.

Catalyst pushes a filter below the projection that computes its columns by
substituting the expressions, so a condition on a parsed or transformed
value would evaluate that work once in the filter and again in the
projection.  Routing the condition through a generator keeps one evaluation:
a filter never moves below the generator whose output it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` for which ``condition`` is true, evaluated once per row."""
    cols = df.columns
    kept = df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))
    return kept.select(*cols)
