"""Nested-value helpers: flatten structs to dotted columns, drop optional columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quote(name: str) -> str:
    """A column name safe to use in an expression, even with dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def _leaves(schema: StructType, prefix: list[str]) -> list[list[str]]:
    out = []
    for field in schema.fields:
        path = prefix + [field.name]
        if isinstance(field.dataType, StructType) and field.dataType.fields:
            out.extend(_leaves(field.dataType, path))
        elif not isinstance(field.dataType, StructType):
            out.append(path)
    return out


def flatten_struct(df: DataFrame, sep: str = ".") -> DataFrame:
    """One column per leaf of every struct column, named by its path joined with ``sep``.

    Arrays and maps stay whole; empty structs give no column.  Raises when two
    leaves end up with the same name (a literal ``a.b`` beside a nested
    ``a`` -> ``b``).
    """
    cols: list[Column] = []
    names: list[str] = []
    for path in _leaves(df.schema, []):
        col = F.col(quote(path[0]))
        for part in path[1:]:
            col = col.getField(part)
        name = sep.join(path)
        names.append(name)
        cols.append(col.alias(name))
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"flattened names collide: {clashes}")
    return df.select(*cols)


def drop_if_present(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop the named columns that exist; absent names are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])
