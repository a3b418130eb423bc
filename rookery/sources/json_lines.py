"""JSON-lines records scanned with schema inference.

Each line is one record.  Without a schema, Spark infers one from every line:
integers become BIGINT, strings STRING, and objects STRUCTs of the union of
their members; the columns are the union of all record keys, with NULL where
a record lacks one.  Passing a schema skips the inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Record keys renamed on the way in, to the warehouse column name.
KEY_RENAMES = {"@id": "api_id_url"}


def scan_json_records(spark: SparkSession, path: str, schema: StructType | str | None = None,
                      renames: dict[str, str] = KEY_RENAMES) -> DataFrame:
    """Records of the JSON-lines files under ``path`` as a table."""
    reader = spark.read.option("samplingRatio", "1.0").option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    for old, new in renames.items():
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    return df
