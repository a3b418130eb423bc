"""CSV files read line by line, with their file names and line numbers kept.

Files are read in blocks, so a large one is read by many tasks; a line's number,
which the quarantine needs, is its place in its block plus the lines of the
blocks before.  A line never joins the next: a quote left open makes that one
line malformed instead of swallowing the rest of the file.

Quoting follows the usual CSV rules: fields are split on commas outside double
quotes, a doubled quote inside quotes is one quote, and white space around a
field is dropped.  A line with an unclosed quote, text after a closing quote,
or a quote inside an unquoted field breaks the quoting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.operators.joins import checked_broadcast, materialize

# One field: a quoted string (doubled quotes inside) or text without commas or quotes.
# Possessive quantifiers never go back, so fields of any length pass without recursion.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = '[^,"]*+'
_FIELD = f"[ \\t]*+(?:{_QUOTED}|{_PLAIN})[ \\t]*+"
WELL_QUOTED = f"^{_FIELD}(?:,{_FIELD})*+$"
# Matched on a line with a comma put in front, so that an empty first field is a match too.
FIELD_PATTERN = f',[ \\t]*+({_QUOTED}|{_PLAIN})'
_TRAILING = "[\\r ]+$"
_BLANK = "^\\s+|\\s+$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every physical line of the CSV files under ``path``.

    ``line`` has its newline removed; a trailing carriage return is kept.  The
    file name comes from a ``file_name`` partition folder when the files are
    laid out that way, else from the file itself.
    """
    raw = spark.read.text(path, lineSep="\n")
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_name")
    lines = materialize(raw.select(
        name.alias("file_name"), F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at")))
    # One row per block of a file: how many lines lie before it, and where its own begin.
    blocks = lines.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    line_no = (F.col("_at") + F.col("_shift") + 1).cast("int")
    return lines.join(checked_broadcast(blocks), ["_file", "_block"]).select("file_name", line_no.alias("line_no"), "line")


def clean_line(line: Column) -> Column:
    """A line with its trailing carriage return and spaces removed."""
    return F.regexp_replace(line, _TRAILING, "")


def with_record_flag(lines: DataFrame) -> DataFrame:
    """Adds ``header`` (the file's first line) and ``is_record``.

    A record is a line that is not blank and not equal to its file's header
    line, both after removing a trailing carriage return and spaces; a
    repeated header inside a file is no record.  Repeated lines stay records.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", clean_line(F.col("line")).alias("header"))
    cleaned = clean_line(F.col("line"))
    # One header row per file: this side grows with the number of files, not lines.
    joined = lines.join(headers, "file_name", "left")
    is_record = (cleaned != "") & (cleaned != F.coalesce(F.col("header"), F.lit("")))
    return joined.withColumn("is_record", F.coalesce(is_record, F.lit(False)))


def csv_records(lines: DataFrame) -> DataFrame:
    """Lines that are records (see :func:`with_record_flag`)."""
    return with_record_flag(lines).where("is_record").drop("is_record")


def split_fields(line: Column) -> Column:
    """The fields of a well-quoted line, unquoted and trimmed; NULL for a line that breaks quoting."""
    body = clean_line(line)
    raw = F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        t = F.regexp_replace(f, _BLANK, "")
        inner = F.regexp_replace(F.regexp_extract(t, '^"(.*)"$', 1), '""', '"')
        return F.regexp_replace(F.when(t.startswith('"'), inner).otherwise(t), _BLANK, "")

    return F.when(body.rlike(WELL_QUOTED), F.transform(raw, unquote))


def header_names(header: str) -> list[str]:
    """Column names of a header line: split on commas, trimmed, lower-cased."""
    return [h.strip().lower() for h in header.split(",")]


def csv_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """CSV files with a header row and inferred column types (one pass to infer).

    The quick look at a company-list file.  With a ``schema`` the inference
    pass is skipped.  Lines never join the next (no multi-line records).
    """
    reader = spark.read.option("header", "true").option("multiLine", "false")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
