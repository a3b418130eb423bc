"""Chat examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply's text is trainable.  Each turn is written as
``<s>[INST] role [/INST] text</s>``.  Control strings inside roles and texts
get a backslash after their first character, so they can neither open nor
close a turn, and the original text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.session import run_folder

OPEN, ROLE_END, CLOSE = "<s>[INST] ", " [/INST] ", "</s>"
# The strings that mark turns.
CONTROL = ["<s>", "</s>", "[INST]", "[/INST]"]


def escape(text: Column) -> Column:
    """``text`` without any control string; :func:`unescape` gives it back."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROL:
        out = F.replace(out, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
    return out


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given: a double backslash stands for one, a single one for nothing."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_examples(turns: DataFrame) -> DataFrame:
    """One row per example: conv_id, example (from 0), text, loss_start, loss_chars.

    ``turns`` needs conv_id, turn, role and text; other columns are left out.
    Rows count by turn, null first, then role and text; repeated rows stay.  A
    null role or text is empty.  The trainable characters are the
    ``loss_chars`` from ``loss_start`` (0-based) on, still escaped.  What
    follows the last assistant turn comes as a last example with nothing
    trainable, so no turn is lost.

    An example needs its whole context in one row, so one conversation must fit
    a task; that is the size of a training example, not of the table.
    """
    rendered = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rendered = rendered.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2 ** 63))).alias("turn"), "role", "text"))).alias("turns"))
    rendered = rendered.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), escape(t["role"]), F.lit(ROLE_END)).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("target"))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: F.element_at("turns", i)["target"] | (i == F.size("turns")))
    exploded = rendered.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    last = F.element_at("turns", F.col("end"))
    context = F.concat(
        F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end") - 1),
                                 lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), ""), last["head"])
    return exploded.select(
        "conv_id", "example", F.concat(context, last["body"], F.lit(CLOSE)).alias("text"),
        F.char_length(context).cast("long").alias("loss_start"),
        F.when(last["target"], F.char_length(last["body"])).otherwise(0).cast("long").alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of (role, text)."""
    parts = F.split(text, CLOSE)
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, F.lit(len(OPEN) + 1), F.char_length(p)), ROLE_END, 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, ROLE_END) + len(ROLE_END), F.char_length(p))).alias("text")))


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples say: turns, trainable text and size, as counts and checksums."""
    loss = unescape(F.expr("substring(text, int(loss_start) + 1, int(loss_chars))"))
    whole = Window.partitionBy("conv_id").orderBy(F.desc("example"))
    marked = examples.select("conv_id", "example", loss.alias("loss"), F.char_length("text").alias("n"),
                             F.when(F.row_number().over(whole) == 1, F.col("text")).alias("last"))
    per = marked.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "loss"))), lambda e: e["loss"]), "")
        .alias("loss"), F.max("last").alias("last"), F.sum("n").cast("long").alias("formatted_chars"))
    turns = per.withColumn("turns", read_turns(F.col("last")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(said, 256).alias("turns_sha256"),
                        F.char_length("loss").cast("long").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def formatted_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Writes the examples of all conversations, reads them back and digests them."""
    path = run_folder(spark, "chat_examples")
    format_examples(turns).write.parquet(path)
    return example_digests(spark.read.parquet(path))
