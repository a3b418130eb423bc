"""Mixing the sources of a corpus to target weights.

The words of each source form one stream, cut into blocks of fixed length.  A
mix is a number of slots per source, as many as its target needs.  Slots fall
on output shards at random, so the counts of the sources in a shard are
multinomial draws, given the totals that the targets fix.  A pseudorandom
permutation of block numbers, another for each pass over a source, says which
block a slot holds; blocks and slots then meet in an ordinary join on (source,
block), which no single source can make lopsided.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.operators.joins import checked_broadcast, materialize, null_safe_join
from rookery.operators.series import with_running_count
from rookery.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
BLOCK_WORDS = 1024
SHARD_SLOTS = 4096
# Slots made from one row at a time.
SLOT_RUN = 10_000
# Slices of a source's stream whose sizes are summed apart, so that no window holds a whole source.
SLICES = 1024
# Multipliers of the permutations: a prime permutes the block numbers unless it divides their count.
PRIMES = [1_000_000_007, 998_244_353, 1_000_000_009, 999_999_937, 1_000_000_021]


def word_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size (words; a null text has none) and _row, a number of its own per row unless given, stored."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    row = "_row" if "_row" in docs.columns else F.monotonically_increasing_id().alias("_row")
    return materialize(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "source").alias("_at"), row))


def source_targets(sized: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """source, source_size and target, in words.

    Sources in code-point order, null last, take the weights in turn and share
    the size of all documents.  No target is above ``most`` times its source's
    size: what is cut off goes to the others by weight, until none is above.
    That fixed point is found in one pass over the sources in order of how
    early they reach their cap.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    sources = sources.select("source", "source_size", weight.alias("w"), (F.col("source_size") * most).alias("cap"))
    order = Window.orderBy(F.col("cap") / F.col("w"), "source")
    capped_before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("w").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - capped_before) / weight_left
    levels = sources.withColumn("level", level)
    # The first source that stays under its cap fixes the level; later ones would count it as capped.
    final = F.max(F.when(F.col("cap") / F.col("w") > F.col("level"), F.col("level"))).over(everything)
    target = F.least(F.col("cap").cast("double"), F.coalesce(final, F.lit(float("inf"))) * F.col("w"))
    return levels.select("source", "source_size", target.alias("target"))


def _permuted(i: Column, n: Column, source: Column, turn: Column, seed: int) -> Column:
    """Place of ``i`` in a permutation of 0..n-1 that differs by source and turn."""
    primes = F.filter(F.array(*[F.lit(p).cast("long") for p in PRIMES]), lambda p: n % p != 0)
    prime = F.element_at(primes, (turn % F.size(primes) + 1).cast("int"))
    return (i * prime + F.pmod(F.xxhash64(source, turn, F.lit(seed)), n)) % n


def mix_slots(sources: DataFrame, seed: int = 0, block: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """One row per slot: shard, source, turn (pass over the source), block and words, the block's first that it takes.

    Whole passes take every block; the last pass takes as many blocks as are
    still needed, and of the last one only the words that reach the target.
    """
    words = F.round("target").cast("long")
    size, full = F.col("source_size"), F.floor(F.col("source_size") / block)
    passes = sources.where("source_size > 0").select(
        "source", "source_size", full.alias("full"), words.alias("wanted"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(words / size))).alias("turn"))
    passes = passes.withColumn("wanted", F.least(size, F.col("wanted") - F.col("turn") * size)).where("wanted > 0")
    slots = F.ceil(F.col("wanted") / block)
    runs = passes.withColumn("slots", slots).withColumn(
        "run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOT_RUN))))
    runs = runs.repartition("source", "turn", "run")
    first = F.col("run") * SLOT_RUN
    each = runs.withColumn("slot", F.explode(F.sequence(first, F.least(first + SLOT_RUN, F.col("slots")) - 1)))
    number = F.when(F.col("slot") < F.col("full"),
                    _permuted(F.col("slot"), F.greatest("full", F.lit(1)), F.col("source"), F.col("turn"), seed))
    count = passes.select(F.greatest(F.lit(1), F.ceil(F.sum(slots) / shard_slots)).alias("shards"))
    return each.join(F.broadcast(count)).select(
        F.pmod(F.xxhash64("source", "turn", "slot", F.lit(seed)), F.col("shards")).alias("shard"),
        "source", "turn", F.coalesce(number, F.col("full")).alias("block"),
        F.least(F.lit(block).cast("long"), F.col("wanted") - F.col("slot") * block).alias("words"))


def mix_pieces(sized: DataFrame, sources: DataFrame, seed: int = 0, block: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces of documents: shard, turn, _row, doc_id, source, first (word, from 0) and words."""
    placed = with_running_count(sized.where("size > 0"), ["source"], ["_at", "_row"], F.col("size"),
                                F.floor(F.col("_at") / (2 ** 64 // SLICES)), "end")
    start = F.col("end") - F.col("size")
    cut = placed.withColumn("start", start).withColumn(
        "block", F.explode(F.sequence(F.floor(start / block), F.floor((F.col("end") - 1) / block))))
    base = F.col("block") * block
    pieces = cut.select("_row", "doc_id", "source", "block", (F.greatest("start", base) - F.col("start")).alias("first"),
                        (F.greatest("start", base) - base).alias("at"),
                        (F.least("end", base + block) - base).alias("to"))
    met = null_safe_join(pieces, mix_slots(sources, seed, block), ["source", "block"])
    return met.withColumn("words", F.least("to", "words") - F.col("at")).where("words > 0").drop("at", "to", "block")


def mix_report(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size, source_size, target of its source, taken, the words that the mix takes, and shards.

    Needs doc_id, source and text; other columns are left out.  Null and empty
    texts have size 0 and are never taken; repeated rows count each; a null
    source is a source.  The same rows and seed give the same mix.  ``shards``
    are the output shards that the words go to, in order.
    """
    sized = word_sizes(docs.select("doc_id", "source", "text"))
    sources = materialize(source_targets(sized))
    taken = mix_pieces(sized, sources, seed).groupBy("_row").agg(
        F.sum("words").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards"))
    return (null_safe_join(sized.join(taken, "_row", "left"), checked_broadcast(sources), ["source"])
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
                    F.coalesce("shards", F.array().cast("array<long>")).alias("shards")))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: a row per document and pass that takes any of its words.

    A pass that takes only some words of a document keeps those, with the white
    space in front of each.  Every row of ``docs`` is a document of its own, also
    with a repeated or null doc_id; columns may have any names.  n_chars, if
    there, is counted anew.
    """
    numbered = materialize(docs.select(F.struct("*").alias("_doc"), F.monotonically_increasing_id().alias("_row")))
    sized = word_sizes(numbered.select("_doc.doc_id", "_doc.source", "_doc.text", "_row"))
    pieces = mix_pieces(sized, materialize(source_targets(sized)), seed)
    copies = pieces.groupBy("_row", "turn").agg(
        F.sum("words").alias("_words"), F.array_sort(F.collect_list(F.struct("first", "words"))).alias("_pieces"))
    words = F.split("_doc.text", WORD_END)
    part = F.array_join(F.flatten(F.transform("_pieces", lambda p: F.slice(words, p["first"].cast("int") + 1, p["words"].cast("int")))), "")
    text = F.when(F.col("_words") == F.col("_size"), F.col("_doc.text")).otherwise(part).alias("_text")
    out = (numbered.join(copies, "_row").join(sized.select("_row", F.col("size").alias("_size")), "_row").select("_doc", text))
    new = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    return out.select(*[new.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the mix of all documents by source weights 1, 2, 3 takes each of them."""
    return mix_report(read_table(spark, data_dir, "documents"))
