"""Reads of the archive of long leaderboards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookery.operators.joins import checked_broadcast
from rookery.sources.tables import read_table


def rising_pairs(first: np.ndarray, second: np.ndarray) -> int:
    """Pairs in which one element is lower in both; equal values make no pair.

    The elements, in order of ``first``, are split by the bits of their place
    in ``second`` from the highest down.  Two elements part at exactly one bit,
    where those with 0 that came before one with 1 are counted.  This takes
    n log n steps for n elements.
    """
    place = np.unique(second, return_inverse=True)[1]
    place = place[np.lexsort((-place, first))]  # equal in ``first``: falling, so never counted
    pairs = 0
    for bit in range(int(place.max(initial=0)).bit_length() - 1, -1, -1):
        one = (place >> bit) & 1
        zeros = np.cumsum(1 - one)
        group = place >> (bit + 1)
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        before = np.repeat(zeros[starts] - 1 + one[starts], np.diff(np.append(starts, len(place))))
        pairs += int(((zeros - before) * one).sum())
        place = place[np.argsort(place >> bit, kind="stable")]
    return pairs


def board_snapshots(history: DataFrame) -> DataFrame:
    """board, day, player_id, rank and score: each player's latest entry of the day; those without a rank are left out."""
    newest = F.max_by(F.struct("rank", "score"), F.struct("seen_at", "entry_id"))
    return (history.groupBy("board", F.to_date("seen_at").alias("day"), "player_id").agg(newest.alias("entry"))
            .select("board", "day", "player_id", "entry.*").where("rank is not null"))


def long_board_reshuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each long board reshuffles between snapshots, and where its ranks contradict its scores.

    All pairs of players count.  A task holds one board's snapshot, a few
    numbers per player, and counts pairs without forming them.
    """
    entries = board_snapshots(read_table(spark, data_dir, "board_history"))
    days = entries.select("board", "day").distinct()  # one row per snapshot
    days = days.withColumn("prev_day", F.lag("day").over(Window.partitionBy("board").orderBy("day")))
    before = entries.select("board", F.col("day").alias("prev_day"), "player_id", F.col("rank").alias("prev_rank"))
    both = entries.join(checked_broadcast(days), ["board", "day"]).join(before, ["board", "prev_day", "player_id"], "left")

    def count(snapshot: pa.Table) -> pa.Table:
        rank, score, prev = (snapshot[c].to_numpy() for c in ("rank", "score", "prev_rank"))
        scored, stayed = ~np.isnan(score.astype(float)), ~np.isnan(prev.astype(float))
        n = int(stayed.sum())
        swapped = rising_pairs(prev[stayed], -rank[stayed])
        return pa.table({"board": snapshot["board"][:1], "day": snapshot["day"][:1], "players": [len(rank)],
                         "inversions": [rising_pairs(rank[scored], score[scored])], "prev_day": snapshot["prev_day"][:1],
                         "stayed": [n], "swapped": [swapped], "swapped_share": pa.array([swapped / (n * (n - 1) / 2) if n > 1 else None], pa.float64())})

    return both.groupBy("board", "day").applyInArrow(count, "board string, day date, players long, inversions long, prev_day date, "
                                                            "stayed long, swapped long, swapped_share double")


LONG_BOARD_RESHUFFLE_SQL = """
WITH e AS (SELECT board, CAST(seen_at AS DATE) AS day, player_id, rank, score FROM board_history
           QUALIFY row_number() OVER (PARTITION BY board, day, player_id ORDER BY seen_at DESC, entry_id DESC) = 1),
     b AS (SELECT * FROM e WHERE rank IS NOT NULL),
     d AS (SELECT board, day, count(*) AS players, lag(day) OVER (PARTITION BY board ORDER BY day) AS prev_day FROM b GROUP BY board, day),
     i AS (SELECT x.board, x.day, count(*) AS inversions FROM b x JOIN b y ON x.board = y.board AND x.day = y.day
           AND x.rank < y.rank AND x.score < y.score GROUP BY x.board, x.day),
     s AS (SELECT d.board, d.day, p.player_id, o.rank AS old, p.rank AS new FROM d
           JOIN b p ON p.board = d.board AND p.day = d.day
           JOIN b o ON o.board = d.board AND o.day = d.prev_day AND o.player_id = p.player_id),
     c AS (SELECT board, day, count(*) AS stayed FROM s GROUP BY board, day),
     w AS (SELECT x.board, x.day, count(*) AS swapped FROM s x JOIN s y ON x.board = y.board AND x.day = y.day
           AND x.old < y.old AND x.new > y.new GROUP BY x.board, x.day)
SELECT d.board, d.day, players, coalesce(inversions, 0) AS inversions, prev_day, coalesce(stayed, 0) AS stayed,
       coalesce(swapped, 0) AS swapped,
       CASE WHEN stayed > 1 THEN coalesce(swapped, 0) / (stayed * (stayed - 1) / 2) END AS swapped_share
FROM d LEFT JOIN i USING (board, day) LEFT JOIN c USING (board, day) LEFT JOIN w USING (board, day)
"""
