"""Connected components of a bipartite graph by iterative minimum-label propagation.

Nodes on the left (e.g. player ids) link to nodes on the right (e.g. handles).
Every left node starts with its own id as label; each round, a right node
takes the smallest label of its left nodes and every left node takes the
smallest label of its right nodes.  Rounds repeat until no label changes,
which takes about as many rounds as the longest chain of links.  Each round is
two joins and two partial aggregations; labels are checkpointed between
rounds so the lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.joins import materialize


def bipartite_components(edges: DataFrame, left: str, right: str, max_rounds: int = 10_000) -> DataFrame:
    """(left, component): component is the smallest left id connected to it.

    ``edges`` holds (left, right) pairs; repeats are harmless.  Each round
    costs the same bounded work, and the loop ends when no label changes;
    ``max_rounds`` only guards against a runaway loop and raises rather than
    return unsettled labels.
    """
    e = materialize(edges.select(left, right).distinct())
    labels = materialize(e.select(left).distinct().withColumn("label", F.col(left)))
    for _ in range(max_rounds):
        right_labels = (e.join(labels, left).groupBy(right)
                        .agg(F.min("label").alias("label")))
        new = (e.join(right_labels, right).groupBy(left)
               .agg(F.min("label").alias("new_label")))
        joined = materialize(labels.join(new, left, "left").select(
            left, F.least(F.col("label"), F.coalesce(F.col("new_label"), F.col("label"))).alias("label"),
            (F.coalesce(F.col("new_label"), F.col("label")) < F.col("label")).alias("_changed")))
        changed = joined.where("_changed").limit(1).count()
        labels = joined.drop("_changed")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
