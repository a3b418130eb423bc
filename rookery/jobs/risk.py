"""Account-closure risk from leaderboard trajectories (Spark ML).

Every two weeks, each player's last 30 days on the boards are described by
snapshot count, span, score and rank trends (least-squares slopes per day),
score volatility, mean rank and score, and the number of boards.  The label says
whether a status starting with ``closed`` first shows in the two weeks that
follow.  Windows are equally long for all players, so the length of a history
tells nothing about the label.  All features are plain aggregations, combined
partially on every executor.

Players are split by a hash of their id: one in five is held out from
training, and ``score_closure_risk`` returns the held-out flag with the scores
so the model can be evaluated on players it never saw.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.time import days_since_epoch
from rookery.operators.joins import materialize
from rookery.plans import explore as ex
from rookery.sources.tables import payloads

FEATURES = ["snapshots", "span_days", "score_slope", "rank_slope", "score_std", "mean_rank",
            "mean_score", "boards"]
HOLDOUT_BUCKETS = 5
WINDOW_DAYS, HORIZON_DAYS = 30, 14


def closure_features(records: DataFrame) -> DataFrame:
    """One row per player and cutoff: FEATURES of the WINDOW_DAYS up to it, and the label.

    Cutoffs lie HORIZON_DAYS apart.  ``label`` is 1 if the account is first
    seen closed in the HORIZON_DAYS after the cutoff, and null while the records
    don't cover these days; the last cutoff takes in the newest records.  Players
    closed by a cutoff are left out there.  Slopes are taken per board, then averaged, so boards of different levels don't mix.
    """
    seen = materialize(records.where(F.col("player_id").isNotNull()).select(
        "player_id", "category", days_since_epoch(F.col("requested_at")).alias("day"),
        F.col("score").cast("double").alias("score"), F.col("rank").cast("double").alias("rank"),
        F.coalesce(F.col("status").startswith("closed"), F.lit(False)).alias("is_closed")))
    last_day = seen.agg(F.max("day")).first()[0]
    # A record counts for each cutoff from its own day to WINDOW_DAYS later, three at most.
    steps = F.sequence(F.ceil(F.col("day") / HORIZON_DAYS), F.ceil((F.col("day") + WINDOW_DAYS) / HORIZON_DAYS) - 1)
    in_windows = (seen.select("*", F.explode(steps).alias("_step"))
                  .withColumn("cutoff", (F.col("_step") * HORIZON_DAYS).cast("int"))
                  .where(F.col("cutoff") < F.lit(last_day) + HORIZON_DAYS))
    boards = in_windows.groupBy("player_id", "cutoff", "category").agg(
        F.count_distinct("day").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"),
        F.regr_slope("score", "day").alias("score_slope"), F.regr_slope("rank", "day").alias("rank_slope"),
        F.stddev_pop("score").alias("score_std"), F.avg("rank").alias("rank"), F.avg("score").alias("score"))
    features = boards.groupBy("player_id", "cutoff").agg(
        F.max("n").cast("double").alias("snapshots"), (F.max("last") - F.min("first")).alias("span_days"),
        F.avg("score_slope").alias("score_slope"), F.avg("rank_slope").alias("rank_slope"),
        F.avg("score_std").alias("score_std"), F.avg("rank").alias("mean_rank"), F.avg("score").alias("mean_score"),
        F.count(F.lit(1)).cast("double").alias("boards"))
    closed = seen.where("is_closed").groupBy("player_id").agg(F.min("day").alias("closed_day"))
    label = F.when(F.col("cutoff") + HORIZON_DAYS <= F.lit(last_day),
                   F.coalesce(F.col("closed_day") <= F.col("cutoff") + HORIZON_DAYS, F.lit(False)).cast("double"))
    return (features.join(closed, "player_id", "left")
            .where(F.col("closed_day").isNull() | (F.col("closed_day") > F.col("cutoff")))
            .select("player_id", F.date_from_unix_date("cutoff").alias("cutoff"), *FEATURES, label.alias("label"))
            .fillna(0.0, subset=FEATURES))


def logistic_score(coefficients: list[float], intercept: float) -> Column:
    """Probability of closure from the features, as a plain JVM expression.

    Scoring with the fitted coefficients keeps the model out of task closures
    (a fitted model drags its training summary and session along) and stays
    inside whole-stage code generation.
    """
    margin = F.lit(float(intercept))
    for name, w in zip(FEATURES, coefficients):
        margin = margin + F.col(name) * F.lit(float(w))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score_closure_risk(features: DataFrame, seed: int = 7) -> tuple[DataFrame, float | None]:
    """Train on four in five players, score everyone; returns (scores, held-out ROC AUC).

    Rows without a label are scored only.
    """
    holdout = F.pmod(F.xxhash64("player_id", F.lit(seed)), F.lit(HOLDOUT_BUCKETS)) == 0
    data = materialize(features.withColumn("holdout", holdout))
    train = data.where(~F.col("holdout") & F.col("label").isNotNull())
    counts = train.groupBy("label").count().collect()
    by_label = {r["label"]: r["count"] for r in counts}
    positives, negatives = by_label.get(1.0, 0), by_label.get(0.0, 0)
    if positives == 0 or negatives == 0:
        return data.withColumn("risk", F.lit(None).cast("double")), None
    # Weight classes equally: closures are rare.
    w_pos = (positives + negatives) / (2.0 * positives)
    w_neg = (positives + negatives) / (2.0 * negatives)
    weight = F.when(F.col("label") == 1.0, w_pos).otherwise(w_neg)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=50, regParam=0.01)
    model = lr.fit(assembler.transform(train.withColumn("weight", weight)))
    risk = logistic_score(model.coefficients.toArray().tolist(), model.intercept)
    scored = materialize(data.withColumn("risk", risk))
    held = scored.where("holdout and label is not null")
    auc = None
    if held.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label",
                                            metricName="areaUnderROC").evaluate(held)
    return scored, auc


def closure_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure risk per leaderboard player and cutoff, with features, label and held-out flag.

    ``closed`` is NULL where the two weeks after the cutoff aren't over.
    ``holdout_auc`` is the ROC AUC over the held-out players, NULL where they hold one class only.
    """
    # One small row per player and cutoff, read by every training iteration, so materialized once.
    feats = materialize(closure_features(ex.exploded_records(payloads(spark, data_dir))))
    scored, auc = score_closure_risk(feats)
    return scored.select("player_id", "cutoff", *FEATURES, F.col("label").cast("boolean").alias("closed"),
                         "holdout", "risk", F.lit(auc).cast("double").alias("holdout_auc"))
