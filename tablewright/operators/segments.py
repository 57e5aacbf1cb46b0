"""Groups users of the behaviour log by how lately, how often and with how much money they act.

Each user is a point: days since the last action, and the logarithms of the number of
actions and of the money moved.  The measures are scaled to mean 0 and deviation 1 over
all users and grouped by k-means.  Users are aggregated before anything else, so a busy
user is one row; k-means itself moves only sums per segment.

Defined cases: a measure that is the same for all users is 0.  With fewer different
points than segments, some segments stay empty.  An empty log gives no rows.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.workspace import cut_lineage

MEASURES = ["recency", "frequency", "money"]
#: Starts of k-means, of which the best result is taken.
STARTS = 8
ROUNDS = 200


def user_measures(actions: DataFrame) -> DataFrame:
    """``user_id, recency, frequency, money`` of every user with an action."""
    users = actions.groupBy("user_id").agg(
        F.to_date(F.max("action_time")).alias("last_day"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias("frequency"),
        F.log1p(F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast("double")).alias("money"),
    )
    newest = F.lit(actions.agg(F.to_date(F.max("action_time"))).first()[0]).cast("date")
    return users.select("user_id", F.date_diff(newest, "last_day").alias("recency"), "frequency", "money")


def _fit(points: DataFrame, k: int, starts: int) -> KMeansModel:
    """The model with the smallest sum of squared distances among several starts."""
    models = [KMeans(k=k, seed=seed, maxIter=ROUNDS, tol=1e-6, featuresCol="point").fit(points) for seed in range(starts)]
    return min(models, key=lambda model: model.summary.trainingCost)


def user_segments(actions: DataFrame, k: int = 5, starts: int = STARTS) -> DataFrame:
    """``user_id, recency, frequency, money`` and ``segment`` (0 to ``k - 1``) of every user."""
    users = cut_lineage(user_measures(actions))
    figures = users.agg(
        *(F.avg(m).alias(f"{m}_mean") for m in MEASURES), *(F.stddev_pop(m).alias(f"{m}_deviation") for m in MEASURES)
    ).first()
    if figures["recency_mean"] is None:
        return users.withColumn("segment", F.lit(None).cast("int"))

    def scaled(measure: str):
        # Rounding leaves a constant measure with a deviation of almost nothing.
        deviation = figures[f"{measure}_deviation"]
        return (F.col(measure) - figures[f"{measure}_mean"]) / deviation if deviation > 1e-9 else F.lit(0.0)

    points = users.withColumn("point", array_to_vector(F.array(*map(scaled, MEASURES)))).cache()
    try:
        model = _fit(points, k, starts)
    finally:
        points.unpersist()
    return model.setPredictionCol("segment").transform(points).select("user_id", *MEASURES, "segment")
