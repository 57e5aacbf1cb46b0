"""Daily figures of the behaviour log, kept current while the log streams in.

Totals are held per day, action and user, in one block per day: late rows correct only
the days they belong to, and users are counted exactly.  Action ids seen before are
recognised by an offset log, however far apart their copies arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.streaming import records as R
from tablewright.streaming.dedup import fresh_writer
from tablewright.streaming.state import RunningTotals

#: Ids that share their higher bits are logged together.
ID_BITS = 24


def user_name(user_id: Column) -> Column:
    """A user id without spaces around it; null if nothing is left."""
    return F.nullif(F.trim(user_id), F.lit(""))


def _totals(spark: SparkSession, sink: str) -> RunningTotals:
    return RunningTotals(spark, sink, "day date, action string, user_id string", "actions long, amount long, late_actions long")


def start_daily_actions(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Add each action of a behaviour-log stream to the figures of its day, once."""
    spark = stream.sparkSession
    totals = _totals(spark, sink)
    day = F.to_date("action_time")

    def add(fresh: DataFrame, epoch: int) -> None:
        figures = fresh.groupBy(day.alias("day"), F.lower("action").alias("action"), user_name(F.col("user_id")).alias("user_id")).agg(
            F.count(F.lit(1)).alias("actions"),
            F.sum(F.coalesce("amount", F.lit(0))).alias("amount"),
            F.count_if(F.to_date("ingest_time") > day).alias("late_actions"),
        )
        totals.add(figures.withColumn("block", F.unix_date("day").cast("long")), epoch)

    keyed = stream.select(
        F.lit("actions").alias("topic"),
        F.shiftright("action_id", ID_BITS).cast("int").alias("partition"),
        F.col("action_id").alias("offset"),
        "action", "user_id", "amount", "action_time", "ingest_time",
    )
    return R.run(fresh_writer(keyed, f"{sink}-keys", add), checkpoint, trigger, spark, state_partitions)


def daily_actions(spark: SparkSession, sink: str) -> DataFrame:
    """``day, action, actions, users, amount, late_actions`` of all rows so far."""
    return _totals(spark, sink).read().groupBy("day", "action").agg(
        F.sum("actions").alias("actions"),
        F.count("user_id").alias("users"),
        F.sum("amount").alias("amount"),
        F.sum("late_actions").alias("late_actions"),
    )
