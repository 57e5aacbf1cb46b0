"""Figures per user from the behaviour log: daily profiles and repayment by cohort.

Rows that share an ``action_id`` are copies and count once; user ids are taken without
spaces around them, and rows without one play no part.  Every result starts from a
grouped aggregate that Spark combines before the shuffle, so a user with a large share
of the log is no hot key; windows see one row per user and day, or per cohort and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.workspace import cut_lineage

COLUMNS = ["action_id", "user_id", "action", "amount", "city", "action_time"]


def user_actions(log: DataFrame) -> DataFrame:
    """Each action of a known user once, with its kind in lower case."""
    user = F.trim("user_id")
    known = log.select(*COLUMNS).where(user != "").dropDuplicates(["action_id"])
    return known.select(
        "action_id", user.alias("user_id"), F.lower("action").alias("action"), F.coalesce("amount", F.lit(0)).alias("amount"),
        F.trim("city").alias("city"), "action_time",
    )


def daily_profiles(actions: DataFrame) -> DataFrame:
    """One row per user and day with an action: the day's figures, totals to date, latest city."""
    repaid = F.coalesce(F.sum(F.when(F.col("action") == "repay", F.col("amount"))), F.lit(0))
    seen_in = F.when(F.col("city").isNotNull(), F.struct("action_time", "action_id", "city"))
    days = actions.groupBy("user_id", F.to_date("action_time").alias("day")).agg(
        F.count(F.lit(1)).alias("actions"), repaid.alias("repaid"), F.max(seen_in)["city"].alias("city")
    )
    history = Window.partitionBy("user_id").orderBy("day")
    return days.select(
        "user_id", "day", "actions", "repaid",
        F.sum("actions").over(history).alias("total_actions"),
        F.sum("repaid").over(history).alias("total_repaid"),
        F.date_diff("day", F.lag("day").over(history)).alias("days_since_previous"),
        F.last("city", ignorenulls=True).over(history).alias("city"),
    )


def repayment_vintages(actions: DataFrame) -> DataFrame:
    """Borrowers by month of first application, and who has repaid by each month since."""
    def month(time: str):
        return F.to_date(F.trunc(time, "month"))

    first = actions.where("action = 'apply'").groupBy("user_id").agg(F.min("action_time").alias("applied"))
    # Stored, so that Spark can split a user with very many repayments in the join.
    borrowers = cut_lineage(first.withColumn("cohort", month("applied")))
    repaid = actions.where("action = 'repay'").join(borrowers, "user_id").where("action_time >= applied")
    monthly = repaid.groupBy("cohort", "user_id", month("action_time").alias("month")).agg(F.sum("amount").alias("repaid"))
    # A payer is new in the first month with a repayment.
    earlier = F.lag("month").over(Window.partitionBy("cohort", "user_id").orderBy("month"))
    paid = monthly.withColumn("new", earlier.isNull()).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("payers"), F.count_if("new").alias("new_payers"), F.sum("repaid").alias("repaid")
    )
    last = actions.agg(F.max("action_time")).first()[0]
    cohorts = borrowers.groupBy("cohort").agg(F.count(F.lit(1)).alias("borrowers"))
    months = F.sequence("cohort", F.trunc(F.lit(last).cast("date"), "month"), F.expr("INTERVAL 1 MONTH"))
    grid = cohorts.select("*", F.explode(months).alias("month")).join(paid, ["cohort", "month"], "left").fillna(0)
    to_date = F.sum("new_payers").over(Window.partitionBy("cohort").orderBy("month"))
    return grid.select(
        "cohort", "month", "borrowers", "payers", to_date.alias("payers_to_date"), "repaid",
        (to_date / F.col("borrowers")).alias("share_to_date"),
    )
