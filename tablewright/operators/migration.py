"""How stored scores move from one month end to the next.

A row key is looked at only where its score is written.  Each state adds one to its
pair of scores from the month after it until the next change, as a rise and a fall; the
sums of these per month are then carried on over the months without any, so no row is
made for every key and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MILLIS_A_DAY = 86_400_000


def score_migration(cells: DataFrame, family: str = "cf", qualifier: str = "sumGrade") -> DataFrame:
    """``month, score_before, score_after, row_keys`` for each pair of scores that occurs."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("version") / MILLIS_A_DAY).cast("int"))
    written = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    last = written.groupBy("rowkey", F.trunc(day, "month").alias("month")).agg(F.max(F.struct("version", "value"))["value"].alias("value"))
    states = last.select("rowkey", "month", F.when(F.col("value").rlike(r"^[0-9]{1,9}\z"), F.col("value").try_cast("int")).alias("score"))

    def event(month: Column, before: Column, after: Column, change: int) -> Column:
        return F.struct(month.alias("month"), before.alias("score_before"), after.alias("score_after"), F.lit(change).alias("change"))

    order = Window.partitionBy("rowkey").orderBy("month")
    month, score = F.col("month"), F.col("score")
    known = states.select("*", F.lag("month").over(order).isNotNull().alias("follows"), F.lag("score").over(order).alias("before"), F.lead("month").over(order).alias("next"))
    moved = F.array(event(month, F.col("before"), score, 1), event(F.add_months(month, 1), F.col("before"), score, -1))
    stays = F.array(event(F.add_months(month, 1), score, score, 1))
    ends = F.array(event(F.col("next"), score, score, -1))
    none = F.array().cast(known.select(stays.alias("x")).schema["x"].dataType)
    events = F.concat(stays, F.when(F.col("follows"), moved).otherwise(none), F.when(F.col("next").isNotNull(), ends).otherwise(none))
    pair = ["score_before", "score_after"]
    changes = known.select(F.inline(events)).groupBy("month", *pair).agg(F.sum("change").alias("change"))

    latest = F.lit(states.agg(F.max("month")).first()[0]).cast("date")
    by_month = Window.partitionBy(*pair).orderBy("month")
    counts = changes.select(
        "month", *pair, F.sum("change").over(by_month).alias("row_keys"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), latest).alias("until"),
    ).where((F.col("row_keys") > 0) & (F.col("month") <= latest))
    months = F.sequence("month", F.least("until", latest), F.expr("INTERVAL 1 MONTH"))
    return counts.select(F.explode(months).alias("month"), *pair, "row_keys")
