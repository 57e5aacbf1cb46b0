"""Jobs over the behaviour log: a profile table for selection rules, repayment by cohort, user segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright import workspace
from tablewright.operators import behaviour, segments
from tablewright.sources.tables import read_table


def store_profiles(spark: SparkSession, log: DataFrame, table: str, location: str) -> DataFrame:
    """Write the daily profile of every user as the catalog table ``table``, which SQL can name."""
    profiles = behaviour.daily_profiles(behaviour.user_actions(log))
    profiles.write.option("path", location).saveAsTable(table)
    return spark.table(table)


def user_daily_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily profile of each user, with totals to date, stored as a table."""
    out = workspace.run_dir(spark, "profiles")
    name = f"user_profiles_{out.rsplit('-', 1)[-1]}"
    return store_profiles(spark, read_table(spark, tables_dir, "user_actions"), name, f"{out}/table")


def repayment_vintage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many borrowers of each month's first applications have repaid, month by month."""
    return behaviour.repayment_vintages(behaviour.user_actions(read_table(spark, tables_dir, "user_actions")))


def user_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All users in five segments of similar recency, frequency and money."""
    return segments.user_segments(behaviour.user_actions(read_table(spark, tables_dir, "user_actions")))


# Reference SQL (DuckDB dialect).
_ACTIONS_SQL = """
WITH acts AS (
  SELECT action_id, trim(user_id, ' ') AS user_id, lower(action) AS action, coalesce(amount, 0) AS amount,
         trim(city, ' ') AS city, action_time
  FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE trim(user_id, ' ') <> '')"""

DAILY_PROFILE_SQL = _ACTIONS_SQL + """,
days AS (
  SELECT user_id, CAST(action_time AS DATE) AS day, count(*) AS actions,
         coalesce(sum(amount) FILTER (action = 'repay'), 0) AS repaid
  FROM acts GROUP BY ALL),
cities AS (
  SELECT d.user_id, d.day, arg_max(a.city, (a.action_time, a.action_id)) AS city
  FROM days d JOIN acts a ON a.user_id = d.user_id AND CAST(a.action_time AS DATE) <= d.day AND a.city IS NOT NULL
  GROUP BY ALL)
SELECT user_id, day, actions, CAST(repaid AS BIGINT) AS repaid,
       CAST(sum(actions) OVER past AS BIGINT) AS total_actions, CAST(sum(repaid) OVER past AS BIGINT) AS total_repaid,
       CAST(day - lag(day) OVER past AS INTEGER) AS days_since_previous, city
FROM days LEFT JOIN cities USING (user_id, day)
WINDOW past AS (PARTITION BY user_id ORDER BY day)
"""

REPAYMENT_VINTAGE_SQL = _ACTIONS_SQL + """,
borrowers AS (
  SELECT user_id, min(action_time) AS applied, CAST(date_trunc('month', min(action_time)) AS DATE) AS cohort
  FROM acts WHERE action = 'apply' GROUP BY user_id),
repayments AS (
  SELECT cohort, user_id, CAST(date_trunc('month', action_time) AS DATE) AS month, amount
  FROM acts JOIN borrowers USING (user_id) WHERE action = 'repay' AND action_time >= applied),
grid AS (
  SELECT cohort, count(*) AS borrowers, unnest(generate_series(cohort, (SELECT max(action_time) FROM acts), INTERVAL 1 MONTH)) AS month
  FROM borrowers GROUP BY cohort)
SELECT g.cohort, CAST(g.month AS DATE) AS month, any_value(borrowers) AS borrowers,
       count(DISTINCT user_id) FILTER (r.month = g.month) AS payers, count(DISTINCT user_id) AS payers_to_date,
       CAST(coalesce(sum(amount) FILTER (r.month = g.month), 0) AS BIGINT) AS repaid,
       count(DISTINCT user_id) / any_value(borrowers) AS share_to_date
FROM grid g LEFT JOIN repayments r ON r.cohort = g.cohort AND r.month <= g.month
GROUP BY g.cohort, g.month
"""
