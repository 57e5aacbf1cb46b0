"""Run records of named comparison jobs: newest run, status updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import strip_quotes
from tablewright.operators.latest import latest_per_key
from tablewright.operators.updates import update_in_place
from tablewright.sources.tables import read_table
from tablewright.workspace import cut_lineage

RUN_DONE = 3
RUN_FAILED = 2


def latest_runs(runs: DataFrame) -> DataFrame:
    """The newest record of every comparison name (exact text), ties by id."""
    return latest_per_key(runs, "comparison_name", ["start_time", "id"])


def latest_run_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_runs(read_table(spark, tables_dir, "run_records"))


def newest_run(runs: DataFrame, name: str) -> DataFrame:
    """At most one row: the newest run of ``name`` (matched exactly)."""
    return latest_runs(runs.where(F.col("comparison_name") == F.lit(name)))


def status_update(runs: DataFrame, name: str, failed: bool, error: str | None) -> DataFrame:
    """The update row for the newest run of ``name``: id, status, error and its dt."""
    target = newest_run(runs, name)
    if failed:
        return target.select("id", F.lit(RUN_FAILED).alias("run_status"),
                             strip_quotes(F.lit(error)).alias("error_msg"), "dt")
    return target.select("id", F.lit(RUN_DONE).alias("run_status"), "error_msg", "dt")


def set_run_status(spark: SparkSession, table: str, name: str, failed: bool = False,
                   error: str | None = None) -> None:
    """Record the outcome of a job on its newest run record, in place.

    The table is partitioned by ``dt``; only the partition holding the
    target row is rewritten.  An unknown name changes nothing.
    """
    update = cut_lineage(status_update(spark.table(table), name, failed, error))  # one row, used twice
    update_in_place(spark, table, update, "id", ["run_status", "error_msg"], partition_col="dt")


def run_status_job_on(spark: SparkSession, table: str, name: str, failed: bool,
                      error: str | None) -> DataFrame:
    set_run_status(spark, table, name, failed, error)
    return spark.table(table).select("id", "comparison_name", "start_time", "run_status",
                                     "error_msg", "dt")


# Reference SQL (DuckDB dialect): the newest run of every name.
LATEST_RUN_SQL = """
SELECT id, comparison_name, start_time, run_status, error_msg, dt FROM (
  SELECT *, row_number() OVER (PARTITION BY comparison_name ORDER BY start_time DESC, id DESC) AS rn
  FROM run_records) WHERE rn = 1
"""
