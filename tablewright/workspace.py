"""Locations for the tables and checkpoints that jobs write.

Jobs write into the folder the cluster shares for this purpose, named by
``spark.checkpoint.dir``.  Where that is unset (a laptop, a test), the
session's warehouse folder is used instead, unless a cluster's machines would
each write to a folder of their own.  Every run takes a fresh
sub-folder, so concurrent runs never overwrite each other.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: checkpoint dir, else warehouse dir."""
    master = spark.sparkContext.master
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = fallback_dir(master, spark.conf.get("spark.sql.warehouse.dir"))
    return base.rstrip("/")


def fallback_dir(master: str, warehouse: str) -> str:
    """The warehouse folder, if all machines of the session see the same one."""
    if not master.startswith("local") and urlsplit(warehouse).scheme in ("", "file"):
        raise ValueError(
            f"{warehouse} may be another folder on each machine: set spark.checkpoint.dir to shared storage"
        )
    return warehouse


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tablewright/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext a reliable checkpoint folder if it has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/tablewright/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint, keeping its partitions."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
