"""Typed tables from literal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def literal_table(spark: SparkSession, rows: list[tuple], schema: StructType | str,
                  names: list[str] | None = None) -> DataFrame:
    """A table of ``rows`` typed by ``schema``, optionally renamed by position."""
    df = spark.createDataFrame(rows, schema)
    return df.toDF(*names) if names else df
