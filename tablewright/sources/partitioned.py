"""Partitioned tables: replace one static partition, keep the others."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def create_partitioned_table(spark: SparkSession, name: str, location: str,
                             columns_ddl: str, partition_col: str) -> None:
    """Create a Parquet table partitioned by one string column, if absent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}, {partition_col} STRING) "
        f"USING parquet PARTITIONED BY ({partition_col}) LOCATION '{location}'"
    )


def overwrite_partition(spark: SparkSession, df: DataFrame, table: str,
                        partition_col: str, value: str) -> None:
    """Replace partition ``partition_col = value`` of ``table`` with ``df``.

    Columns match by position, as ``INSERT OVERWRITE`` does.  Other
    partitions stay as they were; an empty ``df`` leaves the partition empty.
    """
    view = f"_rows_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({partition_col} = :value) "
            f"SELECT * FROM {view}",
            args={"value": value},
        )
    finally:
        spark.catalog.dropTempView(view)
