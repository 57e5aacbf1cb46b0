"""Catalog and Parquet table scans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def catalog_scan(spark: SparkSession, qualified_name: str) -> DataFrame:
    """Read ``database.table`` (or a temporary view) from the session catalog."""
    return spark.table(qualified_name)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Name each DataFrame as a temporary view, so that SQL text can use it."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


@contextmanager
def temporary_views(spark: SparkSession, tables: dict[str, DataFrame]) -> Iterator[None]:
    """Name each DataFrame as a temporary view; afterwards the session has its own views again."""
    known = {t.name.lower() for t in spark.catalog.listTables() if t.isTemporary}
    before = {name: spark.table(name) for name in tables if name.lower() in known}
    register_views(spark, tables)
    try:
        yield
    finally:
        for name in tables:
            if name in before:
                before[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
