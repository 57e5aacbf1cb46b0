"""MD5 fingerprints as column expressions and as SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def md5_hex(col: Column) -> Column:
    """MD5 of the UTF-8 bytes as 32 lower-case hex digits; null stays null."""
    return F.md5(col.cast("string"))


def md5_or_empty(col: Column) -> Column:
    """Like :func:`md5_hex`, but null gives the empty string."""
    return F.coalesce(md5_hex(col), F.lit(""))


def concat_key(*cols: Column) -> Column:
    """Values joined with no separator; null if any part is null."""
    return F.concat(*[c.cast("string") for c in cols])


def register_md5(spark: SparkSession, name: str = "md5_text") -> str:
    """Register ``name(s)`` for SQL: the MD5 hex digest of s, null for null."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
        "RETURNS STRING RETURN md5(s)"
    )
    return name


def register_md5_or_empty(spark: SparkSession, name: str = "md5_or_empty") -> str:
    """Register ``name(s)`` for SQL: the MD5 hex digest of s, '' for null."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
        "RETURNS STRING RETURN coalesce(md5(s), '')"
    )
    return name
