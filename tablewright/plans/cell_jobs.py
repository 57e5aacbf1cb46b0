"""Cell table jobs: current view, column scan, deletes, loads from tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import workspace
from tablewright.functions.digest import concat_key
from tablewright.operators import cells as C
from tablewright.sources.tables import read_table

TOKEN_FAMILY = "xx"
TOKEN_QUALIFIER = "token_expires"


def cells_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current value of every cell of the score cell table."""
    return C.current_cells(read_table(spark, tables_dir, "score_cells"))


def cells_column_scan(spark: SparkSession, tables_dir: str, family: str = "cf",
                      qualifier: str = "userName") -> DataFrame:
    """Per row key having ``family``: one qualifier's value and its comma parts."""
    return C.column_scan(read_table(spark, tables_dir, "score_cells"), family, qualifier)


def cells_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the delete requests to the score cells; write what remains."""
    cells = read_table(spark, tables_dir, "score_cells")
    requests = read_table(spark, tables_dir, "cell_deletes")
    out = f"{workspace.run_dir(spark, 'cells_delete')}/cells"
    C.delete_newest(cells, requests).write.parquet(out)
    return spark.read.parquet(out)


def rows_to_cells(spark: SparkSession, tables_dir: str, key: str = "id", family: str = "cf") -> DataFrame:
    """Move the students table into a cell table, one text cell per value."""
    students = read_table(spark, tables_dir, "students")
    out = workspace.run_dir(spark, "rows_to_cells")
    C.rows_without_key(students, key).write.parquet(f"{out}/rejected")
    version = int(time.time() * 1000)
    C.put_cells(C.with_version(C.rows_to_cells(students, key, family), version), f"{out}/cells")
    return C.read_cells(spark, f"{out}/cells").select("rowkey", "family", "qualifier", "value")


def token_row_key():
    return concat_key(F.col("token_expires"), F.col("token_auth_id"))


def token_reject_reason():
    null_part = F.col("token_expires").isNull() | F.col("token_auth_id").isNull()
    return F.when(null_part, F.lit("null_key")).when(token_row_key() == "", F.lit("empty_key"))


def token_cells(tokens: DataFrame) -> DataFrame:
    """The status cell of each loadable token, one per row key.

    The value is the status as text, ``'0'`` for a null status.  When rows
    share a key the greatest value is kept; the aggregate is partial, so
    repeated keys are combined before the shuffle.
    """
    ok = tokens.where(token_reject_reason().isNull())
    return (
        ok.select(
            token_row_key().alias("rowkey"),
            F.coalesce(F.col("token_status").cast("string"), F.lit("0")).alias("value"),
        )
        .groupBy("rowkey")
        .agg(F.max("value").alias("value"))
        .select("rowkey", F.lit(TOKEN_FAMILY).alias("family"),
                F.lit(TOKEN_QUALIFIER).alias("qualifier"), "value")
    )


def token_rejects_of(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("reject_reason", token_reject_reason()).where(
        F.col("reject_reason").isNotNull()
    )


def load_tokens(tokens: DataFrame, cell_table: str, rejected: str, version: int) -> None:
    """Store token statuses as cells ``xx:token_expires``; quarantine bad keys."""
    token_rejects_of(tokens).write.mode("append").parquet(rejected)
    C.put_cells(C.with_version(token_cells(tokens), version), cell_table)


def token_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load token statuses into a cell table keyed by expiry then auth id."""
    out = workspace.run_dir(spark, "token_load")
    load_tokens(read_table(spark, tables_dir, "tokens"), f"{out}/cells", f"{out}/rejected",
                int(time.time() * 1000))
    cur = C.current_cells(C.read_cells(spark, f"{out}/cells"))
    return cur.select("rowkey", "family", "qualifier", "value")


def token_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token rows whose row key would be null or empty, with the reason."""
    return token_rejects_of(read_table(spark, tables_dir, "tokens"))


def cells_create_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a cell table for the families of the score dump, load it, recreate.

    The second create is a no-op that keeps the loaded data.  Returns the
    number of cells per family in the table afterwards.
    """
    dump = read_table(spark, tables_dir, "score_cells")
    families = sorted(r[0] for r in dump.select("family").distinct().collect())
    out = workspace.run_dir(spark, "cell_table")
    name = f"cells_{out.rsplit('-', 1)[-1]}"
    C.create_cell_table(spark, name, f"{out}/table", families)
    dump.select(*spark.table(name).columns).write.insertInto(name)
    C.create_cell_table(spark, name, f"{out}/table", families)
    return spark.table(name).groupBy("family").agg(F.count(F.lit(1)).alias("cells"))


def cells_put_delete_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell's value before and after its newest version is deleted from a cell table.

    Shows that a delete brings back the previous version, and null where none is left.
    """
    out = workspace.run_dir(spark, "cell_roundtrip")
    C.put_cells(read_table(spark, tables_dir, "score_cells"), f"{out}/cells")
    stored = C.read_cells(spark, f"{out}/cells")
    before = C.current_cells(stored)
    C.put_cells(C.delete_newest(stored, before.select(*C.CELL_KEY)), f"{out}/cells_after")
    after = C.current_cells(C.read_cells(spark, f"{out}/cells_after"))
    return before.select(*C.CELL_KEY, F.col("value").alias("value_before")).join(
        after.select(*C.CELL_KEY, F.col("value").alias("value_after")), C.CELL_KEY, "left"
    )


# Reference SQL (DuckDB dialect) for the cell queries.
CURRENT_CELLS_SQL = """
SELECT rowkey, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                               ORDER BY version DESC, value DESC) AS rn
  FROM score_cells) WHERE rn = 1
"""

COLUMN_SCAN_SQL = """
WITH cur AS (""" + CURRENT_CELLS_SQL + """),
keys AS (SELECT DISTINCT rowkey FROM score_cells WHERE family = 'cf'),
v AS (
  SELECT keys.rowkey, cur.value FROM keys
  LEFT JOIN cur ON cur.rowkey = keys.rowkey AND cur.family = 'cf' AND cur.qualifier = 'userName')
SELECT rowkey, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN value = '' THEN ['']
            WHEN rtrim(value, ',') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(value, ','), ',') END AS parts
FROM v
"""

CELLS_DELETE_SQL = """
WITH k AS (
  SELECT rowkey, family, qualifier, count(*) AS k
  FROM (SELECT DISTINCT * FROM cell_deletes) GROUP BY ALL
), ranked AS (
  SELECT c.*, k.k,
         dense_rank() OVER (PARTITION BY c.rowkey, c.family, c.qualifier ORDER BY c.version DESC) AS r
  FROM score_cells c LEFT JOIN k USING (rowkey, family, qualifier)
)
SELECT rowkey, family, qualifier, value, version FROM ranked WHERE k IS NULL OR r > k
"""

ROWS_TO_CELLS_SQL = """
SELECT CAST(id AS VARCHAR) AS rowkey, 'cf' AS family, qualifier, value FROM (
  SELECT id, name, CAST(age AS VARCHAR) AS age, CAST(phone AS VARCHAR) AS phone, class_name
  FROM students WHERE id IS NOT NULL
) UNPIVOT (value FOR qualifier IN (name, age, phone, class_name))
"""

TOKEN_LOAD_SQL = """
SELECT token_expires || token_auth_id AS rowkey, 'xx' AS family, 'token_expires' AS qualifier,
       max(coalesce(CAST(token_status AS VARCHAR), '0')) AS value
FROM tokens
WHERE token_expires IS NOT NULL AND token_auth_id IS NOT NULL AND token_expires || token_auth_id <> ''
GROUP BY 1
"""

TOKEN_REJECTS_SQL = """
SELECT *, CASE WHEN token_expires IS NULL OR token_auth_id IS NULL THEN 'null_key'
               ELSE 'empty_key' END AS reject_reason
FROM tokens
WHERE token_expires IS NULL OR token_auth_id IS NULL OR token_expires || token_auth_id = ''
"""

CELLS_ROUNDTRIP_SQL = """
WITH ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY rowkey, family, qualifier ORDER BY version DESC) AS age
  FROM score_cells)
SELECT rowkey, family, qualifier, max(value) FILTER (WHERE age = 1) AS value_before,
       max(value) FILTER (WHERE age = 2) AS value_after
FROM ranked GROUP BY rowkey, family, qualifier
"""
