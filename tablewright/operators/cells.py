"""Versioned wide-column cells kept as an ordinary table.

A cell table has the columns ``rowkey, family, qualifier, value, version``;
each row is one version of the cell ``(rowkey, family, qualifier)``.  Writes
append; the current value of a cell is the row with the greatest
``(version, value)``.  Families are the physical partitions of the stored
table, so a scan of one family reads only its folder.  A family is a name, which
may be empty; a null one is the empty name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.functions.text import split_literal

CELL_KEY = ["rowkey", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["value", "version"]
CELL_SCHEMA = "rowkey string, family string, qualifier string, value string, version long"


def current_cells(cells: DataFrame) -> DataFrame:
    """One row per cell: the version with the greatest (version, value)."""
    best = F.max(F.struct("version", "value")).alias("_cur")
    return (
        cells.groupBy(*CELL_KEY)
        .agg(best)
        .select(*CELL_KEY, F.col("_cur.value").alias("value"), F.col("_cur.version").alias("version"))
    )


def rows_to_cells(df: DataFrame, key: str, family: str, columns: list[str] | None = None) -> DataFrame:
    """One text cell per non-null value of each column other than ``key``.

    Rows with a null key are left out (see :func:`rows_without_key`).
    """
    value_cols = [c for c in (columns or df.columns) if c != key]
    wide = df.where(F.col(key).isNotNull()).select(
        F.col(key).cast("string").alias("rowkey"),
        *[F.col(c).cast("string").alias(c) for c in value_cols],
    )
    long = wide.unpivot("rowkey", value_cols, "qualifier", "value")
    return long.where(F.col("value").isNotNull()).select(
        "rowkey", F.lit(family).alias("family"), "qualifier", "value"
    )


def rows_without_key(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNull())


def cells_to_rows(cells: DataFrame, family: str, qualifiers: list[str],
                  keep_all_rowkeys: bool = True) -> DataFrame:
    """One row per row key, one text column per qualifier of ``family``.

    Each column holds the current value of ``(rowkey, family, qualifier)``,
    null when absent.  With ``keep_all_rowkeys`` every row key of the table
    appears, whatever its families; otherwise only those having ``family``.
    One aggregation on ``rowkey`` does the whole pivot.
    """
    src = cells if keep_all_rowkeys else cells.where(F.col("family") == family)
    in_family = F.col("family") == family
    aggs = [
        F.max(F.when(in_family & (F.col("qualifier") == q), F.struct("version", "value"))).alias(q)
        for q in qualifiers
    ]
    return src.groupBy("rowkey").agg(*aggs).select(
        "rowkey", *[F.col(f"`{q}`.value").alias(q) for q in qualifiers]
    )


def column_scan(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """For each row key having ``family``: one qualifier's value and its parts.

    ``parts`` cuts the value at each ',' with trailing empty pieces dropped.
    """
    rows = cells_to_rows(cells, family, [qualifier], keep_all_rowkeys=False)
    return rows.select(
        "rowkey",
        F.col(qualifier).alias("value"),
        split_literal(F.col(qualifier), ",").alias("parts"),
    )


def delete_newest(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply delete requests: each removes the newest remaining version of a cell.

    Requests equal in all columns count once; a cell named by k distinct
    requests loses its k greatest versions (every row at each of them).
    Only the cells named by a request are ranked, and only their top
    ``max(k)`` versions survive the map-side group limit before the shuffle,
    so a cell with very many versions does not load one task.  The rest of
    the table passes through one join with a small table of thresholds.
    """
    k = requests.distinct().groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("_k"))
    top_k = k.agg(F.max("_k")).first()[0]
    if top_k is None:
        return cells
    versions = cells.select(*CELL_KEY, "version").join(k, CELL_KEY, "left_semi").distinct()
    ranked = versions.withColumn(
        "_r", F.dense_rank().over(Window.partitionBy(*CELL_KEY).orderBy(F.desc("version")))
    ).where(F.col("_r") <= F.lit(int(top_k)))
    thresholds = (
        ranked.join(k, CELL_KEY)
        .where(F.col("_r") <= F.col("_k"))
        .groupBy(*CELL_KEY)
        .agg(F.min("version").alias("_cut"))
    )
    return (
        cells.join(thresholds, CELL_KEY, "left")
        .where(F.col("_cut").isNull() | (F.col("version") < F.col("_cut")))
        .select(*cells.columns)
    )


def next_version(cells: DataFrame | None, at_least: int) -> int:
    """A write version greater than every version already in ``cells``."""
    if cells is None:
        return at_least
    top = cells.agg(F.max("version")).first()[0]
    return at_least if top is None else max(at_least, top + 1)


def with_version(cells: DataFrame, version: int) -> DataFrame:
    return cells.select(*CELL_KEY, "value", F.lit(version).cast("long").alias("version"))


def put_cells(cells: DataFrame, table_path: str) -> None:
    """Append cells to the cell table at ``table_path`` (partitioned by family)."""
    cells.select(*CELL_COLUMNS).write.mode("append").partitionBy("family").parquet(table_path)


def read_cells(spark: SparkSession, table_path: str) -> DataFrame:
    stored = spark.read.schema(CELL_SCHEMA).parquet(table_path)
    # Partition folders don't tell the empty name from null.
    return stored.withColumn("family", F.coalesce("family", F.lit(""))).select(*CELL_COLUMNS)


def create_cell_table(spark: SparkSession, name: str, location: str, families: list[str]) -> bool:
    """Create the cell table ``name`` at ``location`` if it does not exist.

    The families are recorded as a table property.  Existing tables, and the
    data in them, are left as they are.  Returns True if the table was made.
    """
    if spark.catalog.tableExists(name):
        return False
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({CELL_SCHEMA}) USING parquet "
        f"PARTITIONED BY (family) LOCATION {_literal(location)} "
        f"TBLPROPERTIES ('cell.families' = {_literal(','.join(families))})"
    )
    return True


def _literal(text: str) -> str:
    """A text as a string literal of Spark SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
