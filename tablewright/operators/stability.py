"""Population stability: how far distributions moved from the first period's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _share(counts: Column, total: Column, value: Column, k: Column) -> Column:
    """A value's share, with one row added to every value so that none is zero."""
    return (F.coalesce(F.try_element_at(counts, value), F.lit(0)) + 1) / (total + k)


def stability(rows: DataFrame, period: str, columns: list[str]) -> DataFrame:
    """``<period>, column, rows, psi`` of every period and column.

    ``psi`` is the population stability index of the column's values against
    the earliest period.  The rows are counted map-side per period, column and
    value; all that follows works on those counts, so the columns should have
    few distinct values, as grades do.  A null value is left out.
    """
    counts = (
        rows.unpivot(period, columns, "column", "value")
        .where(F.col("value").isNotNull())
        .groupBy(period, "column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    periods = counts.groupBy(period, "column").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "n"))).alias("counts"), F.sum("n").alias("rows")
    )
    column = Window.partitionBy("column")
    known = periods.select(
        "*",
        F.first("counts").over(column.orderBy(period)).alias("base"),
        F.first("rows").over(column.orderBy(period)).alias("base_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.map_keys("counts")).over(column)))).alias("values"),
    )
    k = F.size("values")

    def moved(value: Column) -> Column:
        p = _share(F.col("counts"), F.col("rows"), value, k)
        q = _share(F.col("base"), F.col("base_rows"), value, k)
        return (p - q) * F.ln(p / q)

    psi = F.aggregate("values", F.lit(0.0), lambda total, value: total + moved(value))
    return known.select(period, "column", "rows", psi.alias("psi"))
