"""Global row numbers over a total order, without one task holding all rows.

A window with no partition would move every row into a single task.  Here the
rows are range-partitioned by the order and sorted within each partition,
materialised by a reliable checkpoint (so every later read sees the same
partitions), counted per partition, and numbered as the partition's offset
plus the row's position in it.  Only one small row per partition reaches
the offsets table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.workspace import cut_lineage

_POSITION_MASK = (1 << 33) - 1


def ordered_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in the total ``order``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = cut_lineage(ranged)
    numbered = fixed.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK))).alias("_pos"),
    )
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna(0, subset=["_off"])
    return numbered.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_off") + F.col("_pos") + 1).alias(name)
    )
