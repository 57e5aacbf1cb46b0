"""The latest row per key, chosen by an ordering and then by the whole row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_first: list[str]) -> DataFrame:
    """One row per non-null ``key``: greatest by ``order_first``, then by the row.

    The row is compared column by column in its own order, nulls lowest.  The
    aggregate is partial (map-side), so a key holding a large share of the
    rows does not land on one task.
    """
    cols = df.columns
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_first)],
                          F.struct(*cols).alias("_row")))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best.alias("_best"))
        .select(*[F.col(f"_best._row.{c}").alias(c) for c in cols])
    )
