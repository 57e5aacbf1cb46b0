"""The mean of long values, with NaN for no values.

Inputs are cast to long and nulls are skipped.  The state is ``(sum, count)``,
which Spark's own ``sum`` and ``count`` keep, combine map-side and merge
after the shuffle; the SQL function ``long_average_of(sum, count)`` is the
final step.  SQL therefore writes the aggregate as
``long_average_of(sum(x), count(x))``, and that scales like any built-in
aggregate.  ``long_average(x)`` is the same mean as a single SQL aggregate
call; it is a grouped pandas function, which has no map-side step, so it is
meant for small groups only; a group without values gives null there, not NaN.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def long_average(col: Column) -> Column:
    """Mean of ``col`` as long, nulls skipped; NaN when there are no values."""
    x = col.cast("long")
    return F.coalesce(F.try_divide(F.sum(x).cast("double"), F.count(x)), F.lit(float("nan")))


def register_long_average(spark: SparkSession, name: str = "long_average") -> tuple[str, str]:
    """Register ``{name}_of(sum, count)`` and ``{name}(x)`` for SQL."""
    finish = f"{name}_of"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {finish}(s BIGINT, n BIGINT) RETURNS DOUBLE "
        "RETURN coalesce(try_divide(CAST(s AS DOUBLE), n), double('NaN'))"
    )

    @F.pandas_udf("double")
    def _mean(values: pd.Series) -> float:
        present = values.dropna()
        if present.empty:
            return float("nan")
        return float(int(present.astype("int64").sum())) / len(present)

    spark.udf.register(name, _mean)
    return finish, name
