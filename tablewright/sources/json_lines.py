"""JSON-lines files read with inferred fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.json_fields import is_json_object, object_fields
from tablewright.sources.text import read_text_lines


def read_json_lines(spark: SparkSession, path: str, fields: list[str] | None = None) -> DataFrame:
    """One row per line that is a JSON object, one text column per field.

    Field names are inferred from the file and compared exactly; with ``fields`` only
    those are read, in one pass over the file, and one that no line has is null.  Values
    keep their JSON text, so a field that mixes numbers and quoted numbers loses nothing.
    All other lines (empty, broken, arrays, several values, an object that
    repeats a key) give no row.
    """
    lines = read_text_lines(spark, path).where(is_json_object(F.col("value")))
    if fields is None:
        names = lines.select(F.explode(F.json_object_keys("value")).alias("name")).distinct()
        fields = sorted(r.name for r in names.collect())
    return lines.select(object_fields(F.col("value"), fields).alias("record")).select(
        *[F.col(f"record.`{name}`") for name in fields] or [F.lit(None).alias("empty")]
    )
