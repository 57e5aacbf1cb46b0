"""Plain text files: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, in column ``value``."""
    return spark.read.text(path)


def stream_text_lines(spark: SparkSession, path: str, partitions: str = "", max_files: int | None = None) -> DataFrame:
    """The lines of text files as they arrive in the folder ``path``, in column ``value``.

    ``partitions`` is the schema of columns that sub-folders such as ``day=7`` give;
    ``max_files`` bounds a micro-batch.  A checkpointed query reads each file once.
    """
    reader = spark.readStream.schema(", ".join(filter(None, ["value string", partitions])))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(path)
