"""Record (topic) tables: read, decode, render and publish topic records.

A record table has the columns of Spark's Kafka source that matter here:
``topic string, partition int, offset long, key binary, value binary,
timestamp timestamp_ntz``.  A folder of Parquet files in that shape and a
broker are interchangeable inputs: ``kafka_options`` switches a reader or
writer to ``format("kafka")`` (not exercised in this repository's tests,
which have no broker).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import format_record

RECORD_SCHEMA = (
    "topic string, partition int, offset long, key binary, value binary, timestamp timestamp_ntz"
)
RECORD_KEY = ["topic", "partition", "offset"]


def as_text(col: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies count once."""
    return records.dropDuplicates(RECORD_KEY)


def decoded(records: DataFrame) -> DataFrame:
    """Records with key and value as text."""
    return records.select(
        "topic", "partition", "offset",
        as_text(F.col("key")).alias("key"), as_text(F.col("value")).alias("value"),
        "timestamp",
    )


def topic_scan(spark: SparkSession, path: str | None = None, topic: str | None = None,
               kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Read a topic from its earliest offset, as a batch.

    With ``kafka_options`` the topic is read from brokers with Spark's Kafka
    source (``startingOffsets = earliest``); otherwise ``path`` is a record
    table folder or file.
    """
    if kafka_options is not None:
        df = (spark.read.format("kafka").options(**kafka_options)
              .option("subscribe", topic).option("startingOffsets", "earliest").load())
        return df.select("topic", "partition", "offset", "key", "value",
                         F.col("timestamp").cast("timestamp_ntz").alias("timestamp"))
    df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    return df if topic is None else df.where(F.col("topic") == topic)


def dump_lines(records: DataFrame) -> DataFrame:
    """Each distinct record as one line ``offset--key--value``, nulls as ``null``."""
    recs = distinct_records(records.select(*RECORD_KEY, "key", "value"))
    return recs.select(
        "partition", "offset",
        format_record("--", F.col("offset"), as_text(F.col("key")), as_text(F.col("value"))).alias("line"),
    )


def message_sequence(spark: SparkSession, n: int, prefix: str, topic: str) -> DataFrame:
    """Records ``prefix + i`` for i in 1..n, with no key, for ``topic``."""
    return spark.range(1, n + 1).select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.concat(F.lit(prefix), F.col("id").cast("string")).alias("value"),
    )


def publish(records: DataFrame, sink: str | None = None,
            kafka_options: dict[str, str] | None = None) -> None:
    """Publish ``topic, key, value`` rows (text or bytes) to a topic.

    With ``kafka_options`` the rows go to brokers through Spark's Kafka sink;
    otherwise they are appended to the record table folder ``sink``.
    """
    rows = records.select(
        "topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )
    if kafka_options is not None:
        rows.write.format("kafka").options(**kafka_options).save()
    else:
        rows.write.mode("append").parquet(sink)
