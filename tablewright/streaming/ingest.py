"""Land a topic into a table, each record exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.topics import decoded
from tablewright.streaming import records as R
from tablewright.streaming.dedup import fresh_writer

LANDED_SCHEMA = "topic string, partition int, offset long, key string, value string, timestamp timestamp_ntz"


def start_topic_ingest(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                       state_partitions: int | None = None, keys_path: str | None = None):
    """Append decoded records to the Parquet table ``table``, each key once.

    Every micro-batch lands only the records whose key is not yet in the key
    log (``keys_path``, by default beside the table), in its own ``epoch=N``
    folder, and then logs their done.  A replayed micro-batch finds the same
    records fresh and replaces its own folder, so nothing is lost or doubled;
    a copy redelivered at any later time is recognised by the log.
    """
    R.create_epochs(stream.sparkSession, table, LANDED_SCHEMA)

    def land(fresh: DataFrame, epoch: int) -> None:
        decoded(fresh).write.mode("overwrite").parquet(f"{table}/epoch={epoch}")

    writer = fresh_writer(stream, keys_path or f"{table.rstrip('/')}-keys", land)
    return R.run(writer, checkpoint, trigger, stream.sparkSession, state_partitions)


def landed(spark: SparkSession, table: str) -> DataFrame:
    """The landed records (without the epoch that wrote them)."""
    return R.read_epochs(spark, table, LANDED_SCHEMA).drop("epoch")
