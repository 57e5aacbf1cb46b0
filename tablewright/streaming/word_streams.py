"""Word counts over streams of text lines.

* Per-interval counts: lines are grouped into intervals of their record time
  (1 or 2 seconds).  Totals are kept in one block per hour, so a micro-batch reads and
  rewrites only the hours of its own lines; late lines and intervals split across
  micro-batches still give exact counts, and nothing carries over between intervals.
* Running counts: each micro-batch adds its counts to a named hash, of which it
  rewrites only the blocks that hold its words.

Both drop redelivered copies against an offset log, so no record is lost or counted
twice, in whatever order and however late records arrive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tablewright.functions.text import space_tokens, word_tokens
from tablewright.sources.topics import as_text
from tablewright.streaming import records as R
from tablewright.streaming.dedup import fresh_writer
from tablewright.streaming.state import BlockTable, RunningTotals, hash_block

#: Blocks of a word hash.
HASH_BLOCKS = 16
INTERVAL_WORDS = "batch_start timestamp_ntz, word string"
TOP_WORDS = "batch_start timestamp_ntz, rank int, word string, count long"
PARTIAL_RANGES = "batch_start timestamp_ntz, topic string, partition int, from_offset long, until_offset long"


def interval_word_partials(batch: DataFrame, seconds: int) -> DataFrame:
    """Counts per (interval, word) of the lines in one micro-batch.

    An interval whose lines give no token keeps one row with a null word
    and count 0, so that it still counts as an interval with lines.
    """
    lines = batch.select(
        R.interval_start(F.col("timestamp"), seconds).alias("batch_start"),
        as_text(F.col("value")).alias("value"),
    )
    words = lines.select("batch_start", F.explode_outer(space_tokens(F.col("value"))).alias("word"))
    return words.groupBy("batch_start", "word").agg(F.count("word").alias("count"))


def hour_block(start: str) -> Column:
    """The number of the hour that holds an interval's start."""
    days = F.date_diff(F.to_date(start), F.lit("1970-01-01").cast("date"))
    return (days * 24 + F.hour(start)).cast("long").alias("block")


def _interval_totals(spark: SparkSession, sink: str) -> RunningTotals:
    return RunningTotals(spark, sink, INTERVAL_WORDS, "count long")


def interval_offset_partials(batch: DataFrame, seconds: int) -> DataFrame:
    """Least and next offset per (interval, topic, partition) of one micro-batch."""
    return batch.groupBy(
        R.interval_start(F.col("timestamp"), seconds).alias("batch_start"), "topic", "partition"
    ).agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))


@dataclass
class StreamRun:
    sink: str
    checkpoint: str
    query: StreamingQuery


def start_interval_word_counts(stream: DataFrame, sink: str, checkpoint: str, seconds: int = 1,
                               trigger: dict | None = None, state_partitions: int | None = None,
                               keys_path: str | None = None, top_sink: str | None = None,
                               k: int = 10) -> StreamRun:
    """Count the words of each interval of a line-record stream into ``sink``.

    With ``top_sink``, every micro-batch also stores the ``k`` most frequent
    words, as they then stand, of the hours that its lines belong to.
    """
    spark = stream.sparkSession
    totals = _interval_totals(spark, sink)
    top = BlockTable(spark, top_sink, TOP_WORDS).create() if top_sink else None

    def write(fresh: DataFrame, epoch: int) -> None:
        counts = interval_word_partials(fresh, seconds)
        hours = totals.add(counts.select("*", hour_block("batch_start")), epoch)
        if top:
            # Every hour with lines has a row, if only one without words.
            best = top_words(totals.read(hours), k)
            top.replace(best.select("*", hour_block("batch_start")), hours, top.heads(epoch), epoch)

    writer = fresh_writer(stream, keys_path or f"{sink}-keys", write)
    query = R.run(writer, checkpoint, trigger, spark, state_partitions)
    return StreamRun(sink, checkpoint, query)


def start_interval_offset_ranges(stream: DataFrame, sink: str, checkpoint: str, seconds: int = 2,
                                 trigger: dict | None = None,
                                 state_partitions: int | None = None) -> StreamRun:
    """Offset range per interval and partition; copies change no min or max."""
    R.create_epochs(stream.sparkSession, sink, PARTIAL_RANGES)
    writer = stream.writeStream.foreachBatch(
        R.epoch_writer(sink, lambda b: interval_offset_partials(b, seconds))
    )
    query = R.run(writer, checkpoint, trigger, stream.sparkSession, state_partitions)
    return StreamRun(sink, checkpoint, query)


def interval_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """``batch_start, word, count`` of all lines so far."""
    return _interval_totals(spark, sink).read().where(F.col("word").isNotNull()).select("batch_start", "word", "count")


def interval_vocab_sizes(spark: SparkSession, sink: str) -> DataFrame:
    """Distinct words of each interval with lines; 0 when they give no token."""
    counts = _interval_totals(spark, sink).read()
    return counts.groupBy("batch_start").agg(F.count("word").cast("long").alias("distinct_words"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words of each interval, ties by word.

    The filter on ``row_number`` lets Spark keep only the top rows of each
    interval before the shuffle, so a very busy interval stays cheap.
    """
    order = Window.partitionBy("batch_start").orderBy(F.desc("count"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("batch_start", "rank", "word", "count")


def interval_top_words(spark: SparkSession, top_sink: str) -> DataFrame:
    """The stored top words of each interval."""
    stored = BlockTable(spark, top_sink, TOP_WORDS).rows()
    return stored.where(F.col("word").isNotNull()).select("batch_start", "rank", "word", "count")


def interval_offset_ranges(spark: SparkSession, sink: str) -> DataFrame:
    parts = R.read_epochs(spark, sink, PARTIAL_RANGES)
    return parts.groupBy("batch_start", "topic", "partition").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")
    )


def start_running_word_hash(stream: DataFrame, sink: str, checkpoint: str, hash_name: str,
                            trigger: dict | None = None, state_partitions: int | None = None,
                            keys_path: str | None = None) -> StreamRun:
    """Keep running totals of lower-cased word tokens in a named hash."""
    totals = _hash_totals(stream.sparkSession, sink)

    def write(fresh: DataFrame, epoch: int) -> None:
        tokens = fresh.select(F.explode(word_tokens(as_text(F.col("value")))).alias("field"))
        counts = tokens.groupBy("field").agg(F.count(F.lit(1)).alias("count"))
        totals.add(counts.select(F.lit(hash_name).alias("hash"), "*", hash_block(HASH_BLOCKS, "field")), epoch)

    writer = fresh_writer(stream, keys_path or f"{sink}-keys", write)
    query = R.run(writer, checkpoint, trigger, stream.sparkSession, state_partitions)
    return StreamRun(sink, checkpoint, query)


def _hash_totals(spark: SparkSession, sink: str) -> RunningTotals:
    return RunningTotals(spark, sink, "hash string, field string", "count long")


def word_hash(spark: SparkSession, sink: str) -> DataFrame:
    """The hash: the total of each field, as decimal text."""
    return _hash_totals(spark, sink).read().select("hash", "field", F.col("count").cast("string").alias("value"))
