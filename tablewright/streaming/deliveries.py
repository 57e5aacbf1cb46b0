"""Word counts of text files that sources deliver into a watched folder.

Each source has a folder ``delivery=-NAME`` of its own (see :func:`delivery_folder`);
all files that ever arrive there are one delivery.  The file source's checkpoint takes
each file once, and the totals of the micro-batch that read it survive a replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.text import space_tokens
from tablewright.sources.text import stream_text_lines
from tablewright.streaming import records as R
from tablewright.streaming.state import RunningTotals, hash_block

#: Blocks of the totals; a micro-batch rewrites those that hold its words.
TOTAL_BLOCKS = 16


def delivery_folder(source: Column) -> Column:
    """The ``delivery`` value of a source; the mark in front lets a name be empty.

    Files of no source (null) lie in Spark's folder for null values.
    """
    return F.concat(F.lit("-"), source)


def _totals(spark: SparkSession, sink: str) -> RunningTotals:
    return RunningTotals(spark, sink, "source string, word string", "count long")


def start_delivery_counts(spark: SparkSession, folder: str, sink: str, checkpoint: str, trigger: dict | None = None,
                          max_files: int | None = R.BATCH_FILES, state_partitions: int | None = None) -> StreamingQuery:
    """Count the space-separated words of every source's files, as they arrive in ``folder``."""
    totals = _totals(spark, sink)

    def count(lines: DataFrame, epoch: int) -> None:
        source = F.substring("delivery", 2, 1 << 30).alias("source")
        words = lines.select(source, F.explode(space_tokens(F.col("value"))).alias("word"))
        counts = words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("count"))
        totals.add(counts.select("*", hash_block(TOTAL_BLOCKS, "source", "word")), epoch)

    stream = stream_text_lines(spark, folder, "delivery string", max_files)
    return R.run(stream.writeStream.foreachBatch(count), checkpoint, trigger, spark, state_partitions)


def delivery_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """``source, word, count`` of all files so far."""
    return _totals(spark, sink).read().select("source", "word", "count")
