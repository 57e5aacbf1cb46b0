"""Stream jobs over the text-line topic, run until the topic is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright import workspace
from tablewright.sources.tables import read_table
from tablewright.streaming import actions, deliveries, ingest
from tablewright.streaming import records as R
from tablewright.streaming import word_streams as WS


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.table_stream(spark, tables_dir, "line_records")


def _parts(spark: SparkSession) -> int:
    return R.default_state_partitions(spark)


def socket_word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts within each 1-second interval of the line stream."""
    out = workspace.run_dir(spark, "interval_words")
    WS.start_interval_word_counts(_lines(spark, tables_dir), f"{out}/sink", f"{out}/checkpoint", 1,
                                  state_partitions=_parts(spark))
    return WS.interval_word_counts(spark, f"{out}/sink").select("batch_start", "word", "count")


def stream_vocab_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct words in each 1-second interval of the line stream."""
    out = workspace.run_dir(spark, "interval_vocab")
    WS.start_interval_word_counts(_lines(spark, tables_dir), f"{out}/sink", f"{out}/checkpoint", 1,
                                  state_partitions=_parts(spark))
    return WS.interval_vocab_sizes(spark, f"{out}/sink")


def topic_top_words_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent words of each 2-second interval of the line topic."""
    out = workspace.run_dir(spark, "interval_top")
    WS.start_interval_word_counts(_lines(spark, tables_dir), f"{out}/sink", f"{out}/checkpoint", 2,
                                  state_partitions=_parts(spark), top_sink=f"{out}/top", k=10)
    return WS.interval_top_words(spark, f"{out}/top")


def stream_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets read from each partition in every 2-second interval."""
    out = workspace.run_dir(spark, "offset_ranges")
    WS.start_interval_offset_ranges(_lines(spark, tables_dir), f"{out}/sink", f"{out}/checkpoint", 2,
                                    state_partitions=_parts(spark))
    return WS.interval_offset_ranges(spark, f"{out}/sink")


def running_word_hash_stream(spark: SparkSession, tables_dir: str,
                             hash_name: str = "word_counts") -> DataFrame:
    """Running totals of lower-cased word tokens, held as text in one hash."""
    out = workspace.run_dir(spark, "word_hash")
    WS.start_running_word_hash(_lines(spark, tables_dir), f"{out}/sink", f"{out}/checkpoint", hash_name,
                               state_partitions=_parts(spark))
    return WS.word_hash(spark, f"{out}/sink")


def topic_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the line topic into a table, each record once."""
    out = workspace.run_dir(spark, "ingest")
    ingest.start_topic_ingest(_lines(spark, tables_dir), f"{out}/table", f"{out}/checkpoint",
                              state_partitions=_parts(spark))
    return ingest.landed(spark, f"{out}/table").select(
        "topic", "partition", "offset", "key", "value", "timestamp"
    )


def daily_actions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures per action, from the behaviour log read as a stream."""
    out = workspace.run_dir(spark, "daily_actions")
    log = R.table_stream(spark, tables_dir, "user_actions", read_table(spark, tables_dir, "user_actions").schema)
    actions.start_daily_actions(log, f"{out}/sink", f"{out}/checkpoint", state_partitions=_parts(spark))
    return actions.daily_actions(spark, f"{out}/sink")


def count_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of each source's delivery, from the text files in a watched folder."""
    out = workspace.run_dir(spark, "deliveries")
    deliveries.start_delivery_counts(spark, folder, f"{out}/sink", f"{out}/checkpoint", state_partitions=_parts(spark))
    return deliveries.delivery_word_counts(spark, f"{out}/sink")


# Reference SQL (DuckDB dialect) for the final results, for valid UTF-8 lines.
_UNIQUE_LINES_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS value FROM line_records
)"""

_SPACE_TOKENS_SQL = """CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                     ELSE string_split(rtrim(value, ' '), ' ') END"""


def _bucket(seconds: int) -> str:
    micros = seconds * 1_000_000
    return f"make_timestamp(CAST(floor(epoch_us(\"timestamp\") / {micros}) * {micros} AS BIGINT))"


INTERVAL_WORD_COUNTS_SQL = _UNIQUE_LINES_SQL + f"""
SELECT batch_start, word, count(*) AS count FROM (
  SELECT {_bucket(1)} AS batch_start, unnest({_SPACE_TOKENS_SQL}) AS word FROM recs)
GROUP BY ALL
"""

INTERVAL_VOCAB_SQL = _UNIQUE_LINES_SQL + f""",
batches AS (SELECT DISTINCT {_bucket(1)} AS batch_start FROM recs),
words AS (SELECT {_bucket(1)} AS batch_start, unnest({_SPACE_TOKENS_SQL}) AS word FROM recs)
SELECT b.batch_start, count(DISTINCT w.word) AS distinct_words
FROM batches b LEFT JOIN words w USING (batch_start) GROUP BY b.batch_start
"""

INTERVAL_TOP_WORDS_SQL = _UNIQUE_LINES_SQL + f""", counts AS (
  SELECT batch_start, word, count(*) AS count FROM (
    SELECT {_bucket(2)} AS batch_start, unnest({_SPACE_TOKENS_SQL}) AS word FROM recs)
  GROUP BY ALL
)
SELECT batch_start, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word ASC) AS rank
  FROM counts) WHERE rank <= 10
"""

OFFSET_RANGES_SQL = f"""
SELECT {_bucket(2)} AS batch_start, topic, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM line_records GROUP BY ALL
"""

WORD_HASH_SQL = _UNIQUE_LINES_SQL + """
SELECT 'word_counts' AS hash, field, CAST(count(*) AS VARCHAR) AS value FROM (
  SELECT unnest(list_filter(regexp_split_to_array(lower(value), '[^a-z0-9_]+'), lambda t: t <> ''))
         AS field
  FROM recs)
GROUP BY field
"""

TOPIC_INGEST_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM line_records
"""

DAILY_ACTIONS_SQL = """
SELECT CAST(action_time AS DATE) AS day, lower(action) AS action, count(*) AS actions,
       count(DISTINCT nullif(trim(user_id, ' '), '')) AS users,
       CAST(sum(coalesce(amount, 0)) AS BIGINT) AS amount,
       count(*) FILTER (CAST(ingest_time AS DATE) > CAST(action_time AS DATE)) AS late_actions
FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) GROUP BY ALL
"""
