"""Word counts over the text-line topic: totals, ranks, estimates, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import workspace
from tablewright.functions.text import register_word_tokens
from tablewright.operators import words as W
from tablewright.sources import topics as T
from tablewright.sources.tables import read_table
from tablewright.sources.text import read_text_lines


def text_lines(records: DataFrame) -> DataFrame:
    """The text of each distinct record: ``partition, offset, value``."""
    recs = T.distinct_records(records.select(*T.RECORD_KEY, "value"))
    return recs.select("partition", "offset", T.as_text(F.col("value")).alias("value"))


def text_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count space-separated words of all lines and write the counts."""
    counts = W.word_counts(text_lines(read_table(spark, tables_dir, "line_records")))
    out = f"{workspace.run_dir(spark, 'word_count')}/counts"
    counts.write.parquet(out)
    return spark.read.parquet(out)


def word_count_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All words ranked by count descending, then by word."""
    counts = W.word_counts(text_lines(read_table(spark, tables_dir, "line_records")))
    return W.ranked_counts(counts)


def approx_vocab_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words; copies cannot change it, so no dedup."""
    lines = read_table(spark, tables_dir, "line_records").select(T.as_text(F.col("value")).alias("value"))
    return W.approx_distinct_words(lines)


def udtf_word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word tokens of each line through the SQL table function."""
    name = register_word_tokens(spark)
    return spark.sql(
        f"SELECT r.partition, r.offset, t.token, t.one FROM {{lines}} r, LATERAL {name}(r.value) t",
        lines=text_lines(read_table(spark, tables_dir, "line_records")),
    )


def count_words_of_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Count the space-separated words of the text files at ``path``.

    Writes one line per word to ``out``: the word, two spaces, its count.
    """
    counts = workspace.cut_lineage(W.word_counts(read_text_lines(spark, path)))
    counts.select(F.concat("word", F.lit("  "), F.col("count").cast("string"))).write.text(out)
    return counts


# Reference SQL (DuckDB dialect) for inputs that are valid UTF-8.
_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS value FROM line_records
), tokens AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines
), counts AS (SELECT word, count(*) AS count FROM tokens GROUP BY word)
"""

WORD_COUNT_SQL = _LINES_SQL + "SELECT word, count FROM counts"

WORD_RANK_SQL = _LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM counts
"""

WORD_TOKENS_SQL = """
WITH lines AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS value FROM line_records
)
SELECT "partition", "offset", token, 1 AS one FROM (
  SELECT "partition", "offset",
         unnest(list_filter(regexp_split_to_array(lower(value), '[^a-z0-9_]+'), lambda t: t <> '')) AS token
  FROM lines)
"""

# Over texts kept one after another in files, each followed by a line feed.
FILE_WORD_COUNT_SQL = """
WITH lines AS (
  SELECT unnest(string_split(replace(replace(text, chr(13) || chr(10), chr(10)), chr(13), chr(10)), chr(10))) AS value
  FROM documents WHERE text IS NOT NULL
), tokens AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines
)
SELECT word, count(*) AS count FROM tokens GROUP BY word
"""
