"""Word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import space_tokens, word_tokens
from tablewright.operators.ranking import ordered_row_number


def space_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per space-separated token occurrence (column ``word``)."""
    return lines.select(F.explode(space_tokens(F.col(col))).alias("word"))


def word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """``word, count`` over all lines; the aggregate combines map-side."""
    return space_words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def ranked_counts(counts: DataFrame) -> DataFrame:
    """Rank words by count descending, then word ascending (code points)."""
    ranked = ordered_row_number(counts, [F.desc("count"), F.asc("word")], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "count")


def approx_distinct_words(lines: DataFrame, col: str = "value", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct space-separated tokens."""
    return space_words(lines, col).agg(
        F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words")
    )


def lower_word_occurrences(records: DataFrame, col: str = "value") -> DataFrame:
    """One row per lower-cased ASCII word token, keeping the record's key."""
    return records.select("partition", "offset", F.explode(word_tokens(F.col(col))).alias("token"))
