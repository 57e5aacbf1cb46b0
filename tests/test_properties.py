"""Properties that tie the queries together, and randomized function checks."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tablewright.functions.digits import int_text_value
from tablewright.functions.text import python_split_literal, python_word_tokens, split_literal, word_tokens
from tablewright.plans import stream_jobs, word_jobs


def test_interval_counts_sum_to_batch_counts(spark, sf_mid):
    per_interval = stream_jobs.socket_word_count_stream(spark, sf_mid).groupBy("word").agg(
        F.sum("count").alias("count"))
    totals = word_jobs.text_word_count_job(spark, sf_mid)
    assert sorted(tuple(r) for r in per_interval.collect()) == sorted(tuple(r) for r in totals.collect())


def test_vocab_equals_rows_per_interval(spark, sf_mid):
    counts = Counter(r.batch_start for r in stream_jobs.socket_word_count_stream(spark, sf_mid).collect())
    vocab = {r.batch_start: r.distinct_words for r in stream_jobs.stream_vocab_size(spark, sf_mid).collect()}
    assert all(vocab[k] == n for k, n in counts.items())
    assert all(n == 0 for k, n in vocab.items() if k not in counts)


def test_running_hash_equals_token_table(spark, sf_mid):
    tokens = word_jobs.udtf_word_tokens(spark, sf_mid).groupBy("token").agg(F.sum("one").alias("n"))
    expected = {r.token: str(r.n) for r in tokens.collect()}
    got = {r.field: r.value for r in stream_jobs.running_word_hash_stream(spark, sf_mid).collect()}
    assert got == expected


ALPHABET = [" ", " ", ",", "a", "B", "\t", "\n", "é", "_", "-", "'", "1", "你"]


def random_texts(seed: int, n: int = 400) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8))) for _ in range(n)]


def test_split_and_tokens_match_plain_python(spark):
    texts = random_texts(7)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", split_literal(F.col("s"), " ").alias("sp"), split_literal(F.col("s"), ",").alias("sc"),
                     word_tokens(F.col("s")).alias("wt")).collect()
    for r in rows:
        assert r.sp == python_split_literal(r.s, " "), repr(r.s)
        assert r.sc == python_split_literal(r.s, ","), repr(r.s)
        assert r.wt == python_word_tokens(r.s), repr(r.s)


def python_int_text(text: str):
    body = text[1:] if text.startswith("+") else text
    if not body or not all(ch.isdecimal() for ch in body):
        return None
    value = int("".join(str(int(ch)) for ch in body))
    return value if value < 2**31 else None


def test_int_text_matches_plain_python(spark):
    rng = random.Random(11)
    digits = "0123456789０１２３٣४"
    texts = ["".join(rng.choice(digits + "+ x") for _ in range(rng.randint(0, 12))) for _ in range(400)]
    texts += ["2147483647", "2147483648", "+0002147483647", "+", "", "00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", int_text_value(F.col("s")).alias("v")).collect():
        assert r.v == python_int_text(r.s), repr(r.s)
