"""Line-based queries against plain-Python counts, invalid UTF-8 included.

sf0.001 and sf0.1 hold a few line values that are not valid UTF-8; they are
decoded here with Python's replacement decoding, which the queries must match.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tablewright.functions.text import python_split_literal, python_word_tokens
from tablewright.plans import stream_jobs, word_jobs


def distinct_lines(tables_dir: str) -> list[tuple]:
    table = pq.read_table(os.path.join(tables_dir, "line_records.parquet")).to_pylist()
    seen = {}
    for r in table:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


@pytest.fixture(scope="module", params=["sf0.001", "sf0.1"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_word_counts(spark, tables_dir):
    expected = Counter()
    for r in distinct_lines(tables_dir):
        expected.update(python_split_literal(r["value"].decode("utf-8", "replace"), " "))
    got = {r.word: r["count"] for r in word_jobs.text_word_count_job(spark, tables_dir).collect()}
    assert got == dict(expected)


def test_word_hash(spark, tables_dir):
    expected = Counter()
    for r in distinct_lines(tables_dir):
        expected.update(python_word_tokens(r["value"].decode("utf-8", "replace")))
    got = {r.field: r.value for r in stream_jobs.running_word_hash_stream(spark, tables_dir).collect()}
    assert got == {k: str(v) for k, v in expected.items()}


def test_ingest_decodes_with_replacement(spark, tables_dir):
    expected = {(r["partition"], r["offset"]): r["value"].decode("utf-8", "replace")
                for r in distinct_lines(tables_dir)}
    got = {(r.partition, r.offset): r.value for r in stream_jobs.topic_ingest_stream(spark, tables_dir).collect()}
    assert got == expected


def test_vocab_estimate_within_five_percent(spark, tables_dir):
    exact = len({w for r in distinct_lines(tables_dir)
                 for w in python_split_literal(r["value"].decode("utf-8", "replace"), " ")})
    estimate = word_jobs.approx_vocab_size(spark, tables_dir).first().distinct_words
    assert abs(estimate - exact) <= 0.05 * exact
