"""Streams over several files, with copies and a restart in between."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.errors import AnalysisException

from tablewright.plans import stream_jobs
from tablewright.sources.topics import RECORD_SCHEMA

T0 = dt.datetime(2019, 1, 1, 0, 0, 0)


def rec(partition, offset, line, seconds):
    return ("lines", partition, offset, None, line.encode("utf-8"), T0 + dt.timedelta(seconds=seconds))


# Batch 0 and 1 arrive before a stop, batch 2 after the restart.  Offset 1 of
# partition 0 is delivered twice (the copy comes in batch 1).
BATCHES = [
    [rec(0, 0, "a b a", 0.2), rec(0, 1, "b  c", 0.7), rec(1, 0, "", 1.5)],
    [rec(0, 1, "b  c", 0.7), rec(1, 1, "   ", 2.5), rec(1, 2, "It's A", 3.1)],
    [rec(0, 2, "a", 0.9), rec(1, 3, "b", 5.0)],
]


def write_batch(spark, folder, i, rows):
    path = os.path.join(folder, f"part-{i}")
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.rename(os.path.join(path, name), os.path.join(folder, f"batch-{i}.parquet"))
    stamp = time.time() - 100 + i
    os.utime(os.path.join(folder, f"batch-{i}.parquet"), (stamp, stamp))


def parquet_files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def lines_table(spark, tmp_path, batches):
    """A folder of tables whose line records lie in several files."""
    folder = tmp_path / "tables" / "line_records.parquet"
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        write_batch(spark, str(folder), i, rows)
    return str(tmp_path / "tables")


def test_offset_ranges_of_a_table_in_several_files(spark, tmp_path):
    got = stream_jobs.stream_offset_ranges(spark, lines_table(spark, tmp_path, BATCHES)).collect()
    s0, s2, s4 = (T0 + dt.timedelta(seconds=k) for k in (0, 2, 4))
    assert {(r.batch_start, r.topic, r.partition, r.from_offset, r.until_offset) for r in got} == {
        (s0, "lines", 0, 0, 3), (s0, "lines", 1, 0, 1), (s2, "lines", 1, 1, 3), (s4, "lines", 1, 3, 4),
    }
    assert len(got) == 4


def test_offset_ranges_before_the_first_record(spark, tmp_path):
    assert stream_jobs.stream_offset_ranges(spark, lines_table(spark, tmp_path, [])).collect() == []


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_jobs.stream_vocab_size(spark, str(tmp_path))


@pytest.mark.parametrize("parts", [[], ["day"]])
def test_daily_actions_of_a_table_in_several_files(spark, tmp_path, parts):
    rows = [(i, f"u{i % 3}", "Click", 10, T0, T0, str(i % 2)) for i in range(8)]
    schema = "action_id long, user_id string, action string, amount long, action_time timestamp_ntz, ingest_time timestamp_ntz, day string"
    table = str(tmp_path / "user_actions.parquet")
    spark.createDataFrame(rows, schema).repartition(3).write.partitionBy(*parts).parquet(table)
    got = [tuple(r) for r in stream_jobs.daily_actions_stream(spark, str(tmp_path)).collect()]
    assert got == [(T0.date(), "click", 8, 3, 80, 0)]


def test_ingest_of_a_table_in_several_files(spark, tmp_path):
    got = stream_jobs.topic_ingest_stream(spark, lines_table(spark, tmp_path, BATCHES)).collect()
    expected = {(*r[:4], r[4].decode("utf-8"), r[5]) for rows in BATCHES for r in rows}
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_ingest_before_the_first_record(spark, tmp_path):
    assert stream_jobs.topic_ingest_stream(spark, lines_table(spark, tmp_path, [])).collect() == []
