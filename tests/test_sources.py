"""Sources: JDBC scans against an embedded in-memory Derby database, text files."""

from __future__ import annotations

import uuid

from tablewright.operators.words import word_counts
from tablewright.plans.word_jobs import count_words_of_files
from tablewright.sources.text import read_text_lines

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby_students(spark):
    url = f"jdbc:derby:memory:t_{uuid.uuid4().hex[:8]};create=true"
    rows = [(1, 14, "ann "), (2, None, None), (3, 9, "bo"), (4, 12, "cy"), (5, 8, "di")]
    spark.createDataFrame(rows, "id long, age int, name string").write.jdbc(url, "S", properties=DERBY)
    return url


def test_text_lines(spark, tmp_path):
    path = tmp_path / "lines.txt"
    path.write_text("a b a\n\n  x\n", encoding="utf-8")
    counts = {r.word: r["count"] for r in word_counts(read_text_lines(spark, str(path))).collect()}
    assert counts == {"a": 2, "b": 1, "": 3, "x": 1}


def test_words_of_files_are_written_as_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("a  b a \r\n\n   \rx\ty\n", encoding="utf-8")
    counts = count_words_of_files(spark, str(tmp_path / "a.txt"), str(tmp_path / "counts"))
    assert {r.word: r["count"] for r in counts.collect()} == {"a": 2, "": 2, "b": 1, "x\ty": 1}
    lines = sorted(r.value for r in read_text_lines(spark, str(tmp_path / "counts")).collect())
    assert lines == ["  2", "a  2", "b  1", "x\ty  1"]
