"""Column functions and SQL functions on hand-made values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablewright.functions import digest, text
from tablewright.functions.averages import long_average, register_long_average

SPLIT_CASES = [
    ("a  b", " ", ["a", "", "b"]),
    (" a", " ", ["", "a"]),
    ("a  ", " ", ["a"]),
    ("", " ", [""]),
    ("   ", " ", []),
    ("a\tb A", " ", ["a\tb", "A"]),
    ("a,,b,,", ",", ["a", "", "b"]),
    (",,", ",", []),
    ("a  \n", " ", ["a", "", "\n"]),
    (None, " ", None),
]


@pytest.mark.parametrize("value, sep, expected", SPLIT_CASES)
def test_split_literal(spark, value, sep, expected):
    df = spark.createDataFrame([(value,)], "s string")
    assert df.select(text.split_literal(F.col("s"), sep)).first()[0] == expected
    assert text.python_split_literal(value, sep) == expected


def test_word_tokens(spark):
    line = "Hello, WORLD_1 café it's 你好"
    df = spark.createDataFrame([(line,), ("   ",)], "s string")
    got = [r[0] for r in df.select(text.word_tokens(F.col("s"))).collect()]
    assert got == [["hello", "world_1", "caf", "it", "s"], []]
    assert text.python_word_tokens(line) == got[0]


def test_md5_functions(spark):
    digest.register_md5(spark, "md5_text")
    digest.register_md5_or_empty(spark, "md5_or_empty")
    got = spark.sql("SELECT md5_text(concat('Michael', CAST(1 AS STRING))), md5_or_empty(NULL), "
                    "md5_or_empty(''), md5_text(NULL)").first()
    assert got[0] == "b2b3ac0899ba5d01a530ca6f4525248a"
    assert got[1] == "" and got[2] == "d41d8cd98f00b204e9800998ecf8427e" and got[3] is None


def test_long_average(spark):
    df = spark.createDataFrame([(3000,), (4500,), (3500,), (4000,), (None,)], "salary long")
    assert df.agg(long_average(F.col("salary"))).first()[0] == 3750.0
    assert math.isnan(df.where("salary is null").agg(long_average(F.col("salary"))).first()[0])
    finish, single = register_long_average(spark)
    df.createOrReplaceTempView("salaries")
    assert spark.sql(f"SELECT {finish}(sum(salary), count(salary)) FROM salaries").first()[0] == 3750.0
    assert spark.sql(f"SELECT {single}(salary) FROM salaries").first()[0] == 3750.0
    none = spark.sql(f"SELECT {finish}(sum(salary), count(salary)) FROM salaries WHERE salary IS NULL")
    assert math.isnan(none.first()[0])
