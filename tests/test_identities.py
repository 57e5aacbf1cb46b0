"""Identity numbers, dates and mobiles as applicants write them; all values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablewright.operators import identities as I


def values(spark, function, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[1] for r in rows.select("i", function(F.col("t"))).orderBy("i").collect()]


def check(digits: str) -> str:
    """The character that makes the weighted sum of all 18 equal to 1 modulo 11."""
    total = sum(int(d) * 2 ** (17 - i) for i, d in enumerate(digits))
    return next(c for v, c in enumerate("0123456789X") if (total + v) % 11 == 1)


def test_check_characters(spark):
    digits = [f"{(i * 7919 + 11) ** 5 % 10**17:017d}" for i in range(60)]
    assert values(spark, I.check_character, digits) == [check(d) for d in digits]
    assert "X" in map(check, digits)


def test_dates(spark):
    day = dt.date(1990, 2, 3)
    good = ["19900203", "1990-02-03", "1990/2/3", " 1990-2-03 ", "1990-02-03T00:00:00"]
    bad = [None, "", "19900230", "1990-13-01", "1990-02", "-1990-02-03", "1990", "１９９０-02-03", "abc-01-01", "1990023", "1990-02-03 "[:7]]
    assert values(spark, I.card_date, good + bad) == [day] * len(good) + [None] * len(bad)


def test_mobiles(spark):
    texts = ["13800000000", "+86 138-0000-0000", " +8613800000000", "8613800000000", "+8613800", "", None]
    assert values(spark, I.mobile_number, texts) == ["13800000000"] * 3 + [None] * 4


def test_one_row_and_verdict_per_person(spark):
    body = "11010519900203123"
    good, at = body + check(body), dt.datetime(2019, 1, 1)
    wrong = body + ("0" if good[-1] != "0" else "1")
    rows = [(good, "1990-02-03", 1), (f" {good.lower()} ", "1990-02-04", 2), (wrong, None, 1), ("12x", None, 1), ("  ", None, 1), (None, None, 1)]
    schema = "individual_identity string, individual_name string, individual_card_mobile string, ocr_birth string, apply_time timestamp_ntz"
    applicants = spark.createDataFrame([(i, "n", None, b, at + dt.timedelta(d)) for i, b, d in rows], schema)
    found = {r.identity: r.verdict for r in I.applicant_master(applicants).collect()}
    assert found == {good: "wrong_birth", wrong: "wrong_check", "12X": "malformed"}
    assert I.without_identity(applicants).count() == 2
