"""The applicant master: one typed row per person, with the identity number verified."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.latest import latest_per_key


def identity_number(text: Column) -> Column:
    """An identity without spaces around it and with a capital check character; null if empty."""
    return F.nullif(F.translate(F.trim(text), "x", "X"), F.lit(""))


def check_character(identity: Column) -> Column:
    """The ISO 7064 MOD 11-2 check character of the first 17 digits."""
    digits = [F.substring(identity, i + 1, 1).try_cast("int") * (2 ** (17 - i) % 11) for i in range(17)]
    rest = (F.lit(12) - reduce(add, digits) % 11) % 11
    return F.when(rest == 10, "X").otherwise(rest.cast("string"))


def card_date(text: Column) -> Column:
    """A calendar date from yyyyMMdd, or year, month and day with - or / between; else null."""
    day = F.trim(F.substring_index(F.trim(text), "T", 1))
    parts = F.regexp_replace(day, r"^([0-9]{4})(?:([0-9]{2})([0-9]{2})|[-/]([0-9]{1,2})[-/]([0-9]{1,2}))\z", "$1-$2$4-$3$5")
    return F.when(parts != day, parts).when(day.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), day).try_cast("date")


def mobile_number(text: Column) -> Column:
    """The 11 digits of a mobile, without blanks, dashes and the country's prefix; else null."""
    bare = F.regexp_replace(F.translate(text, " -", ""), r"^\+86", "")
    return F.when(bare.rlike(r"^[0-9]{11}\z"), bare)


def without_identity(applicants: DataFrame) -> DataFrame:
    return applicants.where(identity_number(F.col("individual_identity")).isNull())


def applicant_master(applicants: DataFrame) -> DataFrame:
    """``identity, name, birth_date, mobile, verdict`` of each person's latest submission."""
    named = applicants.withColumn("identity", identity_number(F.col("individual_identity")))
    rows = latest_per_key(named, "identity", ["apply_time"]).select(
        "identity",
        F.col("individual_name").alias("name"),
        card_date(F.col("ocr_birth")).alias("birth_date"),
        mobile_number(F.col("individual_card_mobile")).alias("mobile"),
    )
    identity, birth = F.col("identity"), F.col("birth_date")
    verdict = (
        F.when(~identity.rlike(r"^[0-9]{17}[0-9X]\z"), "malformed")
        .when(F.substring(identity, 18, 1) != check_character(identity), "wrong_check")
        .when(birth.isNull(), "no_birth")
        .when(F.substring(identity, 7, 8) != F.date_format(birth, "yyyyMMdd"), "wrong_birth")
        .otherwise("ok")
    )
    return rows.withColumn("verdict", verdict)
