"""Rule scorecard for credit applicants.

A scorecard is data: each factor maps one applicant answer to points, and the
total adds every factor.  The whole card compiles into one ``select`` of
``when`` chains, so scoring is a single narrow stage after the scan.

Acceptance comes first.  A row is refused, with the first reason that holds:

* ``null_field``: one of the nine answers is null;
* ``bad_birth_year``: the birth text has two or more '-'-separated parts and
  the text before the first '-' is not an optional '+' and decimal digits (of
  any script) worth under 2^31;
* ``empty_identity``: the identity is the empty string.

Accepted rows sharing an identity (exact text) keep the one with the latest
``apply_time``, ties going to the greatest row compared column by column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.digits import int_text_value
from tablewright.operators.latest import latest_per_key

IDENTITY = "individual_identity"
NAME = "individual_name"
MOBILE = "individual_card_mobile"
BIRTH = "ocr_birth"
GENDER = "individual_gender"
MARRIAGE = "individual_extend_marry_status"
EDUCATION = "individual_extend_education"
HOUSING = "individual_extend_house_type"
OCCUPATION = "individual_job_occupation"

ANSWER_COLUMNS = [IDENTITY, NAME, MOBILE, BIRTH, GENDER, MARRIAGE, EDUCATION, HOUSING, OCCUPATION]

# Names of the twelve score columns, in the order the score table stores them.
SCORE_COLUMNS = [
    "userName", "identity", "phoneNumber", "ageGrade", "genderGrade", "marryGrade",
    "educationGrade", "rentGrade", "workTypeGrade", "workTimeGrade", "annualIncomeGrade",
    "sumGrade",
]
GRADE_COLUMNS = SCORE_COLUMNS[3:11]


@dataclass(frozen=True)
class Factor:
    """One scorecard factor.

    ``kind`` is ``constant`` (always ``default``), ``lower`` (the lower-cased,
    untrimmed answer compared with each key), ``exact`` (the answer compared
    as stored) or ``bands`` (an integer compared with inclusive ranges, where
    ``None`` as upper bound means no limit).
    """

    grade: str
    kind: str
    source: str | None = None
    points: tuple = ()
    default: int = 0

    def column(self, age: Column) -> Column:
        if self.kind == "constant":
            return F.lit(self.default)
        if self.kind == "bands":
            value = age
            expr = None
            for (lo, hi), pts in self.points:
                cond = value >= lo if hi is None else value.between(lo, hi)
                expr = F.when(cond, pts) if expr is None else expr.when(cond, pts)
            return expr.otherwise(self.default)
        answer = F.col(self.source)
        if self.kind == "lower":
            answer = F.lower(answer)
        expr = None
        for key, pts in self.points:
            expr = F.when(answer == key, pts) if expr is None else expr.when(answer == key, pts)
        return expr.otherwise(self.default)


@dataclass(frozen=True)
class Scorecard:
    factors: tuple[Factor, ...]

    def grade_columns(self, age: Column) -> list[Column]:
        return [f.column(age).cast("int").alias(f.grade) for f in self.factors]

    @property
    def grades(self) -> list[str]:
        return [f.grade for f in self.factors]

    def to_dict(self) -> dict:
        """A plain (JSON-ready) description of the card."""
        return {"factors": [
            {"grade": f.grade, "kind": f.kind, "source": f.source,
             "points": [[list(k) if isinstance(k, tuple) else k, p] for k, p in f.points],
             "default": f.default}
            for f in self.factors
        ]}

    @classmethod
    def from_dict(cls, spec: dict) -> Scorecard:
        """Build a card from :meth:`to_dict`'s form, e.g. loaded from JSON."""
        factors = []
        for f in spec["factors"]:
            points = tuple((tuple(k) if isinstance(k, list) else k, int(p)) for k, p in f.get("points", []))
            factors.append(Factor(f["grade"], f["kind"], f.get("source"), points, int(f.get("default", 0))))
        return cls(tuple(factors))


# Points of the rule scorecard.  The age factor is 2 for every applicant: the
# rule's first age band test ("at least 18 or at most 22") holds for any age.
_COMMON = (
    Factor("genderGrade", "lower", GENDER, (("f", 4), ("m", 2)), 0),
    Factor("marryGrade", "lower", MARRIAGE, (("true", 12),), 8),
    Factor("educationGrade", "lower", EDUCATION, (("true", 10),), 2),
    Factor("rentGrade", "lower", HOUSING, (("rent", 9),), 5),
    Factor("workTypeGrade", "exact", OCCUPATION, (("1", 10), ("2", 6), ("3", 4)), 1),
    Factor("workTimeGrade", "constant", default=1),
    Factor("annualIncomeGrade", "constant", default=1),
)

RULE_SCORECARD = Scorecard((Factor("ageGrade", "constant", default=2),) + _COMMON)

# The intended age bands: 18-22 gives 2, 23-34 gives 7, 35-40 gives 15,
# 41-60 gives 7, 61 and over gives 3, anything else 0.
BANDED_SCORECARD = Scorecard(
    (
        Factor(
            "ageGrade",
            "bands",
            points=(((18, 22), 2), ((23, 34), 7), ((35, 40), 15), ((41, 60), 7), ((61, None), 3)),
            default=0,
        ),
    )
    + _COMMON
)


def has_birth_parts(birth: Column) -> Column:
    """True when the birth text splits on '-' into two or more parts."""
    return birth.rlike("-[^-]")


def birth_year(birth: Column) -> Column:
    """The integer before the first '-', null when it does not parse."""
    return int_text_value(F.substring_index(birth, "-", 1))


def age_from_birth(birth: Column, as_of_year: int) -> Column:
    """``as_of_year`` minus the birth year; 0 when the text has one part."""
    return F.when(has_birth_parts(birth), F.lit(as_of_year) - birth_year(birth)).otherwise(0)


def reject_reason(birth: Column | None = None) -> Column:
    """The first reason an applicant row is refused, or null if accepted."""
    birth = F.col(BIRTH) if birth is None else birth
    any_null = F.lit(False)
    for c in ANSWER_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    return (
        F.when(any_null, F.lit("null_field"))
        .when(has_birth_parts(birth) & birth_year(birth).isNull(), F.lit("bad_birth_year"))
        .when(F.col(IDENTITY) == "", F.lit("empty_identity"))
    )


def classify(applicants: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (null for accepted rows) to every applicant row."""
    return applicants.withColumn("reject_reason", reject_reason())


def accepted(applicants: DataFrame) -> DataFrame:
    return classify(applicants).where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(applicants: DataFrame) -> DataFrame:
    return classify(applicants).where(F.col("reject_reason").isNotNull())


def latest_submissions(applicants: DataFrame) -> DataFrame:
    """The latest row of each identity (exact text); null identities dropped."""
    return latest_per_key(applicants, IDENTITY, ["apply_time"])


def score(applicants: DataFrame, card: Scorecard = RULE_SCORECARD, as_of_year: int = 2019,
          dedupe: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Wide integer scores, one row per kept identity.

    Columns named in ``carry`` are kept from the applicant's row.

    Input rows are the raw applicants; refused rows are left out here (see
    :func:`rejected`).
    """
    rows = accepted(applicants)
    if dedupe:
        rows = latest_submissions(rows)
    age = age_from_birth(F.col(BIRTH), as_of_year)
    grades = card.grade_columns(age)
    names = [F.col(NAME).alias("userName"), F.col(IDENTITY).alias("identity"),
             F.col(MOBILE).alias("phoneNumber")]
    scored = rows.select(*carry, *names, *grades)
    total = None
    for g in card.grades:
        total = F.col(g) if total is None else total + F.col(g)
    return scored.withColumn("sumGrade", total.cast("int"))


def scores_as_text(scores: DataFrame) -> DataFrame:
    """The twelve score columns as text, as the score table stores them."""
    return scores.select(*[F.col(c).cast("string").alias(c) for c in SCORE_COLUMNS])
