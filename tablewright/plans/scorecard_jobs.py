"""Scorecard jobs: score applicants, quarantine refusals, store cells, export."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright import workspace
from tablewright.functions.digest import register_md5_or_empty
from tablewright.operators import identities, migration
from tablewright.operators import cells as C
from tablewright.operators import scorecard as S
from tablewright.operators.stability import stability
from tablewright.sources.partitioned import create_partitioned_table, overwrite_partition
from tablewright.sources.tables import read_table

SCORE_FAMILY = "cf"
log = logging.getLogger(__name__)


@dataclass
class ScorecardReport:
    read: int
    accepted: int
    rejected: int
    identities: int
    version: int


def score_cells(scores_text: DataFrame, family: str = SCORE_FAMILY) -> DataFrame:
    """Twelve text cells per identity, keyed by the identity."""
    return C.rows_to_cells(
        scores_text.withColumn("_key", F.col("identity")), "_key", family, S.SCORE_COLUMNS
    )


def run_scorecard(applicants: DataFrame, cell_table: str, quarantine: str,
                  card: S.Scorecard = S.RULE_SCORECARD, as_of_year: int = 2019,
                  version: int | None = None, report_path: str | None = None) -> ScorecardReport:
    """Score applicants into cells of family ``cf`` in the cell table.

    Refused rows go to the ``quarantine`` folder with their reason; the job
    goes on.  Counts are gathered with observations while the data is being
    written, so no extra pass over the input is needed.
    """
    version = int(time.time() * 1000) if version is None else version
    seen = Observation("applicants")
    classified = S.classify(applicants).observe(
        seen,
        F.count(F.lit(1)).alias("read"),
        F.count("reject_reason").alias("rejected"),
    )
    classified.where(F.col("reject_reason").isNotNull()).write.mode("append").parquet(quarantine)
    kept = Observation("identities")
    scores = S.score(applicants, card, as_of_year).observe(kept, F.count(F.lit(1)).alias("n"))
    cells = C.with_version(score_cells(S.scores_as_text(scores)), version)
    C.put_cells(cells, cell_table)
    read, rejected = seen.get["read"], seen.get["rejected"]
    report = ScorecardReport(read, read - rejected, rejected, kept.get["n"], version)
    log.info("scorecard: read %d, accepted %d, rejected %d, identities %d, version %d",
             report.read, report.accepted, report.rejected, report.identities, report.version)
    if report_path is not None:
        applicants.sparkSession.createDataFrame(
            [(report.read, report.accepted, report.rejected, report.identities, report.version)],
            "read long, accepted long, rejected long, identities long, version long",
        ).write.mode("append").parquet(report_path)
    return report


def scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every accepted applicant and store twelve text cells per identity."""
    out = workspace.run_dir(spark, "scorecard")
    report = run_scorecard(read_table(spark, tables_dir, "applicants"),
                           f"{out}/cells", f"{out}/rejected", report_path=f"{out}/report")
    cells = C.read_cells(spark, f"{out}/cells")
    return cells.where(F.col("version") == report.version).select("rowkey", "family", "qualifier", "value")


def applicant_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant rows the scorecard refuses, each with the first reason."""
    return S.rejected(read_table(spark, tables_dir, "applicants"))


def applicant_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused applicant rows per reason and load date: a data-quality report."""
    refused = S.rejected(read_table(spark, tables_dir, "applicants"))
    return refused.groupBy("reject_reason", "dt").agg(F.count(F.lit(1)).alias("rows"))


def scorecard_banded_job(spark: SparkSession, tables_dir: str, as_of_year: int = 2019) -> DataFrame:
    """Integer grades per identity, scoring age with the intended bands."""
    return S.score(read_table(spark, tables_dir, "applicants"), S.BANDED_SCORECARD, as_of_year)


def score_total_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of scored identities per total score."""
    scores = S.score(read_table(spark, tables_dir, "applicants"))
    return scores.groupBy(F.col("sumGrade").alias("sum_grade")).agg(
        F.count(F.lit(1)).alias("applicants")
    )


def latest_applicant_per_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest submission of each identity, all eleven columns unchanged."""
    return S.latest_submissions(read_table(spark, tables_dir, "applicants"))


def applicant_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The applicant master; rows without an identity go to a quarantine table."""
    applicants = read_table(spark, tables_dir, "applicants")
    identities.without_identity(applicants).write.parquet(f"{workspace.run_dir(spark, 'applicant_master')}/quarantine")
    return identities.applicant_master(applicants)


def score_migration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How stored total scores move from each month end to the next."""
    return migration.score_migration(read_table(spark, tables_dir, "score_cells"))


def score_table_ddl() -> str:
    return ", ".join(f"{c} STRING" for c in S.SCORE_COLUMNS)


def publish_scores(spark: SparkSession, applicants: DataFrame, table: str, dt: str,
                   quarantine: str, card: S.Scorecard = S.RULE_SCORECARD,
                   as_of_year: int = 2019) -> None:
    """Score applicants straight into partition ``dt`` of the score table."""
    S.rejected(applicants).write.mode("append").parquet(quarantine)
    overwrite_partition(spark, S.scores_as_text(S.score(applicants, card, as_of_year)), table, "dt", dt)


def score_applicants_to_partition(spark: SparkSession, tables_dir: str,
                                  dt: str = "20190101") -> DataFrame:
    """Score applicants into one ``dt`` partition of a score table."""
    out = workspace.run_dir(spark, "score_table")
    table = f"score_{out.rsplit('-', 1)[-1]}"
    create_partitioned_table(spark, table, f"{out}/table", score_table_ddl(), "dt")
    publish_scores(spark, read_table(spark, tables_dir, "applicants"), table, dt, f"{out}/rejected")
    return spark.table(table).where(F.col("dt") == dt)


def export_scores(spark: SparkSession, cells: DataFrame, table: str, dt: str) -> None:
    """Copy current score cells into partition ``dt``: one row per row key."""
    rows = C.cells_to_rows(cells, SCORE_FAMILY, S.SCORE_COLUMNS).drop("rowkey")
    overwrite_partition(spark, rows, table, "dt", dt)


def score_export_job(spark: SparkSession, tables_dir: str, dt: str = "20180101") -> DataFrame:
    """Copy the current score cells into one ``dt`` partition of a score table."""
    out = workspace.run_dir(spark, "score_export")
    table = f"score_{out.rsplit('-', 1)[-1]}"
    create_partitioned_table(spark, table, f"{out}/table", score_table_ddl(), "dt")
    export_scores(spark, read_table(spark, tables_dir, "score_cells"), table, dt)
    return spark.table(table).where(F.col("dt") == dt)


def udf_md5_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint applicant mobiles with the SQL function ``md5_or_empty``."""
    name = register_md5_or_empty(spark)
    return spark.sql(
        f"SELECT individual_identity, {name}(individual_card_mobile) AS mobile_md5 FROM {{applicants}}",
        applicants=read_table(spark, tables_dir, "applicants"),
    )


def scorecard_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer grades of the rule scorecard, one row per kept identity."""
    return S.score(read_table(spark, tables_dir, "applicants"))


STABILITY_COLUMNS = ["ageGrade", "genderGrade", "marryGrade", "educationGrade", "rentGrade",
                     "workTypeGrade", "sumGrade"]


def scorecard_stability_job(spark: SparkSession, tables_dir: str, as_of_year: int = 2019) -> DataFrame:
    """How far each month's grades have moved from the first month's, as stability indexes."""
    scores = S.score(read_table(spark, tables_dir, "applicants"), S.BANDED_SCORECARD, as_of_year,
                     carry=("apply_time",))
    monthly = scores.withColumn("month", F.trunc("apply_time", "month"))
    moved = stability(monthly, "month", STABILITY_COLUMNS)
    return moved.select("month", F.col("column").alias("grade"), F.col("rows").alias("applicants"), "psi")


def score_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve score columns of each row key as they stood in every period.

    Every version of a row key's cells starts a period, which its next version ends.
    """
    cells = read_table(spark, tables_dir, "score_cells").where(
        (F.col("family") == SCORE_FAMILY) & F.col("qualifier").isin(S.SCORE_COLUMNS)
    )
    written = cells.groupBy("rowkey", F.col("version").alias("valid_from")).agg(
        *[F.max(F.when(F.col("qualifier") == c, F.col("value"))).alias(c) for c in S.SCORE_COLUMNS]
    )
    versions = Window.partitionBy("rowkey").orderBy("valid_from")
    return written.select(
        "rowkey",
        "valid_from",
        F.lead("valid_from").over(versions).alias("valid_to"),
        *[F.last(c, ignorenulls=True).over(versions).alias(c) for c in S.SCORE_COLUMNS],
    )


def score_cells_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys whose current score cells should not be exported, each with the first reason."""
    rows = C.cells_to_rows(read_table(spark, tables_dir, "score_cells"), SCORE_FAMILY, S.SCORE_COLUMNS)

    def number(name: str) -> Column:
        return F.when(F.col(name).rlike(r"^[0-9]{1,9}\z"), F.col(name).try_cast("long"))

    computed = sum((number(c) for c in S.GRADE_COLUMNS[1:]), number(S.GRADE_COLUMNS[0]))
    absent = F.greatest(*[F.col(c).isNull() for c in S.SCORE_COLUMNS])
    no_number = F.greatest(*[number(c).isNull() for c in [*S.GRADE_COLUMNS, "sumGrade"]])
    reason = (
        F.when(absent, F.lit("missing_cell"))
        .when(no_number, F.lit("not_a_number"))
        .when(number("sumGrade") != computed, F.lit("wrong_sum"))
        .when(F.col("identity") != F.col("rowkey"), F.lit("wrong_identity"))
    )
    return rows.select(
        "rowkey", reason.alias("reason"), F.col("sumGrade").alias("stored_sum"), computed.alias("computed_sum")
    ).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB dialect) for the scorecard queries, over tables named
# as in the tables folder.  Digits of scripts other than ASCII and full-width
# are not converted here.
_CLASSIFIED_SQL = r"""
WITH parsed AS (
  SELECT *,
         regexp_matches(ocr_birth, '-[^-]') AS has_parts,
         translate(split_part(ocr_birth, '-', 1), '０１２３４５６７８９', '0123456789') AS head
  FROM applicants
), checked AS (
  SELECT *,
         regexp_full_match(head, '\+?[0-9]+') AS numeric,
         ltrim(ltrim(head, '+'), '0') AS sig
  FROM parsed
), classified AS (
  SELECT *,
    CASE
      WHEN individual_identity IS NULL OR individual_name IS NULL OR individual_card_mobile IS NULL
        OR ocr_birth IS NULL OR individual_gender IS NULL OR individual_extend_marry_status IS NULL
        OR individual_extend_education IS NULL OR individual_extend_house_type IS NULL
        OR individual_job_occupation IS NULL THEN 'null_field'
      WHEN has_parts AND NOT (numeric AND (length(sig) < 10 OR (length(sig) = 10 AND sig <= '2147483647')))
        THEN 'bad_birth_year'
      WHEN individual_identity = '' THEN 'empty_identity'
    END AS reject_reason,
    CASE WHEN has_parts AND numeric AND length(sig) <= 10
         THEN 2019 - CAST(CASE WHEN sig = '' THEN '0' ELSE sig END AS BIGINT) ELSE 0 END AS age
  FROM checked
)
"""

_KEPT_SQL = _CLASSIFIED_SQL + r""", kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY individual_identity
      ORDER BY apply_time DESC, individual_name DESC, individual_card_mobile DESC, ocr_birth DESC,
               individual_gender DESC, individual_extend_marry_status DESC,
               individual_extend_education DESC, individual_extend_house_type DESC,
               individual_job_occupation DESC, dt DESC) AS rn
    FROM classified WHERE reject_reason IS NULL) WHERE rn = 1
), graded AS (
  SELECT individual_name AS userName, individual_identity AS identity,
         individual_card_mobile AS phoneNumber,
         {age_grade} AS ageGrade,
         CASE lower(individual_gender) WHEN 'f' THEN 4 WHEN 'm' THEN 2 ELSE 0 END AS genderGrade,
         CASE WHEN lower(individual_extend_marry_status) = 'true' THEN 12 ELSE 8 END AS marryGrade,
         CASE WHEN lower(individual_extend_education) = 'true' THEN 10 ELSE 2 END AS educationGrade,
         CASE WHEN lower(individual_extend_house_type) = 'rent' THEN 9 ELSE 5 END AS rentGrade,
         CASE individual_job_occupation WHEN '1' THEN 10 WHEN '2' THEN 6 WHEN '3' THEN 4 ELSE 1 END
           AS workTypeGrade,
         1 AS workTimeGrade, 1 AS annualIncomeGrade
  FROM kept
), scored AS (
  SELECT *, CAST(ageGrade + genderGrade + marryGrade + educationGrade + rentGrade + workTypeGrade
                 + workTimeGrade + annualIncomeGrade AS INTEGER) AS sumGrade
  FROM graded
)
"""

_RULE_AGE = "2"
_BANDED_AGE = ("CASE WHEN age BETWEEN 18 AND 22 THEN 2 WHEN age BETWEEN 23 AND 34 THEN 7 "
               "WHEN age BETWEEN 35 AND 40 THEN 15 WHEN age BETWEEN 41 AND 60 THEN 7 "
               "WHEN age >= 61 THEN 3 ELSE 0 END")

APPLICANT_REJECTS_SQL = _CLASSIFIED_SQL + """
SELECT individual_identity, individual_name, individual_card_mobile, ocr_birth, individual_gender,
       individual_extend_marry_status, individual_extend_education, individual_extend_house_type,
       individual_job_occupation, apply_time, dt, reject_reason
FROM classified WHERE reject_reason IS NOT NULL
"""

_TEXT_SCORES = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in S.SCORE_COLUMNS)

SCORECARD_CELLS_SQL = _KEPT_SQL.format(age_grade=_RULE_AGE) + f"""
SELECT rowkey, 'cf' AS family, qualifier, value FROM (
  SELECT identity AS rowkey, {_TEXT_SCORES} FROM scored
) UNPIVOT (value FOR qualifier IN ({", ".join(S.SCORE_COLUMNS)}))
"""

SCORECARD_BANDED_SQL = _KEPT_SQL.format(age_grade=_BANDED_AGE) + """
SELECT userName, identity, phoneNumber, CAST(ageGrade AS INTEGER) AS ageGrade,
       CAST(genderGrade AS INTEGER) AS genderGrade, CAST(marryGrade AS INTEGER) AS marryGrade,
       CAST(educationGrade AS INTEGER) AS educationGrade, CAST(rentGrade AS INTEGER) AS rentGrade,
       CAST(workTypeGrade AS INTEGER) AS workTypeGrade, CAST(workTimeGrade AS INTEGER) AS workTimeGrade,
       CAST(annualIncomeGrade AS INTEGER) AS annualIncomeGrade, sumGrade
FROM scored
"""

SCORE_HISTOGRAM_SQL = _KEPT_SQL.format(age_grade=_RULE_AGE) + """
SELECT sumGrade AS sum_grade, count(*) AS applicants FROM scored GROUP BY sumGrade
"""

SCORES_TO_PARTITION_SQL = _KEPT_SQL.format(age_grade=_RULE_AGE) + f"""
SELECT {_TEXT_SCORES}, '20190101' AS dt FROM scored
"""

LATEST_APPLICANT_SQL = """
SELECT individual_identity, individual_name, individual_card_mobile, ocr_birth, individual_gender,
       individual_extend_marry_status, individual_extend_education, individual_extend_house_type,
       individual_job_occupation, apply_time, dt
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY individual_identity
    ORDER BY apply_time DESC, individual_name DESC NULLS LAST, individual_card_mobile DESC NULLS LAST,
             ocr_birth DESC NULLS LAST, individual_gender DESC NULLS LAST,
             individual_extend_marry_status DESC NULLS LAST, individual_extend_education DESC NULLS LAST,
             individual_extend_house_type DESC NULLS LAST, individual_job_occupation DESC NULLS LAST,
             dt DESC) AS rn
  FROM applicants WHERE individual_identity IS NOT NULL)
WHERE rn = 1
"""

SCORE_EXPORT_SQL = """
WITH cur AS (
  SELECT rowkey, family, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                                 ORDER BY version DESC, value DESC) AS rn
    FROM score_cells) WHERE rn = 1
), keys AS (SELECT DISTINCT rowkey FROM score_cells)
SELECT """ + ", ".join(
    f"max(CASE WHEN family = 'cf' AND qualifier = '{c}' THEN value END) AS {c}" for c in S.SCORE_COLUMNS
) + """, '20180101' AS dt
FROM keys LEFT JOIN cur USING (rowkey) GROUP BY keys.rowkey
"""

MOBILE_MD5_SQL = """
SELECT individual_identity, coalesce(md5(individual_card_mobile), '') AS mobile_md5 FROM applicants
"""


def upsert_scorecard_cells(spark: SparkSession, applicants: DataFrame, cell_table: str,
                           card: S.Scorecard = S.RULE_SCORECARD, as_of_year: int = 2019) -> DataFrame:
    """Write a scorecard run into an existing cell table; return current cells.

    The run's cells get a version above every stored version, so they become
    current while earlier versions stay readable.  A rerun with the same
    input leaves the current values as they were.
    """
    existing = C.read_cells(spark, cell_table)
    version = C.next_version(existing, int(time.time() * 1000))
    cells = score_cells(S.scores_as_text(S.score(applicants, card, as_of_year)))
    C.put_cells(C.with_version(cells, version), cell_table)
    current = C.current_cells(C.read_cells(spark, cell_table))
    return current.select("rowkey", "family", "qualifier", "value")

SCORECARD_SCORES_SQL = _KEPT_SQL.format(age_grade=_RULE_AGE) + """
SELECT userName, identity, phoneNumber, CAST(ageGrade AS INTEGER) AS ageGrade,
       CAST(genderGrade AS INTEGER) AS genderGrade, CAST(marryGrade AS INTEGER) AS marryGrade,
       CAST(educationGrade AS INTEGER) AS educationGrade, CAST(rentGrade AS INTEGER) AS rentGrade,
       CAST(workTypeGrade AS INTEGER) AS workTypeGrade, CAST(workTimeGrade AS INTEGER) AS workTimeGrade,
       CAST(annualIncomeGrade AS INTEGER) AS annualIncomeGrade, sumGrade
FROM scored
"""

APPLICANT_REJECT_SUMMARY_SQL = _CLASSIFIED_SQL + """
SELECT reject_reason, dt, count(*) AS rows FROM classified
WHERE reject_reason IS NOT NULL GROUP BY reject_reason, dt
"""

_CURRENT_SCORES_SQL = "SELECT rowkey, " + ", ".join(
    f"""(arg_max(value, (version, value)) FILTER (WHERE family = '{SCORE_FAMILY}' AND qualifier = '{c}')) AS {c}"""
    for c in S.SCORE_COLUMNS
) + " FROM score_cells GROUP BY rowkey"
_NUMBERS = {c: f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,9}}') THEN TRY_CAST({c} AS BIGINT) END"
            for c in S.SCORE_COLUMNS[3:]}
SCORE_AUDIT_SQL = f"""
WITH cur AS ({_CURRENT_SCORES_SQL}), checked AS (
  SELECT rowkey, sumGrade AS stored_sum, {" + ".join(f"({_NUMBERS[c]})" for c in S.GRADE_COLUMNS)} AS computed_sum,
         CASE WHEN {" OR ".join(f"{c} IS NULL" for c in S.SCORE_COLUMNS)} THEN 'missing_cell'
              WHEN {" OR ".join(f"({n}) IS NULL" for n in _NUMBERS.values())} THEN 'not_a_number'
              WHEN ({_NUMBERS["sumGrade"]}) <> computed_sum THEN 'wrong_sum'
              WHEN identity <> rowkey THEN 'wrong_identity' END AS reason
  FROM cur)
SELECT rowkey, reason, stored_sum, computed_sum FROM checked WHERE reason IS NOT NULL
"""
_SCORE_NAMES_SQL = ", ".join(f"'{c}'" for c in S.SCORE_COLUMNS)
SCORE_HISTORY_SQL = f"""
WITH c AS (SELECT * FROM score_cells WHERE family = '{SCORE_FAMILY}' AND qualifier IN ({_SCORE_NAMES_SQL})),
periods AS (SELECT DISTINCT rowkey, version AS valid_from FROM c)
SELECT p.rowkey, p.valid_from,
       (SELECT min(n.valid_from) FROM periods n WHERE n.rowkey = p.rowkey AND n.valid_from > p.valid_from) AS valid_to,
       {", ".join(f"arg_max(c.value, (c.version, c.value)) FILTER (WHERE c.qualifier = '{c}') AS {c}" for c in S.SCORE_COLUMNS)}
FROM periods p JOIN c ON c.rowkey = p.rowkey AND c.version <= p.valid_from
GROUP BY p.rowkey, p.valid_from
"""

SCORE_MIGRATION_SQL = """
WITH cells AS (
  SELECT rowkey, version, value, CAST(date_trunc('month', make_timestamp(version * 1000)) AS DATE) AS month
  FROM score_cells WHERE family = 'cf' AND qualifier = 'sumGrade'),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM cells),
ends AS (
  SELECT m.month, rowkey, arg_max(value, (version, value)) AS value
  FROM months m JOIN cells c ON c.month <= m.month GROUP BY ALL),
scores AS (
  SELECT month, rowkey, CASE WHEN regexp_full_match(value, '[0-9]{1,9}') THEN CAST(value AS INTEGER) END AS score FROM ends)
SELECT b.month, a.score AS score_before, b.score AS score_after, count(*) AS row_keys
FROM scores a JOIN scores b ON b.rowkey = a.rowkey AND b.month = a.month + INTERVAL 1 MONTH
GROUP BY ALL
"""

APPLICANT_MASTER_SQL = r"""
WITH named AS (
  SELECT *, replace(trim(individual_identity, ' '), 'x', 'X') AS identity,
         trim(split_part(trim(ocr_birth, ' '), 'T', 1), ' ') AS birth,
         regexp_replace(regexp_replace(individual_card_mobile, '[ -]', '', 'g'), '^\+86', '') AS bare
  FROM applicants),
latest AS (
  SELECT * FROM named WHERE identity <> ''
  QUALIFY row_number() OVER (
    PARTITION BY identity
    ORDER BY apply_time DESC, individual_identity DESC, individual_name DESC NULLS LAST, individual_card_mobile DESC NULLS LAST,
             ocr_birth DESC NULLS LAST) = 1),
typed AS (
  SELECT identity, individual_name AS name,
         CASE WHEN regexp_full_match(birth, '[0-9]{8}') THEN try_cast(birth[1:4] || '-' || birth[5:6] || '-' || birth[7:8] AS DATE)
              WHEN regexp_full_match(birth, '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN try_cast(replace(birth, '/', '-') AS DATE)
         END AS birth_date,
         CASE WHEN regexp_full_match(bare, '[0-9]{11}') THEN bare END AS mobile,
         list_sum(list_transform(range(1, 18), lambda i: coalesce(try_cast(identity[i] AS INTEGER), 0) * (CAST(pow(2, 18 - i) AS INTEGER) % 11))) AS total
  FROM latest)
SELECT identity, name, birth_date, mobile,
       CASE WHEN NOT regexp_full_match(identity, '[0-9]{17}[0-9X]') THEN 'malformed'
            WHEN identity[18] <> '10X98765432'[CAST(total % 11 AS INTEGER) + 1] THEN 'wrong_check'
            WHEN birth_date IS NULL THEN 'no_birth'
            WHEN identity[7:14] <> strftime(birth_date, '%Y%m%d') THEN 'wrong_birth' ELSE 'ok' END AS verdict
FROM typed
"""
