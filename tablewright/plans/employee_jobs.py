"""Employee records from JSON lines: mean salary and fingerprints in SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.averages import register_long_average
from tablewright.functions.digest import register_md5
from tablewright.sources.json_lines import read_json_lines


EMPLOYEE_FIELDS = ["id", "name", "salary", "dept", "age"]
#: Age bands of the scorecard, both ends included.
AGE_BANDS = [("18-22", 18, 22), ("23-34", 23, 34), ("35-40", 35, 40), ("41-60", 41, 60), ("61+", 61, None)]


def whole_number(col: Column) -> Column:
    """A 64-bit integer from a JSON number or a string holding an integer."""
    text = col.cast("string")
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))


def employee_records(records: DataFrame) -> DataFrame:
    """``id, name, salary, dept, age`` of each record; missing fields are null."""
    def field(name: str) -> Column:
        return F.col(name) if name in records.columns else F.lit(None)

    return records.select(
        whole_number(field("id")).alias("id"),
        field("name").cast("string").alias("name"),
        whole_number(field("salary")).alias("salary"),
        field("dept").cast("string").alias("dept"),
        whole_number(field("age")).alias("age"),
    )


def read_employees(spark: SparkSession, path: str) -> DataFrame:
    return employee_records(read_json_lines(spark, path, EMPLOYEE_FIELDS))


def average_salary(spark: SparkSession, path: str, by_dept: bool = False) -> DataFrame:
    """Mean salary through the SQL average (overall, or per department)."""
    finish, _ = register_long_average(spark)
    employees = read_employees(spark, path)
    mean = f"{finish}(sum(salary), count(salary)) AS avg_salary"
    if by_dept:
        return spark.sql(f"SELECT dept, {mean} FROM {{employees}} GROUP BY dept", employees=employees)
    return spark.sql(f"SELECT {mean} FROM {{employees}}", employees=employees)


def age_band(age: Column) -> Column:
    """The scorecard's band of an age; ``other`` for an age under 18 or none."""
    bands = [
        F.when(age >= low if high is None else age.between(low, high), F.lit(name))
        for name, low, high in AGE_BANDS
    ]
    return F.coalesce(*bands, F.lit("other"))


def average_salary_by_age_band(spark: SparkSession, path: str) -> DataFrame:
    """Mean salary per age band through the SQL average; NaN where no salary is known."""
    finish, _ = register_long_average(spark)
    employees = read_employees(spark, path).withColumn("age_band", age_band(F.col("age")))
    return spark.sql(
        f"SELECT age_band, {finish}(sum(salary), count(salary)) AS avg_salary "
        "FROM {employees} GROUP BY age_band",
        employees=employees,
    )


def employee_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """MD5 of each employee's name followed by the id, through a SQL function."""
    name = register_md5(spark)
    return spark.sql(
        f"SELECT id, name, {name}(concat(name, CAST(id AS STRING))) AS md5value FROM {{employees}}",
        employees=read_employees(spark, path),
    )


_RECORDS_SQL = """
WITH lines AS (
  SELECT value FROM people_json
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), fields AS (
  SELECT json_extract(CASE WHEN json_valid(value) THEN value END, '$.salary') AS s,
         json_extract(CASE WHEN json_valid(value) THEN value END, '$.id') AS i,
         json_extract(CASE WHEN json_valid(value) THEN value END, '$.age') AS a,
         json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.name') AS name,
         json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.dept') AS dept
  FROM lines
), employees AS (
  SELECT CASE WHEN regexp_full_match(json_extract_string(i, '$'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(i, '$') AS BIGINT) END AS id,
         name, dept,
         CASE WHEN json_type(s) IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                   AND regexp_full_match(json_extract_string(s, '$'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(s, '$') AS BIGINT) END AS salary,
         CASE WHEN json_type(a) IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                   AND regexp_full_match(json_extract_string(a, '$'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(a, '$') AS BIGINT) END AS age
  FROM fields
)
"""
_MEAN_SQL = ("CASE WHEN count(salary) = 0 THEN CAST('NaN' AS DOUBLE) "
             "ELSE CAST(sum(salary) AS DOUBLE) / count(salary) END AS avg_salary")

# Reference SQL (DuckDB dialect) over the table of JSON lines.
AVERAGE_SALARY_SQL = _RECORDS_SQL + f"SELECT {_MEAN_SQL} FROM employees"
AVERAGE_BY_DEPT_SQL = _RECORDS_SQL + f"SELECT dept, {_MEAN_SQL} FROM employees GROUP BY dept"
AVERAGE_BY_AGE_BAND_SQL = _RECORDS_SQL + f"""
SELECT CASE WHEN age BETWEEN 18 AND 22 THEN '18-22' WHEN age BETWEEN 23 AND 34 THEN '23-34'
            WHEN age BETWEEN 35 AND 40 THEN '35-40' WHEN age BETWEEN 41 AND 60 THEN '41-60'
            WHEN age >= 61 THEN '61+' ELSE 'other' END AS age_band, {_MEAN_SQL}
FROM employees GROUP BY 1
"""
FINGERPRINTS_SQL = _RECORDS_SQL + (
    "SELECT id, name, md5(name || CAST(id AS VARCHAR)) AS md5value FROM employees"
)
