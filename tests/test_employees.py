"""Employee JSON lines: inference, broken lines, salary parsing, SQL functions."""

from __future__ import annotations

import hashlib
import math

from tablewright.plans import employee_jobs

# Made-up employee records, including deliberately broken and mixed-type lines.
LINES = [
    '{"id": 1, "name": "Odile", "age": 22, "salary": 3100}',
    '{"salary": "4600", "name": "Pavel", "id": 2, "dept": "ops", "age": "23"}',
    '{"id": 3, "name": "Quinn", "salary": 3500.5, "dept": "ops"}',
    '{"id": 4, "name": "Rosa", "salary": null, "dept": null, "age": 70}',
    '{"id": 5, "name": "Sven", "salary": "n/a"}',
    '{"id": 6, "name": "Tara", "salary": 4000',
    "",
    '{"id": 1, "name": "Odile", "age": 22, "salary": 3100}',
    '{"id": 7, "name": "\\u6d69", "salary": 500000000, "dept": "ops"}',
]
# None of these is one JSON object and nothing else.
NO_RECORDS = [
    '{"id": 8, "salary": 1}{"id": 9, "salary": 1}',
    '{"id": 8, "salary": 1} junk}',
    "{'id': 8, 'salary': 1}",
    '[{"id": 8, "salary": 1}, {"id": 9, "salary": 1}]',
    "null",
    "12",
]


def write(tmp_path):
    path = tmp_path / "people.json"
    path.write_text("\n".join(LINES) + "\n", encoding="utf-8")
    return str(path)


def test_average_and_groups(spark, tmp_path):
    path = write(tmp_path)
    overall = employee_jobs.average_salary(spark, path).first().avg_salary
    assert overall == (3100 + 4600 + 3100 + 500000000) / 4
    by_dept = {r.dept: r.avg_salary for r in employee_jobs.average_salary(spark, path, by_dept=True).collect()}
    assert by_dept["ops"] == (4600 + 500000000) / 2
    assert by_dept[None] == 3100.0


def test_nan_when_no_salaries(spark, tmp_path):
    path = tmp_path / "none.json"
    path.write_text('{"id": 1, "name": "a"}\n{"id": 2, "name": "b", "salary": null}\n', encoding="utf-8")
    assert math.isnan(employee_jobs.average_salary(spark, str(path)).first().avg_salary)


def test_fingerprints(spark, tmp_path):
    rows = employee_jobs.employee_fingerprints(spark, write(tmp_path)).collect()
    assert len(rows) == 7
    got = {(r.id, r.name): r.md5value for r in rows}
    assert got[(1, "Odile")] == hashlib.md5(b"Odile1").hexdigest()
    assert got[(7, "浩")] is not None


def test_only_single_objects_are_records(spark, tmp_path):
    path = tmp_path / "mixed.json"
    # Another case of a key is another field.
    lines = [*NO_RECORDS, '{"id": 1, "salary": 10}', '{"ID": 2, "Salary": 99}']
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = employee_jobs.read_employees(spark, str(path)).collect()
    assert sorted(((r.id, r.salary) for r in rows), key=repr) == [(1, 10), (None, None)]
    assert employee_jobs.average_salary(spark, str(path)).first().avg_salary == 10


def test_file_without_records(spark, tmp_path):
    path = tmp_path / "none.json"
    path.write_text("\n".join(NO_RECORDS), encoding="utf-8")
    assert employee_jobs.read_employees(spark, str(path)).count() == 0
    assert math.isnan(employee_jobs.average_salary(spark, str(path)).first().avg_salary)


def test_average_by_age_band(spark, tmp_path):
    rows = employee_jobs.average_salary_by_age_band(spark, write(tmp_path)).collect()
    got = {r.age_band: r.avg_salary for r in rows}
    assert math.isnan(got.pop("61+"))
    assert got == {"18-22": 3100, "23-34": 4600, "other": 500000000}
