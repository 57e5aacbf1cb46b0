"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

from tablewright.__main__ import JOBS, main


def test_list_names_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS) and "scorecard_scores" in listed


def test_runs_a_job(spark, sf_small, tmp_path):
    out = str(tmp_path / "hist")
    assert main(["score_total_histogram", sf_small, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["sum_grade", "applicants"]
    assert written.count() > 0
