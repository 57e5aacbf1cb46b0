"""Physical plans: no Python on hot paths, pushed filters, pruned scans, group limits."""

from __future__ import annotations

import pytest

from tablewright.plans import cell_jobs, run_jobs, scorecard_jobs, word_jobs
from tablewright.streaming import word_streams

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "AggregateInPandas", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    scorecard_jobs.scorecard_scores, scorecard_jobs.applicant_rejects, scorecard_jobs.scorecard_banded_job,
    scorecard_jobs.latest_applicant_per_identity, scorecard_jobs.udf_md5_or_empty,
    cell_jobs.cells_current_view, cell_jobs.cells_column_scan, cell_jobs.token_rejects,
    run_jobs.latest_run_per_name, word_jobs.approx_vocab_size, word_jobs.udtf_word_tokens,
    
])
def test_no_python_evaluation(spark, sf_small, query):
    text = plan(query(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES), text


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = plan(scorecard_jobs.udf_md5_or_empty(spark, sf_small))
    assert "ReadSchema: struct<individual_identity:string,individual_card_mobile:string>" in text


def test_family_filter_reaches_the_scan(spark, sf_small):
    text = plan(cell_jobs.cells_column_scan(spark, sf_small))
    assert "EqualTo(family,cf)" in text


def test_top_words_limit_before_shuffle(spark):
    # The ranking that every micro-batch of the top-words stream stores.
    counts = spark.createDataFrame([], f"{word_streams.INTERVAL_WORDS}, count long")
    text = plan(word_streams.top_words(counts.repartition(4), 10))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_aggregates_combine_map_side(spark, sf_small):
    text = plan(scorecard_jobs.score_total_histogram(spark, sf_small))
    assert "partial_count" in text
