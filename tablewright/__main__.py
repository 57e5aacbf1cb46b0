"""Run one job over a folder of Parquet tables and write its result.

    python -m tablewright JOB TABLES_DIR OUTPUT [--format parquet]
    python -m tablewright --list

The result is written to OUTPUT (overwritten).  Jobs that keep tables of
their own (cells, score partitions, stream sinks and checkpoints) write them
under the folder named by ``spark.checkpoint.dir``, else under the warehouse.
"""

from __future__ import annotations

import argparse
import sys

from tablewright.plans import (
    cell_jobs,
    rule_jobs,
    run_jobs,
    scorecard_jobs,
    stream_jobs,
    topic_jobs,
    user_jobs,
    word_jobs,
)

JOBS = {
    "scorecard_scores": scorecard_jobs.scorecard_scores,
    "scorecard_job": scorecard_jobs.scorecard_job,
    "applicant_rejects": scorecard_jobs.applicant_rejects,
    "applicant_reject_summary": scorecard_jobs.applicant_reject_summary,
    "scorecard_banded_job": scorecard_jobs.scorecard_banded_job,
    "score_total_histogram": scorecard_jobs.score_total_histogram,
    "latest_applicant_per_identity": scorecard_jobs.latest_applicant_per_identity,
    "score_applicants_to_partition": scorecard_jobs.score_applicants_to_partition,
    "score_export_job": scorecard_jobs.score_export_job,
    "udf_md5_or_empty": scorecard_jobs.udf_md5_or_empty,
    "scorecard_stability_job": scorecard_jobs.scorecard_stability_job,
    "score_history_job": scorecard_jobs.score_history_job,
    "score_cells_audit_job": scorecard_jobs.score_cells_audit_job,
    "cells_current_view": cell_jobs.cells_current_view,
    "cells_column_scan": cell_jobs.cells_column_scan,
    "cells_delete": cell_jobs.cells_delete,
    "cells_create_table": cell_jobs.cells_create_table,
    "cells_put_delete_roundtrip": cell_jobs.cells_put_delete_roundtrip,
    "rows_to_cells": cell_jobs.rows_to_cells,
    "token_load_job": cell_jobs.token_load_job,
    "token_rejects": cell_jobs.token_rejects,
    "latest_run_per_name": run_jobs.latest_run_per_name,
    "text_word_count_job": word_jobs.text_word_count_job,
    "word_count_ranked": word_jobs.word_count_ranked,
    "approx_vocab_size": word_jobs.approx_vocab_size,
    "udtf_word_tokens": word_jobs.udtf_word_tokens,
    "topic_dump_job": topic_jobs.topic_dump_job,
    "json_strings_scan": topic_jobs.json_strings_scan,
    "message_publish_job": topic_jobs.message_publish_job,
    "socket_word_count_stream": stream_jobs.socket_word_count_stream,
    "stream_vocab_size": stream_jobs.stream_vocab_size,
    "topic_top_words_stream": stream_jobs.topic_top_words_stream,
    "stream_offset_ranges": stream_jobs.stream_offset_ranges,
    "running_word_hash_stream": stream_jobs.running_word_hash_stream,
    "topic_ingest_stream": stream_jobs.topic_ingest_stream,
    "daily_actions_stream": stream_jobs.daily_actions_stream,
    "applicant_master_job": scorecard_jobs.applicant_master_job,
    "score_migration_job": scorecard_jobs.score_migration_job,
    "user_daily_profile_job": user_jobs.user_daily_profile_job,
    "repayment_vintage_job": user_jobs.repayment_vintage_job,
    "rule_request_rejects": rule_jobs.rule_request_rejects,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablewright", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir or not args.output:
        parser.error("give a known JOB, TABLES_DIR and OUTPUT (see --list)")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tablewright-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables_dir).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
