"""Every query with a reference SQL statement matches DuckDB on the shared tables, odd rows included."""

import os

import pytest

import oracle
from shardlearn.operators import profiling, runs, scoring, sharding
from shardlearn.plans import tables as t
from shardlearn.sources import examples, lines

CASES = {
    "validate_examples": examples.VALIDATE_EXAMPLES_SQL,
    "dedupe_examples": examples.DEDUPE_EXAMPLES_SQL,
    "conflicting_examples": examples.CONFLICTING_EXAMPLES_SQL,
    "upsert_examples": examples.UPSERT_EXAMPLES_SQL,
    "example_quality_report": profiling.EXAMPLE_QUALITY_REPORT_SQL,
    "label_balance": profiling.LABEL_BALANCE_SQL,
    "late_arrival_report": profiling.LATE_ARRIVAL_REPORT_SQL,
    "hot_key_detection": profiling.HOT_KEY_DETECTION_SQL,
    "assign_shards": sharding.ASSIGN_SHARDS_SQL,
    "shard_balance_report": sharding.SHARD_BALANCE_REPORT_SQL,
    "score_margin": scoring.SCORE_MARGIN_SQL,
    "predict": scoring.PREDICT_SQL,
    "flag_errors": scoring.FLAG_ERRORS_SQL,
    "confusion_counts": scoring.CONFUSION_COUNTS_SQL,
    "error_rate": scoring.ERROR_RATE_SQL,
    "write_metrics": scoring.WRITE_METRICS_SQL,
    "score_per_key_models": profiling.SCORE_PER_KEY_MODELS_SQL,
    "per_key_error_report": profiling.PER_KEY_ERROR_REPORT_SQL,
    "per_key_learning_curves": profiling.PER_KEY_LEARNING_CURVES_SQL,
    "final_error_report": profiling.FINAL_ERROR_REPORT_SQL,
    "publish_per_key_models": profiling.PUBLISH_PER_KEY_MODELS_SQL,
    "validate_run_configs": runs.VALIDATE_RUN_CONFIGS_SQL,
    "communication_cost": runs.COMMUNICATION_COST_SQL,
    "dedupe_round_metrics": runs.DEDUPE_ROUND_METRICS_SQL,
    "tail_mean_error": runs.TAIL_MEAN_ERROR_SQL,
    "moving_average_error": runs.MOVING_AVERAGE_ERROR_SQL,
    "compare_models": runs.COMPARE_MODELS_SQL,
    "best_validation_round": runs.BEST_VALIDATION_ROUND_SQL,
    "run_progress": runs.RUN_PROGRESS_SQL,
    "check_weight_history": runs.CHECK_WEIGHT_HISTORY_SQL,
    "weights_long_form": runs.WEIGHTS_LONG_FORM_SQL,
    "parse_example_lines": lines.PARSE_EXAMPLE_LINES_SQL,
    "read_example_lines": lines.READ_EXAMPLE_LINES_SQL,
    "load_splits": lines.LOAD_SPLITS_SQL,
    "ingest_example_files": lines.LOAD_SPLITS_SQL,
    "quarantine_bad_lines": lines.QUARANTINE_BAD_LINES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    d = os.path.join(data_dir, folder)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    df = getattr(t, name)(spark, d)
    got = oracle.spark_rows(df)
    want = oracle.sql_rows(oracle.duck(d), CASES[name], df.columns)
    assert oracle.diff(got, want) == ""
