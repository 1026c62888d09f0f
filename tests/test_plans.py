"""Physical plan properties: JVM-only scoring, pruned scans, a single shuffle of the lines."""

import os

from pyspark.sql import functions as F

from shardlearn.operators.training import ShardedTrainingSet
from shardlearn.plans import tables as t


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plans_hold_no_python(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    for name in ("score_margin", "predict", "flag_errors", "confusion_counts", "error_rate", "per_key_error_report"):
        plan = _plan(getattr(t, name)(spark, d))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_scans_read_only_needed_columns(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    plan = _plan(t.error_rate(spark, d))
    schema = [line for line in plan.splitlines() if "examples.parquet" in line][0]
    assert "group_key" not in schema and "observed_at" not in schema
    assert "features" in schema and "label" in schema


def test_lines_are_shuffled_once(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(t.load_splits(spark, d))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    line_shuffles = [ln for ln in plan.splitlines()
                     if "Exchange hashpartitioning(split" in ln and "file_path" in ln and "ReusedExchange" not in ln]
    assert len(line_shuffles) == 1
    assert "ReusedExchange" in plan


def test_rounds_read_the_cached_layout_without_a_shuffle(spark, data_dir):
    rows = spark.createDataFrame([(i, [1.0, float(i % 5)], 1.0 if i % 3 else -1.0) for i in range(200)],
                                 "row_id long, features array<double>, label double")
    with ShardedTrainingSet.prepare(rows, 4, width=2) as ts:
        ts.run(2)
        lineage = ts.chunks.map(len).toDebugString().decode()
    assert "CachedPartitions: 4" in lineage
    assert "Shuffle" not in lineage.split("CachedPartitions: 4")[0]
