"""Resuming stopped runs and rewriting a run's metrics."""

import os

from pyspark.sql import functions as F

from shardlearn.operators.runs import run_progress, stored_weights
from shardlearn.operators.training import ShardedTrainingSet
from shardlearn.plans.resume import resume_run
from shardlearn.session import read_table
from shardlearn.sources.examples import valid_current_examples
from shardlearn.sources.sinks import write_run_metrics


def test_resume_continues_from_the_stored_round(spark, data_dir, scratch):
    d = os.path.join(data_dir, "sf0.01")
    prog = run_progress(read_table(spark, d, "runs"), read_table(spark, d, "run_configs"),
                        read_table(spark, d, "weight_history"), read_table(spark, d, "round_metrics"))
    row = prog.where("resumable").orderBy("run_id").first()
    run_id = row["run_id"]
    first = resume_run(spark, d, run_id, os.path.join(scratch, "a"))
    again = resume_run(spark, d, run_id, os.path.join(scratch, "b"))
    a = sorted((r["round"], list(r["weights"])) for r in first.collect())
    assert a == sorted((r["round"], list(r["weights"])) for r in again.collect())
    assert [r for r, _ in a] == list(range(row["last_round"] + 1, row["rounds_planned"]))

    run = read_table(spark, d, "runs").where(F.col("run_id") == run_id).first()
    cfg = read_table(spark, d, "run_configs").where(F.col("config_id") == run["config_id"]).first()
    _, start = stored_weights(read_table(spark, d, "weight_history"), run_id)
    train = valid_current_examples(read_table(spark, d, "examples")).where(F.col("split") == "train")
    if run["group_key"] is not None:
        train = train.where(F.col("group_key") == run["group_key"])
    with ShardedTrainingSet.prepare(train.select("row_id", "features", "label"), cfg["num_shards"]) as ts:
        want = ts.run(len(a), cfg["local_epochs"], start=start)
    assert [w for _, w in a] == want
    logged = spark.read.parquet(os.path.join(scratch, "a", "round_metrics"))
    assert logged.select("round").distinct().count() == len(a)


def test_rewriting_a_run_replaces_only_its_rows(spark, scratch):
    path = os.path.join(scratch, "metrics")
    curve = spark.createDataFrame([(0, "train", 10, 3, 30.0), (1, "train", 10, 2, 20.0)],
                                  "round int, split string, n long, mistakes long, error_pct double")
    write_run_metrics(curve, 1, path)
    write_run_metrics(curve, 2, path)
    out = write_run_metrics(curve.where("round = 0"), 1, path)
    counts = {r["run_id"]: r["count"] for r in out.groupBy("run_id").count().collect()}
    assert counts == {1: 1, 2: 2}
