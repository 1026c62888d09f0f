"""Resume a stopped training run from its last stored round."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.vectors import DEFAULT_WIDTH
from shardlearn.operators.runs import stored_weights, validate_run_configs
from shardlearn.operators.scoring import error_curve
from shardlearn.operators.training import ShardedTrainingSet, train_schedule
from shardlearn.session import read_table
from shardlearn.sources.examples import valid_current_examples
from shardlearn.sources.roundlog import RoundLog


def train_durably(train_rows: DataFrame, log_path: str, num_shards: int = 4, rounds: int = 1000,
                  local_epochs: int = 1, order_col: str = "row_id", width: int = DEFAULT_WIDTH,
                  before_store: Callable[[int], None] | None = None) -> DataFrame:
    """Train a schedule whose every round is stored in ``log_path`` before the next one begins.

    If the program stops, calling this again goes on from the last stored round
    with the same result as a run that never stopped.  A finished run is only
    read.  ``before_store`` is called with the number of each round that is
    trained but not stored yet.  Returns ``round, weights, start_no``, where
    start_no tells which start of the run has trained the round.
    """
    log = RoundLog(train_rows.sparkSession, log_path)
    stored = log.rounds().orderBy(F.desc("round")).first()
    done = stored["round"] + 1 if stored else 0
    if done < rounds:
        start_no = log.begin()
        with ShardedTrainingSet.prepare(train_rows, num_shards, width, order_col) as training_set:
            left = training_set.rounds(rounds - done, local_epochs, start=list(stored["weights"]) if stored else None)
            for number, weights in enumerate(left, done):
                if before_store:
                    before_store(number)
                log.store(number, weights, start_no)
    return log.rounds()


def resume_run(spark: SparkSession, tables_dir: str, run_id: int, out_dir: str) -> DataFrame:
    """Train rounds L+1..R-1 of a stopped run from its stored round L, as if it had never stopped.

    Writes the new rounds (weight history), their error counts (round
    metrics) and the run's new status below ``out_dir``; returns the new
    rounds.  The new rounds depend only on the stored state, so resuming
    twice from the same state gives the same rows.
    """
    runs = read_table(spark, tables_dir, "runs")
    run = runs.where(F.col("run_id") == F.lit(run_id)).collect()
    if not run:
        raise ValueError(f"unknown run {run_id}")
    run = run[0]
    cfg = validate_run_configs(read_table(spark, tables_dir, "run_configs")).where(
        F.col("config_id") == F.lit(run["config_id"])).collect()
    raw = read_table(spark, tables_dir, "run_configs").where(F.col("config_id") == F.lit(run["config_id"])).collect()
    if not cfg or not cfg[0]["valid"]:
        raise ValueError(f"run {run_id} has no valid schedule")
    c, r = cfg[0], raw[0]
    history = read_table(spark, tables_dir, "weight_history")
    last, start = stored_weights(history, run_id)
    rounds = c["rounds"] - 1 - last
    if run["status"] != "stopped" or rounds <= 0:
        raise ValueError(f"run {run_id} cannot be resumed")
    valid = valid_current_examples(read_table(spark, tables_dir, "examples"))
    if run["group_key"] is not None:
        valid = valid.where(F.col("group_key") == F.lit(run["group_key"]))
    train = valid.where(F.col("split") == "train").select("row_id", "features", "label")
    new = train_schedule(train, r["num_shards"], rounds, r["local_epochs"], c["learning_rate"], c["init_weight"],
                         width=r["feature_width"], start=start, first_round=last + 1)
    new.write.mode("overwrite").parquet(f"{out_dir}/new_rounds")
    new = spark.read.parquet(f"{out_dir}/new_rounds")
    stamp = F.current_timestamp()
    new.select(F.lit(run_id).cast("bigint").alias("run_id"), "round", "weights", stamp.alias("written_at")).write.mode(
        "append").parquet(f"{out_dir}/weight_history")
    error_curve(valid, new, r["feature_width"]).select(
        F.lit(run_id).cast("bigint").alias("run_id"), "round", "split", "n", "mistakes", "error_pct",
        stamp.alias("logged_at")).write.mode("append").parquet(f"{out_dir}/round_metrics")
    spark.createDataFrame([(run_id, "finished")], "run_id bigint, status string").withColumn(
        "ended_at", stamp).write.mode("append").parquet(f"{out_dir}/run_status")
    return new
