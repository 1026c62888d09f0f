"""Jobs over a folder of tables, one function per job: ``job(spark, tables_dir)``.

The folder holds ``<name>.parquet`` for the tables ``examples``,
``example_lines``, ``run_configs``, ``runs``, ``weight_history`` and
``round_metrics``.  Each function reads what it needs, applies the library
operators with their documented defaults and returns a DataFrame.  Jobs that
write tables write them below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.functions.vectors import DEFAULT_INIT_WEIGHT, DEFAULT_LEARNING_RATE, DEFAULT_WIDTH
from shardlearn.operators import profiling, runs as runops, scoring, training
from shardlearn.operators.sharding import assign_shards as _assign, shard_balance, shard_layout
from shardlearn.plans import jobs, refresh
from shardlearn.plans.resume import train_durably
from shardlearn.session import checkpoint_root, read_table, work_path
from shardlearn.sources import examples as ex
from shardlearn.sources import lines as ln
from shardlearn.sources.upsert import upsert_in_two_loads, utc_timestamp

DEFAULT_SHARDS = 4
DEFAULT_EPOCHS = 1000


def _examples(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "examples")


def _valid(spark: SparkSession, d: str, columns: tuple = ("split",)) -> DataFrame:
    """Valid current examples carrying only row_id, loaded_at, features, label and ``columns``."""
    return ex.valid_current_examples(_examples(spark, d), columns=list(columns))


def _train(spark: SparkSession, d: str) -> DataFrame:
    return _valid(spark, d).where(F.col("split") == "train").select("row_id", "features", "label")


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "example_lines")


# -- examples -----------------------------------------------------------------------------------------


def validate_examples(spark: SparkSession, d: str) -> DataFrame:
    """First failed validity rule of every examples row."""
    return ex.validate_examples(_examples(spark, d))


def dedupe_examples(spark: SparkSession, d: str) -> DataFrame:
    """One current version per row_id with version and copy counts."""
    return ex.dedupe_examples(_examples(spark, d))


def conflicting_examples(spark: SparkSession, d: str) -> DataFrame:
    """Row_ids loaded in two or more versions, old and new label side by side."""
    return ex.conflicting_examples(_examples(spark, d))


UPSERT_CUTOFF = "2026-04-01 00:00:00"


def upsert_examples(spark: SparkSession, d: str) -> DataFrame:
    """Curate examples loaded before a cutoff, then merge the later loads into them."""
    return upsert_in_two_loads(_examples(spark, d), UPSERT_CUTOFF, work_path(spark, "curated_examples", unique=True))


def example_quality_report(spark: SparkSession, d: str) -> DataFrame:
    """Usable and unusable current examples per split and reason, with copy counts."""
    return profiling.example_quality_report(_examples(spark, d))


def label_balance(spark: SparkSession, d: str) -> DataFrame:
    """Positive and negative labels per split among usable examples."""
    return profiling.label_balance(_valid(spark, d))


def late_arrival_report(spark: SparkSession, d: str) -> DataFrame:
    """Versions loaded more than two days after observation, per observation day."""
    return profiling.late_arrival_report(_examples(spark, d))


def feature_profile(spark: SparkSession, d: str) -> DataFrame:
    """Exact count, mean, spread and range of every feature per split."""
    return profiling.feature_profile(_valid(spark, d))


def approx_feature_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate quartiles of every feature per split."""
    return profiling.approx_feature_quantiles(_valid(spark, d))


def hot_key_detection(spark: SparkSession, d: str) -> DataFrame:
    """Group keys holding at least 5% of the current examples."""
    return profiling.hot_keys(ex.current_examples(_examples(spark, d), ["group_key"]), 0.05)


# -- sharding and training -------------------------------------------------------------------------------


def assign_shards(spark: SparkSession, d: str) -> DataFrame:
    """Contiguous balanced shards of the usable training rows by row_id."""
    return _assign(_train(spark, d), DEFAULT_SHARDS).select("row_id", "pos", "shard")


def shard_balance_report(spark: SparkSession, d: str) -> DataFrame:
    """Size and row_id range per shard."""
    return shard_balance(_assign(_train(spark, d), DEFAULT_SHARDS), DEFAULT_SHARDS)


def restartable_training_job(spark: SparkSession, d: str, num_shards: int = DEFAULT_SHARDS,
                             rounds: int = DEFAULT_EPOCHS, stop_after: int = 400) -> DataFrame:
    """Train a run that breaks off after some rounds and is then started again; both store their rounds."""
    class Stopped(RuntimeError):
        pass

    def stop(number: int) -> None:
        if number == stop_after:
            raise Stopped

    log = work_path(spark, "durable_run", unique=True)
    try:
        train_durably(_train(spark, d), log, num_shards, rounds, before_store=stop)
    except Stopped:
        pass
    return train_durably(_train(spark, d), log, num_shards, rounds)


def refresh_per_key_models(spark: SparkSession, d: str, cutoff: str = "2026-06-30 00:00:00",
                           epochs: int = DEFAULT_EPOCHS) -> DataFrame:
    """Publish per-key models from the rows loaded before a UTC time, then bring them up to date with the rest."""
    examples = _examples(spark, d)
    path = work_path(spark, "refreshed_models", unique=True)
    before = refresh.refresh_models(examples.where(F.col("loaded_at") < utc_timestamp(cutoff)), None, f"{path}/before", epochs)
    return refresh.refresh_models(examples, before, f"{path}/now", epochs).select(
        "group_key", "n_rows", "retrained", "weights")


def cache_shards(spark: SparkSession, d: str) -> DataFrame:
    """The sharded training rows laid out by shard and row order.

    Training keeps this layout in memory for all its rounds and releases it
    at the end (``ShardedTrainingSet``).  Returned here to a caller, it is not
    persisted, so nothing stays cached in the caller's session; the rows are
    the same either way.
    """
    laid = shard_layout(_assign(_train(spark, d), DEFAULT_SHARDS), DEFAULT_SHARDS, cache=False)
    return laid.select("row_id", "shard", "features", "label")


def _local(spark: SparkSession, d: str, epochs: int) -> DataFrame:
    with training.ShardedTrainingSet.prepare(_train(spark, d), DEFAULT_SHARDS) as ts:
        local = ts.local_weights([DEFAULT_INIT_WEIGHT] * DEFAULT_WIDTH, epochs, DEFAULT_LEARNING_RATE)
    return training.local_weights_frame(spark, local)


def local_pass(spark: SparkSession, d: str) -> DataFrame:
    """One ordered pass per shard from the shared start weights."""
    return _local(spark, d, 1)


def local_train(spark: SparkSession, d: str) -> DataFrame:
    """Two passes per shard with no communication."""
    return _local(spark, d, 2)


def average_weights(spark: SparkSession, d: str) -> DataFrame:
    """The unweighted mean of the shard models of one local pass."""
    return training.average_weights(_local(spark, d, 1), DEFAULT_SHARDS)


def train_serial(spark: SparkSession, d: str) -> DataFrame:
    """One unaveraged model over all usable training rows, 1000 epochs."""
    return training.train_serial(_train(spark, d), DEFAULT_EPOCHS)


def train_iterative(spark: SparkSession, d: str) -> DataFrame:
    """Four shards averaged after every epoch, 1000 rounds."""
    return training.train_iterative(_train(spark, d), DEFAULT_SHARDS, DEFAULT_EPOCHS)


def train_one_shot(spark: SparkSession, d: str) -> DataFrame:
    """Four shards train 1000 epochs alone and are averaged once."""
    return training.train_one_shot(_train(spark, d), DEFAULT_SHARDS, DEFAULT_EPOCHS)


def train_periodic(spark: SparkSession, d: str) -> DataFrame:
    """Four shards averaged every 5 epochs within 1000 epochs."""
    return training.train_periodic(_train(spark, d), DEFAULT_SHARDS, 5, DEFAULT_EPOCHS)


def train_per_key(spark: SparkSession, d: str) -> DataFrame:
    """One exact serial model per group_key, 1000 epochs, all keys in parallel."""
    rows = _valid(spark, d, ("split", "group_key")).where(F.col("split") == "train").select(
        "group_key", "row_id", "features", "label")
    return training.train_per_key(rows, "group_key", DEFAULT_EPOCHS)


# -- scoring with stored models --------------------------------------------------------------------------


def default_run_id(spark: SparkSession, d: str) -> int:
    """The run scored by default: the lowest finished whole-data run with stored rounds, else any run with rounds."""
    hist_runs = read_table(spark, d, "weight_history").select("run_id").distinct()
    cand = read_table(spark, d, "runs").join(hist_runs, "run_id").select(
        "run_id", ((F.col("status") == "finished") & F.col("group_key").isNull()).alias("pref"))
    row = cand.orderBy(F.col("pref").desc(), "run_id").limit(1).collect()
    if not row:
        raise ValueError("no run has stored rounds")
    return int(row[0]["run_id"])


def _stored(spark: SparkSession, d: str) -> tuple[int, int, list]:
    run_id = default_run_id(spark, d)
    rnd, w = runops.stored_weights(read_table(spark, d, "weight_history"), run_id)
    return run_id, rnd, w


def score_margin(spark: SparkSession, d: str) -> DataFrame:
    """Margin of every usable example under the default run's latest stored weights."""
    _, _, w = _stored(spark, d)
    return scoring.score_margin(_valid(spark, d), w).select("row_id", "split", "margin")


def predict(spark: SparkSession, d: str) -> DataFrame:
    """Prediction of every usable example under the default run's latest weights."""
    _, _, w = _stored(spark, d)
    return scoring.predict(_valid(spark, d), w).select("row_id", "split", "margin", "prediction")


def flag_errors(spark: SparkSession, d: str) -> DataFrame:
    """Right or wrong, per usable example, under the default run's latest weights."""
    _, _, w = _stored(spark, d)
    return scoring.flag_errors(_valid(spark, d), w).select("row_id", "split", "label", "margin", "prediction",
                                                           "error")


def confusion_counts(spark: SparkSession, d: str) -> DataFrame:
    """True and false positives and negatives per split under the default run's latest weights."""
    _, _, w = _stored(spark, d)
    return scoring.confusion_counts(scoring.flag_errors(_valid(spark, d), w))


def approx_margin_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate margin quantiles per split under the default run's latest weights."""
    _, _, w = _stored(spark, d)
    return profiling.approx_margin_quantiles(scoring.score_margin(_valid(spark, d), w))


def _run_history(spark: SparkSession, d: str, run_id: int) -> DataFrame:
    h = read_table(spark, d, "weight_history").where(F.col("run_id") == F.lit(run_id))
    return h.groupBy("round").agg(F.first("weights").alias("weights"))


def error_rate(spark: SparkSession, d: str) -> DataFrame:
    """The default run's learning curve over every stored round and split."""
    run_id = default_run_id(spark, d)
    return scoring.error_curve(_valid(spark, d), _run_history(spark, d, run_id))


def write_metrics(spark: SparkSession, d: str) -> DataFrame:
    """Store the default run's learning curve in a metrics table partitioned by run."""
    from shardlearn.sources.sinks import write_run_metrics

    run_id = default_run_id(spark, d)
    curve = scoring.error_curve(_valid(spark, d), _run_history(spark, d, run_id))
    path = work_path(spark, "metrics", unique=True)
    return write_run_metrics(curve, run_id, path).where(F.col("run_id") == F.lit(run_id))


def score_per_key_models(spark: SparkSession, d: str) -> DataFrame:
    """Every usable example scored by the latest finished model of its own group_key."""
    models = runops.latest_finished_per_key(read_table(spark, d, "runs"), read_table(spark, d, "weight_history"))
    return profiling.score_with_key_models(_valid(spark, d, ("split", "group_key")), models)


def per_key_error_report(spark: SparkSession, d: str) -> DataFrame:
    """Error of each key's own latest model per split."""
    models = runops.latest_finished_per_key(read_table(spark, d, "runs"), read_table(spark, d, "weight_history"))
    return profiling.per_key_errors(_valid(spark, d, ("split", "group_key")), models)


def per_key_learning_curves(spark: SparkSession, d: str) -> DataFrame:
    """Learning curve of every finished per-key run on its own key's examples."""
    return profiling.per_key_learning_curves(
        _valid(spark, d, ("split", "group_key")), read_table(spark, d, "runs"), read_table(spark, d, "weight_history"))


def final_error_report(spark: SparkSession, d: str) -> DataFrame:
    """Final error of every finished run per split; per-key runs scored on their own key only."""
    return profiling.final_error_report(
        _valid(spark, d, ("split", "group_key")), read_table(spark, d, "runs"), read_table(spark, d, "weight_history"))


def publish_per_key_models(spark: SparkSession, d: str) -> DataFrame:
    """Write one current model per group key for serving, replacing the previous table."""
    models = runops.latest_finished_per_key(read_table(spark, d, "runs"), read_table(spark, d, "weight_history"))
    path = work_path(spark, "per_key_models", unique=True)
    models.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def resume_stopped_run(spark: SparkSession, d: str) -> DataFrame:
    """Finish the first resumable stopped run from its last stored round."""
    from shardlearn.plans.resume import resume_run

    progress = runops.run_progress(read_table(spark, d, "runs"), read_table(spark, d, "run_configs"),
                                   read_table(spark, d, "weight_history"), read_table(spark, d, "round_metrics"))
    row = progress.where("resumable").orderBy("run_id").limit(1).collect()
    if not row:
        raise ValueError("no run can be resumed")
    return resume_run(spark, d, int(row[0]["run_id"]), work_path(spark, "resume", unique=True))


# -- run records ------------------------------------------------------------------------------------------


def validate_run_configs(spark: SparkSession, d: str) -> DataFrame:
    """Each schedule's first problem, derived rounds and filled defaults."""
    return runops.validate_run_configs(read_table(spark, d, "run_configs"))


def communication_cost(spark: SparkSession, d: str) -> DataFrame:
    """Rounds and vectors exchanged by each valid schedule."""
    return runops.communication_cost(read_table(spark, d, "run_configs"))


def dedupe_round_metrics(spark: SparkSession, d: str) -> DataFrame:
    """One current metrics row per run, round and split."""
    return runops.dedupe_round_metrics(read_table(spark, d, "round_metrics"))


def tail_mean_error(spark: SparkSession, d: str) -> DataFrame:
    """Mean error over each run's last N rounds per split."""
    return runops.tail_mean_error(read_table(spark, d, "round_metrics"), read_table(spark, d, "runs"),
                                  read_table(spark, d, "run_configs"))


def moving_average_error(spark: SparkSession, d: str) -> DataFrame:
    """Ten-round trailing moving average of each run's error per split."""
    return runops.moving_average_error(read_table(spark, d, "round_metrics"), 10)


def compare_models(spark: SparkSession, d: str) -> DataFrame:
    """Finished whole-data runs ranked by tail error per split."""
    return runops.compare_models(read_table(spark, d, "round_metrics"), read_table(spark, d, "runs"),
                                 read_table(spark, d, "run_configs"))


def best_validation_round(spark: SparkSession, d: str) -> DataFrame:
    """Each run's round with the lowest validation error."""
    return runops.best_validation_round(read_table(spark, d, "round_metrics"))


def run_progress(spark: SparkSession, d: str) -> DataFrame:
    """Planned, stored and logged rounds per run, and whether it can resume."""
    return runops.run_progress(read_table(spark, d, "runs"), read_table(spark, d, "run_configs"),
                               read_table(spark, d, "weight_history"), read_table(spark, d, "round_metrics"))


def check_weight_history(spark: SparkSession, d: str) -> DataFrame:
    """Gaps, repeats and bad vectors in each run's weight history."""
    return runops.check_weight_history(read_table(spark, d, "weight_history"), read_table(spark, d, "runs"))


def weights_long_form(spark: SparkSession, d: str) -> DataFrame:
    """Stored weights as one row per run, round and dimension."""
    return runops.weights_long_form(read_table(spark, d, "weight_history"))


# -- delivered example files ------------------------------------------------------------------------------


def parse_example_lines(spark: SparkSession, d: str) -> DataFrame:
    """Typed features and label, or the reason a line is bad, for every delivered line."""
    return ln.parse_example_lines(_lines(spark, d))


def read_example_lines(spark: SparkSession, d: str) -> DataFrame:
    """Every line once per file position, numbered in file order per split."""
    return ln.read_example_lines(_lines(spark, d))


def load_splits(spark: SparkSession, d: str) -> DataFrame:
    """Good lines as typed examples with a dense row order per split."""
    return ln.load_splits(_lines(spark, d))


def quarantine_bad_lines(spark: SparkSession, d: str) -> DataFrame:
    """Every malformed kept line with its reason."""
    return ln.quarantine_bad_lines(_lines(spark, d))


def ingest_example_files(spark: SparkSession, d: str) -> DataFrame:
    """Write the examples and quarantine tables; return the examples written."""
    examples, _ = jobs.ingest_example_files(_lines(spark, d), work_path(spark, "ingest", unique=True))
    return examples


def serial_training_job(spark: SparkSession, d: str) -> DataFrame:
    """Model 0 end to end: 1000 serial epochs, errors per round, ERRlast50 written."""
    return jobs.serial_training_job(_lines(spark, d), work_path(spark, "serial_job", unique=True))


def iterative_averaging_job(spark: SparkSession, d: str) -> DataFrame:
    """Model 1 end to end: four shards averaged every epoch for 1000 rounds."""
    return jobs.iterative_averaging_job(_lines(spark, d), work_path(spark, "iterative_job", unique=True))


def one_shot_averaging_job(spark: SparkSession, d: str) -> DataFrame:
    """Model 2 end to end: four shards train 1000 epochs alone, averaged once."""
    return jobs.one_shot_averaging_job(_lines(spark, d), work_path(spark, "one_shot_job", unique=True))


def periodic_averaging_job(spark: SparkSession, d: str) -> DataFrame:
    """Models 3 to 5 end to end, here with four shards averaged every 5 epochs."""
    return jobs.periodic_averaging_job(_lines(spark, d), work_path(spark, "periodic_job", unique=True), 4, 5)


def scaled_training_job(spark: SparkSession, d: str) -> DataFrame:
    """A periodic schedule on features scaled to one range with an intercept, errors per round."""
    return jobs.scaled_training_job(_lines(spark, d), work_path(spark, "scaled_job", unique=True))


def smoothed_curve_job(spark: SparkSession, d: str) -> DataFrame:
    """The serial model's curve with a trailing ten-round moving average."""
    return jobs.smoothed_curve_job(_lines(spark, d), work_path(spark, "smoothed_job", unique=True))


def as_written_replay_job(spark: SparkSession, d: str) -> DataFrame:
    """The published scripts' results as written (one pass per round), P = 4, K = 5."""
    return jobs.as_written_replay_job(_lines(spark, d), work_path(spark, "replay_job", unique=True))


def cache_speedup_job(spark: SparkSession, d: str) -> DataFrame:
    """Model 1 timed with and without the training rows cached."""
    return jobs.cache_speedup_job(_lines(spark, d), work_path(spark, "cache_job", unique=True))


def model_comparison_job(spark: SparkSession, d: str) -> DataFrame:
    """Every valid schedule trained on the same examples and ranked by tail error."""
    return jobs.model_comparison_job(_lines(spark, d), read_table(spark, d, "run_configs"),
                                     work_path(spark, "comparison_job", unique=True))


def shard_epoch_grid(spark: SparkSession, d: str) -> DataFrame:
    """Final error and training time for P in {1, 2, 4} and K in {1, 5, 10} within 1000 epochs."""
    valid = _valid(spark, d).select("split", "row_id", "features", "label")
    checkpoint_root(spark)
    return jobs.grid_benchmark(valid, work_path(spark, "grid", unique=True))


# -- streams ----------------------------------------------------------------------------------------------


def _table_path(d: str, name: str) -> str:
    return f"{d.rstrip('/')}/{name}.parquet"


def _schema(spark: SparkSession, d: str, name: str):
    return read_table(spark, d, name).schema


def incremental_file_ingest_stream(spark: SparkSession, d: str) -> DataFrame:
    """Stream delivered lines into examples and quarantine, each line position once."""
    from shardlearn.streaming import streams

    examples, _ = streams.incremental_file_ingest(
        spark, _table_path(d, "example_lines"), _schema(spark, d, "example_lines"),
        work_path(spark, "stream_ingest", unique=True))
    return examples


def streaming_upsert_examples(spark: SparkSession, d: str) -> DataFrame:
    """Keep a curated one-row-per-example table current from the examples stream."""
    from shardlearn.streaming import streams

    return streams.upsert_examples_stream(spark, _table_path(d, "examples"), _schema(spark, d, "examples"),
                                          work_path(spark, "stream_upsert", unique=True))


def streaming_metrics_sink(spark: SparkSession, d: str) -> DataFrame:
    """Merge the round-metrics stream into one current row per run, round and split."""
    from shardlearn.streaming import streams

    return streams.metrics_sink_stream(spark, _table_path(d, "round_metrics"), _schema(spark, d, "round_metrics"),
                                       work_path(spark, "stream_metrics", unique=True))


def streaming_scoring(spark: SparkSession, d: str) -> DataFrame:
    """Score arriving example versions with the default run's latest stored weights."""
    from shardlearn.streaming import streams

    _, _, w = _stored(spark, d)
    return streams.scoring_stream(spark, _table_path(d, "examples"), _schema(spark, d, "examples"), w,
                                  work_path(spark, "stream_scoring", unique=True))


def streaming_error_monitor(spark: SparkSession, d: str) -> DataFrame:
    """Daily error of the default run's latest weights on the examples stream, late rows dropped."""
    from shardlearn.streaming import streams

    _, _, w = _stored(spark, d)
    return streams.error_monitor_stream(spark, _table_path(d, "examples"), _schema(spark, d, "examples"), w,
                                        work_path(spark, "stream_monitor", unique=True))


def streaming_online_training(spark: SparkSession, d: str) -> DataFrame:
    """One perceptron updated once per arriving valid training version."""
    from shardlearn.streaming import streams

    return streams.online_training_stream(spark, _table_path(d, "examples"), _schema(spark, d, "examples"),
                                          work_path(spark, "stream_online", unique=True))
