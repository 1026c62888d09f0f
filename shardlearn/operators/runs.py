"""Training schedules and the records that training runs leave behind.

``run_configs`` describes schedules, ``runs`` registers training runs,
``weight_history`` stores the averaged weights after each round and
``round_metrics`` logs error counts per round and split.  These tables are
small next to the examples (one row per round), but they still grow with
the number of runs, so everything here is a keyed aggregate or window over
(run, round, split) with no driver-side loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardlearn.functions.vectors import DEFAULT_INIT_WEIGHT, DEFAULT_LEARNING_RATE, all_finite, error_pct

SCHEDULES = ("serial", "iterative", "one_shot", "periodic")


def _default_last_n(schedule_norm) -> F.Column:
    """Tail length by schedule: 50 for serial and iterative, 10 for periodic, 1 for one-shot."""
    return (
        F.when(schedule_norm.isin("serial", "iterative"), F.lit(50))
        .when(schedule_norm == "periodic", F.lit(10))
        .when(schedule_norm == "one_shot", F.lit(1))
    )


def validate_run_configs(configs: DataFrame) -> DataFrame:
    """Name the first problem of each schedule; derive rounds and fill defaults for valid ones."""
    s = F.lower(F.trim(F.col("schedule")))
    p, k, e, d = F.col("num_shards"), F.col("local_epochs"), F.col("total_epochs"), F.col("feature_width")
    mismatch = (
        ((s == "serial") & ((p != 1) | (k != 1)))
        | ((s == "iterative") & (k != 1))
        | ((s == "one_shot") & (k != e))
    )
    reason = (
        F.when(~s.isin(*SCHEDULES), F.lit("bad_schedule"))
        .when(p < 1, F.lit("no_shards"))
        .when((k < 1) | (k > e), F.lit("bad_local_epochs"))
        .when(mismatch, F.lit("schedule_mismatch"))
        .when(d < 1, F.lit("bad_width"))
    )
    out = configs.select("config_id", s.alias("schedule_norm"), reason.alias("reason"), p, k, e,
                         "learning_rate", "init_weight", "last_n")
    valid = F.col("reason").isNull()
    return out.select(
        "config_id",
        "schedule_norm",
        valid.alias("valid"),
        "reason",
        F.when(valid, F.expr("CAST(total_epochs DIV local_epochs AS INT)")).alias("rounds"),
        F.when(valid, F.coalesce(F.col("learning_rate").cast("double"), F.lit(DEFAULT_LEARNING_RATE))).alias(
            "learning_rate"),
        F.when(valid, F.coalesce(F.col("init_weight").cast("double"), F.lit(DEFAULT_INIT_WEIGHT))).alias(
            "init_weight"),
        F.when(valid, F.coalesce(F.col("last_n").cast("int"), _default_last_n(F.col("schedule_norm")))).alias(
            "last_n"),
    )


def communication_cost(configs: DataFrame) -> DataFrame:
    """Rounds and weight vectors exchanged by each valid schedule."""
    v = validate_run_configs(configs).where("valid").select("config_id", "schedule_norm", "rounds")
    j = configs.select("config_id", "num_shards", "local_epochs", "total_epochs", "feature_width").join(
        v, "config_id")
    vectors = F.lit(2).cast("bigint") * F.col("num_shards").cast("bigint") * F.col("rounds").cast("bigint")
    return j.select(
        "config_id",
        F.col("schedule_norm").alias("schedule"),
        "num_shards",
        "local_epochs",
        "rounds",
        vectors.alias("vectors_sent"),
        (vectors * F.col("feature_width").cast("bigint")).alias("doubles_sent"),
        (F.lit(1.0) - F.col("rounds").cast("double") / F.col("total_epochs").cast("double")).alias(
            "saving_vs_iterative"),
    )


def dedupe_round_metrics(metrics: DataFrame) -> DataFrame:
    """One current row per (run_id, round, split): the one logged last."""
    cur = metrics.groupBy("run_id", "round", "split").agg(
        F.max_by(F.struct("n", "mistakes", "error_pct", "logged_at"), "logged_at").alias("c")
    )
    return cur.select("run_id", "round", "split", "c.n", "c.mistakes", "c.error_pct", "c.logged_at")


def _exact_pct() -> F.Column:
    return error_pct("n", "mistakes")


def tail_mean_error(metrics: DataFrame, runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Mean error over each run's last N stored rounds per split (ERRlast50 and its kin)."""
    cur = dedupe_round_metrics(metrics)
    cfg = configs.select(
        "config_id",
        F.coalesce(F.col("last_n").cast("int"), _default_last_n(F.lower(F.trim(F.col("schedule"))))).alias(
            "last_n"),
    )
    run_n = runs.select("run_id", "config_id").join(cfg, "config_id", "left").select(
        "run_id", "last_n")
    w = Window.partitionBy("run_id", "split").orderBy(F.col("round").desc())
    ranked = cur.join(run_n, "run_id", "left").select(
        "run_id", "split", "last_n", _exact_pct().alias("pct"), F.row_number().over(w).alias("k"))
    return (
        ranked.where(F.col("k") <= F.col("last_n"))
        .groupBy("run_id", "split", "last_n")
        .agg(F.count(F.lit(1)).cast("int").alias("rounds_used"), F.avg("pct").alias("mean_error_pct"))
        .select("run_id", "split", "last_n", "rounds_used", "mean_error_pct")
    )


def moving_average_error(metrics: DataFrame, window: int = 10) -> DataFrame:
    """Trailing moving average of each run's error per split over ``window`` stored rows."""
    if window < 1:
        raise ValueError("window must be at least 1")
    cur = dedupe_round_metrics(metrics).select("run_id", "split", "round", _exact_pct().alias("error_pct_exact"))
    w = Window.partitionBy("run_id", "split").orderBy("round").rowsBetween(-(window - 1), 0)
    return cur.withColumn("smoothed_pct", F.avg("error_pct_exact").over(w))


def smooth_curve(curve: DataFrame, window: int = 10, keys: tuple = ("split",)) -> DataFrame:
    """Trailing moving average of ``error_pct`` per key over ``window`` rounds."""
    w = Window.partitionBy(*keys).orderBy("round").rowsBetween(-(window - 1), 0)
    return curve.withColumn("smoothed_pct", F.avg("error_pct").over(w))


def tail_mean_of_curve(curve: DataFrame, last_n: int, keys: tuple = ("split",)) -> DataFrame:
    """Mean error over the last ``last_n`` rounds of a learning curve, clamped to the rounds present."""
    w = Window.partitionBy(*keys).orderBy(F.col("round").desc())
    return (
        curve.withColumn("_k", F.row_number().over(w))
        .where(F.col("_k") <= F.lit(last_n))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("int").alias("rounds_used"),
             F.avg(error_pct("n", "mistakes")).alias("mean_error_pct"))
        .select(*keys, F.lit(last_n).cast("int").alias("last_n"), "rounds_used", "mean_error_pct")
    )


def compare_models(metrics: DataFrame, runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Finished whole-data runs ranked by tail error per split, with schedule and communication cost."""
    tails = tail_mean_error(metrics, runs, configs)
    fin = runs.where((F.col("status") == "finished") & F.col("group_key").isNull()).select("run_id", "config_id")
    cfg = configs.select(
        "config_id",
        "model_no",
        F.lower(F.trim(F.col("schedule"))).alias("schedule"),
        "num_shards",
        "local_epochs",
        F.expr("CAST(total_epochs DIV nullif(local_epochs, 0) AS INT)").alias("rounds"),
    )
    j = tails.join(fin, "run_id").join(cfg, "config_id", "left")
    rank = F.dense_rank().over(Window.partitionBy("split").orderBy(F.col("mean_error_pct").asc()))
    return j.select(
        "run_id",
        "split",
        "model_no",
        "schedule",
        "num_shards",
        "local_epochs",
        "rounds",
        (F.lit(2).cast("bigint") * F.col("num_shards").cast("bigint") * F.col("rounds").cast("bigint")).alias(
            "vectors_sent"),
        "mean_error_pct",
        rank.cast("int").alias("error_rank"),
    )


def best_validation_round(metrics: DataFrame) -> DataFrame:
    """Each run's round with the lowest validation error (earliest on ties), with train and test error there."""
    cur = dedupe_round_metrics(metrics).select("run_id", "round", "split", _exact_pct().alias("pct"))
    best = (
        cur.where(F.col("split") == "valid")
        .groupBy("run_id")
        .agg(F.min(F.struct("pct", "round")).alias("b"))
        .select("run_id", F.col("b.round").alias("best_round"), F.col("b.pct").alias("best_valid_pct"))
    )
    others = cur.where(F.col("split").isin("train", "test")).groupBy("run_id", "round").agg(
        F.max(F.when(F.col("split") == "train", F.col("pct"))).alias("train_pct"),
        F.max(F.when(F.col("split") == "test", F.col("pct"))).alias("test_pct"),
    )
    return best.join(
        others.withColumnRenamed("round", "best_round"), ["run_id", "best_round"], "left"
    ).select("run_id", "best_round", "best_valid_pct", "train_pct", "test_pct")


def run_progress(runs: DataFrame, configs: DataFrame, history: DataFrame, metrics: DataFrame) -> DataFrame:
    """Planned, stored and logged rounds of every run, and whether it can be resumed."""
    v = validate_run_configs(configs).select("config_id", F.when(F.col("valid"), F.col("rounds")).alias(
        "rounds_planned"))
    stored = history.groupBy("run_id").agg(
        F.count_distinct("round").alias("rounds_stored"), F.max("round").alias("last_round"))
    logged = metrics.groupBy("run_id").agg(F.count_distinct("round").alias("rounds_logged"))
    j = (
        runs.select("run_id", "config_id", "status")
        .join(v, "config_id", "left")
        .join(stored, "run_id", "left")
        .join(logged, "run_id", "left")
    )
    rs = F.coalesce(F.col("rounds_stored"), F.lit(0)).cast("bigint")
    resumable = (
        (F.col("status") == "stopped") & F.col("rounds_planned").isNotNull() & (rs < F.col("rounds_planned"))
    )
    return j.select(
        "run_id",
        "status",
        F.col("rounds_planned").cast("int").alias("rounds_planned"),
        rs.alias("rounds_stored"),
        F.col("last_round").cast("int").alias("last_round"),
        F.coalesce(F.col("rounds_logged"), F.lit(0)).cast("bigint").alias("rounds_logged"),
        F.coalesce(resumable, F.lit(False)).alias("resumable"),
    )


def check_weight_history(history: DataFrame, runs: DataFrame, width: int = 7) -> DataFrame:
    """Gaps, repeats and malformed vectors in each run's stored weight history."""
    good = F.col("weights").isNotNull() & (F.size("weights") == width) & all_finite("weights")
    per_run = history.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("round").alias("n_rounds"),
        F.min("round").alias("first_round"),
        F.max("round").alias("last_round"),
        F.sum(F.when(good, 0).otherwise(1)).alias("bad_vectors"),
    )
    j = runs.select("run_id").join(per_run, "run_id", "left")
    n_rounds = F.coalesce(F.col("n_rounds"), F.lit(0)).cast("bigint")
    missing = F.coalesce(F.col("last_round").cast("bigint") + F.lit(1) - n_rounds, F.lit(0)).cast("bigint")
    bad = F.coalesce(F.col("bad_vectors"), F.lit(0)).cast("bigint")
    return j.select(
        "run_id",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        n_rounds.alias("n_rounds"),
        F.col("first_round").cast("int").alias("first_round"),
        F.col("last_round").cast("int").alias("last_round"),
        missing.alias("missing"),
        bad.alias("bad_vectors"),
        ((missing == 0) & (bad == 0)).alias("ok"),
    )


def weights_long_form(history: DataFrame) -> DataFrame:
    """One row per (run_id, round, dim) with the stored weight, bit for bit."""
    one = history.groupBy("run_id", "round").agg(F.first("weights").alias("weights"))
    return one.select("run_id", "round", F.posexplode("weights").alias("dim", "weight")).select(
        "run_id", F.col("round").cast("int").alias("round"), F.col("dim").cast("int").alias("dim"), "weight")


def stored_weights(history: DataFrame, run_id: int, round_no: int | None = None) -> tuple[int, list]:
    """The stored weights of one run at one round (default: its highest stored round).

    An unknown run or round is an error.  Only the one weight vector reaches
    the driver.
    """
    h = history.where(F.col("run_id") == F.lit(run_id))
    if round_no is None:
        top = h.agg(F.max("round").alias("r")).collect()[0]["r"]
        if top is None:
            raise ValueError(f"run {run_id} has no stored rounds")
        round_no = int(top)
    rows = h.where(F.col("round") == F.lit(round_no)).select("weights").limit(1).collect()
    if not rows:
        raise ValueError(f"run {run_id} has no stored round {round_no}")
    return round_no, [float(x) for x in rows[0]["weights"]]


def latest_finished_per_key(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Per group_key, the latest finished run with stored rounds and its highest round's weights.

    Ties on started_at go to the larger run_id.  Keys compare exactly as stored.
    """
    top_round = history.groupBy("run_id").agg(F.max("round").alias("round"))
    cand = (
        runs.where((F.col("status") == "finished") & F.col("group_key").isNotNull())
        .select("run_id", "group_key", "started_at")
        .join(top_round, "run_id")
    )
    pick = cand.groupBy("group_key").agg(
        F.max_by(F.struct("run_id", "round"), F.struct("started_at", "run_id")).alias("p"))
    chosen = pick.select("group_key", F.col("p.run_id").alias("run_id"), F.col("p.round").alias("round"))
    w = history.groupBy("run_id", "round").agg(
        F.first("weights").alias("weights"), F.first("written_at").alias("trained_at"))
    return chosen.join(w, ["run_id", "round"]).select(
        "group_key", "run_id", F.col("round").cast("int").alias("round"), "weights", "trained_at")


# Reference SQL (DuckDB) over views named after the tables.

_SCHEDULE_NORM = "lower(trim(schedule))"
_DEFAULT_LAST_N = ("CASE WHEN {s} IN ('serial', 'iterative') THEN 50 WHEN {s} = 'periodic' THEN 10 "
                   "WHEN {s} = 'one_shot' THEN 1 END")

VALIDATE_RUN_CONFIGS_SQL = f"""
WITH c AS (
  SELECT *, {_SCHEDULE_NORM} AS schedule_norm,
    CASE
      WHEN {_SCHEDULE_NORM} NOT IN ('serial', 'iterative', 'one_shot', 'periodic') THEN 'bad_schedule'
      WHEN num_shards < 1 THEN 'no_shards'
      WHEN local_epochs < 1 OR local_epochs > total_epochs THEN 'bad_local_epochs'
      WHEN ({_SCHEDULE_NORM} = 'serial' AND (num_shards <> 1 OR local_epochs <> 1))
        OR ({_SCHEDULE_NORM} = 'iterative' AND local_epochs <> 1)
        OR ({_SCHEDULE_NORM} = 'one_shot' AND local_epochs <> total_epochs) THEN 'schedule_mismatch'
      WHEN feature_width < 1 THEN 'bad_width'
    END AS reason
  FROM run_configs
)
SELECT config_id, schedule_norm, reason IS NULL AS valid, reason,
  CASE WHEN reason IS NULL THEN (total_epochs // local_epochs)::INTEGER END AS rounds,
  CASE WHEN reason IS NULL THEN coalesce(learning_rate, 0.001::DOUBLE) END AS learning_rate,
  CASE WHEN reason IS NULL THEN coalesce(init_weight, 0.001::DOUBLE) END AS init_weight,
  CASE WHEN reason IS NULL THEN coalesce(last_n, {_DEFAULT_LAST_N.format(s="schedule_norm")})::INTEGER END AS last_n
FROM c
"""

COMMUNICATION_COST_SQL = f"""
WITH v AS ({VALIDATE_RUN_CONFIGS_SQL})
SELECT c.config_id, v.schedule_norm AS schedule, c.num_shards, c.local_epochs, v.rounds,
  (2 * c.num_shards::BIGINT * v.rounds)::BIGINT AS vectors_sent,
  (2 * c.num_shards::BIGINT * v.rounds * c.feature_width)::BIGINT AS doubles_sent,
  1.0::DOUBLE - v.rounds::DOUBLE / c.total_epochs::DOUBLE AS saving_vs_iterative
FROM run_configs c JOIN v USING (config_id) WHERE v.valid
"""

DEDUPE_ROUND_METRICS_SQL = """
SELECT run_id, round, split, n, mistakes, error_pct, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, round, split ORDER BY logged_at DESC) AS rn FROM round_metrics
) WHERE rn = 1
"""

TAIL_MEAN_ERROR_SQL = f"""
WITH cur AS ({DEDUPE_ROUND_METRICS_SQL}),
ln AS (
  SELECT r.run_id, coalesce(c.last_n, {_DEFAULT_LAST_N.format(s=_SCHEDULE_NORM)})::INTEGER AS last_n
  FROM runs r LEFT JOIN run_configs c USING (config_id)
),
ranked AS (
  SELECT cur.run_id, split, ln.last_n, 100.0::DOUBLE / n::DOUBLE * mistakes::DOUBLE AS pct,
    row_number() OVER (PARTITION BY cur.run_id, split ORDER BY round DESC) AS k
  FROM cur LEFT JOIN ln USING (run_id)
)
SELECT run_id, split, last_n, count(*)::INTEGER AS rounds_used, avg(pct) AS mean_error_pct
FROM ranked WHERE k <= last_n GROUP BY run_id, split, last_n
"""

MOVING_AVERAGE_ERROR_SQL = f"""
WITH cur AS ({DEDUPE_ROUND_METRICS_SQL})
SELECT run_id, split, round, 100.0::DOUBLE / n::DOUBLE * mistakes::DOUBLE AS error_pct_exact,
  avg(100.0::DOUBLE / n::DOUBLE * mistakes::DOUBLE) OVER (
    PARTITION BY run_id, split ORDER BY round ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS smoothed_pct
FROM cur
"""

COMPARE_MODELS_SQL = f"""
WITH t AS ({TAIL_MEAN_ERROR_SQL})
SELECT t.run_id, t.split, c.model_no, {_SCHEDULE_NORM} AS schedule, c.num_shards, c.local_epochs,
  (c.total_epochs // nullif(c.local_epochs, 0))::INTEGER AS rounds,
  (2 * c.num_shards::BIGINT * (c.total_epochs // nullif(c.local_epochs, 0)))::BIGINT AS vectors_sent,
  t.mean_error_pct,
  dense_rank() OVER (PARTITION BY t.split ORDER BY t.mean_error_pct)::INTEGER AS error_rank
FROM t JOIN runs r ON r.run_id = t.run_id AND r.status = 'finished' AND r.group_key IS NULL
LEFT JOIN run_configs c ON c.config_id = r.config_id
"""

BEST_VALIDATION_ROUND_SQL = f"""
WITH cur AS (SELECT run_id, round, split, 100.0::DOUBLE / n::DOUBLE * mistakes::DOUBLE AS pct
             FROM ({DEDUPE_ROUND_METRICS_SQL})),
best AS (
  SELECT run_id, round AS best_round, pct AS best_valid_pct FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY pct, round) AS k FROM cur WHERE split = 'valid'
  ) WHERE k = 1
)
SELECT b.run_id, b.best_round, b.best_valid_pct, tr.pct AS train_pct, te.pct AS test_pct
FROM best b
LEFT JOIN cur tr ON tr.run_id = b.run_id AND tr.round = b.best_round AND tr.split = 'train'
LEFT JOIN cur te ON te.run_id = b.run_id AND te.round = b.best_round AND te.split = 'test'
"""

RUN_PROGRESS_SQL = f"""
WITH v AS ({VALIDATE_RUN_CONFIGS_SQL}),
s AS (SELECT run_id, count(DISTINCT round) AS rs, max(round) AS lr FROM weight_history GROUP BY run_id),
l AS (SELECT run_id, count(DISTINCT round) AS rl FROM round_metrics GROUP BY run_id)
SELECT r.run_id, r.status, CASE WHEN v.valid THEN v.rounds END::INTEGER AS rounds_planned,
  coalesce(s.rs, 0)::BIGINT AS rounds_stored, s.lr::INTEGER AS last_round, coalesce(l.rl, 0)::BIGINT AS rounds_logged,
  coalesce(r.status = 'stopped' AND v.valid AND coalesce(s.rs, 0) < v.rounds, false) AS resumable
FROM runs r LEFT JOIN v USING (config_id) LEFT JOIN s USING (run_id) LEFT JOIN l USING (run_id)
"""

CHECK_WEIGHT_HISTORY_SQL = """
WITH h AS (
  SELECT run_id, count(*) AS n_rows, count(DISTINCT round) AS n_rounds, min(round) AS first_round,
    max(round) AS last_round,
    count_if(NOT (weights IS NOT NULL AND len(weights) = 7
                  AND len(list_filter(weights, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0)) AS bad
  FROM weight_history GROUP BY run_id
)
SELECT r.run_id, coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_rounds, 0)::BIGINT AS n_rounds,
  first_round::INTEGER AS first_round, last_round::INTEGER AS last_round,
  coalesce(last_round + 1 - n_rounds, 0)::BIGINT AS missing, coalesce(bad, 0)::BIGINT AS bad_vectors,
  coalesce(last_round + 1 - n_rounds, 0) = 0 AND coalesce(bad, 0) = 0 AS ok
FROM runs r LEFT JOIN h USING (run_id)
"""

WEIGHTS_LONG_FORM_SQL = """
WITH one AS (SELECT run_id, round, any_value(weights) AS weights FROM weight_history GROUP BY run_id, round)
SELECT run_id, round::INTEGER AS round, (i - 1)::INTEGER AS dim, weights[i] AS weight
FROM one, range(1, 8) t(i)
"""

LATEST_FINISHED_PER_KEY_SQL = """
WITH top AS (SELECT run_id, max(round) AS round FROM weight_history GROUP BY run_id),
cand AS (
  SELECT r.group_key, r.run_id, top.round,
    row_number() OVER (PARTITION BY r.group_key ORDER BY r.started_at DESC, r.run_id DESC) AS k
  FROM runs r JOIN top USING (run_id) WHERE r.status = 'finished' AND r.group_key IS NOT NULL
),
w AS (SELECT run_id, round, any_value(weights) AS weights, any_value(written_at) AS trained_at
      FROM weight_history GROUP BY run_id, round)
SELECT c.group_key, c.run_id, c.round::INTEGER AS round, w.weights, w.trained_at
FROM cand c JOIN w USING (run_id, round) WHERE k = 1
"""
