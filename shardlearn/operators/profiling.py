"""Data-quality reports and evaluation of stored models over the examples.

Everything is a keyed aggregate with map-side partial aggregation, so a hot
group key is folded inside each task before the shuffle.  Where per-key
models meet the examples, the model table (one row per key or per round of a
per-key run) is broadcast once its size has been checked, so the skewed
examples are never shuffled on group_key; beyond the bound the join is a
shuffle join left to adaptive execution, whose skew handling splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.vectors import DEFAULT_WIDTH, error_pct, example_problem
from shardlearn.operators.scoring import flag_errors_by_column, model_errors
from shardlearn.sources.examples import (
    DEDUPE_EXAMPLES_SQL,
    EXAMPLE_PROBLEM_SQL,
    VALID_CURRENT_EXAMPLES_SQL,
    dedupe_examples,
)

# Largest model table (rows) broadcast to every task.
MAX_BROADCAST_MODELS = 2_000_000
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _maybe_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_MODELS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows (counted), else leave it to the planner."""
    return F.broadcast(df) if df.count() <= max_rows else df


def utc_day(ts: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(DAY_MICROS)).cast("int"))


def example_quality_report(examples: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Current versions per (split, status), with all copies of their row_ids counted."""
    cur = dedupe_examples(examples)
    status = F.coalesce(example_problem("features", "label", width), F.lit("ok"))
    return (
        cur.select("split", status.alias("status"), "n_copies")
        .groupBy("split", "status")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("n_copies").cast("bigint").alias("n_copies"))
    )


def label_balance(valid: DataFrame) -> DataFrame:
    """Positive and negative labels per split."""
    agg = valid.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("label") == 1.0).cast("long")).alias("n_pos"),
        F.sum((F.col("label") == -1.0).cast("long")).alias("n_neg"),
    )
    return agg.select("split", "n", F.col("n_pos").cast("bigint").alias("n_pos"),
                      F.col("n_neg").cast("bigint").alias("n_neg"),
                      (F.col("n_pos").cast("double") / F.col("n").cast("double")).alias("pos_share"))


def late_arrival_report(examples: DataFrame) -> DataFrame:
    """Versions per UTC observation day, how many loaded over 48 hours late, and the longest delay."""
    versions = examples.groupBy("row_id", "loaded_at").agg(F.first("observed_at").alias("observed_at"))
    delay = F.unix_micros("loaded_at") - F.unix_micros("observed_at")
    return (
        versions.select(utc_day("observed_at").alias("obs_day"), delay.alias("delay"))
        .groupBy("obs_day")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.sum((F.col("delay") > F.lit(48 * HOUR_MICROS)).cast("long")).cast("bigint").alias("n_late"),
            (F.max("delay").cast("double") / F.lit(float(HOUR_MICROS))).alias("max_delay_hours"),
        )
    )


def _long_features(valid: DataFrame) -> DataFrame:
    """One row per (example, dimension), dimensions numbered from 1."""
    return valid.select("split", F.posexplode("features").alias("i", "value")).select(
        "split", (F.col("i") + 1).cast("int").alias("dim"), "value")


def feature_profile(valid: DataFrame) -> DataFrame:
    """Exact count, mean, sample standard deviation and range of every feature per split."""
    return _long_features(valid).groupBy("split", "dim").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


QUARTILES = [0.25, 0.5, 0.75]
MARGIN_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Sketch accuracy: rank error at most 1/10000 of the rows, well inside a 1% allowance.
QUANTILE_ACCURACY = 10_000


def _quantile_rows(df: DataFrame, keys: list[str], value: str, levels: list[float], out: str) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.percentile_approx(value, levels, QUANTILE_ACCURACY).alias("_v"))
    qs = F.array(*[F.lit(float(q)) for q in levels])
    return agg.select(*keys, F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("v"))).alias("_i", "_z")) \
        .select(*keys, F.col("_z.q").alias("q"), F.col("_z.v").alias(out))


def approx_feature_quantiles(valid: DataFrame) -> DataFrame:
    """Approximate quartiles of every feature per split (mergeable sketches, no sort)."""
    return _quantile_rows(_long_features(valid), ["split", "dim"], "value", QUARTILES, "value_q")


def approx_margin_quantiles(scored: DataFrame) -> DataFrame:
    """Approximate quantiles of the margins per split."""
    return _quantile_rows(scored, ["split"], "margin", MARGIN_LEVELS, "margin_q")


def hot_keys(current: DataFrame, share: float = 0.05) -> DataFrame:
    """Group keys holding at least ``share`` of the current versions (null keys count in the total)."""
    per_key = current.groupBy("group_key").agg(F.count(F.lit(1)).alias("c"))
    total = per_key.agg(F.sum("c").alias("t"))
    return (
        per_key.where(F.col("group_key").isNotNull())
        .crossJoin(F.broadcast(total))
        .select("group_key", (F.col("c").cast("double") / F.col("t").cast("double")).alias("est_share"))
        .where(F.col("est_share") >= F.lit(share))
    )


def _scored_with_key_models(valid: DataFrame, models: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    m = _maybe_broadcast(models.select("group_key", "run_id", "weights"))
    return flag_errors_by_column(valid.join(m, "group_key"), "weights", width)


def score_with_key_models(valid: DataFrame, models: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Each usable example with a keyed model, scored by its own key's model."""
    return _scored_with_key_models(valid, models, width).select(
        "row_id", "group_key", "run_id", "margin", "prediction", "error")


def per_key_errors(valid: DataFrame, models: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Rows, mistakes and error percentage per (group_key, split) under each key's own model."""
    scored = _scored_with_key_models(valid, models, width)
    agg = scored.groupBy("group_key", "split").agg(
        F.first("run_id").alias("run_id"),
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("error") == 1.0).cast("long")).alias("mistakes"),
    )
    return agg.select("group_key", "split", "run_id", "n", F.col("mistakes").cast("bigint").alias("mistakes"),
                      error_pct("n", "mistakes").alias("error_pct"))


def _one_per_round(history: DataFrame) -> DataFrame:
    return history.groupBy("run_id", "round").agg(F.first("weights").alias("weights"))


def per_key_learning_curves(valid: DataFrame, runs: DataFrame, history: DataFrame) -> DataFrame:
    """Every stored round of every finished per-key run, scored on its own key's examples."""
    keyed = runs.where((F.col("status") == "finished") & F.col("group_key").isNotNull()).select(
        "run_id", "group_key")
    rounds = _one_per_round(history).join(keyed, "run_id")
    out = model_errors(valid, rounds, ["split"], on="group_key")
    return out.select("run_id", "group_key", F.col("round").cast("int").alias("round"), "split", "n", "mistakes",
                      "error_pct")


def final_error_report(valid: DataFrame, runs: DataFrame, history: DataFrame) -> DataFrame:
    """Final error of every finished run with stored rounds, per split.

    Whole-data runs score every usable example; per-key runs only rows of
    their own key.
    """
    h = _one_per_round(history)
    last = h.groupBy("run_id").agg(F.max("round").alias("final_round"))
    finals = (
        runs.where(F.col("status") == "finished").select("run_id", "group_key")
        .join(last, "run_id")
        .join(h.withColumnRenamed("round", "final_round"), ["run_id", "final_round"])
    )
    whole = model_errors(valid, finals.where(F.col("group_key").isNull()).drop("group_key"), ["split"])
    keyed = model_errors(valid, finals.where(F.col("group_key").isNotNull()), ["split"], on="group_key")
    out = whole.unionByName(keyed.drop("group_key"))
    return out.select("run_id", "split", F.col("final_round").cast("int").alias("final_round"), "n", "mistakes",
                      "error_pct")


# Reference SQL (DuckDB) over views named after the tables.

_VALID = f"({VALID_CURRENT_EXAMPLES_SQL})"

EXAMPLE_QUALITY_REPORT_SQL = f"""
WITH d AS ({DEDUPE_EXAMPLES_SQL})
SELECT split, coalesce({EXAMPLE_PROBLEM_SQL}, 'ok') AS status,
       count(*)::BIGINT AS n_rows, sum(n_copies)::BIGINT AS n_copies
FROM d GROUP BY 1, 2
"""

LABEL_BALANCE_SQL = f"""
SELECT split, count(*)::BIGINT AS n, count_if(label = 1.0)::BIGINT AS n_pos, count_if(label = -1.0)::BIGINT AS n_neg,
       count_if(label = 1.0)::DOUBLE / count(*)::DOUBLE AS pos_share
FROM {_VALID} GROUP BY split
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH v AS (SELECT row_id, loaded_at, any_value(observed_at) AS observed_at FROM examples GROUP BY 1, 2),
d AS (SELECT CAST(timezone('UTC', observed_at) AS DATE) AS obs_day,
             epoch_us(loaded_at) - epoch_us(observed_at) AS delay FROM v)
SELECT obs_day, count(*)::BIGINT AS n_versions, count_if(delay > 48 * 3600000000)::BIGINT AS n_late,
       max(delay)::DOUBLE / 3600000000.0::DOUBLE AS max_delay_hours
FROM d GROUP BY obs_day
"""

HOT_KEY_DETECTION_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS rn FROM examples)
  WHERE rn = 1
), t AS (SELECT count(*) AS t FROM cur)
SELECT group_key, count(*)::DOUBLE / any_value(t.t)::DOUBLE AS est_share
FROM cur, t WHERE group_key IS NOT NULL GROUP BY group_key
HAVING count(*)::DOUBLE / any_value(t.t)::DOUBLE >= 0.05
"""



def _per_key_models_sql() -> str:
    from shardlearn.operators.runs import LATEST_FINISHED_PER_KEY_SQL

    return LATEST_FINISHED_PER_KEY_SQL


def _scoring_sql():
    from shardlearn.operators import scoring

    m = scoring.margin_sql("e.features", "m.weights")
    return m, f"CASE WHEN ({m}) >= 0.0::DOUBLE THEN 1.0::DOUBLE ELSE -1.0::DOUBLE END"


_KM, _KPRED = _scoring_sql()

SCORE_PER_KEY_MODELS_SQL = f"""
SELECT e.row_id, e.group_key, m.run_id, {_KM} AS margin, {_KPRED} AS prediction,
  abs(e.label - {_KPRED}) / 2.0::DOUBLE AS error
FROM {_VALID} e JOIN ({_per_key_models_sql()}) m ON e.group_key = m.group_key
"""

PER_KEY_ERROR_REPORT_SQL = f"""
SELECT e.group_key, e.split, any_value(m.run_id) AS run_id, count(*)::BIGINT AS n,
  count_if({_KPRED} <> e.label)::BIGINT AS mistakes,
  100.0::DOUBLE / count(*)::DOUBLE * count_if({_KPRED} <> e.label)::DOUBLE AS error_pct
FROM {_VALID} e JOIN ({_per_key_models_sql()}) m ON e.group_key = m.group_key
GROUP BY e.group_key, e.split
"""

PER_KEY_LEARNING_CURVES_SQL = f"""
WITH m AS (
  SELECT h.run_id, r.group_key, h.round, any_value(h.weights) AS weights
  FROM weight_history h JOIN runs r USING (run_id)
  WHERE r.status = 'finished' AND r.group_key IS NOT NULL GROUP BY h.run_id, r.group_key, h.round
)
SELECT m.run_id, m.group_key, m.round::INTEGER AS round, e.split, count(*)::BIGINT AS n,
  count_if({_KPRED} <> e.label)::BIGINT AS mistakes,
  100.0::DOUBLE / count(*)::DOUBLE * count_if({_KPRED} <> e.label)::DOUBLE AS error_pct
FROM {_VALID} e JOIN m ON e.group_key = m.group_key
GROUP BY m.run_id, m.group_key, m.round, e.split
"""

FINAL_ERROR_REPORT_SQL = f"""
WITH h AS (SELECT run_id, round, any_value(weights) AS weights FROM weight_history GROUP BY run_id, round),
m AS (
  SELECT r.run_id, r.group_key, h.round AS final_round, h.weights
  FROM runs r JOIN h ON h.run_id = r.run_id
  WHERE r.status = 'finished' AND h.round = (SELECT max(round) FROM h h2 WHERE h2.run_id = r.run_id)
)
SELECT m.run_id, e.split, m.final_round::INTEGER AS final_round, count(*)::BIGINT AS n,
  count_if({_KPRED} <> e.label)::BIGINT AS mistakes,
  100.0::DOUBLE / count(*)::DOUBLE * count_if({_KPRED} <> e.label)::DOUBLE AS error_pct
FROM {_VALID} e JOIN m ON m.group_key IS NULL OR m.group_key = e.group_key
GROUP BY m.run_id, e.split, m.final_round
"""

PUBLISH_PER_KEY_MODELS_SQL = _per_key_models_sql()
