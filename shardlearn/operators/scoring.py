"""Scoring and error counting with stored or freshly trained weights.

Scoring is pure column arithmetic (see ``shardlearn.functions.vectors``),
so it runs in generated JVM code with no Python on the executors.  A learning
curve scores every row under every round's weights: the weight history is a
small table (one row per round), broadcast to every task in bounded slices, and
each task scores blocks of rows under all of them with array operations.  It
counts the ``rows x rounds`` mistakes in ``rounds x splits`` counters before
anything is shuffled.
"""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardlearn.functions.vectors import DEFAULT_WIDTH, error_pct, margin, prediction, zero_one_error

# Largest weight history (in rounds) broadcast at once; longer ones are scored in slices.
MAX_BROADCAST_ROUNDS = 20_000
# Margins that a task computes at once: few enough to stay in the processor's cache.
SCORED_AT_ONCE = 65_536


def score_margin(rows: DataFrame, weights: list, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``margin``: the dot product of features and weights, no intercept."""
    return rows.withColumn("margin", margin("features", [float(w) for w in weights], width))


def predict(rows: DataFrame, weights: list, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``margin`` and ``prediction`` (+1.0 when the margin is at least 0, else -1.0)."""
    return score_margin(rows, weights, width).withColumn("prediction", prediction("margin"))


def flag_errors(rows: DataFrame, weights: list, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``margin``, ``prediction`` and ``error`` (0.0 right, 1.0 wrong)."""
    return predict(rows, weights, width).withColumn("error", zero_one_error("label", "prediction"))


def flag_errors_by_column(rows: DataFrame, weights_col: str = "weights", width: int = DEFAULT_WIDTH) -> DataFrame:
    """As :func:`flag_errors`, with each row's weights taken from a column (per-key models)."""
    return (
        rows.withColumn("margin", margin("features", weights_col, width))
        .withColumn("prediction", prediction("margin"))
        .withColumn("error", zero_one_error("label", "prediction"))
    )


def split_errors(rows: DataFrame, weights: list, width: int = DEFAULT_WIDTH, group_cols: tuple = ("split",)) -> DataFrame:
    """Rows, mistakes and error percentage per split under one weight vector."""
    flagged = flag_errors(rows, weights, width)
    return (
        flagged.groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("error").cast("long")).alias("mistakes"))
        .select(*group_cols, "n", F.col("mistakes").cast("bigint").alias("mistakes"),
                error_pct("n", "mistakes").alias("error_pct"))
    )


def _mistakes_fn(models: Broadcast, by: list[str], on: str | None, width: int):
    """The mapInArrow function that counts the mistakes of every model on the rows of a partition.

    ``models`` maps a value of the column ``on`` (None without one) to model numbers and
    weights, one column a model.  Margins are summed left to right, as in :func:`score_margin`.
    """

    def count(batches):
        found = {}  # (value of on, values of by) -> rows, mistakes per model
        for batch in batches:
            features = batch.column("features")
            flat = features.flatten().to_numpy(zero_copy_only=False)
            if len(flat) != batch.num_rows * width or features.null_count:
                raise ValueError(f"scored rows must hold exactly {width} features")
            flat = flat.reshape(-1, width)
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            groups = {}
            for at, key in enumerate(zip(*(batch.column(c).to_pylist() for c in ([on] if on else []) + by))):
                groups.setdefault(key if on else (None, *key), []).append(at)
            if not by and not on:
                groups = {(None,): range(batch.num_rows)}
            for key, rows in groups.items():
                if key[0] not in models.value:
                    continue
                numbers, weights = models.value[key[0]]
                n, wrong = found.get(key, (0, np.zeros(len(numbers), np.int64)))
                step = max(1, SCORED_AT_ONCE // len(numbers))
                for start in range(0, len(rows), step):
                    own = rows[start:start + step]
                    x = flat[own]
                    margins = np.zeros((len(own), len(numbers)))
                    for i in range(width):
                        margins += x[:, i, None] * weights[i]
                    wrong += np.count_nonzero((margins >= 0.0) != (labels[own] == 1.0)[:, None], axis=0)
                found[key] = n + len(rows), wrong
        for key, (n, wrong) in found.items():
            numbers = models.value[key[0]][0]
            columns = {"_model": pa.array(numbers, pa.int32())}
            for name, value in zip(by, key[1:]):
                columns[name] = pa.array([value] * len(numbers), batch.schema.field(name).type)
            columns |= {"n": pa.array([n] * len(numbers), pa.int64()), "mistakes": pa.array(wrong)}
            yield pa.RecordBatch.from_pydict(columns)

    return count


def model_errors(rows: DataFrame, models: DataFrame, by: list[str], width: int = DEFAULT_WIDTH,
                 on: str | None = None) -> DataFrame:
    """Rows, mistakes and error percentage of every model on every group of rows.

    ``rows`` hold features, a label of 1 or -1 and the columns ``by``.  ``models``
    holds ``weights`` and columns that name the model, which are returned.  With ``on``,
    a model scores only the rows that share its value of that column.  Models go to
    the tasks in slices of at most ``MAX_BROADCAST_ROUNDS``, and every task adds up
    its own counts, so only models times groups are shuffled.
    """
    spark = rows.sparkSession
    names = [c for c in models.columns if c != "weights"]
    schema = T.StructType([T.StructField("_model", T.IntegerType()), *[rows.schema[c] for c in by],
                           T.StructField("n", T.LongType()), T.StructField("mistakes", T.LongType())])
    needed = rows.select(*([on] if on else []), *by, "features", "label")
    parts = []
    slices = models.toLocalIterator()
    while own := list(itertools.islice(slices, MAX_BROADCAST_ROUNDS)):
        values = {}
        for number, model in enumerate(own):
            values.setdefault(model[on] if on else None, []).append(number)
        packed = {value: (numbers, np.array([own[i]["weights"] for i in numbers], dtype=float).T.copy())
                  for value, numbers in values.items()}
        named = spark.createDataFrame(
            [(number, *(model[c] for c in names)) for number, model in enumerate(own)],
            T.StructType([T.StructField("_model", T.IntegerType()), *[models.schema[c] for c in names]]))
        counted = needed.mapInArrow(_mistakes_fn(spark.sparkContext.broadcast(packed), by, on, width), schema)
        summed = counted.groupBy("_model", *by).agg(F.sum("n").alias("n"), F.sum("mistakes").alias("mistakes"))
        parts.append(summed.join(F.broadcast(named), "_model").select(
            *names, *by, "n", "mistakes", error_pct("n", "mistakes").alias("error_pct")))
    if not parts:
        return models.select(*names).crossJoin(rows.select(*by)).select(
            *names, *by, F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("mistakes"),
            F.lit(0.0).alias("error_pct")).limit(0)
    return reduce(DataFrame.unionByName, parts)


def error_curve(rows: DataFrame, history: DataFrame, width: int = DEFAULT_WIDTH,
                group_cols: tuple = ("split",), round_col: str = "round") -> DataFrame:
    """Learning curve: ``round, split, n, mistakes, error_pct`` for every stored round.

    ``history`` holds ``round, weights``, one row per round.
    """
    # Each row is scored once per round, so first spread the rows over the whole cluster.
    spark = rows.sparkSession
    spread = rows.select(*group_cols, "features", "label").repartition(
        max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return model_errors(spread, history.select(F.col(round_col).cast("int").alias(round_col), "weights"),
                        list(group_cols), width)


def confusion_counts(flagged: DataFrame) -> DataFrame:
    """True and false positives and negatives per split from flagged rows."""
    pos_label = F.col("label") == F.lit(1.0)
    pos_pred = F.col("prediction") == F.lit(1.0)
    agg = flagged.groupBy("split").agg(
        F.sum((pos_label & pos_pred).cast("long")).alias("tp"),
        F.sum((~pos_label & pos_pred).cast("long")).alias("fp"),
        F.sum((~pos_label & ~pos_pred).cast("long")).alias("tn"),
        F.sum((pos_label & ~pos_pred).cast("long")).alias("fn"),
    )
    return agg.select(
        "split",
        (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("bigint").alias("n"),
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "tn", "fn")],
    )


# Reference SQL (DuckDB) over views named after the tables.


def margin_sql(features: str, weights: str, width: int = DEFAULT_WIDTH) -> str:
    """``0.0 + f[1]*w[1] + ...`` added left to right, as SQL over 1-based lists."""
    return "0.0::DOUBLE" + "".join(f" + {features}[{i}] * {weights}[{i}]" for i in range(1, width + 1))


_M = margin_sql("e.features", "m.weights")
_PRED = f"CASE WHEN ({_M}) >= 0.0::DOUBLE THEN 1.0::DOUBLE ELSE -1.0::DOUBLE END"

# The default model: the lowest finished whole-data run with stored rounds (else any run with rounds),
# at its highest stored round.
DEFAULT_MODEL_SQL = """
WITH pick AS (
  SELECT run_id FROM runs WHERE run_id IN (SELECT run_id FROM weight_history)
  ORDER BY (status = 'finished' AND group_key IS NULL) DESC, run_id LIMIT 1
)
SELECT h.run_id, h.round, any_value(h.weights) AS weights FROM weight_history h JOIN pick USING (run_id)
WHERE h.round = (SELECT max(round) FROM weight_history WHERE run_id = (SELECT run_id FROM pick))
GROUP BY h.run_id, h.round
"""


def _valid_sql() -> str:
    from shardlearn.sources.examples import VALID_CURRENT_EXAMPLES_SQL

    return VALID_CURRENT_EXAMPLES_SQL


SCORE_MARGIN_SQL = f"""
SELECT e.row_id, e.split, {_M} AS margin FROM ({_valid_sql()}) e, ({DEFAULT_MODEL_SQL}) m
"""

PREDICT_SQL = f"""
SELECT e.row_id, e.split, {_M} AS margin, {_PRED} AS prediction FROM ({_valid_sql()}) e, ({DEFAULT_MODEL_SQL}) m
"""

FLAG_ERRORS_SQL = f"""
SELECT e.row_id, e.split, e.label, {_M} AS margin, {_PRED} AS prediction,
  abs(e.label - {_PRED}) / 2.0::DOUBLE AS error
FROM ({_valid_sql()}) e, ({DEFAULT_MODEL_SQL}) m
"""

CONFUSION_COUNTS_SQL = f"""
WITH f AS ({FLAG_ERRORS_SQL})
SELECT split, count(*)::BIGINT AS n,
  count_if(label = 1.0 AND prediction = 1.0)::BIGINT AS tp, count_if(label = -1.0 AND prediction = 1.0)::BIGINT AS fp,
  count_if(label = -1.0 AND prediction = -1.0)::BIGINT AS tn, count_if(label = 1.0 AND prediction = -1.0)::BIGINT AS fn
FROM f GROUP BY split
"""

ERROR_RATE_SQL = f"""
WITH pick AS (SELECT run_id FROM ({DEFAULT_MODEL_SQL})),
m AS (SELECT round, any_value(weights) AS weights FROM weight_history
      WHERE run_id = (SELECT run_id FROM pick) GROUP BY round)
SELECT m.round::INTEGER AS round, e.split, count(*)::BIGINT AS n, count_if({_PRED} <> e.label)::BIGINT AS mistakes,
  100.0::DOUBLE / count(*)::DOUBLE * count_if({_PRED} <> e.label)::DOUBLE AS error_pct
FROM ({_valid_sql()}) e, m GROUP BY m.round, e.split
"""

WRITE_METRICS_SQL = f"""
SELECT (SELECT run_id FROM ({DEFAULT_MODEL_SQL}))::BIGINT AS run_id, * FROM ({ERROR_RATE_SQL})
"""
