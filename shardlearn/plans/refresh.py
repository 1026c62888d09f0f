"""Per-key models kept current: only keys whose training rows have changed are trained again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.operators.training import train_per_key
from shardlearn.sources.examples import valid_current_examples

KEY = "group_key"


def training_rows(examples: DataFrame) -> DataFrame:
    """The valid current training rows that have a key."""
    valid = valid_current_examples(examples, columns=["split", KEY])
    return valid.where((F.col("split") == "train") & F.col(KEY).isNotNull()).select(KEY, "row_id", "features", "label")


def training_set_marks(rows: DataFrame) -> DataFrame:
    """``n_rows`` and ``mark`` of every key's training set; equal marks mean equal sets.

    The mark combines two hashes of every row in a way that does not depend on
    the order of rows, so it is added up inside each task before the shuffle.
    """
    row = ["row_id", "features", "label"]
    return rows.groupBy(KEY).agg(
        F.count("*").alias("n_rows"),
        F.concat_ws(":", F.count("*"), F.bit_xor(F.xxhash64(*row)), F.bit_xor(F.xxhash64(F.lit("again"), *row))).alias("mark"))


def refresh_models(examples: DataFrame, published: DataFrame | None, path: str, epochs: int = 1000) -> DataFrame:
    """Write the current model of every key to ``path`` and return it as read back.

    ``published`` is the table that an earlier call has written, or None.  A key
    whose training set has not changed since keeps its weights; new and changed
    ones are trained from the start weights; a key without training rows has no
    model.  Returns ``group_key, n_rows, mark, retrained, weights``.
    """
    spark = examples.sparkSession
    rows = training_rows(examples)
    rows.write.parquet(f"{path}/rows")  # read by the marks and by training
    rows = spark.read.parquet(f"{path}/rows")
    marks = training_set_marks(rows)
    if published is None:
        stale = marks
    else:
        known = published.select(KEY, "mark", "weights")
        stale = marks.join(known, [KEY, "mark"], "left_anti")
    trained = train_per_key(rows.join(stale.select(KEY), KEY, "left_semi"), KEY, epochs, last_round_only=True)
    models = stale.join(trained.select(KEY, "weights"), KEY).withColumn("retrained", F.lit(True))
    if published is not None:
        models = models.unionByName(marks.join(known, [KEY, "mark"]).withColumn("retrained", F.lit(False)))
    models.select(KEY, "n_rows", "mark", "retrained", "weights").write.parquet(f"{path}/models")
    return spark.read.parquet(f"{path}/models")
