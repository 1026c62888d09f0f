"""Metric tables partitioned by run, so a run's rows can be replaced alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ["run_id", "round", "split", "n", "mistakes", "error_pct"]


def write_run_metrics(curve: DataFrame, run_id: int, path: str) -> DataFrame:
    """Write one run's learning curve; rewriting a run replaces only that run's rows.

    The table is partitioned by run_id and written with dynamic partition
    overwrite, so other runs' partitions are untouched.
    """
    spark = curve.sparkSession
    out = curve.select(F.lit(run_id).cast("bigint").alias("run_id"), "round", "split", "n", "mistakes", "error_pct")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))
    return spark.read.parquet(path).select(*METRIC_COLUMNS)
