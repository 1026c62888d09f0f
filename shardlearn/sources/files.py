"""Headerless comma-separated example files read straight from storage.

``spark.read.text`` splits large files across tasks.  Each line's position in
its file is recovered without a global sort: within a file split, lines keep
their order under ``monotonically_increasing_id`` (which rises inside a
partition), and splits order by their byte offset
(``_metadata.file_block_start``).  The dense rank by (block start, id) inside
each file is the 0-based line number, computed block by block with
:func:`shardlearn.operators.sharding.dense_positions`.

The result has the shape of a delivered-lines table (line_uid, file_path,
line_no, line, arrived_at), so every parser and job of
:mod:`shardlearn.sources.lines` applies to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.operators.sharding import dense_positions
from shardlearn.sources.lines import load_splits


def read_example_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` (a file, folder or glob) with their file positions.

    ``line_uid`` is a 64-bit hash of (file_path, line_no), stable across
    re-reads; ``arrived_at`` is the file's modification time.  A trailing
    carriage return stays part of the line, as in delivered files.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    numbered = dense_positions(raw, ["file_path"], ["_start", "_mid"], ["_start"], pos_col="line_no")
    return numbered.select(
        F.xxhash64("file_path", "line_no").alias("line_uid"), "file_path", "line_no", "line", "arrived_at")


def load_split_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Load {split: path} text files into one typed examples table with a stable row order per split.

    Each path's lines are labelled with its split by placing them under a
    ``landing/<split>/`` prefix of the file path; good lines become rows,
    bad lines are left out (see :func:`shardlearn.sources.lines.quarantine_bad_lines`).
    """
    parts = []
    for split, p in paths.items():
        lines = read_example_files(spark, p)
        parts.append(lines.withColumn(
            "file_path", F.concat(F.lit(f"landing/{split}/"), F.col("file_path"))))
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return load_splits(out)
