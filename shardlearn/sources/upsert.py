"""Curated one-row-per-example tables kept current by merging new loads.

The curated table is Parquet partitioned into hash buckets of ``row_id``.
Merging a batch rewrites only the buckets the batch touches: those buckets
are read (partition pruning on the bucket column), unioned with the batch,
reduced to the newest version per row_id, staged, and written back with
dynamic partition overwrite.  An older or equal version never replaces a
newer one, so merging the same batch twice changes nothing, and a replayed
stream batch is harmless.  If a merge dies while it replaces buckets, its
staged copy still holds all their rows, and the next merge takes them in.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shardlearn.sources.examples import EXAMPLE_COLUMNS

# Buckets of a keyed table, fixed when it is created.  A merge rewrites every bucket its batch
# touches, so size buckets to about a gigabyte each for large tables.
DEFAULT_BUCKETS = 64
# Rows for each bucket that are looked at first to see whether a batch touches all buckets.
FIRST_ROWS = 30


def _bucket(keys: list[str], num_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Newest version per key; versions with equal key and version are identical."""
    cols = [c for c in df.columns if c not in keys]
    got = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), version).alias("_v"))
    return got.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def latest_per_row(df: DataFrame, key: str = "row_id", version: str = "loaded_at") -> DataFrame:
    return latest_per_key(df, [key], version)


def _delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same call."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def create_keyed_table(rows: DataFrame, path: str, keys: list[str], version: str,
                       num_buckets: int = DEFAULT_BUCKETS) -> None:
    """Write the first version of a keyed table: newest version per key, in hash buckets of the key."""
    latest_per_key(rows, keys, version).withColumn("bucket", _bucket(keys, num_buckets)).write.mode(
        "overwrite").partitionBy("bucket").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_keyed_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a keyed table; one that is missing or has no rows yet is empty."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _unfinished_merges(spark: SparkSession, path: str) -> list[str]:
    """Completely staged merges of this table that were never marked as done."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}_staging_*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath().getParent().toString() for status in fs.globStatus(pattern) or []]
    return [folder for folder in found if not table_exists(spark, f"{folder}/_DONE")]


def _mark_done(spark: SparkSession, folder: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_DONE")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p).close()


def _touched_buckets(rows: DataFrame, num_buckets: int) -> list[int]:
    """Every bucket that ``rows`` touch.

    A large batch nearly always touches all of them, which its first rows show.
    It is read through only if they leave a bucket out.
    """
    first = [r[0] for r in rows.select("bucket").take(FIRST_ROWS * num_buckets)]
    if len(first) < FIRST_ROWS * num_buckets or len(set(first)) == num_buckets:
        return sorted(set(first))
    return [r[0] for r in rows.select("bucket").distinct().collect()]


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], version: str,
                 num_buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge ``batch`` into the keyed table at ``path``: a newer version replaces, new keys are inserted.

    Only the buckets the batch touches are read and rewritten.  The table and
    the batch may be empty.  A missing table is created from the batch in one
    pass: it has no rows that a stop could lose, so nothing is staged.  If that
    pass stops, merge the batch again, as a stream does when it restarts.
    """
    columns = batch.columns
    unfinished = _unfinished_merges(spark, path)
    for folder in unfinished:
        batch = batch.unionByName(read_keyed_table(spark, folder, batch.schema))
    if not table_exists(spark, path):
        create_keyed_table(batch, path, keys, version, num_buckets)
        for folder in unfinished:
            _mark_done(spark, folder)
        return
    b = batch.withColumn("bucket", _bucket(keys, num_buckets))
    touched = _touched_buckets(b, num_buckets)
    if touched:
        stored = StructType([*batch.schema.fields, StructField("bucket", IntegerType())])
        current = read_keyed_table(spark, path, stored).where(F.col("bucket").isin(touched))
        merged = latest_per_key(current.select(*columns).unionByName(batch), keys, version).withColumn(
            "bucket", _bucket(keys, num_buckets))
        staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex}"
        merged.write.partitionBy("bucket").parquet(staging)
        (spark.read.schema(merged.schema).parquet(staging).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))
        _delete_own_path(spark, staging)
    for folder in unfinished:
        _mark_done(spark, folder)


def create_curated(rows: DataFrame, path: str, num_buckets: int = DEFAULT_BUCKETS) -> None:
    """Write the first version of a curated examples table."""
    create_keyed_table(rows.select(*EXAMPLE_COLUMNS), path, ["row_id"], "loaded_at", num_buckets)


def merge_into_curated(spark: SparkSession, path: str, batch: DataFrame, num_buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge examples into the curated table: newest loaded_at wins, new row_ids are inserted."""
    merge_latest(spark, path, batch.select(*EXAMPLE_COLUMNS), ["row_id"], "loaded_at", num_buckets)


def utc_timestamp(text: str) -> F.Column:
    """A timestamp literal read as UTC whatever the session time zone."""
    moment = datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def read_curated(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The curated examples at ``path``; a table without rows needs the ``schema`` of its columns."""
    if schema is None:
        return spark.read.parquet(path).select(*EXAMPLE_COLUMNS)
    return read_keyed_table(spark, path, StructType([schema[c] for c in EXAMPLE_COLUMNS]))


def upsert_in_two_loads(examples: DataFrame, cutoff: str, path: str, num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Curate rows loaded before ``cutoff``, then merge the rows loaded at or after it."""
    spark = examples.sparkSession
    ts = utc_timestamp(cutoff)
    create_curated(examples.where(F.col("loaded_at") < ts), path, num_buckets)
    merge_into_curated(spark, path, examples.where(F.col("loaded_at") >= ts), num_buckets)
    return read_curated(spark, path, examples.schema)
