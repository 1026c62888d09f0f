"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardlearn.session import work_path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet below the shared checkpoint folder and read it back.

    Later steps start from the written files, so they neither repeat the work
    before them nor depend on any executor staying alive.
    """
    spark = frame.sparkSession
    path = work_path(spark, "llm", name, unique=True)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def has_own_ids(frame: DataFrame, row_id: str) -> bool:
    """Whether every row has an id that no other row has."""
    return frame.groupBy(row_id).count().where((F.col("count") > 1) | F.col(row_id).isNull()).isEmpty()


def with_row_key(frame: DataFrame, row_id: str, name: str, nulls_first: bool = False) -> DataFrame:
    """Add ``name``, a whole number that no other row has, in the order of the integer ``row_id``.

    It is the id itself if every row has its own.  Otherwise the rows are
    numbered and stored, those with the same id in the order they are read.
    """
    if has_own_ids(frame, row_id):
        return frame.withColumn(name, F.col(row_id).cast("long"))
    order = F.col(row_id).asc_nulls_first() if nulls_first else F.col(row_id).asc_nulls_last()
    rows = frame.withColumn("_read", F.monotonically_increasing_id()).orderBy(order, "_read")
    return saved(rows.withColumn(name, F.monotonically_increasing_id()).drop("_read"), "keyed-rows")


#: Rows of one key are summed in this many independent groups.
GROUPS = 256


def with_position(
    frame: DataFrame, keys: list[str], name: str, weight: Column | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows that stand before a row within its key.

    With the default weight of 1 this is a gapless rank from 0.  Rows are
    ordered by a hash of all columns.  No task ever sorts all rows of a key:
    each key is split into ``GROUPS`` groups, whose sums are added up first.
    ``frame`` is read twice and must give the same rows both times.
    """
    columns = list(frame.columns)
    rows = frame.select(
        *[F.col(c) for c in columns],
        F.pmod(F.xxhash64(*columns), F.lit(GROUPS)).alias("_group"),
        (F.lit(1) if weight is None else weight).cast("long").alias("_weight"),
    )
    by_key = [*keys, "_group"]
    starts = rows.groupBy(*[F.col(k).alias(f"_of_{k}") for k in by_key]).agg(F.sum("_weight").alias("_sum"))
    before = (
        Window.partitionBy(*[f"_of_{k}" for k in keys])
        .orderBy("_of__group")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = starts.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    own = Window.partitionBy(*by_key).orderBy(*columns).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_until", F.sum("_weight").over(own))
        .join(starts, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in by_key])
        .select(*columns, (F.col("_before") + F.col("_until") - F.col("_weight")).alias(name))
    )
