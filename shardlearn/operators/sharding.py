"""Dense row positions and contiguous shards, computed without a global sort.

``row_number()`` over a window without a partition sends every row to one
task.  Instead rows are cut into *blocks*: a block is a value of an
expression that never decreases along the order, so each block is a
contiguous run of the order.  Counting rows per block gives a small table;
a running sum over it gives each block's offset, and the rank inside a block
(a window over the block alone) completes the position.  The big side is
shuffled once, on the block keys, and every task sorts one block only.

Shards then follow from positions: ``shard = pos * P div n``, which gives P
contiguous shards whose sizes differ by at most one.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

# Rows per block when blocks come from quantiles of a numeric order key.
DEFAULT_ROWS_PER_BLOCK = 500_000


def _bucketize(df: DataFrame, order_col: str, splits: list) -> DataFrame:
    tmp = "_order_as_double"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol="_blk")
    out = b.transform(df.withColumn(tmp, F.col(order_col).cast("double")))
    return out.drop(tmp).withColumn("_blk", F.col("_blk").cast("int"))


def with_numeric_blocks(df: DataFrame, order_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                        n: int | None = None) -> DataFrame:
    """Add a ``_blk`` column: quantile blocks of a numeric order column (about ``rows_per_block`` rows each)."""
    n = df.count() if n is None else n
    num_blocks = max(1, math.ceil(n / rows_per_block))
    if num_blocks == 1:
        return df.withColumn("_blk", F.lit(0))
    probs = [i / num_blocks for i in range(1, num_blocks)]
    cuts = df.approxQuantile(order_col, probs, 1.0 / (4 * num_blocks))
    splits = [float("-inf")]
    for c in sorted(set(float(x) for x in cuts if x is not None)):
        if c > splits[-1]:
            splits.append(c)
    splits.append(float("inf"))
    return _bucketize(df, order_col, splits)


def dense_positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    block_cols: list[str],
    pos_col: str = "pos",
    total_col: str | None = None,
    broadcast_offsets: bool = False,
) -> DataFrame:
    """Add ``pos``, the 0-based rank of each row within ``group_cols`` by ``order_cols``.

    ``block_cols`` are existing columns whose values never decrease along
    ``order_cols`` within a group, so every block is a contiguous run of the
    order.  The order keys must be unique within a group, which makes the
    result deterministic.  With ``total_col`` the group's row count is added.

    The per-block counts table is small (one row per block).  It is joined
    back with null-safe keys, so rows whose group is null keep their place
    and both branches read the same exchange.  With ``broadcast_offsets`` it
    is broadcast (callers pass it when the number of blocks is bounded);
    otherwise adaptive execution broadcasts it once its real size is known.
    The big side is shuffled once, on ``group_cols + block_cols``, and that
    partitioning serves the join and the in-block window alike.
    """
    keys = [*group_cols, *block_cols]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(*group_cols).orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = counts.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_off"),
        *([F.sum("_cnt").over(whole).alias(total_col)] if total_col else []),
    )
    if broadcast_offsets:
        offsets = F.broadcast(offsets)
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_o_{k}"))
        cond = c if cond is None else cond & c
    joined = df.join(offsets, cond, "inner").drop(*[f"_o_{k}" for k in keys])
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    return joined.withColumn(pos_col, F.col("_off") + F.row_number().over(within) - F.lit(1)).drop("_off")


def assign_shards(
    train: DataFrame,
    num_shards: int,
    order_col: str = "row_id",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    dense_order: bool = False,
) -> DataFrame:
    """Cut ordered rows into ``num_shards`` contiguous, balanced shards.

    Adds ``pos`` (0-based rank by ``order_col``) and ``shard = pos * P div n``.
    The result depends only on the values, never on how the input is stored
    or partitioned.  Empty input is an error.  With ``dense_order`` the order
    column must already be the 0-based rank (as ``row_order`` of loaded
    files is within a split) and is used as the position directly.
    """
    if num_shards < 1:
        raise ValueError("the number of shards must be at least 1")
    if dense_order:
        stats = train.agg(F.count(F.lit(1)).alias("n"), F.min(order_col).alias("lo"),
                          F.max(order_col).alias("hi")).collect()[0]
        n = stats["n"]
        if n and (stats["lo"] != 0 or stats["hi"] != n - 1):
            raise ValueError(f"{order_col} is not a dense 0-based rank: values run from "
                             f"{stats['lo']} to {stats['hi']} over {n} rows")
    else:
        n = train.count()
    if n == 0:
        raise ValueError("there are no training rows")
    if dense_order:
        # The order column already holds the positions 0..n-1 (a dense rank), so no ranking is needed.
        ranked = train.withColumn("pos", F.col(order_col).cast("long")).withColumn("_n", F.lit(n))
    else:
        blocked = with_numeric_blocks(train, order_col, rows_per_block, n)
        ranked = dense_positions(blocked, [], [order_col], ["_blk"], total_col="_n",
                                 broadcast_offsets=True).drop("_blk")
    return ranked.withColumn(
        "shard", F.expr(f"CAST((pos * {int(num_shards)}) DIV _n AS INT)")
    ).drop("_n")


def shard_layout(
    sharded: DataFrame,
    num_shards: int,
    order_col: str = "row_id",
    cache: bool = True,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> DataFrame:
    """Lay sharded rows out for training: partition i holds shard i, in row order.

    One shuffle places each shard in its own partition; the sort inside the
    partition gives the kernel its rows in order.  With ``cache`` the layout
    is persisted so that every training round reads it without reshuffling;
    release it with ``unpersist()`` when training ends.
    """
    laid = (
        sharded.repartitionById(num_shards, F.col("shard"))
        .sortWithinPartitions("shard", order_col)
    )
    if cache:
        laid = laid.persist(level)
    return laid


def shard_sizes(sharded: DataFrame, num_shards: int) -> list[int]:
    """Rows per shard, 0..P-1, empty shards included (P numbers to the driver)."""
    rows = sharded.groupBy("shard").count().collect()
    sizes = [0] * num_shards
    for r in rows:
        sizes[r["shard"]] = r["count"]
    return sizes


def shard_balance(sharded: DataFrame, num_shards: int) -> DataFrame:
    """Size and row_id range of every shard 0..P-1, empty ones included."""
    spark = sharded.sparkSession
    all_shards = spark.range(num_shards).select(F.col("id").cast("int").alias("shard"))
    stats = sharded.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
    return all_shards.join(F.broadcast(stats), "shard", "left").select(
        "shard",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "first_row_id",
        "last_row_id",
    )


# Reference SQL (DuckDB): the same positions and shards with plain windows over a ``train_rows`` view.

ASSIGN_SHARDS_SQL_TEMPLATE = """
SELECT row_id, pos, ((pos * {p}) // n)::INTEGER AS shard FROM (
  SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1)::BIGINT AS pos, count(*) OVER () AS n FROM train_rows
)
"""

SHARD_BALANCE_SQL_TEMPLATE = """
WITH s AS ({assign})
SELECT k.shard::INTEGER AS shard, count(s.row_id)::BIGINT AS n_rows, min(s.row_id) AS first_row_id,
  max(s.row_id) AS last_row_id
FROM range(0, {p}) k(shard) LEFT JOIN s ON s.shard = k.shard GROUP BY k.shard
"""


def _train_rows_sql() -> str:
    from shardlearn.sources.examples import VALID_CURRENT_EXAMPLES_SQL

    return f"(SELECT row_id FROM ({VALID_CURRENT_EXAMPLES_SQL}) WHERE split = 'train')"


ASSIGN_SHARDS_SQL = ASSIGN_SHARDS_SQL_TEMPLATE.format(p=4).replace("FROM train_rows", f"FROM {_train_rows_sql()}")
SHARD_BALANCE_REPORT_SQL = SHARD_BALANCE_SQL_TEMPLATE.format(assign=ASSIGN_SHARDS_SQL, p=4)
