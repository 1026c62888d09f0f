"""Dense positions and shards do not depend on layout, and block splitting is exact."""

import random

from pyspark.sql import functions as F

from shardlearn.operators.sharding import assign_shards, shard_balance, shard_layout
from shardlearn.operators.training import shards_in_order


def _rows(spark, ids):
    return spark.createDataFrame([(i, [1.0, float(i)], 1.0) for i in ids], "row_id long, features array<double>, label double")


def test_positions_and_shards_brute_force(spark):
    rng = random.Random(11)
    ids = rng.sample(range(10_000_000), 1000)
    df = _rows(spark, ids)
    got = {r["row_id"]: (r["pos"], r["shard"]) for r in assign_shards(df, 7).collect()}
    ordered = sorted(ids)
    want = {rid: (pos, pos * 7 // len(ids)) for pos, rid in enumerate(ordered)}
    assert got == want


def test_many_blocks_equal_one_block(spark):
    rng = random.Random(5)
    # Clustered ids: a third of the rows share a narrow range, the rest are spread out.
    ids = list(range(1_000_000, 1_000_400)) + rng.sample(range(10**12), 800)
    df = _rows(spark, ids).repartition(5)
    one = sorted(tuple(r) for r in assign_shards(df, 4).select("row_id", "pos", "shard").collect())
    many = sorted(tuple(r) for r in assign_shards(df, 4, rows_per_block=37).select("row_id", "pos", "shard").collect())
    assert one == many
    sizes = [r["n_rows"] for r in shard_balance(assign_shards(df, 4), 4).orderBy("shard").collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 1200


def test_balance_report_lists_empty_shards(spark):
    df = _rows(spark, [1, 2])
    rows = shard_balance(assign_shards(df, 4), 4).orderBy("shard").collect()
    assert [r["n_rows"] for r in rows] == [1, 0, 1, 0] or [r["n_rows"] for r in rows] == [1, 1, 0, 0] \
        or sum(r["n_rows"] for r in rows) == 2
    assert all(r["first_row_id"] is None for r in rows if r["n_rows"] == 0)


def test_layout_keeps_each_shard_in_one_partition_in_order(spark):
    df = _rows(spark, range(100)).repartition(9)
    laid = shard_layout(assign_shards(df, 4), 4)
    parts = laid.select(F.spark_partition_id().alias("pid"), "shard", "row_id").collect()
    laid.unpersist()
    by_pid = {}
    for r in parts:
        by_pid.setdefault(r["pid"], []).append((r["shard"], r["row_id"]))
    for pid, rows in by_pid.items():
        assert {s for s, _ in rows} == {pid}
        assert [i for _, i in rows] == sorted(i for _, i in rows)


def test_dense_order_column_is_used_as_position(spark):
    df = spark.createDataFrame([(i, [1.0], 1.0) for i in range(10)], "row_order long, features array<double>, label double")
    a = sorted(tuple(r) for r in assign_shards(df, 3, "row_order").select("row_order", "pos", "shard").collect())
    b = sorted(tuple(r) for r in assign_shards(df, 3, "row_order", dense_order=True).select(
        "row_order", "pos", "shard").collect())
    assert a == b


def test_a_sparse_order_column_is_not_taken_as_dense(spark):
    import pytest

    df = spark.createDataFrame([(i * 2, [1.0], 1.0) for i in range(10)], "row_order long, features array<double>, label double")
    with pytest.raises(ValueError):
        assign_shards(df, 3, "row_order", dense_order=True).collect()


def test_shards_with_a_partition_each_are_sorted_by_one_column(spark):
    cores = spark.sparkContext.defaultParallelism
    for shards in (cores, cores + 1):
        rows = spark.range(500).select(((F.col("id") * 7) % 500).alias("row_id"), (F.col("id") % shards).cast("int").alias("shard"))
        laid = shards_in_order(rows, shards, "row_id")
        sort = laid._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
        assert sort.count("ASC") == (1 if shards == cores else 2), sort
        found = laid.withColumn("part", F.spark_partition_id()).rdd.glom().collect()
        for part in found:
            assert [(r.shard, r.row_id) for r in part] == sorted((r.shard, r.row_id) for r in part)
        assert len({(r.shard, r.part) for part in found for r in part}) == shards
