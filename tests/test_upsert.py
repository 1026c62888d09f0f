"""Keyed newest-wins merges: replacement rules, inserts and idempotence."""

import glob
import os
from datetime import datetime

import pytest

from shardlearn.sources import upsert
from shardlearn.sources.examples import EXAMPLE_COLUMNS
from shardlearn.sources.upsert import create_curated, merge_into_curated, read_curated, upsert_in_two_loads

SCHEMA = ("row_id long, split string, group_key string, features array<double>, label double, "
          "observed_at timestamp, loaded_at timestamp")


def _rows(df):
    return sorted((r["row_id"], r["label"], r["loaded_at"]) for r in df.collect())


def test_newest_wins_inserts_and_repeats(spark, scratch):
    t = [datetime(2026, 1, d) for d in range(1, 6)]
    first = spark.createDataFrame([
        (1, "train", "g", [1.0] * 7, 1.0, t[0], t[1]),
        (2, "test", "g", [1.0] * 7, -1.0, t[0], t[3]),
    ], SCHEMA)
    path = os.path.join(scratch, "curated")
    create_curated(first, path, num_buckets=4)
    batch = spark.createDataFrame([
        (1, "train", "g", [1.0] * 7, -1.0, t[0], t[2]),   # newer: replaces
        (2, "test", "g", [1.0] * 7, 1.0, t[0], t[2]),     # older: ignored
        (3, "valid", None, None, None, t[0], t[4]),       # new row_id, nulls kept as they are
    ], SCHEMA)
    merge_into_curated(spark, path, batch, num_buckets=4)
    once = _rows(read_curated(spark, path))
    merge_into_curated(spark, path, batch, num_buckets=4)
    assert _rows(read_curated(spark, path)) == once
    assert once == [(1, -1.0, t[2]), (2, -1.0, t[3]), (3, None, t[4])]


def test_empty_tables_and_batches(spark, scratch):
    t = datetime(2026, 1, 1)
    row = spark.createDataFrame([(1, "train", "g", [1.0] * 7, 1.0, t, t)], SCHEMA)
    path = os.path.join(scratch, "curated")
    merge_into_curated(spark, path, row.limit(0))
    assert read_curated(spark, path, row.schema).count() == 0
    merge_into_curated(spark, path, row)
    merge_into_curated(spark, path, row.limit(0))
    assert _rows(read_curated(spark, path)) == [(1, 1.0, t)]


def _counted(spark, rows):
    """The rows in 8 partitions, and how often one of them has been read."""
    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 8).map(count), SCHEMA), read


def test_missing_table_is_created_in_one_pass(spark, scratch):
    t = [datetime(2026, 1, d) for d in (1, 2)]
    rows = [(i % 150, "train", None, [1.0] * 7, float(i), t[0], t[i // 150]) for i in range(300)]
    batch, read = _counted(spark, rows + rows[:20])
    path = os.path.join(scratch, "curated")
    merge_into_curated(spark, path, batch, num_buckets=4)
    assert read.value == 320
    want = [(i, float(i + 150), t[1]) for i in range(150)]
    assert _rows(read_curated(spark, path)) == want
    merge_into_curated(spark, path, spark.createDataFrame(rows[:150], SCHEMA), num_buckets=4)  # older: ignored
    assert _rows(read_curated(spark, path)) == want


def test_large_batch_is_not_read_through_to_find_its_buckets(spark, scratch):
    t = [datetime(2026, 1, d) for d in (1, 2)]
    path = os.path.join(scratch, "curated")
    create_curated(spark.createDataFrame([(i, "train", "g", [1.0] * 7, 1.0, t[0], t[0]) for i in range(900)], SCHEMA),
                   path, num_buckets=4)
    batch, read = _counted(spark, [(i, "train", None, [1.0] * 7, -1.0, t[0], t[1]) for i in range(100, 1700)])
    merge_into_curated(spark, path, batch, num_buckets=4)
    assert 1600 <= read.value < 2000
    assert _rows(read_curated(spark, path)) == [(i, 1.0, t[0]) for i in range(100)] + [
        (i, -1.0, t[1]) for i in range(100, 1700)]


def test_batch_whose_first_rows_share_a_bucket(spark, scratch):
    t = [datetime(2026, 1, d) for d in (1, 2)]
    path = os.path.join(scratch, "curated")
    old = [(i, "train", "g", [1.0] * 7, 1.0, t[0], t[0]) for i in range(40)]
    create_curated(spark.createDataFrame(old, SCHEMA), path, num_buckets=4)
    repeated = [(0, "train", "g", [1.0] * 7, -1.0, t[0], t[1])] * 500
    batch = spark.createDataFrame(repeated + [(i, *row[1:]) for i, row in enumerate(repeated[:40])], SCHEMA)
    merge_into_curated(spark, path, batch.coalesce(1), num_buckets=4)
    assert _rows(read_curated(spark, path)) == [(i, -1.0, t[1]) for i in range(40)]


def test_merge_that_died_while_replacing_buckets(spark, scratch, monkeypatch):
    t = [datetime(2026, 1, d) for d in (1, 2)]
    path = os.path.join(scratch, "curated")
    old = spark.createDataFrame([(i, "train", "g", [1.0] * 7, 1.0, t[0], t[0]) for i in range(20)], SCHEMA)
    new = spark.createDataFrame([(i, "train", "g", [1.0] * 7, -1.0, t[0], t[1]) for i in range(10)], SCHEMA)
    create_curated(old, path, num_buckets=4)

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(upsert, "_delete_own_path", stop)
    with pytest.raises(KeyboardInterrupt):
        merge_into_curated(spark, path, new, num_buckets=4)
    monkeypatch.undo()
    for part in glob.glob(os.path.join(path, "bucket=*", "*.parquet"))[:2]:
        os.remove(part)  # what a stop between removing old and moving new files leaves behind
    merge_into_curated(spark, path, new.limit(0), num_buckets=4)
    assert _rows(read_curated(spark, path)) == sorted(
        (i, -1.0 if i < 10 else 1.0, t[1] if i < 10 else t[0]) for i in range(20))


@pytest.mark.parametrize("cutoff", ["2000-01-01 00:00:00", "2100-01-01 00:00:00"])
def test_cutoff_outside_all_loads(spark, data_dir, scratch, cutoff):
    ex = spark.read.parquet(os.path.join(data_dir, "odd", "examples.parquet"))
    got = upsert_in_two_loads(ex, cutoff, os.path.join(scratch, "c"))
    assert got.count() == ex.select("row_id").distinct().count()


def test_result_does_not_depend_on_the_cutoff(spark, data_dir, scratch):
    ex = spark.read.parquet(os.path.join(data_dir, "odd", "examples.parquet"))
    a = upsert_in_two_loads(ex, "2026-02-01 00:00:00", os.path.join(scratch, "a"))
    b = upsert_in_two_loads(ex, "2026-06-01 00:00:00", os.path.join(scratch, "b"))
    key = lambda df: sorted((r["row_id"], r["loaded_at"]) for r in df.select(*EXAMPLE_COLUMNS).collect())
    assert key(a) == key(b)
    assert a.count() == ex.select("row_id").distinct().count()
