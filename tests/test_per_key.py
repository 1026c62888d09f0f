"""Per-key training: exact serial sequences per key, hot keys streamed epoch by epoch."""

import random

import pytest

from shardlearn.operators.training import fold_groups, train_per_key
from test_kernel import brute_force_fold


def test_per_key_matches_serial_fold_and_hot_path(spark):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 == 0 else rng.choice(["a", "b", "B", " a", "c"])  # case and space make distinct keys
        rows.append((key, i, [1.0] + [rng.uniform(-1, 1) for _ in range(6)], rng.choice([-1.0, 1.0])))
    rows.append((None, 999, [1.0] * 7, 1.0))
    df = spark.createDataFrame(rows, "group_key string, row_id long, features array<double>, label double")
    normal = {(r["group_key"], r["round"]): list(r["weights"]) for r in train_per_key(df, epochs=4).collect()}
    # A buffer of 1000 bytes holds 15 rows of width 7, so every key takes the streamed path.
    hot = {(r["group_key"], r["round"]): list(r["weights"])
           for r in train_per_key(df, epochs=4, limit_bytes=1000).collect()}
    assert normal == hot
    for key in {r[0] for r in rows if r[0] is not None}:
        seq = [(x, y) for k, _, x, y in sorted(rows, key=lambda r: r[1]) if k == key]
        w = [0.001] * 7
        for e in range(4):
            w = brute_force_fold(seq, w, 0.001)
            assert normal[(key, e)] == w
    assert not any(k is None for k, _ in normal)


def test_groups_of_a_sorted_partition_train_whole_and_in_order(spark):
    rng = random.Random(3)
    sizes = {1: 3000, 2: 1, 3: 64, 4: 65}  # around and beyond the block in which rows are first held
    rows = [(key, i, [rng.uniform(-1, 1) for _ in range(7)], rng.choice([-1.0, 1.0]))
            for key, size in sizes.items() for i in range(size)]
    schema = "model int, row_id long, features array<double>, label double"
    laid = spark.createDataFrame(rows, schema).repartition(1).sortWithinPartitions("model", "row_id")
    got = {r["key"]: r for r in fold_groups(laid, "model", "row_id", [0.001] * 7, 3, 0.001).collect()}
    for key, size in sizes.items():
        weights = [0.001] * 7
        for _ in range(3):
            weights = brute_force_fold([(x, y) for k, _, x, y in rows if k == key], weights, 0.001)
        assert (got[key]["n_rows"], got[key]["epoch"], list(got[key]["weights"])) == (size, 2, weights)
    twice = spark.createDataFrame(rows[:1] * 2, schema).repartition(1)
    with pytest.raises(Exception, match="not in ascending order"):
        fold_groups(twice, "model", "row_id", [0.001] * 7, 3, 0.001).collect()
