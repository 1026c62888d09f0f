"""The training kernel and schedules on small hand-checkable inputs."""

import random

import pytest

from shardlearn.operators import kernel
from shardlearn.operators.training import ShardedTrainingSet, average_weights, local_weights_frame

TINY5 = [  # row_id, features, label; exact in binary, first margin exactly zero
    (0, [1.0, -2.0], -1.0),
    (1, [-2.0, -2.0], 1.0),
    (2, [3.0, -2.0], 1.0),
    (3, [2.0, -1.0], 1.0),
    (4, [2.0, -2.0], -1.0),
]


def brute_force_fold(rows, w, rate, epochs=1):
    """Brute-force ordered perceptron: the rule written out plainly."""
    w = list(w)
    for _ in range(epochs):
        for x, y in rows:
            m = 0.0
            for i in range(len(w)):
                m = m + x[i] * w[i]
            p = 1.0 if m >= 0.0 else -1.0
            c = rate * (y - p)
            w = [w[i] + c * x[i] for i in range(len(w))]
    return w


def brute_force_schedule(rows, shards, rounds, epochs, rate, start):
    n = len(rows)
    parts = [[] for _ in range(shards)]
    for pos, r in enumerate(rows):
        parts[pos * shards // n].append(r)
    w = list(start)
    out = []
    for _ in range(rounds):
        local = [brute_force_fold(p, w, rate, epochs) for p in parts]
        avg = []
        for i in range(len(w)):
            acc = 0.0
            for v in local:
                acc = acc + v[i] / shards
            avg.append(acc)
        w = avg
        out.append(w)
    return out


def tiny_frame(spark):
    return spark.createDataFrame(TINY5, "row_id long, features array<double>, label double")


@pytest.mark.parametrize(
    "shards,rounds,epochs,expected",
    [
        (1, 4, 1, [[-2, 0], [-1, 0], [0, 0], [-2, 0]]),
        (2, 4, 1, [[-1, 0], [0.5, -0.5], [-0.5, -0.5], [0.5, 0]]),
        (2, 1, 4, [[0.5, 0.5]]),
        (2, 2, 2, [[1, -0.5], [-0.5, 1]]),
    ],
)
def test_tiny5_schedules(spark, shards, rounds, epochs, expected):
    with ShardedTrainingSet.prepare(tiny_frame(spark), shards, width=2) as ts:
        got = ts.run(rounds, epochs, learning_rate=0.5, start=[0.0, 0.0])
    assert got == [[float(x) for x in w] for w in expected]


def test_tiny5_local_passes(spark):
    with ShardedTrainingSet.prepare(tiny_frame(spark), 2, width=2) as ts:
        one = ts.local_weights([0.0, 0.0], 1, 0.5)
        two = ts.local_weights([0.0, 0.0], 2, 0.5)
    assert [w for _, _, w in one] == [[0.0, -2.0], [-2.0, 2.0]]
    assert [w for _, _, w in two] == [[2.0, -2.0], [0.0, 1.0]]
    assert [n for _, n, _ in one] == [3, 2]


def test_average_weights_frame(spark):
    local = [(0, 3, [0.0, -2.0]), (1, 2, [-2.0, 2.0])]
    row = average_weights(local_weights_frame(spark, local), 2, width=2).collect()[0]
    assert row["n_shards"] == 2 and list(row["weights"]) == [-1.0, 0.0]


def test_kernel_matches_plain_loop_bit_for_bit():
    rng = random.Random(7)
    for width in (7, 3, 64):
        rows = [([rng.uniform(-5, 5) for _ in range(width)], rng.choice([-1.0, 1.0])) for _ in range(300)]
        flat = [v for x, _ in rows for v in x]
        labels = [y for _, y in rows]
        start = [0.001] * width
        assert kernel.perceptron_pass(flat, labels, start, 0.001) == brute_force_fold(rows, start, 0.001)
        assert start == [0.001] * width


def test_average_divides_first_and_adds_in_order():
    vs = [[0.1, 1e16], [0.2, 1.0], [0.3, -1e16]]
    want = [((0.0 + 0.1 / 3) + 0.2 / 3) + 0.3 / 3, ((0.0 + 1e16 / 3) + 1.0 / 3) + -1e16 / 3]
    assert kernel.average(vs, 3) == want


def test_schedules_agree_with_brute_force_and_each_other(spark):
    rng = random.Random(3)
    rows = [(i, [1.0] + [rng.uniform(-1, 1) for _ in range(6)], rng.choice([-1.0, 1.0])) for i in range(97)]
    df = spark.createDataFrame(rows, "row_id long, features array<double>, label double")
    pairs = [(x, y) for _, x, y in rows]
    start = [0.001] * 7
    with ShardedTrainingSet.prepare(df, 3) as ts:
        iterative = ts.run(6, 1)
        periodic_k1 = ts.run(6, 1)
        one_shot = ts.run(1, 6)
        periodic_all = ts.run(1, 6)
        periodic = ts.run(3, 2)
    assert iterative == brute_force_schedule(pairs, 3, 6, 1, 0.001, start)
    assert periodic_k1 == iterative
    assert one_shot == periodic_all == brute_force_schedule(pairs, 3, 1, 6, 0.001, start)
    assert periodic == brute_force_schedule(pairs, 3, 3, 2, 0.001, start)
    with ShardedTrainingSet.prepare(df, 1) as ts:
        serial = ts.run(6, 1)
        serial_rounds = ts.run(6, 1)
    assert serial == serial_rounds == brute_force_schedule(pairs, 1, 6, 1, 0.001, start)


def test_empty_training_data_is_an_error(spark):
    df = spark.createDataFrame([], "row_id long, features array<double>, label double")
    with pytest.raises(ValueError):
        ShardedTrainingSet.prepare(df, 2)


def test_empty_shard_contributes_start_weights(spark):
    df = tiny_frame(spark).limit(1)
    with ShardedTrainingSet.prepare(df, 3, width=2) as ts:
        local = ts.local_weights([0.0, 0.0], 1, 0.5)
        hist = ts.run(1, 1, learning_rate=0.5, start=[0.0, 0.0])
    assert [n for _, n, _ in local] == [1, 0, 0]
    assert local[1][2] == [0.0, 0.0]
    assert hist == [kernel.average([w for _, _, w in local], 3)]


def test_results_do_not_depend_on_batches_partitions_or_cache(spark):
    rng = random.Random(21)
    rows = [(i, [1.0] + [rng.uniform(-1, 1) for _ in range(6)], rng.choice([-1.0, 1.0])) for i in range(500)]
    base = spark.createDataFrame(rows, "row_id long, features array<double>, label double")
    with ShardedTrainingSet.prepare(base, 3) as ts:
        want = ts.run(4, 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        shuffled = base.orderBy((base.row_id * 7919) % 503).repartition(11)
        for cache in (True, False):
            with ShardedTrainingSet.prepare(shuffled, 3, cache=cache) as ts:
                assert ts.run(4, 2) == want
                assert ts.run(4, 2) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_lockstep_training_matches_one_group_at_a_time():
    import numpy as np

    rng = random.Random(17)
    sizes = [0, 1, 2, 500] + [rng.randint(0, 120) for _ in range(150)]
    groups = [(np.array([rng.uniform(-3, 3) for _ in range(n * 7)]), np.array([rng.choice([-1.0, 1.0]) for _ in range(n)]))
              for n in sizes]
    starts = [[rng.uniform(-0.01, 0.01) for _ in range(7)] for _ in sizes]
    got = {}
    for _ in kernel.lockstep_train(groups, starts, 4, 0.001, lambda g, e, w: got.__setitem__((g, e), w)):
        pass
    for g, (flat, labels) in enumerate(groups):
        w = starts[g]
        for e in range(4):
            w = brute_force_fold(list(zip(flat.reshape(-1, 7).tolist(), labels.tolist())), w, 0.001)
            assert got[(g, e)] == w


def test_features_from_ml_vectors(spark):
    from pyspark.ml.linalg import Vectors

    from shardlearn.functions.vectors import features_from_vector

    df = spark.createDataFrame([(Vectors.dense([1.0, 2.0]),), (Vectors.sparse(2, {1: 3.0}),)], ["v"])
    got = [list(r[0]) for r in df.select(features_from_vector("v")).collect()]
    assert got == [[1.0, 2.0], [0.0, 3.0]]


@pytest.mark.parametrize("width", [3, 7])
def test_many_passes_are_compiled_and_exact(spark, width):
    rng = random.Random(width)
    pairs = [([rng.uniform(-9, 9) for _ in range(width)], rng.choice([-1.0, 1.0])) for _ in range(2000)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pairs)],
                               "row_id long, features array<double>, label double")
    with ShardedTrainingSet.prepare(df, 1, width=width) as ts:
        few = ts.run(5)
        many = ts.run(1, 20_000)
        seconds = ts.timings["train_seconds"]
    assert few == brute_force_schedule(pairs, 1, 5, 1, 0.001, [0.001] * width)
    assert len(many) == 1
    assert seconds < 10  # 40 million steps
