"""Jobs that train several models, store their rounds, or retrain in part, against a plain Python fold."""

import os
import random
from datetime import datetime
from statistics import mean

import pytest
from pyspark.sql import functions as F

from shardlearn.operators.training import Learner, ShardedTrainingSet
from shardlearn.plans.refresh import refresh_models
from shardlearn.plans.resume import train_durably
from shardlearn.plans.textfiles import train_on_text_files
from shardlearn.sources.lines import load_splits
from test_kernel import brute_force_fold, brute_force_schedule

START = [0.001] * 7


def invented_rows(count, seed):
    """Made-up rows whose label mostly follows the second feature."""
    rng = random.Random(seed)
    rows = [[1.0] + [round(rng.uniform(-2, 2), 3) for _ in range(6)] for _ in range(count)]
    return [(x, (1.0 if x[1] > 0.2 else -1.0) * rng.choice([1, 1, 1, 1, -1])) for x in rows]


def error_pct(rows, w):
    wrong = 0
    for x, y in rows:
        m = 0.0
        for a, b in zip(x, w):
            m = m + a * b
        wrong += (1.0 if m >= 0.0 else -1.0) != y
    return 100.0 / len(rows) * wrong


def frame(spark, rows):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(rows)], "row_id long, features array<double>, label double")


def test_models_on_shared_shards_equal_models_trained_alone(spark):
    rows = invented_rows(60, 1)
    sharded = frame(spark, rows).withColumn("shard", F.expr("CAST(row_id * 3 DIV 60 AS INT)"))
    learners = [Learner(3, 4), Learner(3, 2, 3, 0.01), Learner(1, 3, 2, first=1), Learner(3, 0)]
    with ShardedTrainingSet.from_shards(sharded, 3) as training_set:
        after = list(training_set.train(learners, [START] * 4))
    assert [sorted(a) for a in after] == [[0, 1, 2], [0, 1, 2], [0, 2], [0]]
    assert [a[0] for a in after] == brute_force_schedule(rows, 3, 4, 1, 0.001, START)
    assert [a[1] for a in after[:2]] == brute_force_schedule(rows, 3, 2, 3, 0.01, START)
    assert [a[2] for a in after[:3]] == brute_force_schedule(rows[20:40], 1, 3, 2, 0.001, START)


@pytest.mark.parametrize("stop_at", [0, 3])
def test_a_stopped_run_goes_on_from_its_last_stored_round(spark, scratch, stop_at):
    rows = invented_rows(50, 2)

    def stop(number):
        if number == stop_at:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        train_durably(frame(spark, rows), f"{scratch}/log", 4, 6, before_store=stop)
    for _ in range(2):  # the second time, the run is finished and only read
        got = sorted(tuple(r) for r in train_durably(frame(spark, rows), f"{scratch}/log", 4, 6).collect())
        assert [w for _, w, _ in got] == brute_force_schedule(rows, 4, 6, 1, 0.001, START)
        assert [(r, s) for r, _, s in got] == [(r, 1 if r < stop_at else 2) for r in range(6)]


def line(x, y):
    return ",".join(map(repr, [*x, y]))


@pytest.mark.parametrize("split_bytes", ["128m", "300b"])
def test_every_training_file_is_a_shard(spark, scratch, split_bytes):
    files = {"part-10.csv": invented_rows(31, 3), "part-2.csv": invented_rows(4, 4), "part-1.csv": [], "part-3.csv": []}
    for split in ("train", "valid"):
        os.makedirs(f"{scratch}/{split}")
    for name, rows in files.items():
        with open(f"{scratch}/train/{name}", "w") as out:
            out.writelines(line(*r) + "\r\n" for r in rows)
            out.write("1,2,broken\n" if name == "part-1.csv" else "")
    valid = invented_rows(20, 5)
    with open(f"{scratch}/valid/a.csv", "w") as out:
        out.writelines(line(*r) + "\n" for r in valid)

    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = train_on_text_files(spark, {s: f"{scratch}/{s}" for s in ("train", "valid")}, f"{scratch}/out", 3).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    w, expected, pooled = START, {}, files["part-10.csv"] + files["part-2.csv"]
    for r in range(3):
        local = [brute_force_fold(files[name], w, 0.001) for name in sorted(files)]
        w = [sum_in_order(v[i] / 4 for v in local) for i in range(7)]
        expected |= {(r, "train"): error_pct(pooled, w), (r, "valid"): error_pct(valid, w)}
    assert {(r["round"], r["split"]): r["error_pct"] for r in got} == expected
    assert [r["reason"] for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == ["short"]


def sum_in_order(values):
    total = 0.0
    for value in values:
        total = total + value
    return total


def test_only_changed_keys_are_trained_again(spark, scratch):
    rows = [(i, "train", key, x, y, datetime(2026, 1, 1)) for i, ((x, y), key) in enumerate(
        zip(invented_rows(80, 6), ["same", "corrected", "grown", "emptied", "Same", None, "same", "grown"] * 10))]
    late = datetime(2026, 2, 1)
    by_key = {k: [r for r in rows if r[2] == k] for k in ("same", "corrected", "emptied")}
    changed = [r[:5] + (late,) for r in by_key["same"]]  # the same rows, loaded again
    changed += [(*by_key["corrected"][0][:4], -by_key["corrected"][0][4], late)]
    changed += [(*r[:4], 0.0, late) for r in by_key["emptied"]]
    changed += [(100, "train", "grown", [1.0] * 7, 1.0, late), (101, "train", "new", [1.0] * 7, -1.0, late)]
    changed += [(102, "valid", "Same", [1.0] * 7, 1.0, late)]
    schema = "row_id long, split string, group_key string, features array<double>, label double, loaded_at timestamp"
    before = refresh_models(spark.createDataFrame(rows, schema), None, f"{scratch}/before", epochs=3)
    assert {r["group_key"] for r in before.collect()} == {"same", "corrected", "grown", "emptied", "Same"}
    got = {r["group_key"]: r for r in refresh_models(
        spark.createDataFrame(rows + changed, schema), before, f"{scratch}/now", epochs=3).collect()}
    assert {k: r["retrained"] for k, r in got.items()} == {
        "same": False, "Same": False, "corrected": True, "grown": True, "new": True}
    current = {r[0]: r for r in rows + changed if r[1] == "train"}
    for key, row in got.items():
        own = [(r[3], r[4]) for i, r in sorted(current.items()) if r[2] == key]
        assert row["weights"] == brute_force_fold(own, START, 0.001, 3) and row["n_rows"] == len(own)


CONFIGS = [(1, 0, "serial", 1, 1, 4, None, None, 3, 7), (2, 3, "periodic", 2, 2, 5, 0.01, 0.0, None, 7),
           (3, None, "serial", 1, 1, 4, None, None, 3, 7), (4, 1, "iterative", 0, 1, 4, None, None, 3, 7)]
CONFIG_SCHEMA = ("config_id long, model_no int, schedule string, num_shards int, local_epochs int, total_epochs int, "
                 "learning_rate double, init_weight double, last_n int, feature_width int")
CHOSEN = [(1, 0, 1, 4, 1, 0.001, 0.001, 3), (2, 3, 2, 2, 2, 0.01, 0.0, 2)]


def dataset_lines(spark):
    """Two invented datasets, and the good rows of each split in file order."""
    out, good = [], {}
    for d, (dataset, count) in enumerate([("big", 40), ("small", 11)]):
        for s, (split, part) in enumerate([("test", 4), ("train", 1), ("valid", 3)]):
            rows = invented_rows(count // part, 10 * d + s)
            good[dataset, split] = rows
            text = [line(*r) for r in rows]
            text.insert(2, "no numbers")
            out += [(len(out) + i, dataset, split, f"datasets/{dataset}/{split}/part-{i // 9}.csv", i, t) for i, t in enumerate(text)]
    random.Random(8).shuffle(out)
    schema = "line_uid long, dataset string, split string, file_path string, line_no long, line string"
    return spark.createDataFrame(out, schema).repartition(3), good
