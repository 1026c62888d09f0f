"""Reading headerless example files: line numbers follow file order across file splits."""

import os

from shardlearn.sources.files import load_split_files, read_example_files


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_line_numbers_across_splits(spark, scratch):
    # Made-up example rows; every 50th is malformed on purpose.
    lines = [f"{i},{i % 7},0,0,0,0,{-i},{1 if i % 3 else -1}" if i % 50 else f"bad line {i}" for i in range(3000)]
    _write(os.path.join(scratch, "train"), "a.csv", lines)
    _write(os.path.join(scratch, "train"), "b.csv", lines[:10])
    _write(os.path.join(scratch, "valid"), "c.csv", lines[:7])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_example_files(spark, os.path.join(scratch, "train")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["file_path"]), {})[r["line_no"]] = r["line"]
    assert by_file["a.csv"] == dict(enumerate(lines))
    assert by_file["b.csv"] == dict(enumerate(lines[:10]))
    assert len({r["line_uid"] for r in got}) == len(got)

    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        ex = load_split_files(spark, {"train": os.path.join(scratch, "train", "a.csv"),
                                      "valid": os.path.join(scratch, "valid")}).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    train = sorted((r["row_order"], r["features"][0], r["label"]) for r in ex if r["split"] == "train")
    good = [i for i in range(3000) if i % 50]
    assert [(o, f) for o, f, _ in train] == [(k, float(i)) for k, i in enumerate(good)]
    assert [lab for _, _, lab in train] == [1.0 if i % 3 else -1.0 for i in good]
    assert sum(1 for r in ex if r["split"] == "valid") == 6
