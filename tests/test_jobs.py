"""End-to-end jobs over delivered lines, run with few rounds."""

import os

import numpy as np

from shardlearn.operators.kernel import parsed_lines
from shardlearn.operators.training import ShardedTrainingSet, train_periodic
from shardlearn.sources.lines import shard_texts, with_parsed_line


def _lines(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "example_lines.parquet"))


def _curve(df):
    return sorted(tuple(r) for r in df.collect())


def test_shard_texts_parse_to_the_values_of_their_lines(spark):
    # Made-up lines in every number format that counts as good, with blanks and further fields.
    lines = [" +1.5,2.,.5\t,-0,1E+2,1e-999,00012,-1\r", "1,2,3,4,5,6,7,+1.0,more,\n,fields",
             "0.1,0.2,0.3,4.9e-324,1e22,-7,8,1"]
    rows = spark.createDataFrame(
        [(i % 2, 4095 + i, lines[i % 3]) for i in range(9000)], "shard int, row_order long, line string")
    expected = {r["row_order"]: (r["shard"], [*r["features"], r["label"]]) for r in with_parsed_line(rows).collect()}
    texts = shard_texts(rows).collect()
    assert len(texts) == 7
    for shard, first, text in texts:
        own = [values for i, (s, values) in sorted(expected.items()) if s == shard and i // 4096 == first // 4096]
        assert parsed_lines(text, 7) == np.array(own).tobytes()


def _examples(spark, rows=240):
    return spark.createDataFrame(
        [(("train", "train", "valid", "test")[i % 4], 3 * i, [1.0, *(float((i * k) % 11 - 5) for k in range(2, 8))],
          1.0 if (i * 5) % 11 > 4 else -1.0) for i in range(rows)],
        "split string, row_id long, features array<double>, label double")


def _count_prepared(monkeypatch):
    """The shard counts of all training sets that are prepared from now on."""
    prepared = []
    prepare = ShardedTrainingSet.prepare

    def counted(rows, num_shards, *args, **kwargs):
        prepared.append(num_shards)
        return prepare(rows, num_shards, *args, **kwargs)

    monkeypatch.setattr(ShardedTrainingSet, "prepare", counted)
    return prepared
