"""Training on folders of text files, where every training file is a shard of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from shardlearn.functions.vectors import DEFAULT_WIDTH
from shardlearn.operators.scoring import error_curve
from shardlearn.operators.training import ShardedTrainingSet, history_frame
from shardlearn.sources.files import read_example_files
from shardlearn.sources.lines import with_parsed_line


def file_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``file, shard``: the name of every file in a folder, as in a URL, and its number from 0 in binary order.

    The files are listed and not read, since Spark's readers leave out empty ones.
    Like there, names that begin with a dot or an underscore do not count.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = {f.getPath().getName(): f.getPath().toUri().getRawPath().rpartition("/")[2] for f in files if f.isFile()}
    kept = sorted((name for name in names if name[0] not in "._"), key=str.encode)
    return spark.createDataFrame([(names[name], shard) for shard, name in enumerate(kept)], "file string, shard int")


def train_on_text_files(spark: SparkSession, folders: dict[str, str], out_dir: str, rounds: int = 1000,
                        width: int = DEFAULT_WIDTH) -> DataFrame:
    """Average P models after every epoch, one for each of the P files in the folder of ``train``.

    ``folders`` names a folder of text files per split.  Rows keep the order of
    their file, and a file without good lines still counts in the average.
    Writes ``examples``, ``quarantine`` (bad lines with their reason), ``history``
    and ``curve`` below ``out_dir``, and returns the error of every round on
    every split that has good lines.
    """
    lines = reduce(DataFrame.unionByName, (
        read_example_files(spark, folder).withColumn("split", F.lit(split)) for split, folder in folders.items()))
    parsed = with_parsed_line(lines, "line", width).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.where("reason IS NULL").select("split", "file_path", "line_no", "features", "label").write.mode(
            "overwrite").parquet(f"{out_dir}/examples")
        parsed.where("reason IS NOT NULL").select("split", "file_path", "line_no", "line", "reason").write.mode(
            "overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        parsed.unpersist()
    examples = spark.read.parquet(f"{out_dir}/examples")
    shards = file_shards(spark, folders["train"])
    train = examples.where("split = 'train'").withColumn(
        "file", F.element_at(F.split("file_path", "/"), -1)).join(F.broadcast(shards), "file")
    with ShardedTrainingSet.from_shards(train, shards.count(), width, "line_no") as training_set:
        history = training_set.run(rounds)
    history_frame(spark, history).write.mode("overwrite").parquet(f"{out_dir}/history")
    error_curve(examples, spark.read.parquet(f"{out_dir}/history"), width).write.mode("overwrite").parquet(f"{out_dir}/curve")
    return spark.read.parquet(f"{out_dir}/curve")
