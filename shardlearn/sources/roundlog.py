"""A log of finished training rounds that survives the end of the program that writes it.

Every round is one small JSON file.  It is written under a temporary name and
then renamed, so a round is either stored whole or not at all, and a reader
never sees half of one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "round int, weights array<double>, start_no int"


class RoundLog:
    """The rounds stored in ``path``, a folder that this class creates and that holds nothing else."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._at = hadoop.Path
        self._files = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._files.mkdirs(hadoop.Path(f"{path}/rounds"))
        self._files.mkdirs(hadoop.Path(f"{path}/starts"))

    def begin(self) -> int:
        """Note that a run starts, for the first time or again, and return its number, from 1."""
        number = len(self._files.listStatus(self._at(f"{self.path}/starts"))) + 1
        self._write(f"starts/{number:06}", {"start_no": number})
        return number

    def store(self, round_no: int, weights: list, start_no: int) -> None:
        """Store one round; it must be the next one."""
        self._write(f"rounds/{round_no:09}.json", {"round": round_no, "weights": weights, "start_no": start_no})

    def _write(self, name: str, value: dict) -> None:
        final, draft = self._at(f"{self.path}/{name}"), self._at(f"{self.path}/draft")
        out = self._files.create(draft, True)
        out.write(bytearray(json.dumps(value), "ascii"))
        out.close()
        if not self._files.rename(draft, final):
            raise FileExistsError(f"{final} is already stored")

    def rounds(self) -> DataFrame:
        """``round, weights, start_no`` of all stored rounds."""
        return self.spark.read.schema(SCHEMA).json(f"{self.path}/rounds")
