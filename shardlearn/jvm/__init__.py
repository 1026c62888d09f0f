"""The training passes in Java: ``PackedShards.java``, compiled to ``shardlearn.jar`` beside it.

A pass is a loop in which every step needs the one before, so it can neither be
spread over tasks nor written with array operations.  Compiled, a row takes about
15 ns; a Python loop needs 40 times as long.

To build the jar again after a change, in this folder, with Spark's own jars on the class path::

    javac --release 17 -proc:none -cp "$SPARK_HOME/jars/*" -d build PackedShards.java
    jar --create --date=2026-01-01T00:00:00Z --file shardlearn.jar -C build shardlearn
"""

from __future__ import annotations

import os
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

JAR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "shardlearn.jar")


@lru_cache(maxsize=1)
def _load(sc: SparkContext) -> JavaObject:
    SparkSession(sc).sql(f"ADD JAR '{JAR}'")  # also sends it to the executors
    loader = sc._jvm.java.lang.Thread.currentThread().getContextClassLoader()
    return loader.loadClass("shardlearn.PackedShards").newInstance()


def packed_shards(spark: SparkSession) -> JavaObject:
    """The ``PackedShards`` of this application."""
    return _load(spark.sparkContext)
