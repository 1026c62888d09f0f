"""Session helpers: table loading and the shared work folder.

Jobs that write tables (weight history, metrics, quarantine, curated
examples, stream checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by every executor, so
anything written there survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a private folder of its own, which is then
    registered as the session's checkpoint folder; a cluster session must
    name a shared folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="shardlearn-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared checkpoint folder.

    With ``unique=True`` a fresh random component is appended, so two runs
    never write into each other's output.
    """
    root = checkpoint_root(spark).rstrip("/")
    pieces = [root, "shardlearn", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)
