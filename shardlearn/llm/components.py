"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for all nodes of ``edges``.

    ``edges`` has two columns of one type, ``a`` and ``b``.  Each round lets
    every node take the name of its smallest neighbour and renames the edges
    with it, until no edge is left; edges shrink with every round.  Nulls and
    loops are ignored, except that the node of a loop is its own component.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    names = nodes.withColumn("component", F.col("node"))
    left = saved(edges.where("a != b").distinct(), "edges")
    while not left.isEmpty():
        ends = left.select("a", "b").union(left.select("b", "a"))
        smallest = ends.groupBy("a").agg(F.min("b").alias("b"))
        smallest = saved(smallest.select(F.col("a").alias("old"), F.least("a", "b").alias("new")), "names")
        names = saved(
            names.join(smallest, F.col("component") == F.col("old"), "left").select(
                "node", F.coalesce("new", "component").alias("component")
            ),
            "components",
        )
        left = saved(
            left.join(smallest, F.col("a") == F.col("old"))
            .select(F.col("new").alias("a"), "b")
            .join(smallest, F.col("b") == F.col("old"))
            .select("a", F.col("new").alias("b"))
            .where("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct(),
            "edges",
        )
    return names
