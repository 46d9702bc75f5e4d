"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import new_work_dir


def _saved(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """``edges`` as a written table, and what tells it from another."""
    path = new_work_dir(edges.sparkSession, "links")
    edges.write.parquet(path)
    saved = edges.sparkSession.read.parquet(path)
    return saved, tuple(saved.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node in ``links`` (``a``, ``b``).

    Nodes may be of any type that can be ordered, structs included.  Each round ties all neighbours of a node to the
    smallest of them, first the larger ones, then the smaller, until every component is a star.  Links of a node with
    itself are left out.  The number of rounds grows with the logarithm of the number of nodes; every round is
    written, so a lost executor costs one round at most.
    """
    edges, mark = _saved(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    while mark[0]:
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        wide = both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct()
        least = wide.groupBy("high").agg(F.min("low").alias("least"))
        down = wide.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        before = mark
        edges, mark = _saved(down.union(least.select("high", "least")).distinct())
        if mark == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
