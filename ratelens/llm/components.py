"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.llm.workspace import Workspace


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Per node, its smallest neighbour; partial minima are taken before the shuffle."""
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    ``edges`` has two long columns, ``node`` and ``other``, in any direction,
    with repeats allowed; null ends are ignored.  Alternates the large-star
    and small-star steps, which hang every node below the smallest node it
    can see and need a number of passes that grows with the logarithm of the
    graph, until a pass changes nothing.  Each pass is written to shared
    storage, and no node's neighbours are ever gathered in one place.
    """
    current = work.save(
        edges.filter(F.col("node") != F.col("other"))
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct(),
        "edges-0",
    )
    summary = [F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))]
    state, passes = current.agg(*summary).first(), 0
    while True:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            both.join(_smallest_neighbour(both), "node")
            .filter(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
            .distinct()
        )
        large = work.save(large, f"large-{passes}")
        least = _smallest_neighbour(large)
        small = (
            large.join(least, "node")
            .select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .filter(F.col("node") != F.col("other"))
            .distinct()
        )
        passes += 1
        following = work.save(small, f"edges-{passes}")
        work.drop(f"edges-{passes - 1}", f"large-{passes - 1}")
        current, before = following, state
        state = current.agg(*summary).first()
        if state == before:
            break
    roots = current.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select("node", F.col("other").alias("component")).unionByName(roots)
