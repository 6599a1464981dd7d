"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.store import stored


def _least(edges: DataFrame, label: str) -> DataFrame:
    """Each node ``u`` with the smallest of itself and its neighbours ``v``; stored, so that joins can split hot nodes."""
    least = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
    return stored(least.select("node", F.least("node", "m").alias("m")), label)


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge; ``component`` is the smallest node it is connected with.

    ``edges`` has ``u`` and ``v``. Two steps alternate until nothing changes: every node links its larger neighbours, then
    itself and its smaller ones, to the smallest node it knows. This ends with a star around each component's smallest node
    after few rounds, even for long chains.
    """
    edges = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least(both, "nearest"), F.col("u") == F.col("node")).where("v > u")
        edges = stored(large.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "edges")

        near = _least(edges, "nearest")
        small = edges.join(near, F.col("u") == F.col("node")).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(near.toDF("u", "v")).where("u <> v").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first()
        if state == before:
            return edges.toDF("node", "component")
        before = state
