"""Connected components of large graphs by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.batches import cut_lineage


def _point_to_least(edges: DataFrame) -> DataFrame:
    """For every node its neighbours (columns node, other), each paired with the least of them and the node."""
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return edges.join(least.hint("merge"), "node")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) per node of the edges; the component is its least node.

    Each round links every node's larger neighbours, then its smaller ones,
    to the least node in sight; the number of rounds grows with the logarithm
    of the number of nodes, and no round holds a component in one task or gathers nodes on the driver.
    Edges with a NULL end are ignored.
    """
    x, y = F.col(a), F.col(b)
    edges = cut_lineage(edges.where(x != y).select(F.greatest(x, y).alias("node"), F.least(x, y).alias("other")).distinct())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _point_to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        smaller = _point_to_least(larger)
        edges = cut_lineage(smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
                            .unionAll(smaller.select("node", F.col("least").alias("other"))).where("node != other").distinct())
        before, state = state, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
        if state == before:
            break
    return edges.select("node", F.col("other").alias("component")).unionAll(
        edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
