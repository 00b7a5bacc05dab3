"""Link analysis on weighted directed graphs held as DataFrames of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Iterations between lineage cuts and convergence checks.
CHECK_EVERY = 10

# Largest node count for which the rank vector is broadcast to the tasks holding edges.
MAX_BROADCAST_NODES = 5_000_000


def _with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (a broadcast of one row, no pairs)."""
    return df.withColumn("_one", F.lit(0)).join(F.broadcast(scalar.withColumn("_one", F.lit(0))), "_one").drop("_one")


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 500,
             nodes: DataFrame | None = None) -> DataFrame:
    """Stationary PageRank of a weighted directed graph, as ``(node, rank)``.

    ``rank(v) = (1 - d)/n + d * (sum_u rank(u) w(u,v)/out(u) + sum over dangling u of rank(u)/n)``;
    ranks sum to 1.  ``nodes`` (one column ``node``) adds nodes without
    edges, which are dangling.

    The iteration ``x = d * M x + (1 - d)/n`` leaves out the dangling term;
    its fixed point, divided by its sum, is exactly the PageRank vector with
    dangling mass spread evenly.  So each step is one join of the edge list
    with the vector and one aggregation per target node, and the plan grows
    by one step per iteration.  Every ``CHECK_EVERY`` iterations the vector
    is checkpointed to the shared checkpoint folder (cutting the lineage, so
    a lost executor recomputes at most that many steps) and the L1 change,
    one number, is checked on the driver.
    """
    checkpoint_root(edges.sparkSession)
    e = (edges.where(F.col(weight) > 0)
         .groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.sum(weight).cast("double").alias("w")))
    out = e.groupBy("u").agg(F.sum("w").alias("out"))
    links = e.join(out, "u").select("u", "v", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    ends = e.select(F.col("u").alias("node")).union(e.select(F.col("v").alias("node")))
    if nodes is not None:
        ends = ends.union(nodes.select("node"))
    vertices = ends.distinct().checkpoint()
    n = vertices.count()
    if n == 0:
        return vertices.select("node", F.lit(0.0).alias("rank"))
    teleport = (1 - damping) / n
    # The vector has one row per node: with a checked small node count it is broadcast, and
    # an iteration then shuffles only the per-target partial sums.
    share = F.broadcast if n <= MAX_BROADCAST_NODES else (lambda df: df)
    x = vertices.select("node", F.lit(1.0 / n).alias("x"))
    done = 0
    while done < max_iter:
        previous = x
        for _ in range(min(CHECK_EVERY, max_iter - done)):
            contrib = (links.join(share(x.select(F.col("node").alias("u"), "x")), "u")
                       .groupBy(F.col("v").alias("node")).agg(F.sum(F.col("x") * F.col("p")).alias("c")))
            x = vertices.join(share(contrib), "node", "left").select(
                "node", (F.lit(teleport) + damping * F.coalesce("c", F.lit(0.0))).alias("x"))
            done += 1
        x = x.checkpoint()
        delta = (x.join(previous.select("node", F.col("x").alias("_prev")), "node")
                 .agg(F.sum(F.abs(F.col("x") - F.col("_prev")))).first()[0])
        if delta is not None and delta < tol:
            break
    total = x.agg(F.sum("x").alias("_total"))
    return _with_scalar(x, total).select("node", (F.col("x") / F.col("_total")).alias("rank"))
