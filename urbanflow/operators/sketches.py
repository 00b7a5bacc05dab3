"""Approximate aggregates with stated error bounds.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
distinct counts HyperLogLog++ (``approx_count_distinct``).  Both are partial
aggregates: each task builds a small sketch per group and only sketches
cross the shuffle, whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000

# Relative standard deviation of distinct-count estimates.
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, keys: Sequence, value: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact group size ``trips`` and approximate quantiles of ``value`` per group.

    Each returned quantile is a value of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    rows = df.where(F.col(value).isNotNull())
    qs = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"), qs.alias("_q"))
    return out.select(*[k if isinstance(k, str) else k for k in out.columns[:len(keys)]], "trips",
                      *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def approx_distinct(c: Column, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(c, rsd)


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding more than ``share`` of the non-NULL rows, with their counts.

    The count per key is an exact partial aggregation (one small row per key
    and task crosses the shuffle); the threshold uses the total taken from
    the grouped result, whose size is the number of distinct keys.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    return counts.withColumn("_n", total).where(F.col("trips") > F.col("_n") * share).drop("_n")
