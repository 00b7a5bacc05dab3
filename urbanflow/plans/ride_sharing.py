"""How many taxi rides could have been shared.

Two trips on one route can share a ride when they start within the waiting
time of each other.  In the order of time, trips form runs without a longer
gap; no pair spans two runs, and within a run neighbours can be paired from the
start, so a run of n trips has n / 2 pairs, rounded down, and none is larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.lookups import row_hash
from ..sources.tables import read_table

ROUTE = ("PULocationID", "DOLocationID")


def runs(rows: DataFrame, keys: tuple[str, ...], wait: Column) -> DataFrame:
    """Join rows (first, last, trips) of equal ``keys`` whose gaps are at most ``wait`` to one row."""
    in_time = Window.partitionBy(*keys).orderBy("first", "last")
    gap = F.coalesce(F.col("first") > F.lag("last").over(in_time) + wait, F.lit(True))
    return (rows.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")).drop("run"))


def shared_ride_pairs(trips: DataFrame, wait_minutes: int = 5) -> DataFrame:
    """Distinct trips, the most pairs that can share a ride, and their share, for every pickup zone.

    Runs are formed within days first, so a busy route spreads over tasks; what
    is left to join for a route is at most one run per waiting time, however
    many trips it has.
    """
    wait = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(wait_minutes))
    pickup = F.col("tpep_pickup_datetime")
    starts = (trips.where(pickup.isNotNull() & F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull())
              .select(*ROUTE, pickup.alias("first"), *row_hash(trips.columns)).distinct()
              .select(*ROUTE, "first", F.col("first").alias("last"), F.to_date("first").alias("day"), F.lit(1).alias("trips")))
    whole = runs(runs(starts, (*ROUTE, "day"), wait).drop("day"), ROUTE, wait)
    return (whole.groupBy("PULocationID").agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("pairs"))
            .withColumn("share", F.col("pairs") / F.col("trips")))


def run_shared_ride_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_ride_pairs(read_table(spark, data_dir, "taxi_trips"))


# ---------------------------------------------------------------- the same result stated in SQL (DuckDB, tables as views), used by the tests

SHARED_RIDE_PAIRS_SQL = """WITH t AS (SELECT DISTINCT * FROM taxi_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
g AS (SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS pickup, coalesce(pickup > lag(pickup) OVER r + INTERVAL 5 MINUTE, true) AS gap
  FROM t WINDOW r AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)),
n AS (SELECT PULocationID, DOLocationID, sum(CAST(gap AS INTEGER)) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY pickup
  RANGE UNBOUNDED PRECEDING) AS run FROM g),
c AS (SELECT PULocationID, count(*) AS trips FROM n GROUP BY PULocationID, DOLocationID, run)
SELECT PULocationID, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(trips // 2) AS BIGINT) AS pairs, pairs / sum(trips) AS share FROM c GROUP BY 1"""
