"""Approximate statistics and graph ranking over trips.

Quantiles and distinct counts use mergeable sketches; heavy pickup zones an
exact partial count (the zone domain is small, so it is cheaper than a
sketch and has no error); the zone ranking runs PageRank over the zone flow
graph, whose size is bounded by the number of zone pairs, not by trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import file_month, file_year
from ..functions.times import hour_start
from ..operators.graph import pagerank
from ..operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from ..sources.tables import read_table
from .trip_reports import both_layouts, with_pickup_borough
from .trips import drop_repeated_headers


def approx_trip_distance_quantiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile trip distance per pickup borough."""
    rows = drop_repeated_headers(trips).select("PULocationID", "trip_distance")
    rows = with_pickup_borough(rows.where(F.col("trip_distance").isNotNull()), zones)
    return approx_quantiles(rows, ["borough"], "trip_distance", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_fare_quantiles_by_month(zone_trips: DataFrame, coord_trips: DataFrame) -> DataFrame:
    """Fare quartiles per file month over both layouts."""
    rows = drop_repeated_headers(both_layouts(zone_trips, coord_trips, "fare_amount", "store_and_fwd_flag",
                                              "source_file"))
    rows = rows.select(file_year("source_file").alias("year"), file_month("source_file").alias("month"),
                       "fare_amount")
    return approx_quantiles(rows, ["year", "month"], "fare_amount", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def approx_distinct_zone_pairs(trips: DataFrame) -> DataFrame:
    """Per file month: trips, and approximate distinct zone pairs and pickup hours."""
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    pair = F.when(pu.isNotNull() & do.isNotNull(), F.struct(pu, do))
    return (trips.groupBy(file_year("source_file").alias("year"), file_month("source_file").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"), approx_distinct(pair).alias("zone_pairs"),
                 approx_distinct(hour_start("tpep_pickup_datetime")).alias("pickup_hours")))


def approx_top_pickup_zones(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones above ``share`` of trips with a known pickup zone."""
    return heavy_hitters(trips.select("PULocationID"), "PULocationID", share)


def zone_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of taxi zones over the graph of trips between them (self-loops included)."""
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    edges = (trips.where(pu.isNotNull() & do.isNotNull())
             .groupBy(pu.alias("src"), do.alias("dst")).agg(F.count(F.lit(1)).alias("weight")))
    # Zones seen only on trips whose other end is unknown are nodes without edges.
    ends = trips.select(F.explode(F.array(pu, do)).alias("node")).where(F.col("node").isNotNull())
    return pagerank(edges, damping=damping, nodes=ends).select(F.col("node").alias("LocationID"), "rank")


def run_approx_trip_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_trip_distance_quantiles(read_table(spark, data_dir, "taxi_trips"),
                                          read_table(spark, data_dir, "taxi_zones"))


def run_approx_fare_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_fare_quantiles_by_month(read_table(spark, data_dir, "taxi_trips"),
                                          read_table(spark, data_dir, "taxi_trips_coords"))


def run_approx_distinct_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_zone_pairs(read_table(spark, data_dir, "taxi_trips"))


def run_approx_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_pickup_zones(read_table(spark, data_dir, "taxi_trips"))


def run_zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_flow_rank(read_table(spark, data_dir, "taxi_trips"))
