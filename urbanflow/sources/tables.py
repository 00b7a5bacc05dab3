"""Reading the raw tables.

Each raw dataset is one Parquet dataset named after the table inside a data
folder (``<folder>/<table>.parquet``), either a single file or a directory
with ``key=value`` partitions, which Spark discovers and restores as columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables the jobs read.
RAW_TABLES = (
    "taxi_trips", "taxi_trips_coords", "trip_files", "taxi_zones", "zip_counties",
    "zip_boroughs", "zip_centroids", "collisions", "hourly_weather", "weather_polls",
    "sensor_readings",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
