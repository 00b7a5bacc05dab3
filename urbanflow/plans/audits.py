"""Table audits: row counts, column profiles and time extents of the raw tables.

The files' footers hold the number of rows and of NULLs in every column, so the
profile of a table without nested columns reads no data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from ..functions.times import epoch_to_utc
from ..sources.tables import RAW_TABLES, read_table


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table_name).alias("table_name"), "rows")


# A session's settings for counting in Parquet footers.
FOOTER_SETTINGS = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}

PROFILE_SCHEMA = "table_name string, column_name string, position int, data_type string, non_null bigint, rows bigint"


def count_values(df: DataFrame) -> list[int]:
    """The number of rows, then that of the non-NULL values in every column."""
    return list(df.agg(F.count("*"), *[F.count(F.col(f"`{c}`")) for c in df.columns]).first())


def profile_tables(spark: SparkSession, data_dir: str, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Name, position, Spark SQL type, non-NULL count and row count of every column of the tables in ``data_dir``.

    The values are counted at once, in the files' footers where those have
    the numbers, by a session of its own with the settings for it.
    """
    session = spark.newSession()
    for key, value in FOOTER_SETTINGS.items():
        session.conf.set(key, value)
    rows = []
    for table in tables:
        df = read_table(spark, data_dir, table)
        # Spark finds a column's numbers in a footer by its position, which nested columns shift.
        nested = any(isinstance(f.dataType, (ArrayType, MapType, StructType, VariantType)) for f in df.schema)
        try:
            total, *values = count_values(df if nested else read_table(session, data_dir, table))
        except Exception as error:
            if "spark.sql.parquet.aggregatePushdown" not in str(error):
                raise
            total, *values = count_values(df)  # the files were written without these numbers
        rows += [(table, f.name, i, f.dataType.simpleString(), n, total) for i, (f, n) in enumerate(zip(df.schema, values), 1)]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def time_extent(df: DataFrame, table_name: str, column: str, as_timestamp=None) -> DataFrame:
    """Earliest and latest non-NULL value of a time column, as TIMESTAMP_NTZ."""
    value = as_timestamp if as_timestamp is not None else F.col(column).cast("timestamp_ntz")
    return df.agg(F.min(value).alias("earliest"), F.max(value).alias("latest")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "earliest", "latest")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def run_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all([row_count(read_table(spark, data_dir, t), t) for t in RAW_TABLES])


def run_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_tables(spark, data_dir)


def run_time_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = lambda name: read_table(spark, data_dir, name)
    return union_all([
        time_extent(t("taxi_trips"), "taxi_trips", "tpep_pickup_datetime"),
        time_extent(t("taxi_trips_coords"), "taxi_trips_coords", "tpep_pickup_datetime"),
        time_extent(t("collisions"), "collisions", "crash_date"),
        time_extent(t("hourly_weather"), "hourly_weather", "time"),
        time_extent(t("weather_polls"), "weather_polls", "dt", epoch_to_utc("dt")),
        time_extent(t("sensor_readings"), "sensor_readings", "landed_at"),
    ])


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB, tables as views), used by the tests

TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in RAW_TABLES)

TIME_EXTENTS_SQL = """SELECT 'taxi_trips' AS table_name, 'tpep_pickup_datetime' AS column_name,
  min(tpep_pickup_datetime) AS earliest, max(tpep_pickup_datetime) AS latest FROM taxi_trips
UNION ALL SELECT 'taxi_trips_coords', 'tpep_pickup_datetime', min(tpep_pickup_datetime), max(tpep_pickup_datetime)
  FROM taxi_trips_coords
UNION ALL SELECT 'collisions', 'crash_date', CAST(min(crash_date) AS TIMESTAMP), CAST(max(crash_date) AS TIMESTAMP)
  FROM collisions
UNION ALL SELECT 'hourly_weather', 'time', min(time), max(time) FROM hourly_weather
UNION ALL SELECT 'weather_polls', 'dt', CAST(to_timestamp(min(dt)) AS TIMESTAMP), CAST(to_timestamp(max(dt)) AS TIMESTAMP)
  FROM weather_polls
UNION ALL SELECT 'sensor_readings', 'landed_at', min(landed_at), max(landed_at) FROM sensor_readings"""
