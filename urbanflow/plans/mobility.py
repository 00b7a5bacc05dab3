"""One daily table per borough of trips, revenue, collisions and weather.

Every dataset is added up to days and boroughs before they meet, so the joins
are between small tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import COUNTY_BOROUGHS
from ..functions.units import money_total
from ..sources.tables import read_table
from .trip_reports import both_layouts
from .trips import LOAD_TRIPS_SQL, drop_repeated_headers, load_trips_from, with_file_period
from .weather import WEATHER_HOURS_SQL, local_hourly_weather

BOROUGHS = tuple(sorted(COUNTY_BOROUGHS.values()))


def borough_days(spark: SparkSession, start_year: int, end_year: int) -> DataFrame:
    """Every day of the years with every borough."""
    first = dt.date(start_year, 1, 1)
    days = spark.range((dt.date(end_year + 1, 1, 1) - first).days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    return days.select(F.explode(F.array(*map(F.lit, BOROUGHS))).alias("borough"), "day")


def borough_daily_mobility(loaded: DataFrame, loaded_months: DataFrame, collisions: DataFrame, hourly_weather: DataFrame,
                           start_year: int = 2015, end_year: int = 2020) -> DataFrame:
    """Trips, revenue, collisions, casualties and weather for every day and borough of the years.

    ``loaded`` holds cleaned trips, ``loaded_months`` the year and month of
    every trip file: a day without trips has 0 if its month's file is there
    and NULL if it is missing.  Days without collisions have 0.  Temperature
    is the mean and precipitation the sum of the day's local hours, NULL
    without values, alike for all boroughs.
    """
    trips = (loaded.groupBy(F.to_date("tpep_pickup_datetime").alias("day"), F.col("PULocationID").alias("borough"))
             .agg(F.count("*").alias("trips"), money_total("total_amount").alias("revenue")))
    crashes = (collisions.groupBy(F.col("crash_date").alias("day"), F.upper("borough").alias("name"))
               .agg(F.count("*").alias("collisions"), F.sum("number_of_persons_injured").alias("injured"),
                    F.sum("number_of_persons_killed").alias("killed")))
    weather = (local_hourly_weather(hourly_weather).groupBy(F.to_date("hour").alias("day"))
               .agg(F.avg("temp").alias("temp"), F.sum("prcp").alias("prcp")))
    months = loaded_months.select("year", "month", F.lit(True).alias("landed")).distinct()
    grid = borough_days(loaded.sparkSession, start_year, end_year).withColumns(
        {"name": F.upper("borough"), "year": F.year("day"), "month": F.month("day")})
    rows = (grid.join(months, ["year", "month"], "left").join(trips, ["borough", "day"], "left")
            .join(crashes, ["name", "day"], "left").join(weather, "day", "left"))
    known = lambda c, kind: F.when(F.col("landed"), F.coalesce(c, F.lit(0))).cast(kind).alias(c)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return rows.select("borough", "day", known("trips", "bigint"), known("revenue", "decimal(18,2)"),
                       count("collisions"), count("injured"), count("killed"), "temp", "prcp")


def run_borough_daily_mobility(spark: SparkSession, data_dir: str, start_year: int = 2015, end_year: int = 2020) -> DataFrame:
    files = both_layouts(read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "taxi_trips_coords"), "store_and_fwd_flag", "source_file")
    return borough_daily_mobility(load_trips_from(spark, data_dir, ends=("pickup",)), with_file_period(drop_repeated_headers(files)),
                                  read_table(spark, data_dir, "collisions"), read_table(spark, data_dir, "hourly_weather"), start_year, end_year)


# ---------------------------------------------------------------- the same result stated in SQL (DuckDB, tables as views), used by the tests

BOROUGH_DAILY_MOBILITY_SQL = f"""WITH l AS ({LOAD_TRIPS_SQL}), w AS ({WEATHER_HOURS_SQL}),
g AS (SELECT b AS borough, CAST(d AS DATE) AS day FROM (SELECT unnest([{", ".join(f"'{b}'" for b in BOROUGHS)}]) AS b),
  generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) t(d)),
t AS (SELECT PULocationID AS borough, CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trips,
  coalesce(sum(CAST(round(CAST(total_amount AS DOUBLE), 2) AS DECIMAL(18, 2))), 0) AS revenue FROM l GROUP BY 1, 2),
c AS (SELECT upper(borough) AS name, crash_date AS day, count(*) AS collisions, sum(number_of_persons_injured) AS injured,
  sum(number_of_persons_killed) AS killed FROM collisions GROUP BY 1, 2),
d AS (SELECT CAST(hour AS DATE) AS day, avg(temp) AS temp, sum(prcp) AS prcp FROM w GROUP BY 1),
m AS (SELECT DISTINCT year, month FROM l)
SELECT g.borough, g.day, CASE WHEN m.year IS NOT NULL THEN coalesce(t.trips, 0) END AS trips,
  CASE WHEN m.year IS NOT NULL THEN coalesce(t.revenue, 0) END AS revenue, coalesce(c.collisions, 0) AS collisions,
  coalesce(c.injured, 0) AS injured, coalesce(c.killed, 0) AS killed, d.temp, d.prcp
FROM g LEFT JOIN m ON m.year = year(g.day) AND m.month = month(g.day) LEFT JOIN t ON t.borough = g.borough AND t.day = g.day
LEFT JOIN c ON c.name = upper(g.borough) AND c.day = g.day LEFT JOIN d ON d.day = g.day"""
