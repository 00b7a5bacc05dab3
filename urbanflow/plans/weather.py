"""Weather cleaning and weather-joined reports.

Hourly observations at one city point are kept in UTC; reports that meet
trips or collisions (whose clocks are New York wall clocks) convert the
weather to the local wall clock first, averaging hours that repeat when the
clocks go back.  Weather per hour is small (one row per hour), so the joins
with per-hour trip or collision counts are joins of two aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import replace_aliases
from ..functions.times import epoch_to_local, hour_start, utc_to_local
from ..functions.units import celsius_to_fahrenheit, kmh_to_mph, mm_to_inches
from ..sources.feeds import DOCUMENT_SEPARATOR, NEW_DOCUMENT, document_pieces, parse_documents
from ..sources.loads import LoadedOutput
from ..sources.schemas import WEATHER_DOCUMENT_SCHEMA
from ..sources.tables import read_table
from .collisions import CLEAN_COLLISIONS_SQL, clean_collisions

LOCAL_ZONE = "America/New_York"

# Precipitation bands in mm per hour: dry is exactly 0, heavy is 2.5 and above.
HEAVY_RAIN_MM = 2.5


def ntz(moment: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (folded into the plan, so filters on it reach the scan)."""
    return F.to_timestamp_ntz(F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")))


def clean_hourly_weather(hourly: DataFrame, start_year: int = 2015, end_year: int = 2020) -> DataFrame:
    """Hours of ``[start_year, end_year]`` in imperial units, without sunshine and condition code."""
    t = F.col("time")
    rows = hourly.where((t >= ntz(dt.datetime(start_year, 1, 1))) & (t < ntz(dt.datetime(end_year + 1, 1, 1))))
    return rows.select(
        "time", celsius_to_fahrenheit("temp").alias("temp"), celsius_to_fahrenheit("dwpt").alias("dwpt"),
        F.col("rhum").cast("double").alias("rhum"), mm_to_inches("prcp").alias("prcp"),
        mm_to_inches("snow").alias("snow"), F.col("wdir").cast("double").alias("wdir"),
        kmh_to_mph("wspd").alias("wspd"), kmh_to_mph("wpgt").alias("wpgt"), F.col("pres").cast("double").alias("pres"))


def write_clean_hourly_weather(spark: SparkSession, start_year: int, end_year: int, input_dir: str,
                               output_path: str) -> DataFrame:
    """Entry point: clean the years of hourly weather in ``input_dir`` into Parquet at ``output_path``,
    replacing the previous output; returns the written output read back."""
    clean_hourly_weather(read_table(spark, input_dir, "hourly_weather"), start_year, end_year) \
        .write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def local_hourly_weather(hourly: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Mean temperature (C), precipitation (mm) and wind (km/h) per local wall-clock hour."""
    return (hourly.groupBy(hour_start(utc_to_local("time", zone)).alias("hour"))
            .agg(F.avg("temp").alias("temp"), F.avg("prcp").alias("prcp"), F.avg("wspd").alias("wspd")))


def precip_band(prcp: Column) -> Column:
    return (F.when(prcp.isNull(), "unknown").when(prcp == 0, "dry").when(prcp < HEAVY_RAIN_MM, "light")
            .otherwise("heavy"))


def hourly_trips_with_weather(trips: DataFrame, hourly: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Trips per local pickup hour with that hour's weather (NULL when the hour has none)."""
    per_hour = (trips.where(F.col("tpep_pickup_datetime").isNotNull())
                .groupBy(hour_start("tpep_pickup_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("trips")))
    return per_hour.join(local_hourly_weather(hourly, zone), "hour", "left").select(
        "hour", "trips", "temp", "prcp", "wspd")


def trips_by_precip_band(trips: DataFrame, hourly: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    hours = hourly_trips_with_weather(trips, hourly, zone)
    return (hours.groupBy(precip_band(F.col("prcp")).alias("band"))
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("trips").alias("trips"))
            .withColumn("trips_per_hour", F.col("trips") / F.col("hours")))


def collisions_by_precip_band(collisions: DataFrame, hourly: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    per_hour = (clean_collisions(collisions).where(F.col("crash_date_time").isNotNull())
                .groupBy(hour_start("crash_date_time").alias("hour"))
                .agg(F.count(F.lit(1)).alias("collisions"),
                     F.coalesce(F.sum("number_of_persons_injured"), F.lit(0)).alias("injured")))
    hours = per_hour.join(local_hourly_weather(hourly, zone), "hour", "left")
    return (hours.groupBy(precip_band(F.col("prcp")).alias("band"))
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("collisions").alias("collisions"),
                 F.sum("injured").cast("bigint").alias("injured"))
            .withColumn("collisions_per_hour", F.col("collisions") / F.col("hours")))


def hourly_weather_gaps(hourly: DataFrame) -> DataFrame:
    """Whole hours between the first and last observation seen zero times or more than once.

    The span is generated as a distributed range (one row per hour) and
    joined with the per-hour counts; only the two bounds reach the driver.
    """
    bounds = hourly.agg(F.min("time").alias("first"), F.max("time").alias("last")).first()
    if bounds["first"] is None:
        return hourly.sparkSession.createDataFrame([], "hour timestamp_ntz, rows bigint")
    first, last = bounds["first"], bounds["last"]
    start = first.replace(minute=0, second=0, microsecond=0)
    if start < first:
        start += dt.timedelta(hours=1)
    n = int((last - start).total_seconds() // 3600) + 1 if last >= start else 0
    hours = hourly.sparkSession.range(n).select(
        (ntz(start) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour"))
    counts = hourly.groupBy(F.col("time").alias("hour")).agg(F.count(F.lit(1)).alias("rows"))
    return (hours.join(counts, "hour", "left").select("hour", F.coalesce("rows", F.lit(0)).alias("rows"))
            .where(F.col("rows") != 1))


def clean_borough_weather(polls: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Current-weather documents flattened to one observation per borough and poll.

    ``Time`` is the poll's epoch time on the ``zone`` wall clock; the feed's
    ``Bronx County`` becomes ``Bronx``; a missing field or an empty
    ``weather`` list gives NULL rather than failing.  Units are as the feed
    sends them (kelvin, metres, metres per second).
    """
    first = F.get(F.col("weather"), 0)
    return polls.select(
        epoch_to_local("dt", zone).alias("Time"), replace_aliases("name").alias("Location"),
        F.col("main.temp").alias("Temp"), F.col("main.feels_like").alias("Feels like"),
        first.getField("main").alias("Main"), first.getField("description").alias("Description"),
        F.col("visibility").alias("Visibility"), F.col("wind.speed").alias("Wind Speed"))


def append_borough_weather(spark: SparkSession, landing_dir: str, output_path: str,
                           separator: str = DOCUMENT_SEPARATOR) -> DataFrame:
    """Entry point: add the documents that landed since the last run; returns all observations so far.

    Polls are appended to files, so the output's log keeps how long each file
    was and how many of its documents are loaded.  Only files that have grown
    are read.  A document that is still being written at the end of a file
    waits for the next run.  ``separator`` is the text between documents (see
    ``sources.feeds.document_pieces``).
    """
    output = LoadedOutput(spark, output_path, ["Location"])
    schema = clean_borough_weather(spark.createDataFrame([], WEATHER_DOCUMENT_SCHEMA)).schema
    loaded: dict[str, tuple[int, int]] = {}
    for source in output.loaded_sources():
        documents, length, path = source.split(" ", 2)
        loaded[path] = max(loaded.get(path, (0, 0)), (int(documents), int(length)))
    pieces = document_pieces(spark, landing_dir, separator, [(path, length) for path, (_, length) in loaded.items()])
    # Opening many small files takes longer than keeping their text for the second look.
    pieces = pieces.persist()
    try:
        blocks = (pieces.groupBy("path", "block")
                  .agg(F.min("row").alias("first"), F.count("*").alias("n"), F.max_by(F.col("value").rlike(r"\}\s*\z"), "row").alias("whole"),
                       F.bool_or(F.col("value").rlike(NEW_DOCUMENT)).alias("glued"), F.max("length").alias("length"))
                  .orderBy("path", "block").collect())
        blocks = [r for r in blocks if r["length"] > loaded.get(r["path"], (0, 0))[1]]
        if not blocks:
            return output.read(schema)
        if any(r["glued"] for r in blocks):
            raise ValueError("these documents do not meet at the separator")
        # A document's place in its file: those in earlier blocks, and those before it in its own.
        places, ends, whole = [], {}, {}
        for r in blocks:
            before = ends.get(r["path"], 0)
            places.append((r["path"], r["block"], before - r["first"], loaded.get(r["path"], (0, 0))[0]))
            ends[r["path"]], whole[r["path"]] = before + r["n"], r["length"] if r["whole"] else 0
        ends = {path: n if whole[path] else n - 1 for path, n in ends.items()}
        limits = spark.createDataFrame([(*p, ends[p[0]]) for p in places], "path string, block long, shift long, start long, end long")
        place = F.col("row") + F.col("shift")
        fresh = pieces.join(F.broadcast(limits), ["path", "block"]).where((place >= F.col("start")) & (place < F.col("end")))
        # Rebalanced, so that the number of files written follows from the rows and not from the number of files read.
        output.add(clean_borough_weather(parse_documents(fresh)).hint("rebalance", "Location"),
                   [f"{n} {whole[path]} {path}" for path, n in ends.items()])
    finally:
        pieces.unpersist()
    return output.read(schema)


def weather_condition_counts(polls: DataFrame) -> DataFrame:
    return (clean_borough_weather(polls).groupBy("Location", "Main")
            .agg(F.count(F.lit(1)).alias("observations"), F.avg("Temp").alias("avg_temp")))


def daily_borough_temperature(polls: DataFrame) -> DataFrame:
    rows = clean_borough_weather(polls).where(F.col("Temp").isNotNull())
    return (rows.groupBy("Location", F.to_date("Time").alias("day"))
            .agg(F.count(F.lit(1)).alias("polls"), F.min("Temp").alias("low"), F.max("Temp").alias("high"),
                 F.avg("Temp").alias("mean")))


# ---------------------------------------------------------------- jobs over a data folder

def run_clean_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_hourly_weather(read_table(spark, data_dir, "hourly_weather"))


def run_hourly_trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_trips_with_weather(read_table(spark, data_dir, "taxi_trips"),
                                     read_table(spark, data_dir, "hourly_weather"))


def run_trips_by_precip_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_by_precip_band(read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "hourly_weather"))


def run_collisions_by_precip_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return collisions_by_precip_band(read_table(spark, data_dir, "collisions"),
                                     read_table(spark, data_dir, "hourly_weather"))


def run_hourly_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_weather_gaps(read_table(spark, data_dir, "hourly_weather"))


def run_clean_borough_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_borough_weather(read_table(spark, data_dir, "weather_polls"))


def run_weather_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_condition_counts(read_table(spark, data_dir, "weather_polls"))


def run_daily_borough_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_borough_temperature(read_table(spark, data_dir, "weather_polls"))


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB, tables as views), used by the tests

_LOCAL_HOUR_SQL = f"date_trunc('hour', timezone('{LOCAL_ZONE}', time AT TIME ZONE 'UTC'))"
WEATHER_HOURS_SQL = f"""SELECT {_LOCAL_HOUR_SQL} AS hour, avg(temp) AS temp, avg(prcp) AS prcp, avg(wspd) AS wspd
FROM hourly_weather GROUP BY 1"""
_BAND_SQL = f"""CASE WHEN prcp IS NULL THEN 'unknown' WHEN prcp = 0 THEN 'dry' WHEN prcp < {HEAVY_RAIN_MM} THEN 'light'
  ELSE 'heavy' END"""

CLEAN_HOURLY_WEATHER_SQL = """SELECT time, round(CAST(temp AS DOUBLE) * 9 / 5 + 32, 1) AS temp,
  round(CAST(dwpt AS DOUBLE) * 9 / 5 + 32, 1) AS dwpt, CAST(rhum AS DOUBLE) AS rhum,
  round(CAST(prcp AS DOUBLE) / 25.4, 3) AS prcp, round(CAST(snow AS DOUBLE) / 25.4, 3) AS snow,
  CAST(wdir AS DOUBLE) AS wdir, round(CAST(wspd AS DOUBLE) * 0.6214, 1) AS wspd,
  round(CAST(wpgt AS DOUBLE) * 0.6214, 1) AS wpgt, CAST(pres AS DOUBLE) AS pres
FROM hourly_weather WHERE time >= TIMESTAMP '2015-01-01 00:00:00' AND time < TIMESTAMP '2021-01-01 00:00:00'"""

HOURLY_TRIPS_WITH_WEATHER_SQL = f"""WITH t AS (SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS trips
  FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1), w AS ({WEATHER_HOURS_SQL})
SELECT t.hour, t.trips, w.temp, w.prcp, w.wspd FROM t LEFT JOIN w USING (hour)"""

TRIPS_BY_PRECIP_BAND_SQL = f"""SELECT {_BAND_SQL} AS band, count(*) AS hours, sum(trips) AS trips,
  sum(trips) / count(*) AS trips_per_hour FROM ({HOURLY_TRIPS_WITH_WEATHER_SQL}) GROUP BY 1"""

COLLISIONS_BY_PRECIP_BAND_SQL = f"""WITH c AS (SELECT date_trunc('hour', crash_date_time) AS hour, count(*) AS collisions,
  coalesce(sum(number_of_persons_injured), 0) AS injured FROM ({CLEAN_COLLISIONS_SQL})
  WHERE crash_date_time IS NOT NULL GROUP BY 1), w AS ({WEATHER_HOURS_SQL})
SELECT {_BAND_SQL} AS band, count(*) AS hours, sum(collisions) AS collisions, CAST(sum(injured) AS BIGINT) AS injured,
  sum(collisions) / count(*) AS collisions_per_hour FROM c LEFT JOIN w USING (hour) GROUP BY 1"""

HOURLY_WEATHER_GAPS_SQL = """WITH b AS (SELECT min(time) AS first, max(time) AS last FROM hourly_weather),
h AS (SELECT unnest(generate_series(date_trunc('hour', first) + CASE WHEN date_trunc('hour', first) < first
  THEN INTERVAL 1 HOUR ELSE INTERVAL 0 HOUR END, last, INTERVAL 1 HOUR)) AS hour FROM b),
c AS (SELECT time AS hour, count(*) AS rows FROM hourly_weather GROUP BY 1)
SELECT h.hour, coalesce(c.rows, 0) AS rows FROM h LEFT JOIN c USING (hour) WHERE coalesce(c.rows, 0) <> 1"""

CLEAN_BOROUGH_WEATHER_SQL = f"""SELECT timezone('{LOCAL_ZONE}', to_timestamp(dt)) AS "Time",
  CASE WHEN name = 'Bronx County' THEN 'Bronx' ELSE name END AS "Location", main.temp AS "Temp",
  main.feels_like AS "Feels like", weather[1].main AS "Main", weather[1].description AS "Description",
  visibility AS "Visibility", wind.speed AS "Wind Speed" FROM weather_polls"""

WEATHER_CONDITION_COUNTS_SQL = f"""SELECT "Location", "Main", count(*) AS observations, avg("Temp") AS avg_temp
FROM ({CLEAN_BOROUGH_WEATHER_SQL}) GROUP BY 1, 2"""

DAILY_BOROUGH_TEMPERATURE_SQL = f"""SELECT "Location", CAST("Time" AS DATE) AS day, count(*) AS polls, min("Temp") AS low,
  max("Temp") AS high, avg("Temp") AS mean FROM ({CLEAN_BOROUGH_WEATHER_SQL}) WHERE "Temp" IS NOT NULL GROUP BY 1, 2"""
