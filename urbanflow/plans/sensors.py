"""Traffic-sensor cleaning and reports.

A reading is fresh when its time is strictly after 00:00 of the day before
the run date (``as_of``).  Broken sensors report 1978 dates and stale ones
lag by days; both are removed by that cut-off.  The run date is a parameter;
the jobs over a data folder use the day the first snapshot landed, so that a
whole history of snapshots is judged as of its start.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import SENSOR_TIME_FORMATS, parse_timestamp
from ..sources.loads import LoadedOutput
from ..sources.tables import read_table
from .weather import CLEAN_BOROUGH_WEATHER_SQL, clean_borough_weather, ntz

# Feed columns the cleaned readings do not keep.
DROPPED_FEED_COLUMNS = ("Status", "linkId", "Transcom_id", "Owner", "EncodedPolyLine", "EncodedPolyLineLvls")

CLEAN_SENSOR_COLUMNS = ("Id", "Speed", "TravelTime", "DataAsOf", "linkPoints", "Borough", "linkName")

# Readings dated before this come from broken sensors.
BROKEN_BEFORE = dt.datetime(2000, 1, 1)


def freshness_cutoff(as_of: dt.date) -> Column:
    """00:00 of the day before ``as_of``: fresh readings are strictly later."""
    return ntz(dt.datetime.combine(as_of - dt.timedelta(days=1), dt.time()))


def typed_readings(readings: DataFrame, formats: Sequence[str] = SENSOR_TIME_FORMATS) -> DataFrame:
    """Feed text typed: ``Speed`` double, ``TravelTime`` int, ``DataAsOf`` parsed (NULL when unreadable)."""
    return readings.withColumns({
        "Id": F.col("Id").cast("string"),
        "Speed": F.col("Speed").try_cast("double"),
        "TravelTime": F.col("TravelTime").try_cast("int"),
        "DataAsOf": parse_timestamp("DataAsOf", formats),
    })


def clean_sensors(readings: DataFrame, as_of: dt.date, formats: Sequence[str] = SENSOR_TIME_FORMATS) -> DataFrame:
    """Fresh readings, typed, without the six feed-internal columns and the landing metadata."""
    typed = typed_readings(readings, formats)
    return typed.where(F.col("DataAsOf") > freshness_cutoff(as_of)).select(*CLEAN_SENSOR_COLUMNS)


def sensor_speed_by_borough_hour(readings: DataFrame, as_of: dt.date,
                                 formats: Sequence[str] = SENSOR_TIME_FORMATS) -> DataFrame:
    """Readings, distinct links and mean speed per borough and hour of day of fresh readings.

    Aggregated in two steps, per link first, so a distinct count never
    gathers raw readings.
    """
    return borough_hour_speed(link_hour_partials(clean_sensors(readings, as_of, formats)))


def link_hour_partials(clean: DataFrame) -> DataFrame:
    """Per (Borough, hour of day, link): reading count and speed sum, for readings with a speed."""
    return (clean.where(F.col("Speed").isNotNull())
            .groupBy("Borough", F.hour("DataAsOf").alias("hour_of_day"), "Id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("Speed").alias("speed_sum")))


def borough_hour_speed(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("Borough", "hour_of_day")
            .agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("links"),
                 (F.sum("speed_sum") / F.sum("n")).alias("avg_speed")))


def slowest_links(readings: DataFrame, as_of: dt.date, k: int = 10, min_readings: int = 10,
                  formats: Sequence[str] = SENSOR_TIME_FORMATS) -> DataFrame:
    """The ``k`` links with the lowest mean speed among links with enough fresh readings."""
    from .collisions import _top
    rows = clean_sensors(readings, as_of, formats).where(F.col("Speed").isNotNull())
    per_link = (rows.groupBy("Id")
                .agg(F.count(F.lit(1)).alias("readings"), F.avg("Speed").alias("avg_speed"),
                     F.max_by(F.struct("linkName", "Borough"), "DataAsOf").alias("latest"))
                .where(F.col("readings") >= min_readings))
    return _top(per_link, k, F.asc("avg_speed"), F.asc("Id")).select(
        "rank", "Id", "readings", "avg_speed", "latest.linkName", "latest.Borough")


def stale_sensor_report(readings: DataFrame, as_of: dt.date, formats: Sequence[str] = SENSOR_TIME_FORMATS) -> DataFrame:
    """Per borough: readings that are fresh, stale or unreadable, and links that report broken dates."""
    typed = typed_readings(readings, formats)
    t = F.col("DataAsOf")
    fresh = t > freshness_cutoff(as_of)
    return (typed.groupBy("Borough")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.coalesce(fresh, F.lit(False))).alias("fresh"),
                 F.count_if(t.isNotNull() & ~fresh).alias("stale"), F.count_if(t.isNull()).alias("unreadable"),
                 F.countDistinct(F.when(t < ntz(BROKEN_BEFORE), F.col("Id"))).alias("broken_links")))


# What decides between readings of one link at the same time, most important first.
READING_ORDER = ("DataAsOf", "file_name", "Speed", "TravelTime", "Borough", "linkName")


def latest_link_readings(readings: DataFrame, formats: Sequence[str] = SENSOR_TIME_FORMATS) -> DataFrame:
    """The newest reading of every link that has one with a readable time, however old it is.

    Of readings at the same time the one from the last file by name wins, then
    the greatest values, NULL lowest; so the order of arrival plays no part.
    """
    typed = typed_readings(readings, formats).where(F.col("DataAsOf").isNotNull())
    places = {c: F.nullif(F.col(c), F.lit("")) for c in ("Borough", "linkName")}
    return (typed.withColumns(places).groupBy("Id").agg(F.max(F.struct(*READING_ORDER)).alias("latest"))
            .select("Id", *[f"latest.{c}" for c in ("DataAsOf", "Speed", "TravelTime", "Borough", "linkName", "file_name")]))


def sensor_freshness_by_file(readings: DataFrame, formats: Sequence[str] = SENSOR_TIME_FORMATS) -> DataFrame:
    """Readings that were fresh on the day their own file landed, typed, with ``file_name`` and ``landed_at``.

    A whole history is cleaned as it was when each file came in, so files that land later never change it.
    """
    cutoff = F.date_sub(F.to_date("landed_at"), 1).cast("timestamp_ntz")
    return typed_readings(readings, formats).where(F.col("DataAsOf") > cutoff).select("file_name", "landed_at", *CLEAN_SENSOR_COLUMNS)


def sensor_speed_by_weather(readings: DataFrame, polls: DataFrame, max_age_hours: int = 6) -> DataFrame:
    """Readings, links and mean speed under each weather condition.

    Every fresh reading with a speed takes the condition of its borough's
    latest weather observation, if that is at most ``max_age_hours`` old.  An
    observation holds until the next one; it is laid out by the hours in
    which it holds, so readings find it by borough and hour and no borough's
    readings are put in order.
    """
    fresh = sensor_freshness_by_file(readings).where(F.col("Speed").isNotNull())
    hour_no = lambda t: F.timestamp_diff("HOUR", ntz(BROKEN_BEFORE), t)
    following = Window.partitionBy("Location").orderBy("Time")
    age = F.make_dt_interval(F.lit(0), F.lit(max_age_hours))
    observed = (clean_borough_weather(polls).where("Location is not null and Time is not null")
                .groupBy("Location", "Time").agg(F.min("Main").alias("condition"))
                .withColumn("next", F.lead("Time").over(following)).withColumn("until", F.least("next", F.col("Time") + age))
                .withColumn("hour", F.explode(F.sequence(hour_no(F.col("Time")), hour_no(F.col("until"))))))
    t = F.col("DataAsOf")
    holds = ((F.col("Borough") == F.col("Location")) & (hour_no(t) == F.col("hour")) & (t >= F.col("Time"))
             & (t <= F.col("Time") + age) & (F.col("next").isNull() | (t < F.col("next"))))
    return (fresh.join(observed, holds, "left").groupBy("condition", "Id").agg(F.count(F.lit(1)).alias("n"), F.sum("Speed").alias("total"))
            .groupBy("condition").agg(F.sum("n").alias("readings"), F.count("Id").alias("links"), (F.sum("total") / F.sum("n")).alias("avg_speed")))


def first_landing_date(readings: DataFrame) -> dt.date:
    """The day the first snapshot landed (today when nothing has landed)."""
    first = readings.agg(F.min("landed_at")).first()[0]
    return (first or dt.datetime.now()).date()


# ---------------------------------------------------------------- jobs over a data folder

def _readings(spark: SparkSession, data_dir: str, as_of: dt.date | None):
    """The raw readings and the run date, by default the day the first snapshot landed."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return readings, as_of or first_landing_date(readings)


def run_clean_sensors(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return clean_sensors(*_readings(spark, data_dir, as_of))


def append_clean_sensors(spark: SparkSession, data_dir: str, output_path: str, as_of: dt.date) -> DataFrame:
    """Entry point: clean the snapshot files that the output does not have yet and add them; returns the whole output."""
    output = LoadedOutput(spark, output_path, ["Borough"])
    readings = read_table(spark, data_dir, "sensor_readings")
    output.add_new(readings, "file_name", lambda new: clean_sensors(new, as_of))
    return output.read(clean_sensors(readings, as_of).schema)


def run_sensor_speed_by_borough_hour(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return sensor_speed_by_borough_hour(*_readings(spark, data_dir, as_of))


def run_slowest_links(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return slowest_links(*_readings(spark, data_dir, as_of))


def run_sensor_freshness_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_freshness_by_file(read_table(spark, data_dir, "sensor_readings"))


def run_sensor_speed_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_speed_by_weather(read_table(spark, data_dir, "sensor_readings"), read_table(spark, data_dir, "weather_polls"))


def run_stale_sensor_report(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return stale_sensor_report(*_readings(spark, data_dir, as_of))


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB, tables as views), used by the tests

LATEST_LINK_SPEEDS_SQL = """SELECT Id, DataAsOf, Speed, TravelTime, Borough, linkName, file_name FROM (
  SELECT CAST(Id AS VARCHAR) AS Id, TRY_CAST(Speed AS DOUBLE) AS Speed, TRY_CAST(TravelTime AS INTEGER) AS TravelTime,
    coalesce(try_strptime(DataAsOf, '%m/%d/%Y %H:%M:%S'), try_strptime(DataAsOf, '%Y-%m-%dT%H:%M:%S')) AS DataAsOf,
    nullif(Borough, '') AS Borough, nullif(linkName, '') AS linkName, file_name FROM sensor_readings)
WHERE DataAsOf IS NOT NULL QUALIFY row_number() OVER (PARTITION BY Id ORDER BY DataAsOf DESC, file_name DESC,
  Speed DESC NULLS LAST, TravelTime DESC NULLS LAST, Borough DESC NULLS LAST, linkName DESC NULLS LAST) = 1"""

# Run date: the day the first snapshot landed.  Formats as in SENSOR_TIME_FORMATS.
_TYPED_SENSORS_SQL = """SELECT CAST(Id AS VARCHAR) AS Id, TRY_CAST(Speed AS DOUBLE) AS Speed,
  TRY_CAST(TravelTime AS INTEGER) AS TravelTime,
  coalesce(try_strptime(DataAsOf, '%m/%d/%Y %H:%M:%S'), try_strptime(DataAsOf, '%Y-%m-%dT%H:%M:%S')) AS DataAsOf,
  linkPoints, Borough, linkName FROM sensor_readings"""
_CUTOFF_SQL = "(SELECT CAST(CAST(min(landed_at) AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) FROM sensor_readings)"

CLEAN_SENSORS_SQL = f"SELECT * FROM ({_TYPED_SENSORS_SQL}) WHERE DataAsOf > {_CUTOFF_SQL}"

SENSOR_SPEED_BY_BOROUGH_HOUR_SQL = f"""SELECT Borough, CAST(hour(DataAsOf) AS INTEGER) AS hour_of_day, count(*) AS readings,
  count(DISTINCT Id) AS links, avg(Speed) AS avg_speed FROM ({CLEAN_SENSORS_SQL}) WHERE Speed IS NOT NULL GROUP BY 1, 2"""

SLOWEST_LINKS_SQL = f"""WITH c AS (SELECT Id, count(*) AS readings, avg(Speed) AS avg_speed,
  arg_max(linkName, DataAsOf) AS linkName, arg_max(Borough, DataAsOf) AS Borough
  FROM ({CLEAN_SENSORS_SQL}) WHERE Speed IS NOT NULL GROUP BY 1 HAVING count(*) >= 10)
SELECT CAST(row_number() OVER (ORDER BY avg_speed, Id) AS INTEGER) AS rank, Id, readings, avg_speed, linkName, Borough
FROM c ORDER BY avg_speed, Id LIMIT 10"""

STALE_SENSOR_REPORT_SQL = f"""WITH t AS ({_TYPED_SENSORS_SQL})
SELECT Borough, count(*) AS readings, count_if(DataAsOf > {_CUTOFF_SQL}) AS fresh,
  count_if(DataAsOf IS NOT NULL AND NOT (DataAsOf > {_CUTOFF_SQL})) AS stale, count_if(DataAsOf IS NULL) AS unreadable,
  count(DISTINCT CASE WHEN DataAsOf < TIMESTAMP '2000-01-01 00:00:00' THEN Id END) AS broken_links FROM t GROUP BY 1"""

_FRESH_BY_FILE_SQL = _TYPED_SENSORS_SQL.replace("linkPoints, Borough, linkName FROM", "linkPoints, Borough, linkName, file_name, landed_at FROM")

SENSOR_FRESHNESS_BY_FILE_SQL = f"""SELECT file_name, landed_at, Id, Speed, TravelTime, DataAsOf, linkPoints, Borough, linkName
FROM ({_FRESH_BY_FILE_SQL}) WHERE DataAsOf > CAST(CAST(landed_at AS DATE) - INTERVAL 1 DAY AS TIMESTAMP)"""

SENSOR_SPEED_BY_WEATHER_SQL = f"""WITH w AS (SELECT Location, Time, min(Main) AS Main FROM ({CLEAN_BOROUGH_WEATHER_SQL}) GROUP BY ALL),
r AS (SELECT row_number() OVER () AS i, Id, Speed, Borough, DataAsOf FROM ({SENSOR_FRESHNESS_BY_FILE_SQL}) WHERE Speed IS NOT NULL),
j AS (SELECT r.Id, r.Speed, w.Main FROM r LEFT JOIN w ON w.Location = r.Borough AND w.Time <= r.DataAsOf AND w.Time >= r.DataAsOf - INTERVAL 6 HOUR
  QUALIFY row_number() OVER (PARTITION BY r.i ORDER BY w.Time DESC NULLS LAST) = 1)
SELECT Main AS condition, count(*) AS readings, count(DISTINCT Id) AS links, avg(Speed) AS avg_speed FROM j GROUP BY 1"""
