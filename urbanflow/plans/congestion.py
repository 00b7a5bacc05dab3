"""When road links were congested, and how crashes slow the taxis around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import chord_for_miles, haversine_miles, unit_vector, valid_point
from ..functions.times import micros
from ..operators.lookups import row_hash
from ..sources.tables import read_table
from .collisions import CLEAN_COLLISIONS_SQL, clean_collisions
from .sensors import SENSOR_FRESHNESS_BY_FILE_SQL, sensor_freshness_by_file

HOUR = 3_600_000_000
# Hours before and after a crash that are compared.
HOURS_AROUND = 3
# Longest trip, in hours and miles, that counts towards the speed.
MAX_TRIP_HOURS, MAX_TRIP_MILES = 6, 100


def stretches(rows: DataFrame, keys: tuple[str, ...], max_gap: Column) -> DataFrame:
    """Join neighbouring rows (slow, started, ended, readings, lowest_speed) of equal ``keys`` to one.

    Rows join while all are slow and no gap is longer than ``max_gap``, or while none is slow.
    """
    in_time = Window.partitionBy(*keys).orderBy("started")
    before = lambda c: F.lag(c).over(in_time)
    apart = (F.col("slow") != before("slow")) | (F.col("slow") & (F.col("started") > before("ended") + max_gap))
    numbered = (rows.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
                .withColumn("stretch", F.sum("apart").over(in_time.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy(*keys, "usual_speed", "slow", "stretch")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("readings").alias("readings"),
                 F.min("lowest_speed").alias("lowest_speed")).drop("stretch"))


def congestion_episodes(readings: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Unbroken runs of readings below half of the link's median speed, for every road link.

    Only readings that were fresh when their file landed count, and the lowest
    of several at one time.  Days are put in order first, so that a link with
    many readings spreads over tasks; then a link only joins what is left of its days.
    """
    once = (sensor_freshness_by_file(readings).where(F.col("Speed").isNotNull())
            .groupBy("Id", "DataAsOf").agg(F.min("Speed").alias("Speed")))
    usual = once.groupBy("Id").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY Speed)").alias("usual_speed"))
    marked = once.join(usual, "Id").select(
        "Id", F.to_date("DataAsOf").alias("day"), "usual_speed", (F.col("Speed") < F.col("usual_speed") / 2).alias("slow"),
        F.col("DataAsOf").alias("started"), F.col("DataAsOf").alias("ended"), F.lit(1).alias("readings"), F.col("Speed").alias("lowest_speed"))
    gap = F.make_dt_interval(F.lit(0), F.lit(max_gap_hours))
    return (stretches(stretches(marked, ("Id", "day"), gap).drop("day"), ("Id",), gap).where("slow")
            .select("Id", "started", "ended", "readings", "usual_speed", "lowest_speed"))


def taxi_speed_around_collisions(collisions: DataFrame, trips: DataFrame, radius_miles: float = 1.0) -> DataFrame:
    """Mean speed of the taxis picked up near a crash, for each hour from three before to three after it.

    A crash meets the trips of its surroundings through a grid in space and
    time.  Cells are as wide as the searched span, so a crash lies in at most
    two along each axis, and no pair is formed from farther away.  The join
    merges sorted cells: the crashes' many cells are never gathered on the driver.
    """
    reach = chord_for_miles(radius_miles) + 1e-9
    span = HOURS_AROUND * HOUR
    axes = ("x", "y", "z")
    crash_point, pickup_point = ("latitude", "longitude"), ("pickup_latitude", "pickup_longitude")
    crashes = clean_collisions(collisions)
    crashes = (crashes.where(F.col("crash_date_time").isNotNull() & valid_point(*crash_point))
               .select(micros("crash_date_time").alias("crash"), *crash_point, *row_hash(crashes.columns)).distinct())
    cells = lambda at, half: F.explode(F.sequence(F.floor((at - half) / (2 * half)), F.floor((at + half) / (2 * half))))
    for axis, at in zip(axes, unit_vector(*crash_point)):
        crashes = crashes.withColumn(axis, cells(at, reach))
    crashes = crashes.withColumn("slot", cells(F.col("crash"), span))
    start, end, miles = micros("tpep_pickup_datetime"), micros("tpep_dropoff_datetime"), F.col("trip_distance").cast("double")
    rides = (trips.where((end > start) & (end - start <= MAX_TRIP_HOURS * HOUR) & (miles > 0) & (miles <= MAX_TRIP_MILES) & valid_point(*pickup_point))
             .select(start.alias("start"), ((end - start) / HOUR).alias("duration"), miles.alias("miles"), *pickup_point, *row_hash(trips.columns)).distinct()
             .select("start", "duration", "miles", *pickup_point, F.floor(F.col("start") / (2 * span)).alias("slot"),
                     *[F.floor(at / (2 * reach)).alias(axis) for axis, at in zip(axes, unit_vector(*pickup_point))]))
    since = F.col("start") - F.col("crash")
    near = (since >= -span) & (since < span) & (haversine_miles(*crash_point, *pickup_point) <= radius_miles)
    by_hour = (rides.join(crashes.hint("merge"), [*axes, "slot"]).where(near).groupBy(F.floor(since / HOUR).cast("int").alias("hours"))
               .agg(F.count("*").alias("trips"), (F.sum("miles") / F.sum("duration")).alias("mph")))
    every = collisions.sparkSession.range(-HOURS_AROUND, HOURS_AROUND).select(F.col("id").cast("int").alias("hours"))
    return every.join(by_hour, "hours", "left").select("hours", F.coalesce("trips", F.lit(0)).alias("trips"), "mph")


def run_congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return congestion_episodes(read_table(spark, data_dir, "sensor_readings"))


def run_taxi_speed_around_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxi_speed_around_collisions(read_table(spark, data_dir, "collisions"), read_table(spark, data_dir, "taxi_trips_coords"))


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB, tables as views), used by the tests

CONGESTION_EPISODES_SQL = f"""WITH r AS (SELECT Id, DataAsOf AS t, min(Speed) AS v FROM ({SENSOR_FRESHNESS_BY_FILE_SQL}) WHERE Speed IS NOT NULL GROUP BY 1, 2),
u AS (SELECT Id, list_sort(list(v))[(count(*) + 1) // 2] AS usual FROM r GROUP BY 1),
s AS (SELECT Id, t, v, usual, v < usual / 2 AS slow, lag(t) OVER l AS t0, lag(v) OVER l < usual / 2 AS slow0
  FROM r JOIN u USING (Id) WINDOW l AS (PARTITION BY Id ORDER BY t)),
e AS (SELECT *, sum(CASE WHEN slow AND slow0 AND t - t0 <= INTERVAL 3 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY Id ORDER BY t) AS episode FROM s)
SELECT Id, min(t) AS started, max(t) AS ended, count(*) AS readings, any_value(usual) AS usual_speed, min(v) AS lowest_speed
FROM e WHERE slow GROUP BY Id, episode"""

_USABLE_SQL = "NOT isnan({0}) AND NOT isnan({1}) AND {0} BETWEEN -90 AND 90 AND {1} BETWEEN -180 AND 180 AND NOT ({0} = 0 AND {1} = 0)"

TAXI_SPEED_AROUND_COLLISIONS_SQL = f"""WITH c AS (SELECT crash_date_time AS crash, radians(CAST(latitude AS DOUBLE)) AS a, radians(CAST(longitude AS DOUBLE)) AS b
  FROM (SELECT DISTINCT * FROM ({CLEAN_COLLISIONS_SQL})) WHERE crash_date_time IS NOT NULL AND {_USABLE_SQL.format("latitude", "longitude")}),
t AS (SELECT tpep_pickup_datetime AS start, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 3600 AS duration, CAST(trip_distance AS DOUBLE) AS miles,
  radians(CAST(pickup_latitude AS DOUBLE)) AS p, radians(CAST(pickup_longitude AS DOUBLE)) AS q FROM (SELECT DISTINCT * FROM taxi_trips_coords)
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_dropoff_datetime - tpep_pickup_datetime <= INTERVAL 6 HOUR
  AND trip_distance > 0 AND trip_distance <= 100 AND {_USABLE_SQL.format("pickup_latitude", "pickup_longitude")}),
j AS (SELECT CAST(floor(epoch(start - crash) / 3600) AS INTEGER) AS hours, miles, duration
  FROM c JOIN t ON start >= crash - INTERVAL 3 HOUR AND start < crash + INTERVAL 3 HOUR
  AND 2 * 3958.8 * asin(sqrt(least(1.0, pow(sin((p - a) / 2), 2) + cos(a) * cos(p) * pow(sin((q - b) / 2), 2)))) <= 1)
SELECT CAST(h AS INTEGER) AS hours, count(miles) AS trips, sum(miles) / sum(duration) AS mph FROM range(-3, 3) r(h) LEFT JOIN j ON hours = h GROUP BY 1"""
