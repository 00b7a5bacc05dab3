"""Writes that replace only what they must, round trips, file sources and restartable streams."""

import os

from pyspark.sql import functions as F
from urbanflow.plans.sensors import clean_sensors, first_landing_date, sensor_speed_by_borough_hour
from urbanflow.plans.trips import load_trips_job, read_trip_months, rewrite_trip_month
from urbanflow.streaming.sensors import stream_clean_sensors, stream_sensor_speed
from tests.oracle import compare


def multiset(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_monthly_load_rerun_and_rewrite(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    out = f"{scratch}/monthly"
    first = multiset(load_trips_job(spark, 2019, 2020, data, out))
    assert multiset(load_trips_job(spark, 2019, 2020, data, out)) == first
    before_other = multiset(read_trip_months(spark, out).where("NOT (year = 2020 AND month = 3)"))
    rows = rewrite_trip_month(spark, 2020, 3, data, out)
    assert rows.count() > 0
    assert multiset(read_trip_months(spark, out).where("NOT (year = 2020 AND month = 3)")) == before_other
    assert read_trip_months(spark, out).where("year < 2019").count() == 0


def test_sensor_stream_restarts_without_duplicates(spark, data_root, scratch):
    readings = spark.read.parquet(f"{data_root}/sf0.001/sensor_readings.parquet")
    as_of = first_landing_date(readings)
    files = sorted(r.file_name for r in readings.select("file_name").distinct().collect())
    half = set(files[: max(1, len(files) // 2)])
    land, out, ckpt = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ckpt"
    # Landed folders carry the file name as a partition column, last.
    schema = readings.select(*[c for c in readings.columns if c != "file_name"], "file_name").schema
    readings.where(F.col("file_name").isin(list(half))).write.partitionBy("file_name").parquet(land)
    stream_clean_sensors(spark, land, out, ckpt, as_of, schema)
    stream_clean_sensors(spark, land, out, ckpt, as_of, schema)  # restart with no new files
    readings.where(~F.col("file_name").isin(list(half))).write.mode("append").partitionBy("file_name").parquet(land)
    got = stream_clean_sensors(spark, land, out, ckpt, as_of, schema)
    assert multiset(got) == multiset(clean_sensors(readings, as_of))
    speeds = stream_sensor_speed(spark, land, f"{scratch}/state", f"{scratch}/ckpt2", as_of, schema)
    expected = [tuple(r) for r in sensor_speed_by_borough_hour(readings, as_of).collect()]
    assert compare([tuple(r) for r in speeds.collect()], expected) is None
