"""Trip files that land over time, exact CSV exports, and times that do not depend on the session's zone."""

import datetime as dt

import pytest

from urbanflow.functions.times import hour_start
from urbanflow.plans import sensors, trip_models, trips
from urbanflow.plans.collisions import earliest_collisions
from urbanflow.sources.tables import read_table
from urbanflow.streaming.sensors import FEED_OPTIONS, stream_clean_sensors


def test_sensor_feed_as_text(spark, data_root, scratch):
    readings = read_table(spark, f"{data_root}/sf0.001", "sensor_readings")
    feed = readings.drop("file_name", "landed_at").orderBy("Id", "DataAsOf")
    write = lambda rows: rows.coalesce(1).write.mode("append").option("sep", "\t").option("header", True).csv(f"{scratch}/feed")
    as_of = dt.date(2024, 1, 2)

    def load():
        return stream_clean_sensors(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/checkpoint", as_of, feed.schema, "csv",
                                    options=FEED_OPTIONS)

    expected = 0
    for part in (feed.where("Borough = 'Queens'"), feed.where("Borough != 'Queens'")):
        write(part)
        expected += sensors.clean_sensors(part, as_of).count()
        assert load().count() == load().count() == expected > 0
    write(feed.withColumnRenamed("Speed", "Velocity"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load()


def test_range_without_files_gives_an_empty_table(spark, data_root, scratch):
    assert trips.load_trips_job(spark, 1990, 1991, f"{data_root}/sf0.001", f"{scratch}/none").count() == 0


def test_hours_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = spark.sql("SELECT TIMESTAMP_NTZ '2020-03-08 02:30:15.5' AS t")
        assert t.select(hour_start("t").cast("string")).first()[0] == "2020-03-08 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_demand_forecast_beats_last_week(spark, data_root, folder):
    rows = trip_models.run_hourly_demand_forecast(spark, f"{data_root}/{folder}").collect()
    assert sum(r["model_mae"] for r in rows) < sum(r["naive_mae"] for r in rows)
