"""Feeds that land piece by piece: every reading and document counts once, whatever the order and the restarts."""

import datetime as dt
import itertools
import json
import os

import pytest
from pyspark.sql import functions as F

from urbanflow.plans.collisions import load_collisions_json
from urbanflow.plans.sensors import append_clean_sensors, clean_sensors
from urbanflow.plans.weather import append_borough_weather
from urbanflow.streaming.sensors import stream_latest_links

FEED = ["Id", "Speed", "TravelTime", "Status", "DataAsOf", "linkId", "linkPoints", "EncodedPolyLine", "EncodedPolyLineLvls", "Owner",
        "Transcom_id", "Borough", "linkName"]


@pytest.fixture
def small_splits(spark):
    """Files are read in parts of a few hundred bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


# Weather documents made up for the tests, with braces inside their texts.
def weather(name, i, **more):
    return {"coord": {"lon": -73.9}, "name": name, "dt": 1704313855 + i, "main": {"temp": 270.0 + i},
            "weather": [{"main": "Clear", "description": 'a }{ b\n}{ "c": {'}, {"main": "Mist"}], **more}


def append(path, *docs, indent=1):
    with open(path, "a") as f:
        for doc in docs:
            f.write(doc if isinstance(doc, str) else json.dumps(doc, indent=indent))


def test_documents_appended_later_arrive_once(spark, scratch, small_splits):
    landing, out = f"{scratch}/in", f"{scratch}/out"
    os.mkdir(landing)
    load = lambda: sorted((r["Location"], r["Temp"] - 270, r["Description"]) for r in append_borough_weather(spark, landing, out).collect())
    text = 'a }{ b\n}{ "c": {'
    append(f"{landing}/a.txt", *[weather("Queens", i) for i in range(8)])
    append(f"{landing}/b.txt", weather("Bronx County", 0))
    expected = [("Bronx", 0, text)] + [("Queens", i, text) for i in range(8)]
    assert load() == load() == expected
    append(f"{landing}/b.txt", weather("Bronx County", 1), json.dumps(weather("Bronx County", 2), indent=1)[:90])
    expected.insert(1, ("Bronx", 1, text))
    assert load() == load() == expected  # the third document is still being written
    append(f"{landing}/b.txt", json.dumps(weather("Bronx County", 2), indent=1)[90:], weather("Bronx County", 2))
    expected[2:2] = [("Bronx", 2, text)] * 2
    assert load() == load() == expected


def test_documents_on_lines_need_their_separator(spark, scratch):
    landing, out = f"{scratch}/in", f"{scratch}/out"
    os.mkdir(landing)
    lines = [json.dumps(weather("Queens", i)) + "\n" for i in range(3)]
    append(f"{landing}/a.txt", *lines[:2])
    with pytest.raises(ValueError, match="separator"):
        append_borough_weather(spark, landing, out)
    assert append_borough_weather(spark, landing, out, "\n").count() == 2
    append(f"{landing}/a.txt", lines[2])
    assert append_borough_weather(spark, landing, out, "\n").count() == 3


def test_json_array_is_read_by_many_tasks(spark, scratch, small_splits):
    # Collision records made up for the test: one malformed number, texts that look like the end of a record.
    records = [{"crash_date": "2019-01-02", "collision_id": str(i), "zip_code": "n/a" if i == 3 else "10001", "on_street_name": 'A}, {"B'} for i in range(20)]
    for name, content in (("a", records), ("b", []), ("c", records[:1])):
        with open(f"{scratch}/{name}.json", "w") as f:
            json.dump(content, f)
    rows = load_collisions_json(spark, scratch)
    assert rows.rdd.getNumPartitions() > 3
    assert sorted((r["collision_id"], r["zip_code"], r["on_street_name"]) for r in rows.collect()) == sorted(
        (i, None if i == 3 else 10001, 'A}, {"B') for i in [*range(20), 0])


def test_snapshots_are_loaded_once(spark, data_root, scratch):
    readings = spark.read.parquet(f"{data_root}/sf0.001/sensor_readings.parquet")
    files = sorted(r[0] for r in readings.select("file_name").distinct().collect())
    as_of = dt.date(2024, 1, 2)
    for part in (files[:1], files):
        landed = readings.where(F.col("file_name").isin(part))
        landed.write.mode("overwrite").parquet(f"{scratch}/sensor_readings.parquet")
        for _ in range(2):
            found = append_clean_sensors(spark, scratch, f"{scratch}/out", as_of)
            expected = clean_sensors(landed, as_of)
            assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0 < found.count()


def snapshot(folder, name, *rows, columns=FEED):
    """A feed file with made-up readings (Id, DataAsOf, Speed, Borough)."""
    lines = [dict(zip(("Id", "DataAsOf", "Speed", "Borough"), r), linkName="", TravelTime="x") for r in rows]
    with open(f"{folder}/{name}", "w") as f:
        f.write("\n".join(["\t".join(columns), *["\t".join(line.get(c, "-") for c in columns) for line in lines]]) + "\n")


def test_late_files_replace_nothing_newer(spark, scratch):
    snapshots = {"s1": [("1", "1/2/2024 10:00:00", "10", "Queens"), ("2", "bad", "1", "Queens"), ("3", "1978-01-01T00:00:00", "", "")],
                 "s2": [("1", "1/2/2024 11:00:00", "20", "Queens"), ("1", "1/2/2024 11:00:00", "", "Bronx"), ("2", "", "5", "Bronx")],
                 "s3": [("1", "2024-01-02T11:00:00", "7", ""), ("1", "1/2/2024 9:00:00", "99", "Queens")]}
    expected = {("1", dt.datetime(2024, 1, 2, 11), 7.0, None, "s3"), ("3", dt.datetime(1978, 1, 1), None, None, "s1")}
    for n, order in enumerate((("s1", "s2", "s3"), ("s3", "s2", "s1"))):
        folder = f"{scratch}/{n}"
        os.makedirs(f"{folder}/in")

        def run():
            found = stream_latest_links(spark, f"{folder}/in", f"{folder}/out", f"{folder}/checkpoint")
            return {(r["Id"], r["DataAsOf"], r["Speed"], r["Borough"], r["file_name"]) for r in found.collect()}

        for name in order:
            snapshot(f"{folder}/in", name, *snapshots[name])
            found = run()
        assert found == run() == expected
    # A renamed column stops the run, also one that the table doesn't use and although the file comes first by name.
    snapshot(f"{folder}/in", "a", ("9", "1/2/2024 10:00:00", "10", "Queens"), columns=[c.replace("Owner", "Agency") for c in FEED])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run()


def test_latest_links_are_written_by_many_tasks(spark, scratch):
    os.makedirs(f"{scratch}/in")
    snapshot(f"{scratch}/in", "s1", *[(str(i), "1/2/2024 10:00:00", "10", "Queens") for i in range(50)])
    found = stream_latest_links(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint")
    assert found.count() == 50 and len(found.inputFiles()) > 1
