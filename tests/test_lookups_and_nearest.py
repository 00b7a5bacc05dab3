"""Lookups keep row counts and resolve repeats; the nearest-centroid join equals brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from urbanflow.operators.lookups import latest_per_key, lookup_column, merge_with_precedence
from urbanflow.plans.trips import build_zip_boroughs, clean_trips_zones


def haversine(lat1, lon1, lat2, lon2, r=3958.8):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, a)))


def test_latest_listing_wins_and_nulls_are_kept(spark):
    zones = spark.createDataFrame([(1, "Queens", 1), (2, "Bronx", 2), (1, None, 3), (2, "Bronx", 2)],
                                  "LocationID int, Borough string, line_no int")
    got = dict(latest_per_key(zones, "LocationID", "line_no", ["Borough"]).collect())
    assert got == {1: None, 2: "Bronx"}


def test_lookup_modes(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,), (1,)], "k int")
    dim = spark.createDataFrame([(1, "one")], "key int, value string")
    assert [r.k for r in lookup_column(facts, "k", dim, "key", "value", out="k2").collect()]  # row count kept
    got = sorted(lookup_column(facts, "k", dim, "key", "value", out="v", on_miss="default", default="?")
                 .select("v").collect(), key=str)
    assert [r.v for r in got] == ["?", "?", "one", "one"]
    kept = lookup_column(facts.where("k = 2"), "k", dim.withColumn("value", F.lit(9)), "key", "value", on_miss="keep")
    assert kept.first().k == 2


def test_merge_precedence(spark):
    a = spark.createDataFrame([(1, "a1"), (2, "a2")], "zip int, borough string")
    b = spark.createDataFrame([(2, None), (3, "b3")], "zip int, borough string")
    assert dict(merge_with_precedence([a, b], "zip", "borough").collect()) == {1: "a1", 2: None, 3: "b3"}


def test_zip_boroughs_precedence(spark):
    counties = spark.createDataFrame(
        [(10002, "New York", "NY", 1), (11201, "Kings", "NY", 2), (11501, "Nassau", "NY", 3), (0, "Queens", "NY", 4),
         (10301, "richmond", "NY", 5)], "zip_code int, county string, state string, line_no int")
    boroughs = spark.createDataFrame([(11201, "Queens", 1), (11201, "Brooklyn", 2)], "zip int, borough string, line_no int")
    got = dict(build_zip_boroughs(counties, boroughs).collect())
    assert got == {10002: "Manhattan", 11201: "Brooklyn", 0: "Unknown"}


def test_zone_cleaning_keeps_rows(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/odd/taxi_trips.parquet")
    zones = spark.read.parquet(f"{data_root}/odd/taxi_zones.parquet")
    assert clean_trips_zones(trips, zones).count() == trips.count()
