"""Raw trip files of every kind end up in the right periods, whichever job loads them."""

import os
import re

import pytest
from urbanflow.plans.trips import monthly_output

ZONES = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,"
         "PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount")
COORDS = ZONES.replace("RatecodeID", "pickup_longitude,pickup_latitude,RatecodeID").replace("PULocationID,DOLocationID", "dropoff_longitude,dropoff_latitude")


# Trips made up for the tests; the fare tells them apart.
def zone_ride(fare, tail=""):
    return f"1,2017-01-05 10:00:00,2017-01-05 10:10:00.25,1,1.5,1,N,7,8,1,{fare},0,0.5,2,0,0.3,11.3{tail}"


def coord_ride(fare):
    return f"2,2015-02-03 08:00:00,2015-02-03 08:20:00,2,3.1,-73.98,40.75,1,N,0,0,2,{fare},0,0.5,0,0,0.3,12.8"


def write(folder, name, *lines, end="\n"):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.write("".join(line + end for line in lines))


@pytest.fixture
def landing(scratch):
    """A landing folder with lookup files whose columns are in another order than in the tables."""
    write(scratch, "in/taxi_zones.csv", "Borough,LocationID", "Queens,7", "Bronx,8", "Brooklyn,7")
    write(scratch, "in/zip_counties.csv", "county,state,zip_code,line_no", "Kings,NY,11201,2", "New York,NY,10001,1", "New York,NY,n/a,3")
    write(scratch, "in/zip_boroughs.csv", "zip,borough,line_no", "10002,Manhattan,1")
    return f"{scratch}/in"


@pytest.fixture
def centroids(spark):
    return spark.createDataFrame([(10001, 40.75, -73.98), (11201, 40.69, -73.99)], "zip int, lat double, lon double")


def rides(df):
    return sorted((r["period"], r["fare_amount"], r["PULocationID"], r["DOLocationID"]) for r in df.collect())


def test_scan_prunes_replaced_months(spark, scratch):
    rows = spark.range(10).selectExpr("id", "cast(id as int) year", "1 month")
    output = monthly_output(spark, f"{scratch}/out")
    output.replace(rows)
    output.replace(rows.where("year = 3"))
    found = output.read(rows.schema).where("year = 3")
    filters = re.search(r"PartitionFilters: \[(.*)", found._jdf.queryExecution().toString())[1]
    assert "load#" in filters and "year#" in filters and found.count() == 1
