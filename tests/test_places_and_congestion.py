"""Distances to road links, filled boroughs and congestion episodes on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F
from urbanflow.plans.congestion import congestion_episodes

READING = "Id string, Speed string, TravelTime string, DataAsOf string, linkPoints string, Borough string, linkName string, file_name string, landed_at timestamp_ntz"


def readings(spark, rows):
    """Readings of (Id, Speed, time, linkPoints), landed on the day before they were taken."""
    landed = dt.datetime(2020, 5, 1)
    return spark.createDataFrame([(i, speed, "1", at, points, "Queens", "a road", "f", landed) for i, speed, at, points in rows], READING)


def test_episodes_cross_midnight_and_end_at_gaps(spark):
    speeds = [("5/1/2020 20:00:00", 40), ("5/1/2020 23:00:00", 5), ("5/2/2020 01:59:00", 7), ("5/2/2020 01:59:00", 4), ("5/2/2020 04:59:00", 9),
              ("5/2/2020 07:59:01", 3), ("5/2/2020 08:00:00", 20), ("5/2/2020 08:01:00", 19), ("5/2/2020 08:02:00", 50), ("5/2/2020 08:03:00", 30),
              ("5/2/2020 08:04:00", 9)]
    rows = readings(spark, [("a", str(v), at, None) for at, v in speeds] + [("b", None, "5/2/2020 08:00:00", None), ("c", "1", "never", None)])
    found = [(r["started"].hour, r["ended"].hour, r["readings"], r["usual_speed"], r["lowest_speed"])
             for r in congestion_episodes(rows).orderBy("started").collect()]
    # Ten readings: the lower of the two middle speeds is 9, so below 4.5 is slow.
    assert found == [(1, 1, 1, 9.0, 4.0), (7, 7, 1, 9.0, 3.0)]
    faster = rows.unionAll(readings(spark, [("a", "60", f"5/3/2020 08:{m}:00", None) for m in range(10, 20)]))
    found = [(r["started"].hour, r["ended"].hour, r["readings"], r["lowest_speed"]) for r in congestion_episodes(faster).orderBy("started").collect()]
    # Now half of 50 counts: three hours hold an episode together, one second more ends it.
    assert found == [(23, 4, 3, 4.0), (7, 8, 3, 3.0), (8, 8, 1, 9.0)]
    assert congestion_episodes(rows.where(F.lit(False))).count() == 0
