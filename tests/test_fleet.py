"""The number of links between trips is that of a largest matching."""

import datetime as dt
import random

from urbanflow.plans.fleet import minimum_fleet

SCHEMA = "PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount float"


def largest_matching(drops, picks, wait):
    """By augmenting paths."""
    taken = {}

    def place(i, seen):
        for j, at in enumerate(picks):
            if drops[i] <= at <= drops[i] + wait and j not in seen:
                seen.add(j)
                if j not in taken or place(taken[j], seen):
                    taken[j] = i
                    return True
        return False

    return sum(place(i, set()) for i in range(len(drops)))


def test_against_augmenting_paths(spark):
    generator = random.Random(5)
    midnight = dt.datetime(2019, 3, 10)
    rows = []
    for i in range(1500):
        # Zone 0 is busy, zone 5 hardly used; several hours and many equal times.
        start = midnight + dt.timedelta(minutes=generator.randrange(600))
        zones = [generator.choice([0, 0, 0, 1, 1, 2, 3, 5 if i % 50 == 0 else 4]) for _ in range(2)]
        rows.append((*zones, start, start + dt.timedelta(minutes=generator.randrange(1, 90)), float(i)))
    late = midnight + dt.timedelta(days=2)
    odd = [(1, None, midnight, late, 1.0), (None, 1, midnight, late, 1.0), (1, 1, None, late, 1.0), (1, 1, midnight, None, 1.0),
           (1, 1, midnight, midnight, 1.0), (1, 1, midnight, late, 1.0), (1, 1, late, midnight, 1.0)]
    trips = spark.createDataFrame(rows * 2 + odd, SCHEMA)  # copies count once
    before = {}
    for wait in (0, 3, 15, 100):
        found = {r["LocationID"]: (r["dropoffs"], r["pickups"], r["links"]) for r in minimum_fleet(trips, wait).collect()}
        expected = {}
        for zone in {z for r in rows for z in r[:2]}:
            drops, picks = sorted(r[3] for r in rows if r[1] == zone), sorted(r[2] for r in rows if r[0] == zone)
            expected[zone] = len(drops), len(picks), largest_matching(drops, picks, dt.timedelta(minutes=wait))
        assert found == expected
        assert all(links >= before.get(zone, 0) for zone, (*_, links) in found.items())
        before = {zone: links for zone, (*_, links) in found.items()}
    assert minimum_fleet(trips.limit(0)).count() == 0
