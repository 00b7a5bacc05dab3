"""The number of shared rides is that of a largest matching."""

import datetime as dt
import random
from functools import cache

from urbanflow.plans.ride_sharing import shared_ride_pairs

SCHEMA = "PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz, fare_amount float"


def largest_matching(times, wait):
    """Tries every partner of the first trip that is left."""
    @cache
    def best(left):
        if len(left) < 2:
            return 0
        rest = left[1:]
        return max([best(rest)] + [1 + best(rest[:i] + rest[i + 1:]) for i, t in enumerate(rest) if t - left[0] <= wait])
    return best(tuple(sorted(times)))


def test_against_every_matching(spark):
    generator = random.Random(2)
    midnight = dt.datetime(2019, 3, 10)
    routes = {(z, d): [generator.randrange(-40, 40) for _ in range(generator.randrange(1, 11))] for z in range(12) for d in range(2)}
    rows = [(*route, midnight + dt.timedelta(minutes=m), float(i)) for route, times in routes.items() for i, m in enumerate(times)]
    odd = [(1, None, midnight, 1.0), (None, 1, midnight, 1.0), (1, 1, None, 1.0)]
    trips = spark.createDataFrame(rows * 2 + odd, SCHEMA)  # copies count once
    before = {}
    for wait in (0, 5, 12):
        found = {r["PULocationID"]: (r["trips"], r["pairs"]) for r in shared_ride_pairs(trips, wait).collect()}
        assert found == {z: (sum(len(routes[z, d]) for d in range(2)), sum(largest_matching(routes[z, d], wait) for d in range(2))) for z in range(12)}
        assert all(2 * pairs <= n and pairs >= before.get(z, 0) for z, (n, pairs) in found.items())
        before = {z: pairs for z, (_, pairs) in found.items()}
