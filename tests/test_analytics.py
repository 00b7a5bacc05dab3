"""Sketch error bounds, PageRank against a dense solve, and the tip model's law."""

import math

import numpy as np
from pyspark.sql import functions as F

from urbanflow.operators import learning
from urbanflow.operators.graph import pagerank
from urbanflow.plans.trip_analytics import (approx_distinct_zone_pairs, approx_top_pickup_zones,
                                            approx_trip_distance_quantiles)
from urbanflow.plans.trip_models import tip_prediction


def test_quantiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    trips, zones = spark.read.parquet(f"{d}/taxi_trips.parquet"), spark.read.parquet(f"{d}/taxi_zones.parquet")
    got = {r.borough: r for r in approx_trip_distance_quantiles(trips, zones).collect()}
    from urbanflow.plans.trip_reports import with_pickup_borough
    rows = with_pickup_borough(trips.where("trip_distance IS NOT NULL").select("PULocationID", "trip_distance"), zones)
    values = {}
    for r in rows.collect():
        values.setdefault(r.borough, []).append(r.trip_distance)
    for borough, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[borough].trips == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - getattr(got[borough], name)) < 1e-6]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


def test_distinct_and_heavy_hitters(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.01/taxi_trips.parquet")
    for r in approx_distinct_zone_pairs(trips).collect():
        month = trips.where(F.col("source_file") == f"taxi_data_{r.month:02d}-{r.year}.csv")
        exact = month.where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL") \
            .select("PULocationID", "DOLocationID").distinct().count()
        assert abs(r.zone_pairs - exact) <= 0.05 * exact
    n = trips.where("PULocationID IS NOT NULL").count()
    exact = {r.PULocationID: r[1] for r in trips.where("PULocationID IS NOT NULL").groupBy("PULocationID").count().collect()}
    got = {r.PULocationID: r.trips for r in approx_top_pickup_zones(trips).collect()}
    assert {z for z, c in exact.items() if c > 0.01 * n} <= set(got)
    assert all(exact[z] >= 0.005 * n and abs(got[z] - exact[z]) <= 0.001 * n for z in got)


def test_pagerank_matches_dense_solution(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 1), (3, 3, 2), (4, 1, 1)]
    df = spark.createDataFrame(edges, "src int, dst int, weight long")
    nodes = spark.createDataFrame([(5,)], "node int")  # a node without edges
    got = dict(pagerank(df, nodes=nodes).collect())
    ids = [1, 2, 3, 4, 5]
    n = len(ids)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[ids.index(s), ids.index(t)] += x
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        m = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        r = 0.15 / n + 0.85 * (r @ m + r[out == 0].sum() / n)
    for i, node in enumerate(ids):
        assert abs(got[node] - r[i]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_tip_model_beats_baseline(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.01/taxi_trips.parquet")
    row = tip_prediction(trips).first()
    assert row.train_rows > 0 and row.test_rows > 0
    assert row.model_mae <= row.baseline_mae


def test_training_rows_are_spread_when_a_partition_is_large(spark):
    rows = spark.range(0, 1000, numPartitions=1)
    spread = learning.spread_rows(rows, 100)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) == 10 and max(sizes) <= 110
    assert learning.spread_rows(rows, 1000) is rows
    assert learning.spread_rows(rows.limit(0), 100).count() == 0


def test_absolute_loss_trees_train_on_spread_rows(spark, monkeypatch):
    partitions, spread_rows = [], learning.spread_rows

    def recorded(df, most):
        spread = spread_rows(df, most)
        partitions.append(spread.select(F.spark_partition_id()).distinct().count())
        return spread

    monkeypatch.setattr(learning, "TRAINING_ROWS", 50)
    monkeypatch.setattr(learning, "spread_rows", recorded)
    rows = spark.range(0, 200, numPartitions=1).selectExpr("id AS fare", "id % 7 AS zone", "id * 0.2D AS tip")
    model = learning.fit_gbt(rows, ("fare", "zone"), "tip", loss="absolute", max_iter=1)
    assert partitions == [4]
    assert learning.mean_absolute_error(learning.predict(model, rows, ("fare", "zone")), "tip", F.col("prediction")) < 2
