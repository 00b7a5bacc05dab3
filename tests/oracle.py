"""Comparison of a Spark result with the same result computed by DuckDB from SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("taxi_trips", "taxi_trips_coords", "trip_files", "taxi_zones", "zip_counties", "zip_boroughs",
          "zip_centroids", "collisions", "hourly_weather", "weather_polls", "sensor_readings")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return (2, float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, v)
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, dt.datetime(v.year, v.month, v.day).isoformat())
    return (5, str(v))


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-6) -> str | None:
    """None when both are the same multiset of rows (numbers within ``rel``), else a description."""
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"

    def key(row):
        # Floats are rounded for sorting only, so that near-equal values line up.
        return tuple((k, round(x, 6) if isinstance(x, float) else x) for k, x in map(_norm, row))

    s = sorted(spark_rows, key=key)
    d = sorted(duck_rows, key=key)
    for i, (a, b) in enumerate(zip(s, d)):
        na, nb = list(map(_norm, a)), list(map(_norm, b))
        if len(na) != len(nb) or not all(_close(x, y, rel) for x, y in zip(na, nb)):
            return f"row {i} differs: spark {a} duckdb {b}"
    return None
