"""Column functions on small rows built here, edge cases included."""

import datetime as dt

from pyspark.sql import functions as F

from urbanflow.functions.codes import decode_payment, decode_rate, replace_aliases
from urbanflow.functions.periods import file_month, file_year, period_label
from urbanflow.functions.text import normalize_label, normalize_street, title_case
from urbanflow.functions.times import (combine_date_time, epoch_to_local, format_date, parse_timestamp,
                                       rush_hour_flag, utc_to_local)
from urbanflow.functions.units import celsius_to_fahrenheit, cents, kmh_to_mph, mm_to_inches


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_rush_hour_bands(spark):
    times = ["07:59", "08:00", "09:59", "10:00", "14:59", "15:00", "19:59", "20:00"]
    stamps = [dt.datetime(2020, 1, 1, int(t[:2]), int(t[3:])) for t in times] + [None]
    assert one_column(spark, stamps, "timestamp_ntz", rush_hour_flag) == [0, 1, 1, 0, 0, 1, 1, 0, 0]


def test_combine_date_time(spark):
    rows = [(dt.date(2012, 7, 1), "7:05"), (dt.date(2012, 7, 1), None), (dt.date(2012, 7, 1), "24:00"),
            (dt.date(2012, 7, 1), "18:40"), (dt.date(2012, 7, 1), "9:4"), (None, "9:40")]
    df = spark.createDataFrame(rows, "d date, t string")
    got = [r[0] for r in df.select(combine_date_time("d", "t")).collect()]
    assert got == [dt.datetime(2012, 7, 1, 7, 5), dt.datetime(2012, 7, 1), None, dt.datetime(2012, 7, 1, 18, 40),
                   None, None]


def test_codes_decode_with_misses(spark):
    codes = [1, 2, 3, 4, 5, 6, 0, 99, None]
    assert one_column(spark, codes, "int", decode_payment) == [
        "Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip", None, None, None]
    assert one_column(spark, codes, "int", decode_rate) == [
        "Standard rate", "JFK", "Newark", "Nassau or Westchester", "Negotiated fare", "Group ride", None, None, None]


def test_alias_replacement_keeps_others(spark):
    assert one_column(spark, ["Bronx County", "Queens", None], "string", replace_aliases) == ["Bronx", "Queens", None]


def test_title_case_is_idempotent(spark):
    got = one_column(spark, ["STATEN ISLAND", "BROOKLYN", "  two  SPACES", "west-END"], "string", title_case)
    assert got == ["Staten Island", "Brooklyn", "  Two  Spaces", "West-end"]
    assert one_column(spark, got, "string", title_case) == got


def test_sensor_time_formats(spark):
    got = one_column(spark, ["1/19/2024 04:20:20", "2024-01-19T04:20:20", "", None, "garbage", "13/40/2024 00:00:00"],
                     "string", parse_timestamp)
    assert got == [dt.datetime(2024, 1, 19, 4, 20, 20), dt.datetime(2024, 1, 19, 4, 20, 20), None, None, None, None]


def test_units_round_half_away_from_zero(spark):
    assert one_column(spark, [7.0, None], "float", celsius_to_fahrenheit) == [44.6, None]
    assert one_column(spark, [0.3], "float", mm_to_inches) == [0.012]
    assert one_column(spark, [14.8], "float", kmh_to_mph) == [9.2]
    assert [float(x) for x in one_column(spark, [0.125, -0.125, 12.1], "float", cents)] == [0.13, -0.13, 12.1]


def test_clock_conversions_ignore_session_zone(spark):
    assert one_column(spark, [1704313855], "bigint", epoch_to_local) == [dt.datetime(2024, 1, 3, 15, 30, 55)]
    # 07:30 UTC on the spring-forward day is 03:30 in New York.
    assert one_column(spark, [dt.datetime(2024, 3, 10, 7, 30)], "timestamp_ntz", utc_to_local) == [
        dt.datetime(2024, 3, 10, 3, 30)]


def test_format_and_periods(spark):
    assert one_column(spark, [dt.date(2012, 7, 1)], "date", format_date) == ["07-01-2012"]
    names = ["taxi_data_01-2017.csv", "taxi_data_13-2019.csv", "taxi_data_2016.csv", "taxi_data_05-2019.csv.tmp"]
    assert one_column(spark, names, "string", file_year) == [2017, None, None, None]
    assert one_column(spark, names, "string", file_month) == [1, None, None, None]
    df = spark.createDataFrame([(2019, 5)], "y int, m int")
    assert df.select(period_label("y", "m")).first()[0] == "05-2019"


def test_street_and_label_keys(spark):
    assert one_column(spark, ["  west   end  ave ", "", None], "string", normalize_street) == ["WEST END AVE", None, None]
    assert one_column(spark, [" Sedan ", "SEDAN", "   "], "string", normalize_label) == ["sedan", "sedan", None]
