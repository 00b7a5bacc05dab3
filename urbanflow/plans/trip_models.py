"""Learned models over trips: tip prediction, hourly demand forecasting and trip durations.

Training and scoring run on Spark ML (distributed gradient-boosted trees);
features are built with DataFrame expressions and joins, and only metrics
and fitted models reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.periods import file_year
from ..functions.times import hour_start, utc_to_local
from ..operators.learning import fit_gbt, mean_absolute_error, predict
from ..sources.tables import read_table
from .trip_reports import with_pickup_borough
from .weather import ntz

# Tip share of the fare that the simple baseline predicts.
BASELINE_TIP_SHARE = 0.18

TIP_FEATURES = ("fare_amount", "trip_distance", "tolls_amount", "extra", "mta_tax", "improvement_surcharge",
                "passenger_count", "VendorID", "RatecodeID", "PULocationID", "DOLocationID", "pickup_hour",
                "pickup_dow", "pickup_month")


def tip_examples(trips: DataFrame) -> DataFrame:
    """Card-paid trips with a tip, a positive fare and a pickup time, with time features and file year."""
    rows = trips.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull() & (F.col("fare_amount") > 0)
                       & F.col("tpep_pickup_datetime").isNotNull())
    p = F.col("tpep_pickup_datetime")
    return rows.withColumns({"pickup_hour": F.hour(p), "pickup_dow": F.dayofweek(p), "pickup_month": F.month(p),
                             "file_year": file_year("source_file"),
                             "tip": F.col("tip_amount").cast("double")})


def tip_prediction(trips: DataFrame, train_years=(2017, 2019), test_year: int = 2020, seed: int = 7) -> DataFrame:
    """Held-out error of a learned tip model against predicting 18% of the fare.

    Trained on files of ``train_years`` (inclusive), tested on files of
    ``test_year``.  Two candidates are fitted on most of the training rows,
    boosted trees with absolute loss and the median tip-to-fare ratio, and
    the one with the lower error on the remaining training rows is refitted
    on all of them and scored on the test year.  ``total_amount`` is never a
    feature: it contains the tip.
    """
    examples = tip_examples(trips)
    train = examples.where(F.col("file_year").between(*train_years))
    test = examples.where(F.col("file_year") == test_year)
    fit_part, check_part = train.randomSplit([0.85, 0.15], seed)
    fare = F.col("fare_amount").cast("double")

    def ratio_of(df: DataFrame) -> float:
        value = df.agg(F.percentile_approx(F.col("tip") / fare, 0.5, 10_000)).first()[0]
        return float(value) if value is not None else BASELINE_TIP_SHARE

    trees = fit_gbt(fit_part, TIP_FEATURES, "tip", loss="absolute", seed=seed)
    tree_err = mean_absolute_error(predict(trees, check_part, TIP_FEATURES), "tip", F.col("prediction"))
    ratio_err = mean_absolute_error(check_part, "tip", fare * ratio_of(fit_part))
    use_trees = tree_err is not None and (ratio_err is None or tree_err <= ratio_err)
    if use_trees:
        model = fit_gbt(train, TIP_FEATURES, "tip", loss="absolute", seed=seed)
        scored = predict(model, test, TIP_FEATURES)
        model_mae = mean_absolute_error(scored, "tip", F.col("prediction"))
    else:
        model_mae = mean_absolute_error(test, "tip", fare * ratio_of(train))
    counts = (examples.agg(F.count_if(F.col("file_year").between(*train_years)).alias("train_rows"),
                           F.count_if(F.col("file_year") == test_year).alias("test_rows"),
                           F.avg(F.when(F.col("file_year") == test_year,
                                        F.abs(F.col("tip") - fare * BASELINE_TIP_SHARE))).alias("baseline_mae")))
    return counts.select("train_rows", "test_rows", "baseline_mae", F.lit(model_mae).cast("double").alias("model_mae"))


# ---------------------------------------------------------------- hourly demand

DEMAND_FEATURES = ("hour_of_day", "day_of_week", "month", "lag_day", "lag_week", "recent_weeks", "recent_level", "temp",
                   "prcp", "wspd")


def hourly_borough_demand(trips: DataFrame, zones: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Pickups per (pickup borough, local hour) in ``[start, end)``, zero-filled over every hour.

    The hour grid is a distributed range; each hour carries the borough
    names of the zone lookup, a small distinct set.
    """
    p = F.col("tpep_pickup_datetime")
    rows = trips.where((p >= ntz(start)) & (p < ntz(end))).select("PULocationID", "tpep_pickup_datetime")
    counts = (with_pickup_borough(rows, zones).groupBy("borough", hour_start("tpep_pickup_datetime").alias("hour"))
              .agg(F.count(F.lit(1)).alias("pickups")))
    # The borough names of the zone lookup: a handful of values, exploded onto every hour.
    names = [r["borough"] for r in with_pickup_borough(zones.select(F.col("LocationID").alias("PULocationID")), zones)
             .select("borough").distinct().collect()]
    n_hours = int((end - start).total_seconds() // 3600)
    grid = trips.sparkSession.range(n_hours).select(
        (ntz(start) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour"),
        F.explode(F.array(*[F.lit(b) for b in sorted(names)])).alias("borough"))
    return grid.join(counts, ["borough", "hour"], "left").withColumn("pickups", F.coalesce("pickups", F.lit(0)))


def hourly_demand_forecast(trips: DataFrame, zones: DataFrame, hourly_weather: DataFrame,
                           train_end: dt.datetime = dt.datetime(2019, 7, 1),
                           start: dt.datetime = dt.datetime(2017, 1, 1),
                           end: dt.datetime = dt.datetime(2021, 1, 1)) -> DataFrame:
    """Forecast of hourly pickups per borough and its error against a seasonal naive forecast.

    Features: hour of day, day of week, month, the count a day and a week
    earlier, the mean of this hour over the last four weeks, the borough's
    mean over the last week (its current level) and the hour's weather.
    Trained on hours before ``train_end``, tested on the hours after.  One row
    per borough: test hours, actual pickups, the model's mean absolute error
    and that of repeating the same hour of the previous week.
    """
    demand = hourly_borough_demand(trips, zones, start, end)
    # One row per hour: a borough's history is a few ten thousand rows, whatever the number of trips.
    history = Window.partitionBy("borough").orderBy("hour")
    weeks = [F.lag("pickups", 168 * n).over(history) for n in range(1, 5)]
    weather = (hourly_weather.groupBy(hour_start(utc_to_local("time")).alias("hour"))
               .agg(F.avg("temp").alias("temp"), F.avg("prcp").alias("prcp"), F.avg("wspd").alias("wspd")))
    feats = (demand.withColumns({"lag_day": F.lag("pickups", 24).over(history), "lag_week": weeks[0],
                                 "recent_weeks": (weeks[0] + weeks[1] + weeks[2] + weeks[3]) / 4,
                                 "recent_level": F.avg("pickups").over(history.rowsBetween(-168, -1))})
             .where(F.col("recent_weeks").isNotNull())
             .join(weather, "hour", "left")
             .withColumns({"hour_of_day": F.hour("hour"), "day_of_week": F.dayofweek("hour"),
                           "month": F.month("hour"), "pickups": F.col("pickups").cast("double")}))
    train = feats.where(F.col("hour") < ntz(train_end))
    test = feats.where(F.col("hour") >= ntz(train_end))
    model = fit_gbt(train, DEMAND_FEATURES, "pickups", loss="squared", max_iter=30)
    scored = predict(model, test, DEMAND_FEATURES)
    return (scored.groupBy("borough")
            .agg(F.count(F.lit(1)).alias("test_hours"), F.sum("pickups").cast("bigint").alias("pickups"),
                 F.avg(F.abs(F.col("pickups") - F.col("prediction"))).alias("model_mae"),
                 F.avg(F.abs(F.col("pickups") - F.col("lag_week"))).alias("naive_mae")))


# ---------------------------------------------------------------- trip durations

DURATION_FEATURES = ("trip_distance", "pickup_hour", "pickup_dow", "PULocationID", "DOLocationID", "RatecodeID",
                     "passenger_count")

# A trip is implausible when it lasts under a quarter or over four times the expected duration,
# or has no positive duration at all.
IMPLAUSIBLE_RATIO = 4.0


def trip_durations(trips: DataFrame) -> DataFrame:
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    minutes = F.timestamp_diff("SECOND", p, d) / 60.0
    return (trips.where(p.isNotNull() & d.isNotNull())
            .withColumns({"duration_min": minutes, "pickup_hour": F.hour(p), "pickup_dow": F.dayofweek(p),
                          "file_year": file_year("source_file")}))


def trip_duration_model(trips: DataFrame, train_years=(2017, 2019)) -> DataFrame:
    """Every timed trip with its expected duration and an ``implausible`` flag.

    Boosted trees learn log duration from distance, time of day, weekday,
    zones and rate code on plausible-looking trips (positive duration up to 6
    hours, distance 0-100 miles) of ``train_years``; every timed trip is then
    scored.
    """
    rows = trip_durations(trips)
    sane = ((F.col("duration_min") > 0) & (F.col("duration_min") <= 360) & (F.col("trip_distance") > 0)
            & (F.col("trip_distance") <= 100))
    train = rows.where(sane & F.col("file_year").between(*train_years)).withColumn(
        "log_minutes", F.log1p("duration_min"))
    model = fit_gbt(train, DURATION_FEATURES, "log_minutes", max_iter=30)
    scored = predict(model, rows, DURATION_FEATURES).withColumn("expected_min", F.expm1("prediction"))
    ratio = F.col("duration_min") / F.greatest(F.col("expected_min"), F.lit(1e-6))
    return scored.select(
        "source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "trip_distance", "duration_min", "expected_min",
        ((F.col("duration_min") <= 0) | (ratio > IMPLAUSIBLE_RATIO) | (ratio < 1 / IMPLAUSIBLE_RATIO))
        .alias("implausible"))


def run_tip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_prediction(read_table(spark, data_dir, "taxi_trips"))


def run_hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_demand_forecast(read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "taxi_zones"),
                                  read_table(spark, data_dir, "hourly_weather"))


def run_trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_duration_model(read_table(spark, data_dir, "taxi_trips"))
