"""Reports over raw trips: revenue, flows, payment mix, speeds, audits and rankings.

All reports aggregate with map-side partial aggregation, so a shuffle moves
only one partial row per group and task; zone lookups are size-checked
broadcasts.  Rankings keep a bounded number of rows per group (top-k over a
bounded key domain) and never gather a group's raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import PAYMENT_LABELS, RATE_LABELS, decode_payment, decode_rate
from ..functions.periods import file_month, file_year
from ..functions.times import RUSH_HOURS, month_start, rush_hour_flag
from ..functions.units import money_total
from ..operators.lookups import lookup_column, row_hash, sized_dimension
from ..sources.tables import read_table
from .trips import (LOAD_TRIPS_SQL, UNKNOWN, ZONE_BOROUGHS_SQL, drop_repeated_headers, file_period_sql,
                    label_case_sql, load_trips_from, zone_boroughs)

MONEY_PARTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
               "congestion_surcharge")

# Columns shared by both trip layouts.
COMMON_TRIP_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "source_file",
)


def both_layouts(zone_trips: DataFrame, coord_trips: DataFrame, *columns: str) -> DataFrame:
    """The named columns of both trip tables stacked; only those columns are read."""
    cols = list(columns) or list(COMMON_TRIP_COLUMNS)
    return zone_trips.select(*cols).unionByName(coord_trips.select(*cols))


def with_pickup_borough(trips: DataFrame, zones: DataFrame, out: str = "borough",
                        column: str = "PULocationID") -> DataFrame:
    dim = sized_dimension(zone_boroughs(zones), "LocationID", "Borough")
    return lookup_column(trips, column, None, "LocationID", "Borough", out=out, on_miss="default",
                         default=UNKNOWN, checked_table=dim)


def rush_hour_borough_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue (cent-rounded total_amount) per pickup borough, in and out of rush hour."""
    rows = trips.where(F.col("tpep_pickup_datetime").isNotNull()).select(
        "PULocationID", "tpep_pickup_datetime", "total_amount")
    rows = with_pickup_borough(rows, zones)
    return (rows.groupBy("borough", rush_hour_flag("tpep_pickup_datetime").alias("rush_hour"))
            .agg(F.count(F.lit(1)).alias("trips"), money_total("total_amount").alias("revenue")))


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between each pickup and drop-off borough, with their share of all trips."""
    rows = drop_repeated_headers(trips).select("PULocationID", "DOLocationID")
    rows = with_pickup_borough(rows, zones, "pickup_borough", "PULocationID")
    rows = with_pickup_borough(rows, zones, "dropoff_borough", "DOLocationID")
    counts = rows.groupBy("pickup_borough", "dropoff_borough").agg(F.count(F.lit(1)).alias("trips"))
    # The grouped result has at most one row per borough pair, so a global window is small.
    total = F.sum("trips").over(Window.partitionBy())
    return counts.withColumn("share", F.col("trips") / total)


def tip_rate_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Tip rate of card-paid trips per pickup borough, from cent-rounded fares and tips."""
    rows = trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    rows = with_pickup_borough(rows.select("PULocationID", "fare_amount", "tip_amount"), zones)
    return (rows.groupBy("borough")
            .agg(F.count(F.lit(1)).alias("trips"), money_total("fare_amount").alias("fares"),
                 money_total("tip_amount").alias("tips"))
            .withColumn("tip_rate", (F.col("tips").cast("double") / F.col("fares").cast("double"))))


def monthly_trips_by_borough(loaded: DataFrame) -> DataFrame:
    """Trips and passengers per file month and pickup borough of cleaned, loaded trips."""
    return (loaded.groupBy("year", "month", F.coalesce("PULocationID", F.lit(UNKNOWN)).alias("borough"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").cast("bigint").alias("passengers")))


def payment_mix_by_month(zone_trips: DataFrame, coord_trips: DataFrame) -> DataFrame:
    """Share of trips by payment label per file month, both layouts."""
    rows = drop_repeated_headers(both_layouts(zone_trips, coord_trips, "payment_type", "store_and_fwd_flag",
                                              "source_file"))
    counts = (rows.groupBy(file_year("source_file").alias("year"), file_month("source_file").alias("month"),
                           decode_payment("payment_type", "Unmapped").alias("payment"))
              .agg(F.count(F.lit(1)).alias("trips")))
    month_total = F.sum("trips").over(Window.partitionBy("year", "month"))
    return counts.withColumn("share", F.col("trips") / month_total)


def fare_per_mile_by_rate(zone_trips: DataFrame, coord_trips: DataFrame) -> DataFrame:
    """Trips, miles, cent-rounded fares and fare per mile for each rate label, both layouts."""
    rows = both_layouts(zone_trips, coord_trips, "RatecodeID", "trip_distance", "fare_amount").where(
        (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100) & (F.col("fare_amount") > 0))
    return (rows.groupBy(decode_rate("RatecodeID", "Unmapped").alias("rate"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("trip_distance").cast("double")).alias("miles"),
                 money_total("fare_amount").alias("fares"))
            .withColumn("fare_per_mile", F.col("fares").cast("double") / F.col("miles")))


def airport_trips_by_month(zone_trips: DataFrame, coord_trips: DataFrame) -> DataFrame:
    """Monthly trips and revenue on the airport rate codes (JFK and Newark), both layouts."""
    rows = both_layouts(zone_trips, coord_trips, "RatecodeID", "total_amount", "source_file").where(
        F.col("RatecodeID").isin(2, 3))
    return (rows.groupBy(file_year("source_file").alias("year"), file_month("source_file").alias("month"),
                         decode_rate("RatecodeID").alias("rate"))
            .agg(F.count(F.lit(1)).alias("trips"), money_total("total_amount").alias("revenue")))


def congestion_surcharge_by_month(trips: DataFrame) -> DataFrame:
    """Per file month: trips with a surcharge value, charged and refunded counts, cent-rounded total."""
    rows = trips.where(F.col("congestion_surcharge").isNotNull())
    s = F.col("congestion_surcharge")
    return (rows.groupBy(file_year("source_file").alias("year"), file_month("source_file").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(s > 0).alias("charged"),
                 F.count_if(s < 0).alias("refunded"), money_total("congestion_surcharge").alias("surcharge")))


def daily_trip_counts(zone_trips: DataFrame, coord_trips: DataFrame) -> DataFrame:
    """Trips and distance per pickup calendar day, both layouts."""
    rows = both_layouts(zone_trips, coord_trips, "tpep_pickup_datetime", "trip_distance").where(
        F.col("tpep_pickup_datetime").isNotNull())
    return (rows.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("trip_distance").cast("double")).alias("distance")))


def top_zone_pairs_per_month(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup-to-drop-off zone pairs of each file month.

    Pairs are counted with partial aggregation; the ranking window then sees
    at most one row per zone pair and month.
    """
    pairs = (trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
             .groupBy(file_year("source_file").alias("year"), file_month("source_file").alias("month"),
                      "PULocationID", "DOLocationID")
             .agg(F.count(F.lit(1)).alias("trips")))
    order = Window.partitionBy("year", "month").orderBy(F.desc("trips"), "PULocationID", "DOLocationID")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("year", "month", "rank", "PULocationID", "DOLocationID", "trips"))


def trip_speed_by_hour(zone_trips: DataFrame, coord_trips: DataFrame) -> DataFrame:
    """Average speed (total miles / total hours) by pickup hour, over plausible trips of both layouts."""
    rows = both_layouts(zone_trips, coord_trips, "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance")
    # Wall-clock difference of NTZ times: no session time zone (and no clock change) is involved.
    seconds = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")) / 1e6
    rows = rows.withColumn("secs", seconds).where(
        (F.col("secs") > 0) & (F.col("secs") <= 6 * 3600)
        & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100))
    return (rows.groupBy(F.hour("tpep_pickup_datetime").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 (F.sum(F.col("trip_distance").cast("double")) / (F.sum("secs") / 3600.0)).alias("mph")))


def _file_month_bounds(df: DataFrame) -> DataFrame:
    start = month_start(file_year("source_file"), file_month("source_file"))
    return df.withColumns({"_month_start": start, "_next_month": F.expr("_month_start + INTERVAL 1 MONTH")})


def late_trip_rows(zone_trips: DataFrame, coord_trips: DataFrame) -> DataFrame:
    """Per trip file: rows, and pickups before, after or missing against the file's month."""
    rows = drop_repeated_headers(both_layouts(zone_trips, coord_trips, "tpep_pickup_datetime",
                                              "store_and_fwd_flag", "source_file"))
    rows = _file_month_bounds(rows)
    p = F.col("tpep_pickup_datetime")
    return (rows.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(p < F.col("_month_start")).alias("before"),
                 F.count_if(p >= F.col("_next_month")).alias("after"), F.count_if(p.isNull()).alias("no_pickup")))


def _quality_rules(df: DataFrame) -> dict:
    """Rule name -> violation predicate for raw trip rows."""
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    parts = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in MONEY_PARTS if c in df.columns]
    money_sum = parts[0]
    for part in parts[1:]:
        money_sum = money_sum + part
    total = F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0))
    return {
        "null_pickup": p.isNull(),
        "dropoff_before_pickup": d < p,
        "over_24h": d > p + F.expr("INTERVAL 24 HOURS"),
        "no_passengers": F.col("passenger_count").isNull() | (F.col("passenger_count") == 0),
        "zero_distance": F.col("trip_distance").isNull() | (F.col("trip_distance") <= 0),
        "negative_fare": F.col("fare_amount") < 0,
        "total_mismatch": F.abs(total - money_sum) > 0.01,
        "unmapped_payment": F.col("payment_type").isNull() | ~F.col("payment_type").between(1, 6),
        "unmapped_rate": F.col("RatecodeID").isNull() | ~F.col("RatecodeID").between(1, 6),
        "outside_file_month": (p < F.col("_month_start")) | (p >= F.col("_next_month")),
    }


def quality_audit(trips: DataFrame, table_name: str) -> DataFrame:
    """Violations of each data-quality rule in one trip table, in a single scan."""
    rows = _file_month_bounds(drop_repeated_headers(trips))
    rules = _quality_rules(trips)
    counts = rows.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules.items()])
    return counts.select(F.lit(table_name).alias("table_name"),
                         F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations"))
                                             for n in rules])).alias("r")).select("table_name", "r.*")


def trip_quality_audit(zone_trips: DataFrame, coord_trips: DataFrame) -> DataFrame:
    return quality_audit(zone_trips, "taxi_trips").unionByName(quality_audit(coord_trips, "taxi_trips_coords"))


def duplicate_trip_rows(zone_trips: DataFrame, coord_trips: DataFrame) -> DataFrame:
    """Per trip file: rows, distinct rows (all columns, NULL equal to NULL) and extra copies.

    Copies are found by a 128-bit hash of the whole row, so only hashes are
    shuffled; a file's rows spread over many groups, so no file is gathered
    in one task.
    """
    def per_file(df: DataFrame) -> DataFrame:
        copies = df.groupBy("source_file", *row_hash(df.columns)).agg(F.count(F.lit(1)).alias("n"))
        return copies.groupBy("source_file").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return (per_file(zone_trips).unionByName(per_file(coord_trips))
            .withColumn("extra_copies", F.col("rows") - F.col("distinct_rows")))


# ---------------------------------------------------------------- jobs over a data folder

def _trips(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "taxi_trips_coords")


def run_rush_hour_borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rush_hour_borough_revenue(read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "taxi_zones"))


def run_borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_flow_matrix(read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "taxi_zones"))


def run_tip_rate_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_rate_by_borough(read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "taxi_zones"))


def run_monthly_trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only the pickup borough is counted, so drop-off points are not looked up.
    return monthly_trips_by_borough(load_trips_from(spark, data_dir, ends=("pickup",)))


def run_payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_mix_by_month(*_trips(spark, data_dir))


def run_fare_per_mile_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_per_mile_by_rate(*_trips(spark, data_dir))


def run_airport_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_trips_by_month(*_trips(spark, data_dir))


def run_congestion_surcharge_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return congestion_surcharge_by_month(read_table(spark, data_dir, "taxi_trips"))


def run_daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trip_counts(*_trips(spark, data_dir))


def run_top_zone_pairs_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_zone_pairs_per_month(read_table(spark, data_dir, "taxi_trips"))


def run_trip_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_speed_by_hour(*_trips(spark, data_dir))


def run_late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_trip_rows(*_trips(spark, data_dir))


def run_trip_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_quality_audit(*_trips(spark, data_dir))


def run_duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_trip_rows(*_trips(spark, data_dir))


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB, tables as views), used by the tests

def _cents_sql(column: str) -> str:
    return f"round(CAST(CAST({column} AS DOUBLE) AS DECIMAL(38, 10)), 2)"


def _money_total_sql(column: str) -> str:
    return f"CAST(coalesce(sum({_cents_sql(column)}), 0) AS DECIMAL(18, 2))"


_RUSH_SQL = f"CAST(CASE WHEN hour(tpep_pickup_datetime) IN ({', '.join(map(str, RUSH_HOURS))}) THEN 1 ELSE 0 END AS INTEGER)"
_YEAR_SQL, _MONTH_SQL = file_period_sql("source_file", 2), file_period_sql("source_file", 1)
_NOT_HEADER_SQL = "store_and_fwd_flag IS DISTINCT FROM 'store_and_fwd_flag'"
_BOTH_SQL = "(SELECT {cols} FROM taxi_trips UNION ALL SELECT {cols} FROM taxi_trips_coords)"

RUSH_HOUR_BOROUGH_REVENUE_SQL = f"""WITH z AS ({ZONE_BOROUGHS_SQL})
SELECT coalesce(z.Borough, 'Unknown') AS borough, {_RUSH_SQL} AS rush_hour, count(*) AS trips,
  {_money_total_sql("total_amount")} AS revenue
FROM taxi_trips t LEFT JOIN z ON z.LocationID = t.PULocationID
WHERE t.tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2"""

BOROUGH_FLOW_MATRIX_SQL = f"""WITH z AS ({ZONE_BOROUGHS_SQL}),
c AS (SELECT coalesce(p.Borough, 'Unknown') AS pickup_borough, coalesce(d.Borough, 'Unknown') AS dropoff_borough,
  count(*) AS trips FROM taxi_trips t LEFT JOIN z p ON p.LocationID = t.PULocationID
  LEFT JOIN z d ON d.LocationID = t.DOLocationID WHERE {_NOT_HEADER_SQL} GROUP BY 1, 2)
SELECT pickup_borough, dropoff_borough, trips, trips / sum(trips) OVER () AS share FROM c"""

TIP_RATE_BY_BOROUGH_SQL = f"""WITH z AS ({ZONE_BOROUGHS_SQL}),
c AS (SELECT coalesce(z.Borough, 'Unknown') AS borough, count(*) AS trips,
  {_money_total_sql("fare_amount")} AS fares, {_money_total_sql("tip_amount")} AS tips
  FROM taxi_trips t LEFT JOIN z ON z.LocationID = t.PULocationID
  WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL GROUP BY 1)
SELECT borough, trips, fares, tips, CAST(tips AS DOUBLE) / CAST(fares AS DOUBLE) AS tip_rate FROM c"""

MONTHLY_TRIPS_BY_BOROUGH_SQL = f"""WITH l AS ({LOAD_TRIPS_SQL})
SELECT year, month, coalesce(PULocationID, 'Unknown') AS borough, count(*) AS trips,
  CAST(sum(passenger_count) AS BIGINT) AS passengers FROM l GROUP BY 1, 2, 3"""

PAYMENT_MIX_BY_MONTH_SQL = f"""WITH c AS (SELECT {_YEAR_SQL} AS year, {_MONTH_SQL} AS month,
  coalesce({label_case_sql("payment_type", PAYMENT_LABELS)}, 'Unmapped') AS payment, count(*) AS trips
  FROM {_BOTH_SQL.format(cols="payment_type, store_and_fwd_flag, source_file")} WHERE {_NOT_HEADER_SQL} GROUP BY 1, 2, 3)
SELECT year, month, payment, trips, trips / sum(trips) OVER (PARTITION BY year, month) AS share FROM c"""

FARE_PER_MILE_BY_RATE_SQL = f"""WITH c AS (SELECT coalesce({label_case_sql("RatecodeID", RATE_LABELS)}, 'Unmapped') AS rate,
  count(*) AS trips, sum(CAST(trip_distance AS DOUBLE)) AS miles, {_money_total_sql("fare_amount")} AS fares
  FROM {_BOTH_SQL.format(cols="RatecodeID, trip_distance, fare_amount")}
  WHERE trip_distance > 0 AND trip_distance <= 100 AND fare_amount > 0 GROUP BY 1)
SELECT rate, trips, miles, fares, CAST(fares AS DOUBLE) / miles AS fare_per_mile FROM c"""

AIRPORT_TRIPS_BY_MONTH_SQL = f"""SELECT {_YEAR_SQL} AS year, {_MONTH_SQL} AS month,
  {label_case_sql("RatecodeID", RATE_LABELS)} AS rate, count(*) AS trips, {_money_total_sql("total_amount")} AS revenue
FROM {_BOTH_SQL.format(cols="RatecodeID, total_amount, source_file")} WHERE RatecodeID IN (2, 3) GROUP BY 1, 2, 3"""

CONGESTION_SURCHARGE_BY_MONTH_SQL = f"""SELECT {_YEAR_SQL} AS year, {_MONTH_SQL} AS month, count(*) AS trips,
  count_if(congestion_surcharge > 0) AS charged, count_if(congestion_surcharge < 0) AS refunded,
  {_money_total_sql("congestion_surcharge")} AS surcharge
FROM taxi_trips WHERE congestion_surcharge IS NOT NULL GROUP BY 1, 2"""

DAILY_TRIP_COUNTS_SQL = f"""SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
  sum(CAST(trip_distance AS DOUBLE)) AS distance
FROM {_BOTH_SQL.format(cols="tpep_pickup_datetime, trip_distance")} WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1"""

TOP_ZONE_PAIRS_PER_MONTH_SQL = f"""WITH c AS (SELECT {_YEAR_SQL} AS year, {_MONTH_SQL} AS month, PULocationID,
  DOLocationID, count(*) AS trips FROM taxi_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  GROUP BY 1, 2, 3, 4),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY trips DESC, PULocationID, DOLocationID)
  AS INTEGER) AS rank FROM c)
SELECT year, month, rank, PULocationID, DOLocationID, trips FROM r WHERE rank <= 10"""

TRIP_SPEED_BY_HOUR_SQL = f"""WITH r AS (SELECT tpep_pickup_datetime AS p, trip_distance,
  epoch_us(tpep_dropoff_datetime) / 1e6 - epoch_us(tpep_pickup_datetime) / 1e6 AS secs
  FROM {_BOTH_SQL.format(cols="tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance")})
SELECT CAST(hour(p) AS INTEGER) AS hour_of_day, count(*) AS trips,
  sum(CAST(trip_distance AS DOUBLE)) / (sum(secs) / 3600.0) AS mph
FROM r WHERE secs > 0 AND secs <= 21600 AND trip_distance > 0 AND trip_distance <= 100 GROUP BY 1"""

_MONTH_BOUNDS_SQL = f"""make_timestamp({_YEAR_SQL}, {_MONTH_SQL}, 1, 0, 0, 0) AS ms,
  make_timestamp({_YEAR_SQL}, {_MONTH_SQL}, 1, 0, 0, 0) + INTERVAL 1 MONTH AS nm"""

LATE_TRIP_ROWS_SQL = f"""WITH r AS (SELECT tpep_pickup_datetime AS p, source_file, {_MONTH_BOUNDS_SQL}
  FROM {_BOTH_SQL.format(cols="tpep_pickup_datetime, store_and_fwd_flag, source_file")} WHERE {_NOT_HEADER_SQL})
SELECT source_file, count(*) AS rows, count_if(p < ms) AS before, count_if(p >= nm) AS after,
  count_if(p IS NULL) AS no_pickup FROM r GROUP BY 1"""


def _quality_sql(table: str, parts: tuple) -> str:
    money = " + ".join(f"coalesce(CAST({c} AS DOUBLE), 0)" for c in parts)
    return f"""SELECT '{table}' AS table_name, rule, violations FROM (SELECT
  count_if(tpep_pickup_datetime IS NULL) AS null_pickup,
  count_if(tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
  count_if(tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOURS) AS over_24h,
  count_if(passenger_count IS NULL OR passenger_count = 0) AS no_passengers,
  count_if(trip_distance IS NULL OR trip_distance <= 0) AS zero_distance,
  count_if(fare_amount < 0) AS negative_fare,
  count_if(abs(coalesce(CAST(total_amount AS DOUBLE), 0) - ({money})) > 0.01) AS total_mismatch,
  count_if(payment_type IS NULL OR payment_type NOT BETWEEN 1 AND 6) AS unmapped_payment,
  count_if(RatecodeID IS NULL OR RatecodeID NOT BETWEEN 1 AND 6) AS unmapped_rate,
  count_if(tpep_pickup_datetime < ms OR tpep_pickup_datetime >= nm) AS outside_file_month
  FROM (SELECT *, {_MONTH_BOUNDS_SQL} FROM {table} WHERE {_NOT_HEADER_SQL}))
UNPIVOT (violations FOR rule IN (null_pickup, dropoff_before_pickup, over_24h, no_passengers, zero_distance,
  negative_fare, total_mismatch, unmapped_payment, unmapped_rate, outside_file_month))"""


TRIP_QUALITY_AUDIT_SQL = (_quality_sql("taxi_trips", MONEY_PARTS) + "\nUNION ALL\n"
                          + _quality_sql("taxi_trips_coords", MONEY_PARTS[:-1]))

DUPLICATE_TRIP_ROWS_SQL = """WITH f AS (SELECT source_file, count(*) AS rows, count(DISTINCT t) AS distinct_rows
  FROM (SELECT source_file, taxi_trips AS t FROM taxi_trips) GROUP BY 1
  UNION ALL SELECT source_file, count(*), count(DISTINCT t)
  FROM (SELECT source_file, taxi_trips_coords AS t FROM taxi_trips_coords) GROUP BY 1)
SELECT source_file, rows, distinct_rows, rows - distinct_rows AS extra_copies FROM f"""
