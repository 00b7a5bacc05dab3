"""Trip cleaning: zone decoding, reverse geocoding, ZIP lookups and monthly loads.

Two trip layouts exist.  The zone layout (2017 on) carries pickup and
drop-off zone ids; the coordinate layout (2015 to mid-2016) carries
longitude/latitude pairs.  Both are cleaned into one shape: zone or ZIP
turned into a borough name, payment and rate codes decoded to labels.

Scale notes: the lookups are small dimensions joined by size-checked
broadcast, so the trip rows are never shuffled; a monthly load is
scan -> project -> broadcast joins -> partitioned write, one stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.codes import COUNTY_BOROUGHS, PAYMENT_LABELS, RATE_LABELS, county_to_borough, decode_payment, decode_rate
from ..functions.periods import file_month, file_year
from ..operators.lookups import latest_per_key, lookup_column, merge_with_precedence, sized_dimension
from ..operators.nearest import DEFAULT_RADIUS_MILES, NearestIndex, geocode_points
from ..sources.loads import LoadedOutput
from ..sources.schemas import TRIP_ZONES_SCHEMA
from ..sources.tables import read_table

# Columns of a cleaned trip in zone-layout order, as written to the monthly output.
CLEAN_TRIP_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
)

# Their types: as in the zone layout, with labels and borough names in place of codes.
LABEL_COLUMNS = ("RatecodeID", "PULocationID", "DOLocationID", "payment_type")
CLEAN_TRIPS_SCHEMA = T.StructType([T.StructField(f.name, T.StringType() if f.name in LABEL_COLUMNS else f.dataType)
                                   for f in TRIP_ZONES_SCHEMA])
MONTHLY_TRIPS_SCHEMA = T.StructType([*CLEAN_TRIPS_SCHEMA, T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])

COORDINATE_COLUMNS = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")

# Text of store_and_fwd_flag in a header line that was read as a data row.
HEADER_FLAG = "store_and_fwd_flag"

UNKNOWN = "Unknown"


# ---------------------------------------------------------------- lookups

def zone_boroughs(zones: DataFrame) -> DataFrame:
    """Zone id -> borough, one row per LocationID; the latest listing (highest line_no) wins."""
    return latest_per_key(zones, "LocationID", "line_no", ["Borough"])


def zip_borough_sources(zip_counties: DataFrame, zip_boroughs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two ZIP -> borough sources, each reduced to one row per ZIP (``zip``, ``borough``).

    Source 1 keeps only the five borough counties, matched exactly, mapped to
    borough names; source 2 is taken as it is, NULL boroughs included.  In
    both, the row with the highest line_no wins a repeated ZIP.
    """
    first = latest_per_key(
        zip_counties.where(F.col("county").isin(list(COUNTY_BOROUGHS)))
        .select(F.col("zip_code").alias("zip"), county_to_borough("county").alias("borough"), "line_no"),
        "zip", "line_no", ["borough"])
    second = latest_per_key(zip_boroughs.select("zip", "borough", "line_no"), "zip", "line_no", ["borough"])
    return first, second


def build_zip_boroughs(zip_counties: DataFrame, zip_boroughs: DataFrame) -> DataFrame:
    """ZIP -> borough: source 2 beats the ``0 -> Unknown`` entry, which beats source 1."""
    first, second = zip_borough_sources(zip_counties, zip_boroughs)
    sentinel = first.sparkSession.range(1).select(F.lit(0).alias("zip"), F.lit(UNKNOWN).alias("borough"))
    return merge_with_precedence([first, sentinel, second], "zip", "borough")


def zip_source_conflicts(zip_counties: DataFrame, zip_boroughs: DataFrame) -> DataFrame:
    """ZIPs in both sources whose boroughs differ (NULL differs from text, equals NULL)."""
    first, second = zip_borough_sources(zip_counties, zip_boroughs)
    return (first.withColumnRenamed("borough", "borough_1")
            .join(second.withColumnRenamed("borough", "borough_2"), "zip")
            .where(~F.col("borough_1").eqNullSafe(F.col("borough_2")))
            .select("zip", "borough_1", "borough_2"))


def zone_lookup_conflicts(zones: DataFrame) -> DataFrame:
    """Zone ids listed more than once: listings, distinct boroughs, and the winning borough."""
    return (zones.groupBy("LocationID")
            .agg(F.count(F.lit(1)).alias("listings"), F.countDistinct("Borough").alias("boroughs"),
                 F.max_by("Borough", "line_no").alias("winner"))
            .where(F.col("listings") > 1))


# ---------------------------------------------------------------- cleaning

def drop_repeated_headers(trips: DataFrame) -> DataFrame:
    """Drop header lines read as rows when monthly files were concatenated into one."""
    flag = F.col("store_and_fwd_flag")
    return trips.where(flag.isNull() | (flag != HEADER_FLAG))


def decode_trip_codes(trips: DataFrame) -> DataFrame:
    """Payment and rate codes to labels, in place; unmapped codes give NULL."""
    return trips.withColumns({"payment_type": decode_payment("payment_type"),
                              "RatecodeID": decode_rate("RatecodeID")})


def clean_trips_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone-layout trips with zone ids replaced by borough names and codes decoded.

    Every input row is kept, in place, with all columns in their order.  A
    zone id that is NULL, unlisted or listed without a borough gives NULL.
    """
    dim = sized_dimension(zone_boroughs(zones), "LocationID", "Borough")
    out = lookup_column(trips, "PULocationID", None, "LocationID", "Borough", checked_table=dim)
    out = lookup_column(out, "DOLocationID", None, "LocationID", "Borough", checked_table=dim)
    return decode_trip_codes(out)


def zip_index(centroids: DataFrame, radius_miles: float = DEFAULT_RADIUS_MILES) -> NearestIndex:
    return NearestIndex(centroids, "zip", "lat", "lon", radius_miles=radius_miles)


# Trip ends with the column that holds each end's place in cleaned trips.
TRIP_ENDS = {"pickup": "PULocationID", "dropoff": "DOLocationID"}


def geocode_trip_ends(trips: DataFrame, centroids: DataFrame, radius_miles: float = DEFAULT_RADIUS_MILES,
                      ends: Sequence[str] = tuple(TRIP_ENDS)) -> DataFrame:
    """Add ``pickup_zip`` and ``dropoff_zip`` (0 when no ZIP centre lies within the radius)."""
    return geocode_points(trips, zip_index(centroids, radius_miles),
                          {f"{end}_zip": (f"{end}_latitude", f"{end}_longitude") for end in ends})


def clean_trips_coords(trips: DataFrame, centroids: DataFrame, zip_counties: DataFrame, zip_boroughs: DataFrame,
                       radius_miles: float = DEFAULT_RADIUS_MILES, ends: Sequence[str] = tuple(TRIP_ENDS)) -> DataFrame:
    """Coordinate-layout trips with both ends reverse-geocoded to a borough.

    The four coordinates are dropped and ``PULocationID``/``DOLocationID``
    (borough names) are appended last; ZIP 0, a ZIP without a borough or a
    NULL borough gives ``Unknown``.  Codes are decoded as for zone trips.  An
    end that is not among ``ends`` is not looked up and has a NULL place.
    """
    geo = geocode_trip_ends(trips, centroids, radius_miles, ends)
    dim = sized_dimension(build_zip_boroughs(zip_counties, zip_boroughs), "zip", "borough")
    for end, place in TRIP_ENDS.items():
        geo = (lookup_column(geo, f"{end}_zip", None, "zip", "borough", out=place, on_miss="default", default=UNKNOWN,
                             checked_table=dim)
               if end in ends else geo.withColumn(place, F.lit(None).cast("string")))
    geo = geo.drop(*COORDINATE_COLUMNS, "pickup_zip", "dropoff_zip", "pickup_zip_miles", "dropoff_zip_miles")
    return decode_trip_codes(geo)


def nearest_zip(trips: DataFrame, centroids: DataFrame, radius_miles: float = DEFAULT_RADIUS_MILES) -> DataFrame:
    """Every distinct trip end point (both coordinates non-NULL) with its nearest ZIP and distance."""
    points = (trips.select(F.col("pickup_latitude").alias("lat"), F.col("pickup_longitude").alias("lon"))
              .unionByName(trips.select(F.col("dropoff_latitude").alias("lat"),
                                        F.col("dropoff_longitude").alias("lon")))
              .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .distinct())
    return (geocode_points(points, zip_index(centroids, radius_miles), {"zip": ("lat", "lon")})
            .select("lat", "lon", "zip", F.col("zip_miles").alias("miles")))


def trips_per_zip(trips: DataFrame, centroids: DataFrame, radius_miles: float = DEFAULT_RADIUS_MILES) -> DataFrame:
    """Pickups and drop-offs per geocoded ZIP (0 for unusable or distant points)."""
    geo = geocode_trip_ends(trips.select(*COORDINATE_COLUMNS), centroids, radius_miles)
    ends = geo.select(F.explode(F.array(
        F.struct(F.col("pickup_zip").alias("zip"), F.lit(1).alias("p"), F.lit(0).alias("d")),
        F.struct(F.col("dropoff_zip").alias("zip"), F.lit(0).alias("p"), F.lit(1).alias("d")))).alias("e"))
    return (ends.groupBy(F.col("e.zip").alias("zip"))
            .agg(F.sum("e.p").cast("bigint").alias("pickups"), F.sum("e.d").cast("bigint").alias("dropoffs")))


# ---------------------------------------------------------------- monthly loads

def with_file_period(trips: DataFrame, source_col: str = "source_file") -> DataFrame:
    return trips.withColumns({"year": file_year(source_col), "month": file_month(source_col)})


def clean_trips(zone_trips: DataFrame, coord_trips: DataFrame, zones: DataFrame, centroids: DataFrame,
                zip_counties: DataFrame, zip_boroughs: DataFrame, tags: Sequence[str] = (),
                radius_miles: float = DEFAULT_RADIUS_MILES, ends: Sequence[str] = tuple(TRIP_ENDS)) -> DataFrame:
    """Cleaned trips of both layouts in zone-layout order, followed by the columns ``tags``.

    Repeated header rows are dropped; every other ride row is kept, repeats included.
    """
    columns = [*CLEAN_TRIP_COLUMNS, *tags]
    zoned = clean_trips_zones(drop_repeated_headers(zone_trips), zones).select(*columns)
    located = clean_trips_coords(drop_repeated_headers(coord_trips), centroids, zip_counties, zip_boroughs,
                                 radius_miles, ends).select(*columns)
    return zoned.unionByName(located)


def load_trips(zone_trips: DataFrame, coord_trips: DataFrame, zones: DataFrame, centroids: DataFrame,
               zip_counties: DataFrame, zip_boroughs: DataFrame, start_year: int | None = None,
               end_year: int | None = None, radius_miles: float = DEFAULT_RADIUS_MILES,
               ends: Sequence[str] = tuple(TRIP_ENDS)) -> DataFrame:
    """Cleaned trips of both layouts, tagged with their file's year and month.

    ``year``/``month`` come from the ``taxi_data_MM-YYYY.csv`` name of the
    file that carried the row, never from the pickup time, so a late row
    stays with its file; rows of files not named like a monthly file have no
    month and are not loaded.  Only files whose year lies in
    ``[start_year, end_year]`` are loaded.
    """
    def in_range(df: DataFrame) -> DataFrame:
        df = with_file_period(df)
        keep = F.col("year").isNotNull()
        if start_year is not None:
            keep &= F.col("year") >= start_year
        if end_year is not None:
            keep &= F.col("year") <= end_year
        return df.where(keep)

    return clean_trips(in_range(zone_trips), in_range(coord_trips), zones, centroids, zip_counties, zip_boroughs,
                       ("year", "month"), radius_miles, ends)


def monthly_output(spark: SparkSession, path: str) -> LoadedOutput:
    """The monthly trip output at ``path``, which the batch jobs and the trip stream share."""
    return LoadedOutput(spark, path, ("year", "month"))


def read_trip_months(spark: SparkSession, path: str) -> DataFrame:
    """All trips in a monthly trip output."""
    return monthly_output(spark, path).read(MONTHLY_TRIPS_SCHEMA)


def month_rows(trips: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of the monthly file of one month, selected by file name (pushed to the scan)."""
    return trips.where(F.col("source_file") == month_file_name(year, month))


def month_file_name(year: int, month: int) -> str:
    """Name of the monthly trip file of a month, ``taxi_data_MM-YYYY.csv``."""
    return f"taxi_data_{month:02d}-{year:04d}.csv"


# What is wrong with a trip, in the order in which problems are listed, as SQL conditions.
TRIP_PROBLEMS = {
    "null_pickup": "tpep_pickup_datetime IS NULL",
    "dropoff_before_pickup": "tpep_dropoff_datetime < tpep_pickup_datetime",
    "over_24h": "tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOURS",
    "zero_distance": "coalesce(NOT trip_distance > 0, true)",
    "negative_fare": "fare_amount < 0",
}


def trip_problems(trips: DataFrame) -> DataFrame:
    """Distinct trips with ``problems``, the rules that each breaks, joined by commas (empty text if none)."""
    broken = F.concat_ws(",", *[F.when(F.expr(rule), name) for name, rule in TRIP_PROBLEMS.items()])
    return trips.dropDuplicates().withColumn("problems", broken)


def quarantine_trips(trips: DataFrame, output_path: str) -> DataFrame:
    """Write usable and broken trips to folders of their own, ``usable=true`` and ``usable=false``; returns both read back."""
    trip_problems(trips).withColumn("usable", F.col("problems") == "").write.mode("overwrite").partitionBy("usable").parquet(output_path)
    return trips.sparkSession.read.parquet(output_path).drop("usable")


# ---------------------------------------------------------------- jobs over a data folder

def _lookups(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "taxi_zones"), read_table(spark, data_dir, "zip_centroids"),
            read_table(spark, data_dir, "zip_counties"), read_table(spark, data_dir, "zip_boroughs"))


def run_clean_trips_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips_zones(read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "taxi_zones"))


def run_clean_trips_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    _, centroids, counties, boroughs = _lookups(spark, data_dir)
    return clean_trips_coords(read_table(spark, data_dir, "taxi_trips_coords"), centroids, counties, boroughs)


def run_build_zip_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_zip_boroughs(read_table(spark, data_dir, "zip_counties"), read_table(spark, data_dir, "zip_boroughs"))


def run_zip_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_source_conflicts(read_table(spark, data_dir, "zip_counties"),
                                read_table(spark, data_dir, "zip_boroughs"))


def run_zone_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_lookup_conflicts(read_table(spark, data_dir, "taxi_zones"))


def run_drop_repeated_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_repeated_headers(read_table(spark, data_dir, "taxi_trips"))


def run_nearest_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_zip(read_table(spark, data_dir, "taxi_trips_coords"), read_table(spark, data_dir, "zip_centroids"))


def run_trips_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_per_zip(read_table(spark, data_dir, "taxi_trips_coords"),
                         read_table(spark, data_dir, "zip_centroids"))


def load_trips_from(spark: SparkSession, data_dir: str, start_year: int | None = None,
                    end_year: int | None = None, ends: Sequence[str] = tuple(TRIP_ENDS)) -> DataFrame:
    zones, centroids, counties, boroughs = _lookups(spark, data_dir)
    return load_trips(read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "taxi_trips_coords"),
                      zones, centroids, counties, boroughs, start_year, end_year, ends=ends)


def load_trips_job(spark: SparkSession, start_year: int | None, end_year: int | None, input_dir: str,
                   output_path: str) -> DataFrame:
    """Entry point: load the trip tables in ``input_dir`` into monthly Parquet at ``output_path``.

    Only the months loaded are replaced; a rerun with the same inputs
    rewrites the same months with the same rows.  Returns the written
    output read back.
    """
    monthly_output(spark, output_path).replace(load_trips_from(spark, input_dir, start_year, end_year))
    return read_trip_months(spark, output_path)


def rewrite_trip_month(spark: SparkSession, year: int, month: int, input_dir: str, output_path: str) -> DataFrame:
    """Entry point: reprocess one month's file and replace only that month at ``output_path``.

    Returns the rows written for the month (none when the file is absent; the
    output is then left as it was).
    """
    zones, centroids, counties, boroughs = _lookups(spark, input_dir)
    rows = load_trips(month_rows(read_table(spark, input_dir, "taxi_trips"), year, month),
                      month_rows(read_table(spark, input_dir, "taxi_trips_coords"), year, month),
                      zones, centroids, counties, boroughs)
    monthly_output(spark, output_path).replace(rows)
    return read_trip_months(spark, output_path).where((F.col("year") == year) & (F.col("month") == month))



# ---------------------------------------------------------------- the same results stated in SQL (DuckDB, tables as views), used by the tests

def label_case_sql(column: str, mapping: dict) -> str:
    """A SQL CASE giving ``mapping``'s label for ``column``, NULL otherwise."""
    arms = " ".join(f"WHEN {code} THEN '{label}'" for code, label in mapping.items())
    return f"CASE {column} {arms} END"


def file_period_sql(column: str, part: int) -> str:
    """Year (``part`` 2) or month (``part`` 1) of a monthly file name in SQL, NULL for other names."""
    return f"TRY_CAST(NULLIF(regexp_extract({column}, '^taxi_data_(0[1-9]|1[0-2])-([0-9]{{4}})\\.csv$', {part}), '') AS INTEGER)"


# Zone id -> borough, latest listing winning.
ZONE_BOROUGHS_SQL = """SELECT LocationID, Borough FROM taxi_zones
QUALIFY row_number() OVER (PARTITION BY LocationID ORDER BY line_no DESC) = 1"""

_COUNTY_CASE = label_case_sql("county", {f"'{k}'": v for k, v in COUNTY_BOROUGHS.items()})

# ZIP -> borough from the county list (five borough counties only) and from the borough list.
ZIP_SOURCE_1_SQL = f"""SELECT zip_code AS zip, {_COUNTY_CASE} AS borough FROM zip_counties
WHERE county IN ({", ".join(f"'{c}'" for c in COUNTY_BOROUGHS)})
QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY line_no DESC) = 1"""

ZIP_SOURCE_2_SQL = """SELECT zip, borough FROM zip_boroughs
QUALIFY row_number() OVER (PARTITION BY zip ORDER BY line_no DESC) = 1"""

# ZIP -> borough: source 2 over the 0 -> Unknown entry over source 1.
BUILD_ZIP_BOROUGHS_SQL = f"""WITH s1 AS ({ZIP_SOURCE_1_SQL}), s2 AS ({ZIP_SOURCE_2_SQL}),
m AS (SELECT zip, borough, 0 AS p FROM s1 UNION ALL SELECT 0, 'Unknown', 1 UNION ALL SELECT zip, borough, 2 FROM s2)
SELECT zip, borough FROM m QUALIFY row_number() OVER (PARTITION BY zip ORDER BY p DESC) = 1"""

ZIP_SOURCE_CONFLICTS_SQL = f"""WITH s1 AS ({ZIP_SOURCE_1_SQL}), s2 AS ({ZIP_SOURCE_2_SQL})
SELECT s1.zip, s1.borough AS borough_1, s2.borough AS borough_2 FROM s1 JOIN s2 USING (zip)
WHERE s1.borough IS DISTINCT FROM s2.borough"""

ZONE_LOOKUP_CONFLICTS_SQL = """SELECT LocationID, count(*) AS listings, count(DISTINCT Borough) AS boroughs,
  (SELECT z2.Borough FROM taxi_zones z2 WHERE z2.LocationID = z.LocationID ORDER BY z2.line_no DESC LIMIT 1) AS winner
FROM taxi_zones z GROUP BY LocationID HAVING count(*) > 1"""

DROP_REPEATED_HEADERS_SQL = "SELECT * FROM taxi_trips WHERE store_and_fwd_flag IS DISTINCT FROM 'store_and_fwd_flag'"


def geocoded_points_sql(points: str, radius: float = DEFAULT_RADIUS_MILES) -> str:
    """CTEs ``pts``..``geo``: nearest centroid of every distinct non-NULL point, by brute force."""
    return f"""pts AS (SELECT DISTINCT lat, lon FROM ({points}) WHERE lat IS NOT NULL AND lon IS NOT NULL),
ok AS (SELECT lat, lon FROM pts WHERE NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90
  AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
dist AS (SELECT o.lat, o.lon, c.zip, 2 * 3958.8 * asin(sqrt(least(1.0,
    pow(sin((radians(c.lat) - radians(CAST(o.lat AS DOUBLE))) / 2), 2)
    + cos(radians(CAST(o.lat AS DOUBLE))) * cos(radians(c.lat))
      * pow(sin((radians(c.lon) - radians(CAST(o.lon AS DOUBLE))) / 2), 2)))) AS miles
  FROM ok o CROSS JOIN zip_centroids c),
best AS (SELECT lat, lon, zip, miles FROM dist QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY miles, zip) = 1),
geo AS (SELECT p.lat, p.lon, CASE WHEN b.miles <= {radius} THEN b.zip ELSE 0 END AS zip,
  CASE WHEN b.miles <= {radius} THEN b.miles END AS miles
  FROM pts p LEFT JOIN best b ON b.lat = p.lat AND b.lon = p.lon)"""


_TRIP_ENDS_SQL = """SELECT pickup_latitude AS lat, pickup_longitude AS lon FROM taxi_trips_coords
UNION ALL SELECT dropoff_latitude, dropoff_longitude FROM taxi_trips_coords"""

NEAREST_ZIP_SQL = f"WITH {geocoded_points_sql(_TRIP_ENDS_SQL)} SELECT lat, lon, zip, miles FROM geo"

TRIPS_PER_ZIP_SQL = f"""WITH {geocoded_points_sql(_TRIP_ENDS_SQL)},
ends AS (SELECT coalesce(gp.zip, 0) AS pz, coalesce(gd.zip, 0) AS dz FROM taxi_trips_coords t
  LEFT JOIN geo gp ON gp.lat = t.pickup_latitude AND gp.lon = t.pickup_longitude
  LEFT JOIN geo gd ON gd.lat = t.dropoff_latitude AND gd.lon = t.dropoff_longitude),
u AS (SELECT pz AS zip, 1 AS p, 0 AS d FROM ends UNION ALL SELECT dz, 0, 1 FROM ends)
SELECT zip, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs FROM u GROUP BY zip"""


_RATE_SQL = label_case_sql("t.RatecodeID", RATE_LABELS)
_PAYMENT_SQL = label_case_sql("t.payment_type", PAYMENT_LABELS)
_MONEY_SQL = "t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.improvement_surcharge, t.total_amount"

CLEAN_TRIPS_ZONES_SQL = f"""WITH z AS ({ZONE_BOROUGHS_SQL})
SELECT t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance,
  {_RATE_SQL} AS RatecodeID, t.store_and_fwd_flag, pu.Borough AS PULocationID, dz.Borough AS DOLocationID,
  {_PAYMENT_SQL} AS payment_type, {_MONEY_SQL}, t.congestion_surcharge, t.source_file
FROM taxi_trips t LEFT JOIN z pu ON pu.LocationID = t.PULocationID LEFT JOIN z dz ON dz.LocationID = t.DOLocationID"""

CLEAN_TRIPS_COORDS_SQL = f"""WITH {geocoded_points_sql(_TRIP_ENDS_SQL)}, zb AS ({BUILD_ZIP_BOROUGHS_SQL})
SELECT t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance,
  {_RATE_SQL} AS RatecodeID, t.store_and_fwd_flag, {_PAYMENT_SQL} AS payment_type, {_MONEY_SQL}, t.source_file,
  coalesce(bp.borough, 'Unknown') AS PULocationID, coalesce(bd.borough, 'Unknown') AS DOLocationID
FROM taxi_trips_coords t
LEFT JOIN geo gp ON gp.lat = t.pickup_latitude AND gp.lon = t.pickup_longitude
LEFT JOIN geo gd ON gd.lat = t.dropoff_latitude AND gd.lon = t.dropoff_longitude
LEFT JOIN zb bp ON bp.zip = coalesce(gp.zip, 0)
LEFT JOIN zb bd ON bd.zip = coalesce(gd.zip, 0)"""

_CLEAN_COLUMNS_SQL = ", ".join(CLEAN_TRIP_COLUMNS)

# All monthly files of both layouts, cleaned, without header rows, tagged with the file's year and month.
LOAD_TRIPS_SQL = f"""WITH zt AS ({CLEAN_TRIPS_ZONES_SQL}), ct AS ({CLEAN_TRIPS_COORDS_SQL}),
u AS (SELECT {_CLEAN_COLUMNS_SQL}, source_file FROM zt UNION ALL SELECT {_CLEAN_COLUMNS_SQL}, source_file FROM ct)
SELECT {_CLEAN_COLUMNS_SQL}, {file_period_sql("source_file", 2)} AS year, {file_period_sql("source_file", 1)} AS month
FROM u WHERE store_and_fwd_flag IS DISTINCT FROM 'store_and_fwd_flag'
  AND {file_period_sql("source_file", 2)} IS NOT NULL"""
