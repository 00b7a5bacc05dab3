"""Collision cleaning, audits and reports.

The cleaning job drops undated records and adds the crash timestamp and a
rush-hour flag: a filter and a projection over the scan, one stage, no
shuffle.  Reports aggregate with map-side partial aggregation; rankings keep
a bounded top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.text import normalize_label, normalize_street, title_case
from ..functions.times import RUSH_HOURS, combine_date_time, format_date, rush_hour_flag
from ..operators.lookups import lookup_column, row_hash, sized_dimension
from ..sources.feeds import read_json_records
from ..sources.schemas import COLLISIONS_SCHEMA
from ..sources.tables import read_table
from .trips import BUILD_ZIP_BOROUGHS_SQL, UNKNOWN, build_zip_boroughs

# The 29 columns of a collision record, in feed order.
COLLISION_COLUMNS = (
    "crash_date", "crash_time", "borough", "zip_code", "latitude", "longitude", "location", "on_street_name",
    "off_street_name", "cross_street_name", "number_of_persons_injured", "number_of_persons_killed",
    "number_of_pedestrians_injured", "number_of_pedestrians_killed", "number_of_cyclist_injured",
    "number_of_cyclist_killed", "number_of_motorist_injured", "number_of_motorist_killed",
    "contributing_factor_vehicle_1", "contributing_factor_vehicle_2", "contributing_factor_vehicle_3",
    "contributing_factor_vehicle_4", "contributing_factor_vehicle_5", "collision_id", "vehicle_type_code1",
    "vehicle_type_code2", "vehicle_type_code_3", "vehicle_type_code_4", "vehicle_type_code_5",
)

FACTOR_COLUMNS = tuple(f"contributing_factor_vehicle_{i}" for i in range(1, 6))
VEHICLE_COLUMNS = ("vehicle_type_code1", "vehicle_type_code2", "vehicle_type_code_3", "vehicle_type_code_4",
                   "vehicle_type_code_5")

# Casualty columns and the names their monthly totals get.
CASUALTY_COLUMNS = {
    "number_of_persons_injured": "persons_injured", "number_of_persons_killed": "persons_killed",
    "number_of_pedestrians_injured": "pedestrians_injured", "number_of_pedestrians_killed": "pedestrians_killed",
    "number_of_cyclist_injured": "cyclists_injured", "number_of_cyclist_killed": "cyclists_killed",
    "number_of_motorist_injured": "motorists_injured", "number_of_motorist_killed": "motorists_killed",
}

# Earliest plausible crash date, exclusive: records start in July 2012.
EARLIEST_CRASH_DATE = dt.date(2011, 12, 31)

# Rows the collision download keeps, earliest first.
DOWNLOAD_LIMIT = 2_000_000


def total(c: str):
    """Sum of a count column ignoring NULLs, 0 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def clean_collisions(collisions: DataFrame) -> DataFrame:
    """Dated collisions with ``crash_date_time`` and ``rush_hour`` appended."""
    return (collisions.where(F.col("crash_date").isNotNull())
            .withColumn("crash_date_time", combine_date_time("crash_date", "crash_time"))
            .withColumn("rush_hour", rush_hour_flag("crash_date_time")))


def write_clean_collisions(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Entry point: clean the collisions table in ``input_dir`` into Parquet at ``output_path``,
    replacing the previous output; returns the written output read back."""
    clean_collisions(read_table(spark, input_dir, "collisions")).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def check_crash_dates(collisions: DataFrame, as_of: dt.date) -> DataFrame:
    """Violations of each crash-date rule, counted in one scan: after 2011-12-31, before ``as_of``, present."""
    d = F.col("crash_date")
    rules = {"after_2011": d <= F.lit(EARLIEST_CRASH_DATE), "before_as_of": d >= F.lit(as_of),
             "date_present": d.isNull()}
    counts = collisions.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in rules.items()])
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in rules]))
    return (counts.select(rows.alias("r")).select("r.*")
            .withColumn("passed", F.col("violations") == 0))


def title_case_boroughs(collisions: DataFrame) -> DataFrame:
    return (collisions.where(F.col("borough").isNotNull()).select(F.col("borough").alias("borough_raw")).distinct()
            .withColumn("borough", title_case("borough_raw")))


def format_crash_dates(collisions: DataFrame) -> DataFrame:
    return (collisions.where(F.col("crash_date").isNotNull()).select("crash_date").distinct()
            .withColumn("crash_date_text", format_date("crash_date")))


def collisions_by_borough_rush_hour(collisions: DataFrame) -> DataFrame:
    rows = clean_collisions(collisions)
    return (rows.groupBy("borough", "rush_hour")
            .agg(F.count(F.lit(1)).alias("collisions"), total("number_of_persons_injured").alias("injured"),
                 total("number_of_persons_killed").alias("killed")))


def monthly_collision_casualties(collisions: DataFrame) -> DataFrame:
    rows = collisions.where(F.col("crash_date").isNotNull())
    return (rows.groupBy(F.year("crash_date").alias("year"), F.month("crash_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("collisions"), *[total(c).alias(n) for c, n in CASUALTY_COLUMNS.items()]))


def _top(df: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows by ``order`` (a per-task top-k, then a merge of k rows per task), ranked from 1."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_contributing_factors(collisions: DataFrame, k: int = 20, excluded: str = "Unspecified") -> DataFrame:
    """The ``k`` most cited contributing factors over all five vehicle slots."""
    # A factor counts once per collision at its first slot, so one grouping gives both totals.
    slots = F.array(*FACTOR_COLUMNS)
    cited = (collisions.select(slots.alias("slots"), F.posexplode(slots).alias("pos", "factor"))
             .where(F.col("factor").isNotNull() & (F.col("factor") != excluded)))
    first = F.array_position(F.col("slots"), F.col("factor")) == F.col("pos") + 1
    counts = cited.groupBy("factor").agg(F.count(F.lit(1)).alias("citations"), F.count_if(first).alias("collisions"))
    return _top(counts, k, F.desc("citations"), F.asc("factor")).select(
        F.col("rank").cast("int"), "factor", F.col("citations").cast("bigint"), "collisions")


def vehicle_type_counts(collisions: DataFrame) -> DataFrame:
    """Vehicles per type, spellings that differ in case or surrounding white space merged."""
    raw = collisions.select(F.explode(F.array(*VEHICLE_COLUMNS)).alias("raw")).where(F.col("raw").isNotNull())
    typed = raw.withColumn("vehicle_type", normalize_label("raw")).where(F.col("vehicle_type").isNotNull())
    spellings = typed.groupBy("vehicle_type", "raw").agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy("vehicle_type").agg(F.sum("n").alias("vehicles"), F.count(F.lit(1)).alias("spellings"))


def dangerous_streets(collisions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` streets with the most people hurt (injured plus killed)."""
    rows = collisions.withColumn("street", normalize_street("on_street_name")).where(F.col("street").isNotNull())
    per_street = rows.groupBy("street").agg(F.count(F.lit(1)).alias("collisions"),
                                            total("number_of_persons_injured").alias("injured"),
                                            total("number_of_persons_killed").alias("killed"))
    hurt = F.col("injured") + F.col("killed")
    return _top(per_street, k, hurt.desc(), F.desc("collisions"), F.asc("street")).select(
        "rank", "street", "collisions", "injured", "killed")


def collision_zip_borough_mismatch(collisions: DataFrame, zip_counties: DataFrame, zip_boroughs: DataFrame) -> DataFrame:
    """Recorded (title-cased) borough against the borough the ZIP maps to, where they differ."""
    rows = collisions.where(F.col("borough").isNotNull() & F.col("zip_code").isNotNull()).select(
        title_case("borough").alias("recorded"), "zip_code")
    dim = sized_dimension(build_zip_boroughs(zip_counties, zip_boroughs), "zip", "borough")
    rows = lookup_column(rows, "zip_code", None, "zip", "borough", out="mapped", on_miss="default",
                         default=UNKNOWN, checked_table=dim)
    return (rows.where(~F.col("recorded").eqNullSafe(F.col("mapped")))
            .groupBy("recorded", "mapped").agg(F.count(F.lit(1)).alias("collisions")))


def duplicate_collisions(collisions: DataFrame) -> DataFrame:
    """Collision ids held by several rows, and whether all those rows are identical.

    Identical rows, told by a 128-bit hash, are folded first (partial
    aggregation), so a hot id with many exact copies costs one partial row per
    task and only ids and hashes are shuffled.
    """
    variants = collisions.groupBy("collision_id", *row_hash(collisions.columns)).agg(F.count(F.lit(1)).alias("n"))
    return (variants.groupBy("collision_id").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") > 1)
            .select("collision_id", F.col("copies").cast("bigint"), (F.col("variants") == 1).alias("identical")))


def collision_geo_audit(collisions: DataFrame) -> DataFrame:
    rows = collisions.where(F.col("crash_date").isNotNull())
    lat, lon = F.col("latitude"), F.col("longitude")
    zero = (lat == 0) & (lon == 0)
    return (rows.groupBy(F.year("crash_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(lat.isNull() | lon.isNull()).alias("no_coords"),
                 F.count_if(F.coalesce(zero, F.lit(False))).alias("zero_coords"),
                 F.count_if(lat.isNotNull() & lon.isNotNull() & ~F.coalesce(zero, F.lit(False))).alias("located"),
                 F.count_if(F.col("borough").isNull()).alias("no_borough"),
                 F.count_if(F.coalesce(F.col("location").rlike("[\r\n]"), F.lit(False))).alias("broken_location")))


def value_counts(df: DataFrame, columns) -> DataFrame:
    """Count each non-NULL value of each column, ranked by count (descending) then value.

    One scan serves all columns; the ranking window sees one row per distinct
    value of a column.
    """
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                          for c in columns])).alias("c")).select("c.*")
    counts = cells.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(order))


def collision_value_counts(collisions: DataFrame) -> DataFrame:
    return value_counts(collisions, ["borough", "vehicle_type_code1", "contributing_factor_vehicle_1"])


def earliest_collisions(collisions: DataFrame, n: int = DOWNLOAD_LIMIT) -> DataFrame:
    """The ``n`` earliest collisions by crash date (NULL dates last), then collision id.

    Rather than a top-``n`` sort, which would hold ``n`` rows in every task,
    the rows per date are counted (one small row per date), the date at which
    the running count passes ``n`` is found, and rows are selected by a
    filter; only the boundary date's rows are ordered by id and cut.
    """
    if n <= 0:
        return collisions.limit(0)
    per_date = collisions.groupBy("crash_date").agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy(F.asc_nulls_last("crash_date")).rowsBetween(Window.unboundedPreceding, 0)
    cum = per_date.withColumn("upto", F.sum("n").over(running)).withColumn("before", F.col("upto") - F.col("n"))
    boundary = cum.where((F.col("before") < n) & (F.col("upto") >= n)).select("crash_date", "before").collect()
    if not boundary:
        return collisions
    cut_date, before = boundary[0]["crash_date"], boundary[0]["before"]
    d = F.col("crash_date")
    if cut_date is None:
        whole, at_cut = collisions.where(d.isNotNull()), collisions.where(d.isNull())
    else:
        whole, at_cut = collisions.where(d < F.lit(cut_date)), collisions.where(d == F.lit(cut_date))
    return whole.unionByName(at_cut.orderBy("collision_id").limit(n - before))


def load_collisions_json(spark: SparkSession, path: str) -> DataFrame:
    """Collision records from files that each hold one JSON array of objects, typed like the collision table.

    Every value is text in the files; a missing field and a value that does not
    fit its column are NULL.
    """
    text = StructType([StructField(f.name, StringType()) for f in COLLISIONS_SCHEMA])
    rows = read_json_records(spark, path, text)
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in COLLISIONS_SCHEMA])


def sample_collisions(collisions: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` rows in no particular order, for a quick look."""
    return collisions.limit(n)


# ---------------------------------------------------------------- jobs over a data folder

def _collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collisions")


def run_clean_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_collisions(_collisions(spark, data_dir))


def run_check_crash_dates(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return check_crash_dates(_collisions(spark, data_dir), as_of or dt.date.today())


def run_title_case_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_case_boroughs(_collisions(spark, data_dir))


def run_format_crash_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_crash_dates(_collisions(spark, data_dir))


def run_collisions_by_borough_rush_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return collisions_by_borough_rush_hour(_collisions(spark, data_dir))


def run_monthly_collision_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_collision_casualties(_collisions(spark, data_dir))


def run_top_contributing_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_contributing_factors(_collisions(spark, data_dir))


def run_vehicle_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_type_counts(_collisions(spark, data_dir))


def run_dangerous_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return dangerous_streets(_collisions(spark, data_dir))


def run_collision_zip_borough_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_zip_borough_mismatch(_collisions(spark, data_dir), read_table(spark, data_dir, "zip_counties"),
                                          read_table(spark, data_dir, "zip_boroughs"))


def run_duplicate_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_collisions(_collisions(spark, data_dir))


def run_collision_geo_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_geo_audit(_collisions(spark, data_dir))


def run_collision_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_value_counts(_collisions(spark, data_dir))


def run_earliest_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return earliest_collisions(_collisions(spark, data_dir))


def run_sample_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_collisions(_collisions(spark, data_dir))


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB, tables as views), used by the tests

_CLOCK_SQL = "'([01]?[0-9]|2[0-3]):[0-5][0-9]'"
_RUSH_SQL = ", ".join(map(str, RUSH_HOURS))

CLEAN_COLLISIONS_SQL = f"""WITH c AS (SELECT *, CASE WHEN crash_time IS NULL THEN CAST(crash_date AS TIMESTAMP)
  WHEN regexp_full_match(crash_time, {_CLOCK_SQL}) THEN CAST(crash_date AS TIMESTAMP)
    + to_hours(CAST(split_part(crash_time, ':', 1) AS INTEGER)) + to_minutes(CAST(split_part(crash_time, ':', 2) AS INTEGER))
  END AS crash_date_time FROM collisions WHERE crash_date IS NOT NULL)
SELECT *, CAST(CASE WHEN hour(crash_date_time) IN ({_RUSH_SQL}) THEN 1 ELSE 0 END AS INTEGER) AS rush_hour FROM c"""

CHECK_CRASH_DATES_SQL = """SELECT rule, violations, violations = 0 AS passed FROM (SELECT
  count_if(crash_date <= DATE '2011-12-31') AS after_2011, count_if(crash_date >= current_date) AS before_as_of,
  count_if(crash_date IS NULL) AS date_present FROM collisions)
UNPIVOT (violations FOR rule IN (after_2011, before_as_of, date_present))"""

TITLE_CASE_SQL = ("array_to_string(list_transform(string_split(lower({c}), ' '), "
                  "lambda w: upper(w[1]) || w[2:]), ' ')")

TITLE_CASE_BOROUGHS_SQL = f"""SELECT borough AS borough_raw, {TITLE_CASE_SQL.format(c="borough")} AS borough
FROM (SELECT DISTINCT borough FROM collisions WHERE borough IS NOT NULL)"""

FORMAT_CRASH_DATES_SQL = """SELECT crash_date, strftime(crash_date, '%m-%d-%Y') AS crash_date_text
FROM (SELECT DISTINCT crash_date FROM collisions WHERE crash_date IS NOT NULL)"""

COLLISIONS_BY_BOROUGH_RUSH_HOUR_SQL = f"""SELECT borough, rush_hour, count(*) AS collisions,
  CAST(coalesce(sum(number_of_persons_injured), 0) AS BIGINT) AS injured,
  CAST(coalesce(sum(number_of_persons_killed), 0) AS BIGINT) AS killed
FROM ({CLEAN_COLLISIONS_SQL}) GROUP BY 1, 2"""

MONTHLY_COLLISION_CASUALTIES_SQL = f"""SELECT CAST(year(crash_date) AS INTEGER) AS year,
  CAST(month(crash_date) AS INTEGER) AS month, count(*) AS collisions,
  {", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {n}" for c, n in CASUALTY_COLUMNS.items())}
FROM collisions WHERE crash_date IS NOT NULL GROUP BY 1, 2"""

TOP_CONTRIBUTING_FACTORS_SQL = f"""WITH cited AS (SELECT rid, unnest(slots) AS factor FROM
  (SELECT row_number() OVER () AS rid, [{", ".join(FACTOR_COLUMNS)}] AS slots FROM collisions)),
c AS (SELECT factor, count(*) AS citations, count(DISTINCT rid) AS collisions FROM cited
  WHERE factor IS NOT NULL AND factor <> 'Unspecified' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY citations DESC, factor) AS INTEGER) AS rank, factor, citations, collisions
FROM c ORDER BY citations DESC, factor LIMIT 20"""

VEHICLE_TYPE_COUNTS_SQL = f"""WITH v AS ({" UNION ALL ".join(f"SELECT {c} AS raw FROM collisions" for c in VEHICLE_COLUMNS)}),
n AS (SELECT raw, lower(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')) AS vehicle_type FROM v WHERE raw IS NOT NULL)
SELECT vehicle_type, count(*) AS vehicles, count(DISTINCT raw) AS spellings FROM n WHERE vehicle_type <> ''
GROUP BY 1"""

DANGEROUS_STREETS_SQL = """WITH s AS (SELECT upper(regexp_replace(regexp_replace(on_street_name, '^\\s+|\\s+$', '', 'g'), ' +', ' ', 'g'))
  AS street, number_of_persons_injured AS i, number_of_persons_killed AS k FROM collisions),
c AS (SELECT street, count(*) AS collisions, CAST(coalesce(sum(i), 0) AS BIGINT) AS injured,
  CAST(coalesce(sum(k), 0) AS BIGINT) AS killed FROM s WHERE street IS NOT NULL AND street <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY injured + killed DESC, collisions DESC, street) AS INTEGER) AS rank,
  street, collisions, injured, killed FROM c ORDER BY injured + killed DESC, collisions DESC, street LIMIT 20"""

COLLISION_ZIP_BOROUGH_MISMATCH_SQL = f"""WITH zb AS ({BUILD_ZIP_BOROUGHS_SQL}),
r AS (SELECT {TITLE_CASE_SQL.format(c="c.borough")} AS recorded, coalesce(zb.borough, 'Unknown') AS mapped
  FROM collisions c LEFT JOIN zb ON zb.zip = c.zip_code WHERE c.borough IS NOT NULL AND c.zip_code IS NOT NULL)
SELECT recorded, mapped, count(*) AS collisions FROM r WHERE recorded IS DISTINCT FROM mapped GROUP BY 1, 2"""

DUPLICATE_COLLISIONS_SQL = """SELECT collision_id, count(*) AS copies, count(DISTINCT c) = 1 AS identical
FROM (SELECT collision_id, collisions AS c FROM collisions) GROUP BY 1 HAVING count(*) > 1"""

COLLISION_GEO_AUDIT_SQL = """SELECT CAST(year(crash_date) AS INTEGER) AS year, count(*) AS rows,
  count_if(latitude IS NULL OR longitude IS NULL) AS no_coords, count_if(latitude = 0 AND longitude = 0) AS zero_coords,
  count_if(latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)) AS located,
  count_if(borough IS NULL) AS no_borough,
  count_if(contains(location, chr(10)) OR contains(location, chr(13))) AS broken_location
FROM collisions WHERE crash_date IS NOT NULL GROUP BY 1"""

COLLISION_VALUE_COUNTS_SQL = """WITH v AS (SELECT 'borough' AS column_name, borough AS value FROM collisions
  UNION ALL SELECT 'vehicle_type_code1', vehicle_type_code1 FROM collisions
  UNION ALL SELECT 'contributing_factor_vehicle_1', contributing_factor_vehicle_1 FROM collisions),
c AS (SELECT column_name, value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, rows,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS INTEGER) AS rank FROM c"""

EARLIEST_COLLISIONS_SQL = f"""SELECT * FROM collisions ORDER BY crash_date ASC NULLS LAST, collision_id
LIMIT {DOWNLOAD_LIMIT}"""

EXPORT_COLLISIONS_JSON_SQL = "SELECT * FROM collisions"
