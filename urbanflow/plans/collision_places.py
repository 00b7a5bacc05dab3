"""Where collisions happened: their boroughs completed, and their counts along monitored roads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import valid_point
from ..functions.text import normalize_label, title_case
from ..operators.lookups import broadcast_if_small, lookup_column, row_hash, sized_dimension
from ..operators.nearest import geocode_points
from ..session import scratch_path
from ..sources.tables import read_table
from .collisions import CLEAN_COLLISIONS_SQL, TITLE_CASE_SQL, clean_collisions, total
from .trips import BUILD_ZIP_BOROUGHS_SQL, UNKNOWN, build_zip_boroughs, geocoded_points_sql, zip_index

# Metres in a degree of latitude and of longitude around New York City.
METRES_LAT, METRES_LON = 111_195.0, 84_300.0


def known_place(borough: str | Column) -> Column:
    """The borough, or NULL where it is blank or ``Unknown``."""
    label = normalize_label(borough)
    return F.when(label.isNotNull() & (label != UNKNOWN.lower()), F.col(borough) if isinstance(borough, str) else borough)


def fill_collision_boroughs(collisions: DataFrame, zip_counties: DataFrame, zip_boroughs: DataFrame, centroids: DataFrame) -> DataFrame:
    """Clean collisions with every borough filled in, and ``borough_source`` saying where it comes from.

    A recorded borough stays (``recorded``); otherwise the ZIP decides
    (``zip``), then the ZIP nearest to the coordinates (``coordinates``), and if
    none has a borough it is ``Unknown`` (``none``).  Only rows that need their
    coordinates are geocoded.
    """
    boroughs = build_zip_boroughs(zip_counties, zip_boroughs).where("zip <> 0").withColumn("borough", known_place("borough"))
    dim = sized_dimension(boroughs, "zip", "borough")
    rows = clean_collisions(collisions)
    columns = rows.columns
    rows = lookup_column(rows.withColumn("recorded", known_place(title_case("borough"))), "zip_code", None, "zip", "borough", out="by_zip", checked_table=dim)
    open_rows = F.coalesce("recorded", "by_zip").isNull()
    rows = rows.withColumns({"open_lat": F.when(open_rows, F.col("latitude")), "open_lon": F.when(open_rows, F.col("longitude"))})
    rows = geocode_points(rows, zip_index(centroids), {"near": ("open_lat", "open_lon")})
    rows = lookup_column(rows, "near", None, "zip", "borough", out="by_point", checked_table=dim)
    source = F.when(F.col("recorded").isNotNull(), "recorded").when(F.col("by_zip").isNotNull(), "zip").when(F.col("by_point").isNotNull(), "coordinates")
    return (rows.withColumns({"borough": F.coalesce("recorded", "by_zip", "by_point", F.lit(UNKNOWN)), "borough_source": source.otherwise("none")})
            .select(*columns, "borough_source"))


def write_filled_collisions(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Entry point: collisions with completed boroughs as Parquet at ``output_path``, replacing it; returns them read back."""
    tables = [read_table(spark, input_dir, t) for t in ("collisions", "zip_counties", "zip_boroughs", "zip_centroids")]
    fill_collision_boroughs(*tables).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def link_shapes(readings: DataFrame) -> DataFrame:
    """Every link's ``parts``, straight lines (x1, y1, x2, y2) in metres, and its length ``km``.

    Of several shapes the greatest text counts.  What is no pair of numbers is skipped; a single point is a line without length.
    """
    pair = lambda p: F.split(p, ",", -1)
    number = lambda p, i: F.get(pair(p), i).try_cast("double")
    finite = lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))
    points = F.filter(F.transform(F.split("shape", " "), lambda p: F.struct(
        F.when(F.size(pair(p)) == 2, number(p, 1) * METRES_LON).alias("x"), (number(p, 0) * METRES_LAT).alias("y"))),
        lambda p: finite(p["x"]) & finite(p["y"]))
    line = lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2"))
    at = lambda i: F.get("points", i)
    parts = F.when(F.size("points") > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.size("points") - 1, F.lit(1))),
                                                     lambda i: line(at(i - 1), F.coalesce(at(i), at(i - 1)))))
    length = F.aggregate("parts", F.lit(0.0), lambda sum_, p: sum_ + F.hypot(p["x2"] - p["x1"], p["y2"] - p["y1"]))
    return (readings.groupBy("Id").agg(F.max("linkPoints").alias("shape")).withColumn("points", points).withColumn("parts", parts)
            .select("Id", "parts", F.coalesce(length / 1000, F.lit(0.0)).alias("km")))


def lines_by_cell(shapes: DataFrame, size: float, reach: float) -> DataFrame:
    """For each grid cell (cx, cy) and link, the lines that come within ``reach`` of the cell.

    A line is followed column by column, so it takes as many cells as it is
    long, not as many as the rectangle around it.
    """
    span = lambda low, high, most: F.explode(F.sequence(F.floor(F.greatest(low - reach, F.lit(-most)) / size), F.floor(F.least(high + reach, F.lit(most)) / size)))
    x1, y1, x2, y2 = (F.col(f"part.{c}") for c in ("x1", "y1", "x2", "y2"))
    low, high, width = F.least(x1, x2), F.greatest(x1, x2), x2 - x1
    east, north = 180 * METRES_LON, 90 * METRES_LAT
    inside = lambda x: F.when(width == 0, F.lit(None)).otherwise(y1 + (y2 - y1) * (F.least(F.greatest(x, low), high) - x1) / F.nullif(width, F.lit(0.0)))
    left, right = inside(F.col("cx") * size - reach), inside((F.col("cx") + 1) * size + reach)
    bottom, top = F.coalesce(F.least(left, right), F.least(y1, y2)), F.coalesce(F.greatest(left, right), F.greatest(y1, y2))
    on_map = (high >= -east) & (low <= east) & (F.greatest(y1, y2) >= -north) & (F.least(y1, y2) <= north)
    columns = shapes.select("Id", F.explode("parts").alias("part")).where(on_map).withColumn("cx", span(low, high, east))
    columns = columns.withColumns({"bottom": bottom, "top": top}).where((F.col("top") >= -north) & (F.col("bottom") <= north))
    return columns.withColumn("cy", span(F.col("bottom"), F.col("top"), north)).groupBy("Id", "cx", "cy").agg(F.collect_list("part").alias("near"))


def metres_to_line(x: Column, y: Column, part: Column) -> Column:
    """Distance of the point (x, y) to a straight line between two points."""
    width, height = part["x2"] - part["x1"], part["y2"] - part["y1"]
    along = ((x - part["x1"]) * width + (y - part["y1"]) * height) / F.nullif(width * width + height * height, F.lit(0.0))
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0))))
    return F.hypot(x - part["x1"] - share * width, y - part["y1"] - share * height)


def collisions_by_road_link(collisions: DataFrame, readings: DataFrame, distance_metres: float = 100.0) -> DataFrame:
    """Collisions and casualties within a distance of every monitored road link, in total and per kilometre.

    A collision is compared with the lines near its own grid cell only, and
    counts once for every link that is close enough.  Copies count once.
    """
    size = 2 * distance_metres
    shapes = link_shapes(readings)
    lines = broadcast_if_small(lines_by_cell(shapes, size, distance_metres))
    rows = clean_collisions(collisions)
    hurt = ("number_of_persons_injured", "number_of_persons_killed")
    x, y = F.col("longitude").cast("double") * METRES_LON, F.col("latitude").cast("double") * METRES_LAT
    points = (rows.where(valid_point("latitude", "longitude")).select(x.alias("x"), y.alias("y"), *hurt, *row_hash(rows.columns)).distinct()
              .withColumns({"cx": F.floor(F.col("x") / size), "cy": F.floor(F.col("y") / size)}))
    close = F.exists("near", lambda part: metres_to_line(F.col("x"), F.col("y"), part) <= distance_metres)
    counts = points.join(lines, ["cx", "cy"]).where(close).groupBy("Id").agg(
        F.count("*").alias("collisions"), total(hurt[0]).alias("injured"), total(hurt[1]).alias("killed"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (shapes.select("Id", "km").join(counts, "Id", "left").select("Id", count("collisions"), count("injured"), count("killed"), "km")
            .withColumn("per_km", F.col("collisions") / F.nullif("km", F.lit(0.0))))


def run_fill_collision_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_filled_collisions(spark, data_dir, scratch_path(spark, "filled-collisions"))


def run_collisions_by_road_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return collisions_by_road_link(read_table(spark, data_dir, "collisions"), read_table(spark, data_dir, "sensor_readings"))


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB, tables as views), used by the tests

_KNOWN_SQL = "CASE WHEN lower(trim({0}, ' \t\r\n')) NOT IN ('', 'unknown') THEN {0} END"

FILL_COLLISION_BOROUGHS_SQL = f"""WITH {geocoded_points_sql("SELECT latitude AS lat, longitude AS lon FROM collisions")},
zb AS (SELECT zip, {_KNOWN_SQL.format("borough")} AS place FROM ({BUILD_ZIP_BOROUGHS_SQL}) WHERE zip <> 0),
c AS (SELECT c.*, {_KNOWN_SQL.format(TITLE_CASE_SQL.format(c="c.borough"))} AS recorded, z.place AS by_zip, n.place AS by_point
  FROM ({CLEAN_COLLISIONS_SQL}) c LEFT JOIN zb z ON z.zip = c.zip_code LEFT JOIN geo g ON g.lat = c.latitude AND g.lon = c.longitude
  LEFT JOIN zb n ON n.zip = g.zip)
SELECT * EXCLUDE (recorded, by_zip, by_point) REPLACE (coalesce(recorded, by_zip, by_point, 'Unknown') AS borough),
  CASE WHEN recorded IS NOT NULL THEN 'recorded' WHEN by_zip IS NOT NULL THEN 'zip' WHEN by_point IS NOT NULL THEN 'coordinates' ELSE 'none' END AS borough_source
FROM c"""

COLLISIONS_BY_ROAD_LINK_SQL = f"""WITH s AS (SELECT Id, string_split(max(linkPoints), ' ') AS parts FROM sensor_readings GROUP BY 1),
p AS (SELECT Id, unnest(parts) AS part, generate_subscripts(parts, 1) AS i FROM s),
q AS (SELECT Id, i, TRY_CAST(split_part(part, ',', 1) AS DOUBLE) * {METRES_LAT} AS y, TRY_CAST(split_part(part, ',', 2) AS DOUBLE) * {METRES_LON} AS x
  FROM p WHERE len(string_split(part, ',')) = 2),
l AS (SELECT Id, x, y, lead(x) OVER w AS x2, lead(y) OVER w AS y2, row_number() OVER w AS i FROM q WHERE x IS NOT NULL AND y IS NOT NULL
  WINDOW w AS (PARTITION BY Id ORDER BY i)),
g AS (SELECT Id, x, y, coalesce(x2, x) - x AS w, coalesce(y2, y) - y AS h FROM l WHERE x2 IS NOT NULL OR i = 1),
k AS (SELECT Id, sum(sqrt(w * w + h * h)) / 1000 AS km FROM g GROUP BY 1),
c AS (SELECT row_number() OVER () AS n, latitude * {METRES_LAT} AS b, longitude * {METRES_LON} AS a, number_of_persons_injured AS i, number_of_persons_killed AS d
  FROM (SELECT DISTINCT * FROM ({CLEAN_COLLISIONS_SQL})) WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
f AS (SELECT *, CASE WHEN w = 0 AND h = 0 THEN 0 ELSE greatest(0, least(1, ((a - x) * w + (b - y) * h) / (w * w + h * h))) END AS t FROM c, g
  WHERE a BETWEEN least(x, x + w) - 101 AND greatest(x, x + w) + 101 AND b BETWEEN least(y, y + h) - 101 AND greatest(y, y + h) + 101),
m AS (SELECT DISTINCT Id, n, i, d FROM f WHERE sqrt(pow(a - x - t * w, 2) + pow(b - y - t * h, 2)) <= 100)
SELECT s.Id, count(m.n) AS collisions, CAST(coalesce(sum(m.i), 0) AS BIGINT) AS injured, CAST(coalesce(sum(m.d), 0) AS BIGINT) AS killed,
  coalesce(any_value(k.km), 0) AS km, count(m.n) / nullif(any_value(k.km), 0) AS per_km
FROM s LEFT JOIN k ON k.Id = s.Id LEFT JOIN m ON m.Id = s.Id GROUP BY 1"""
