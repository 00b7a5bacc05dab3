"""Sensor snapshots cleaned and aggregated as they land.

``stream_clean_sensors`` appends the cleaned readings of each new file to a
Parquet table partitioned by borough through the file sink, whose commit log
makes every file's rows appear exactly once, whatever the restarts.

``stream_sensor_speed`` keeps per-(borough, hour, link) partial sums as
streaming state in the checkpoint (state is bounded by boroughs x 24 x
links, not by readings).  Each trigger writes the whole, small state table
in place; the final statistics are a small aggregation over it, so the
result is the same whatever the arrival order of files and however often
the stream is stopped and restarted.

``stream_latest_links`` keeps the newest reading of every link as state in the
same way.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import SENSOR_TIME_FORMATS
from ..plans.sensors import borough_hour_speed, clean_sensors, latest_link_readings, link_hour_partials
from ..sources.loads import LoadedOutput
from .landing import feed_schema, landed_stream, run_until_caught_up

# Reader options for the sensor feed as it is published.
FEED_OPTIONS = {"sep": "\t"}


def stream_clean_sensors(spark: SparkSession, landing_dir: str, output_path: str, checkpoint_dir: str,
                         as_of: dt.date, schema, fmt: str = "parquet",
                         formats: Sequence[str] = SENSOR_TIME_FORMATS,
                         max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Clean every landed snapshot file once into ``output_path``; returns the output read back.

    The feed itself is tab-separated text: ``fmt="csv", options=FEED_OPTIONS``
    with the ``first_file_schema``; a file with another header stops the run.
    """
    rows = clean_sensors(landed_stream(spark, landing_dir, schema, fmt, max_files_per_trigger, options), as_of, formats)
    query = (rows.writeStream.format("parquet").partitionBy("Borough").outputMode("append")
             .option("checkpointLocation", checkpoint_dir).option("path", output_path)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    # Reading with the stream's schema also works before any file has produced rows.
    return spark.read.schema(rows.schema).parquet(output_path).select(*rows.columns)


def stream_sensor_speed(spark: SparkSession, landing_dir: str, state_path: str, checkpoint_dir: str,
                        as_of: dt.date, schema, fmt: str = "parquet",
                        formats: Sequence[str] = SENSOR_TIME_FORMATS,
                        max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Keep per-borough, per-hour speed statistics current as files land; returns the statistics."""
    partials = link_hour_partials(clean_sensors(landed_stream(spark, landing_dir, schema, fmt,
                                                              max_files_per_trigger, options), as_of, formats))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole state; rewriting it is idempotent on replay.
        batch.write.mode("overwrite").parquet(state_path)

    query = (partials.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return borough_hour_speed(spark.read.schema(partials.schema).parquet(state_path))


def stream_latest_links(spark: SparkSession, landing_dir: str, output_path: str, checkpoint_dir: str,
                        formats: Sequence[str] = SENSOR_TIME_FORMATS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the newest reading of every link at ``output_path`` while feed files land; returns that table.

    The state has one row per link and keeps its newest reading, so a late
    file replaces nothing newer.  Readers of the output see it before or after
    an update, never between.  A file whose header differs from the first
    file's stops the run.  A file may be a folder of parts, one of a
    partitioned write (``file=<name>``) included.
    """
    schema = feed_schema(spark, landing_dir, checkpoint_dir)
    rows = landed_stream(spark, landing_dir, schema, "csv", max_files_per_trigger, {**FEED_OPTIONS, "escape": '"', "recursiveFileLookup": "true"})
    latest = latest_link_readings(rows.withColumn("file_name", F.regexp_extract("_metadata.file_path", r"([^/=]*?)(/part-[^/]*)?\z", 1)), formats)
    output = LoadedOutput(spark, output_path, [])

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Each task writes the links whose state it holds; one task for all would load the whole state.
        output.replace(batch, partitions=[()])

    run_until_caught_up(latest.writeStream.outputMode("complete").foreachBatch(publish)
                        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    return output.read(latest.schema)
