"""The smallest taxi fleet that could have served all trips.

A taxi that drops a passenger can take a next trip that starts in the same
zone within the waiting time.  The more trips are linked this way, the fewer
taxis are needed, and the largest number of links per zone comes from serving
every pickup with the taxi that has waited longest.

That rule looks at events one after another, but it can be split by time.
Waiting taxis are always the zone's latest ones, so their number says all about
a moment.  Over an hour, the number at the end is the number at the start plus
a fixed change, held between two limits, and the hour's links grow one by one
with the taxis at the start until a limit.  So each hour is summed up on its own,
by a run without and a run with plenty of waiting taxis, and a zone only
chains its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import micros
from ..operators.lookups import row_hash
from ..sources.tables import read_table

MINUTE = 60_000_000
PLENTY = 1 << 60


def serve(waiting: Column, event: Column) -> tuple[Column, Column]:
    """Taxis left and links made when an event's drop-offs arrive and its pickups are served."""
    ready = F.least(waiting + event["drops"], event["recent"])
    links = F.least(ready, event["picks"])
    return ready - links, links


def minimum_fleet(trips: DataFrame, wait_minutes: int = 15) -> DataFrame:
    """Drop-offs, pickups and the most links between them for every zone where a trip starts or ends.

    Trips have both times and zones and last at most a day; copies count once.
    A task holds one zone's distinct event times of an hour, or one row for
    each of its hours, however many trips there are.
    """
    wait, slot = wait_minutes * MINUTE, max(wait_minutes, 60) * MINUTE
    start, end = micros("tpep_pickup_datetime"), micros("tpep_dropoff_datetime")
    usable = (end > start) & (end - start <= 24 * 60 * MINUTE) & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    once = trips.where(usable).select("PULocationID", "DOLocationID", start.alias("start"), end.alias("end"), *row_hash(trips.columns)).distinct()
    ends = F.array(F.struct(F.col("DOLocationID").alias("zone"), F.col("end").alias("at"), F.lit(1).alias("drops"), F.lit(0).alias("picks")),
                   F.struct(F.col("PULocationID").alias("zone"), F.col("start").alias("at"), F.lit(0).alias("drops"), F.lit(1).alias("picks")))
    events = once.select(F.inline(ends)).groupBy("zone", "at").agg(F.sum("drops").alias("drops"), F.sum("picks").alias("picks"))
    # A taxi may still wait in the next slot, so its drop-off is counted there too.
    own = F.floor(F.col("at") / slot)
    slots = F.array_distinct(F.array(own, F.when(F.col("drops") > 0, F.floor((F.col("at") + wait) / slot)).otherwise(own)))
    lately = Window.partitionBy("zone", "slot").orderBy("at").rangeBetween(-wait, 0)
    counted = events.select("*", F.explode(slots).alias("slot")).withColumn("recent", F.sum("drops").over(lately)).where(F.col("slot") == own)

    number = lambda n: F.lit(n).cast("long")
    state = lambda *values: F.struct(*[v.alias(n) for n, v in zip(("few", "few_links", "many", "many_links"), values)])

    def step(now: Column, event: Column) -> Column:
        (few, few_links), (many, many_links) = serve(now["few"], event), serve(now["many"], event)
        return state(few, now["few_links"] + few_links, many, now["many_links"] + many_links)

    in_order = F.sort_array(F.collect_list(F.struct("at", "drops", "picks", "recent")))
    hours = (counted.groupBy("zone", "slot").agg(F.sum("drops").alias("drops"), F.sum("picks").alias("picks"), in_order.alias("events"))
             .withColumn("run", F.aggregate("events", state(number(0), number(0), number(PLENTY), number(0)), step)))

    def chain(now: Column, hour: Column) -> Column:
        run = hour["run"]
        links = run["few_links"] + F.least(now["waiting"], run["many_links"] - run["few_links"])
        waiting = F.greatest(run["few"], F.least(run["many"], now["waiting"] + hour["drops"] - hour["picks"]))
        return F.struct(waiting.alias("waiting"), (now["links"] + links).alias("links"))

    zones = hours.groupBy("zone").agg(F.sum("drops").alias("dropoffs"), F.sum("picks").alias("pickups"),
                                      F.sort_array(F.collect_list(F.struct("slot", "drops", "picks", "run"))).alias("hours"))
    nothing = F.struct(number(0).alias("waiting"), number(0).alias("links"))
    return zones.select(F.col("zone").alias("LocationID"), "dropoffs", "pickups", F.aggregate("hours", nothing, chain)["links"].alias("links"))


def run_minimum_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return minimum_fleet(read_table(spark, data_dir, "taxi_trips"))
