"""urbanflow: cleaning and analytics for New York City mobility data on Apache Spark.

The package turns raw taxi trips (two file layouts), motor-vehicle collisions,
traffic-sensor snapshots and weather observations into clean, analysis-ready
tables, and answers questions over them.  Everything is a plain
``DataFrame -> DataFrame`` or ``Column -> Column`` function; paths, clocks,
time zones and lookup tables are arguments, and nothing runs on import.

Subpackages
-----------
functions   column expressions (code decoding, time parsing, unit conversion)
sources     readers and writers (Parquet tables, trip CSV layouts, JSON feeds)
operators   reusable DataFrame operators (lookups, nearest-ZIP join, profiling,
            sketches, graph ranking, learning)
plans       the jobs: cleaning pipelines and analytic reports over the tables
streaming   the same cleaning and aggregation run incrementally as files land
"""

__version__ = "0.1.0"
