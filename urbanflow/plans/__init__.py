"""The jobs: cleaning pipelines and analytic reports.

Each job comes in two forms: a transform over DataFrames (``clean_trips_zones``)
that does the work, and a ``run_*`` function taking ``(spark, data_dir)`` that
reads the raw tables from a data folder and applies the transform.  Jobs that
write output also have an entry point taking input and output paths.
"""
