"""Session helpers: a tuned session for local runs and shared working folders.

Jobs never create their own session; they take one as an argument.  The
helpers here only build a sensible session for scripts and tests, and find a
shared folder for intermediate tables and streaming checkpoints.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join
# partitions (one pickup zone carries about a tenth of all trips).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "urbanflow", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and streaming checkpoints go below it, so that they
    survive the loss of an executor.  When the setting is absent on a local
    master (tests, laptops) a fresh temporary folder is created and
    registered; on a cluster the setting is required, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="urbanflow-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/urbanflow/{name}-{uuid.uuid4().hex[:12]}"
