"""Session helpers: a tuned local session and the shared folders jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock times, AQE for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast conversion only when the
# measured size is under the threshold), and the UI off for batch runs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shoplake",
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the package defaults."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged tables.

    Taken from the session: the context's checkpoint directory or
    ``spark.checkpoint.dir``. Only when neither is set does it fall back to a
    ``_checkpoints`` folder under the warehouse folder (itself a shared location on
    a cluster), which it then registers as the checkpoint directory so
    ``DataFrame.checkpoint`` works. It never picks a machine-local temporary folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            folder = f"{warehouse_folder(spark)}/_checkpoints"
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def warehouse_folder(spark: SparkSession) -> str:
    """The warehouse root where jobs store their named output tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
