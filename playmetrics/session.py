"""Session settings the jobs rely on, and the shared folder for their output.

Day boundaries are UTC, so every job pins the session time zone to UTC.
Adaptive query execution stays on: it coalesces small shuffle partitions,
splits skewed join partitions (one track or one account can hold a large
share of all plays) and turns joins into broadcasts when a side turns out to
be small at run time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects; applied at session level and cheap to re-apply.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on (UTC days, adaptive execution)."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "playmetrics", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings; the web UI is off.

    ``master`` and ``shuffle_partitions`` are left to ``spark-submit`` and the
    cluster's defaults unless given (local runs and tests give both).
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that need a scratch location (stored enriched plays, staged tables,
    stream checkpoints) write below it, never to a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/playmetrics/{name}/{uuid.uuid4().hex}"
