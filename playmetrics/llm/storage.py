"""Intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.session import run_folder

# Largest table, in bytes of its plain column values, that is sent to every executor.
BROADCAST_BYTES = 32 * 1024 * 1024


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The result no longer depends on the executors that computed it, and
    further passes read only the columns they need.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its counted rows take at most ``limit`` bytes.

    Beyond that Spark's shuffle join is used, which splits hot keys.
    """
    return F.broadcast(df) if df.count() * row_bytes <= limit else df
