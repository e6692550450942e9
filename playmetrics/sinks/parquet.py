"""Parquet outputs: enriched plays by day, KPI tables and keyed copies.

Enriched plays are stored with one folder per ``listen_date`` so that a read
of one day touches only that day's files (partition pruning). The rows come
gathered by day (``together`` of ``operators.enrich.enrich``) unless the song
catalog is too large to be broadcast, which lets adaptive execution cut each day
into evenly sized output files instead of one small file per task and day. Reads back always pass the schema, so an empty output still reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics import schemas

ENRICHED_SCHEMA = T.StructType(
    [T.StructField("track_id", T.StringType()), T.StructField("user_id", T.LongType()),
     T.StructField("listen_time", T.TimestampType())]
    + [f for f in schemas.LISTENERS.fields if f.name != "user_id"]
    + [f for f in schemas.TRACKS.fields if f.name != "track_id"]
    + [T.StructField("processing_date", T.DateType()),
       T.StructField("listen_date", T.DateType()),
       T.StructField("duration_seconds", T.DoubleType()),
       T.StructField("source_file", T.StringType())])


def write_enriched(enriched: DataFrame, path: str, dynamic: bool = False) -> None:
    """Store enriched plays as Parquet, one folder per listen_date.

    ``dynamic=False`` replaces the whole folder (the daily job's behaviour);
    ``dynamic=True`` replaces only the days present in ``enriched``.
    """
    (enriched.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .partitionBy("listen_date")
     .parquet(path))


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Stored enriched plays, columns in their usual order."""
    df = spark.read.schema(ENRICHED_SCHEMA).parquet(path)
    return df.select(*[f.name for f in ENRICHED_SCHEMA.fields])


def read_day(spark: SparkSession, path: str, day: str) -> DataFrame:
    """Stored enriched plays of one day; only that day's folder is read."""
    return read_enriched(spark, path).where(F.col("listen_date") == F.lit(day).cast("date"))


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)
