"""Reading the job's inputs from a folder of Parquet tables.

A table ``name`` lives at ``{root}/{name}.parquet``. Reads are lazy: each
property returns a DataFrame over the scan, so Catalyst prunes the columns
and pushes the filters of whatever query uses it down to the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``.

    Input tables are read with their declared schema, which fixes their
    column types and spares a footer-reading job per read.
    """
    reader = spark.read
    if name in schemas.INPUT_TABLES:
        reader = reader.schema(schemas.INPUT_TABLES[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def with_declared_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Casts that do not change the type are removed by the optimizer, so this
    costs nothing when the stored types already match.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class TableSet:
    """The tables of one input folder: dimensions, plays, file listings and the store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def listeners(self) -> DataFrame:
        """Listener dimension with its declared column types."""
        return with_declared_types(self.table("listeners"), schemas.LISTENERS)

    @cached_property
    def tracks(self) -> DataFrame:
        """Song catalog with its declared column types."""
        return with_declared_types(self.table("tracks"), schemas.TRACKS)

    @cached_property
    def plays(self) -> DataFrame:
        """Play rows as text, each with the path of the file that delivered it."""
        return with_declared_types(self.table("plays"), schemas.PLAYS)

    @cached_property
    def landing_files(self) -> DataFrame:
        """Listing of the landing folders: path, size_bytes, modified_at, header_line."""
        return self.table("landing_files")

    @cached_property
    def file_manifest(self) -> DataFrame:
        """Files the job expects: path, kind, batch_no, required_columns."""
        return self.table("file_manifest")

    @cached_property
    def ingest_log(self) -> DataFrame:
        """Checkpoint of files consumed by earlier runs: path, run_id, committed_at."""
        return self.table("ingest_log")

    @cached_property
    def served_items(self) -> DataFrame:
        """The keyed serving store before the next load."""
        return with_declared_types(self.table("served_items"), schemas.SERVED_ITEMS)
