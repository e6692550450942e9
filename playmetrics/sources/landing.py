"""The job's inputs read straight from CSV landing folders.

``CsvLanding`` offers the same tables as ``TableSet`` but reads them from the
raw files: the listing from file metadata, dimensions with their declared
types, and stream files by their own headers. Paths are relative to the base
folder, the form the file manifest uses ('landing/streams/...').
"""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics import schemas
from playmetrics.sources.csv import csv_batch_scan, csv_typed_scan, landing_listing
from playmetrics.sources.tables import TableSet, with_declared_types


class CsvLanding(TableSet):
    """Input tables from CSV files below ``base``, described by ``manifest``."""

    def __init__(self, spark: SparkSession, base: str, manifest: DataFrame,
                 ingest_log: DataFrame | None = None, served_items: DataFrame | None = None):
        super().__init__(spark, base)
        self._manifest = manifest
        self._log = ingest_log
        self._store = served_items
        folder = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "/", self.root).rstrip("/")
        self._prefix = "^.*?" + re.escape(folder) + "/"

    def _relative(self, c: str) -> F.Column:
        return F.regexp_replace(F.col(c), self._prefix, "")

    def _absolute(self, path: str) -> str:
        return f"{self.root}/{path}"

    @cached_property
    def landing_files(self) -> DataFrame:
        listing = landing_listing(self.spark, self.root)
        return listing.select(self._relative("path").alias("path"), "size_bytes",
                              "modified_at", "header_line")

    @cached_property
    def file_manifest(self) -> DataFrame:
        return self._manifest

    def _landed_paths(self, kind: str) -> list[tuple[str, str]]:
        rows = (self._manifest.where(F.col("kind") == kind).select("path")
                .join(self.landing_files.where(F.col("size_bytes") > 0), "path")
                .select("path", "header_line").collect())
        return [(r.path, r.header_line) for r in rows]

    def _dimension(self, kind: str, schema) -> DataFrame:
        paths = [self._absolute(p) for p, _ in self._landed_paths(kind)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return with_declared_types(csv_typed_scan(self.spark, paths, schema), schema)

    @cached_property
    def listeners(self) -> DataFrame:
        return self._dimension("users", schemas.LISTENERS)

    @cached_property
    def tracks(self) -> DataFrame:
        return self._dimension("songs", schemas.TRACKS)

    @cached_property
    def plays(self) -> DataFrame:
        """Rows of every landed, non-empty CSV stream file, bound by its own header."""
        stream = (self.landing_files.where(
            F.col("path").startswith("landing/streams/") & F.col("path").endswith(".csv")
            & (F.col("size_bytes") > 0)).select("path", "header_line").collect())
        files = [(self._absolute(r.path), r.header_line) for r in stream]
        rows = csv_batch_scan(self.spark, files)
        return rows.select(*schemas.PLAY_COLUMNS,
                           self._relative("source_file").alias("source_file"))

    @cached_property
    def ingest_log(self) -> DataFrame:
        if self._log is None:
            return self.spark.createDataFrame(
                [], "path string, run_id bigint, committed_at timestamp")
        return self._log

    @cached_property
    def served_items(self) -> DataFrame:
        if self._store is None:
            return self.spark.createDataFrame([], schemas.SERVED_ITEMS)
        return with_declared_types(self._store, schemas.SERVED_ITEMS)
