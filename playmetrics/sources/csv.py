"""Reading the raw CSV landing folders.

* Dimensions are read with their declared schema. ``enforceSchema=False``
  makes Spark check each file's header against the schema, so a file with
  reordered columns fails instead of being read by position into the wrong
  fields. Quotes are escaped by doubling (``"He said ""hi"", ok"`` is one
  field), and unreadable values become NULL (``PERMISSIVE``).
* Stream files are read as text columns named by their own header. A
  multi-file CSV read would apply one file's header to all files, so files
  are grouped by header line, each group is read on its own and the groups
  are combined by column name; a missing play column is NULL.
* The landing listing comes from file metadata (``binaryFile`` without its
  content column, so no file body is read) plus each file's first line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics import schemas


def _csv(spark: SparkSession):
    return (spark.read.option("header", True).option("escape", '"')
            .option("multiLine", False).option("mode", "PERMISSIVE"))


def csv_typed_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A dimension CSV read with its declared schema; headers must name its columns."""
    return _csv(spark).option("enforceSchema", False).schema(schema).csv(path)


def csv_inferred_scan(spark: SparkSession, path: str) -> DataFrame:
    """CSV with column types inferred by an extra pass over the data (exploration only)."""
    return _csv(spark).option("inferSchema", True).csv(path)


def csv_batch_scan(spark: SparkSession, files: Iterable[tuple[str, str]],
                   columns: Iterable[str] = schemas.PLAY_COLUMNS) -> DataFrame:
    """Play rows of stream files as text, bound by each file's own header.

    ``files`` holds ``(path, header_line)`` pairs (the landing listing). Files
    sharing a header are read together; ``source_file`` is each row's path.
    """
    columns = list(columns)
    groups: dict[str, list[str]] = {}
    for path, header in files:
        groups.setdefault(header, []).append(path)
    frames = []
    for header, paths in groups.items():
        names = header.split(",")
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        df = _csv(spark).schema(schema).csv(paths)
        frames.append(df.select(
            *[(F.col(f"`{c}`") if c in names else F.lit(None).cast("string")).alias(c)
              for c in columns],
            F.col("_metadata.file_path").alias("source_file")))
    if not frames:
        empty = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                             + [T.StructField("source_file", T.StringType())])
        return spark.createDataFrame([], empty)
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def landing_listing(spark: SparkSession, root: str) -> DataFrame:
    """path, size_bytes, modified_at and header_line of every file below ``root``."""
    meta = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
            .select(F.col("path"), F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified_at")))
    lines = (spark.read.option("recursiveFileLookup", True).text(root)
             .select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("block"), "value")
             .where(F.col("block") == 0)
             .withColumn("pos", F.monotonically_increasing_id())
             .groupBy("path").agg(F.min_by("value", "pos").alias("header_line")))
    return meta.join(lines, "path", "left")


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None
                 ) -> DataFrame:
    """A stored table; passing its schema lets an empty output still read."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
