"""Structured Streaming jobs over stream files as they land.

Files are read with the declared play schema, in landing (modification-time)
order. A micro-batch takes as many waiting files as make up
``BYTES_PER_TRIGGER``, so a backlog of many small files costs few micro-batches;
no result depends on how files fall into them. A stream checkpoint records which
files were read, so a restart neither skips nor repeats a file.

* ``enriched_append`` writes enriched plays with Spark's file sink, whose
  commit log makes every file's rows appear exactly once.
* The aggregating jobs run in update mode. Each micro-batch's updated groups
  are written to their own ``batch_id=N`` folder (a replayed batch overwrites
  its own folder, so replays are harmless); the current value of a group is
  its row from the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics import schemas
from playmetrics.operators import enrich, kpis
from playmetrics.operators.joins import sized_broadcast
from playmetrics.sinks.parquet import ENRICHED_SCHEMA
from playmetrics.sources.arrivals import arrivals, move_file
from playmetrics.sources.csv import csv_batch_scan

# Plays as staged per landing file: the text columns and the file they came from.
PLAY_FILE_SCHEMA = schemas.PLAYS
# Size of the files that one micro-batch reads, unless a number of files is given.
BYTES_PER_TRIGGER = 1 << 30
STREAM_OUTPUT_COLUMNS = ["track_id", "user_id", "listen_time", "user_country", "track_genre",
                         "duration_seconds", "listen_date", "source_file"]


def _share_of_files(files_per_trigger: int | None) -> dict[str, str]:
    """Options of a file stream that say how much one micro-batch reads, however old the files are."""
    share = ({"maxBytesPerTrigger": str(BYTES_PER_TRIGGER)} if files_per_trigger is None
             else {"maxFilesPerTrigger": str(files_per_trigger)})
    return share | {"maxFileAge": "36500d"}


def play_file_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                     files_per_trigger: int | None = None) -> DataFrame:
    """Stream of play rows from files landing in ``landing_dir`` (oldest first).

    ``maxFileAge`` is lifted so a file that lands long after the first one
    is still read; its age does not make it less of an input. Parquet files
    carry ``source_file`` as a column; CSV files are read with the play
    columns (their header must name them, in order) and ``source_file`` is
    the file's path.
    """
    reader = spark.readStream.format(fmt).options(**_share_of_files(files_per_trigger))
    if fmt != "csv":
        return reader.schema(PLAY_FILE_SCHEMA).load(landing_dir)
    text_columns = T.StructType([T.StructField(c, T.StringType()) for c in schemas.PLAY_COLUMNS])
    rows = (reader.schema(text_columns).option("header", True).option("enforceSchema", False)
            .option("escape", '"').load(landing_dir))
    return rows.select(*schemas.PLAY_COLUMNS, F.col("_metadata.file_path").alias("source_file"))


def clean_stream(stream: DataFrame, readable_files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean plays of files whose header names every play column (files listed in ``path``)."""
    readable = sized_broadcast(readable_files.select(F.col("path").alias("source_file")))
    return enrich.drop_incomplete(enrich.parse_plays(stream.join(readable, "source_file",
                                                                 "left_semi"), keep))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def enriched_append(stream: DataFrame, readable_files: DataFrame, listeners: DataFrame,
                    tracks: DataFrame, store: str, checkpoint: str, run_date=None) -> None:
    """Enrich each landed file's clean plays and append them to ``store`` by listen_date."""
    enriched = enrich.enrich(clean_stream(stream, readable_files), listeners, tracks, run_date)
    writer = (enriched.writeStream.format("parquet").outputMode("append")
              .partitionBy("listen_date").option("path", store))
    _run(writer, checkpoint)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Rows of the enriched store that the file sink committed."""
    return spark.read.schema(ENRICHED_SCHEMA).parquet(store)


def _batch_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def _start_updates(updates: DataFrame, table: str, checkpoint: str) -> None:
    spark = updates.sparkSession
    empty = spark.createDataFrame([], updates.schema)
    empty.write.mode("overwrite").parquet(f"{table}/batch_id=-1")
    writer = updates.writeStream.outputMode("update").foreachBatch(_batch_writer(table))
    _run(writer, checkpoint)


def latest_values(spark: SparkSession, table: str, schema: T.StructType,
                  keys: Sequence[str]) -> DataFrame:
    """Current value of every group: its row from the latest micro-batch that updated it."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).parquet(table)
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (rows.withColumn("_n", F.row_number().over(latest)).where("_n = 1")
            .drop("_n", "batch_id"))


def daily_genre_counts(stream: DataFrame, readable_files: DataFrame, listeners: DataFrame,
                       tracks: DataFrame, table: str, checkpoint: str,
                       allowed_delay_hours: float = 48.0) -> DataFrame:
    """Plays per day and genre, dropping plays whose day closed before their file arrived.

    Before a file is read, the watermark is the latest play time of all
    earlier files minus the allowed delay; a play whose day ends at or before
    it is dropped. Spark's built-in late-row filter applies one watermark to a
    whole micro-batch, so this job keeps each file's latest play time itself
    (``{table}/_max``), written next to that batch's counts, and a replayed
    batch rewrites both. A day is final once its end is at or before the current
    watermark; its counts are then emitted once, under
    ``{table}/closed/batch_id=N`` for the micro-batch that closed it. The
    returned frame holds every day's counts so far.
    """
    spark = stream.sparkSession
    delay_us = int(allowed_delay_hours * 3600 * 1_000_000)
    count_schema = T.StructType([T.StructField("date", T.DateType()),
                                 T.StructField("track_genre", T.StringType()),
                                 T.StructField("listen_count", T.LongType())])
    count_schema_with_batch = T.StructType(count_schema.fields
                                           + [T.StructField("batch_id", T.LongType())])
    file = ["landed_at", "source_file"]
    clean = clean_stream(stream.select("*", F.col("_metadata.file_modification_time").alias("landed_at")),
                         readable_files, ["landed_at"])
    max_schema = T.StructType([T.StructField("max_us", T.LongType()),
                               T.StructField("landed_at", T.TimestampType()),
                               T.StructField("source_file", T.StringType()),
                               T.StructField("batch_id", T.LongType())])

    def step(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(*file).agg(F.max(F.unix_micros("listen_time")).alias("max_us"))
         .write.mode("overwrite").parquet(f"{table}/_max/batch_id={batch_id}"))
        seen = batch.sparkSession.read.schema(max_schema).parquet(f"{table}/_max")
        earlier, latest = seen.agg(
            F.max(F.when(F.col("batch_id") < batch_id, F.col("max_us"))),
            F.max(F.when(F.col("batch_id") == batch_id, F.col("max_us")))).first()
        # One row for each file of the micro-batch: the latest play before it.
        before_file = Window.orderBy(*file).rowsBetween(Window.unboundedPreceding, -1)
        marks = seen.where(F.col("batch_id") == batch_id).select(*file, (F.greatest(
            F.lit(earlier).cast("long"), F.max("max_us").over(before_file)) - delay_us).alias("watermark"))
        day_end_us = F.unix_micros(F.to_timestamp(F.date_add(F.to_date("listen_time"), 1)))
        rows = batch.join(sized_broadcast(marks), file).where(
            F.col("watermark").isNull() | (day_end_us > F.col("watermark")))
        counts = (enrich.enrich(rows, listeners, tracks)
                  .groupBy(F.col("listen_date").alias("date"), "track_genre")
                  .agg(F.count(F.lit(1)).alias("listen_count")))
        counts.write.mode("overwrite").parquet(f"{table}/counts/batch_id={batch_id}")
        if latest is None:
            return
        # Days whose end the watermark passes with these files are final: emit them once.
        now = max(latest, earlier if earlier is not None else latest) - delay_us
        before = (earlier - delay_us) if earlier is not None else None
        day_end = F.unix_micros(F.to_timestamp(F.date_add("date", 1)))
        closing = day_end <= F.lit(now)
        if before is not None:
            closing = closing & (day_end > F.lit(before))
        totals = (spark.read.schema(count_schema_with_batch).parquet(f"{table}/counts")
                  .where(F.col("batch_id") <= batch_id).where(closing)
                  .groupBy("date", "track_genre")
                  .agg(F.sum("listen_count").cast("bigint").alias("listen_count")))
        totals.write.mode("overwrite").parquet(f"{table}/closed/batch_id={batch_id}")

    spark.createDataFrame([], T.StructType(max_schema.fields[:1])).write.mode(
        "overwrite").parquet(f"{table}/_max/batch_id=-1")
    spark.createDataFrame([], count_schema).write.mode("overwrite").parquet(
        f"{table}/counts/batch_id=-1")
    spark.createDataFrame([], count_schema).write.mode("overwrite").parquet(
        f"{table}/closed/batch_id=-1")
    _run(clean.writeStream.foreachBatch(step), checkpoint)
    counts = spark.read.schema(count_schema_with_batch).parquet(f"{table}/counts")
    return (counts.groupBy("date", "track_genre")
            .agg(F.sum("listen_count").cast("bigint").alias("listen_count")))


def dedup_plays(stream: DataFrame, readable_files: DataFrame, arrivals: DataFrame,
                table: str, checkpoint: str) -> DataFrame:
    """Distinct clean plays, however late a repeat arrives, with first file and copies.

    ``arrivals`` gives each file's ``modified_at``; the first file of a play is
    the earliest by (modified_at, path).
    """
    clean = clean_stream(stream, readable_files)
    timed = clean.join(sized_broadcast(arrivals.select(
        F.col("path").alias("source_file"), "modified_at")), "source_file")
    keys = ["user_id", "track_id", "listen_time"]
    agg = (timed.groupBy(*keys)
           .agg(F.min(F.struct("modified_at", "source_file")).alias("first"),
                F.count(F.lit(1)).alias("copies")))
    _start_updates(agg, table, checkpoint)
    latest = latest_values(stream.sparkSession, table, agg.schema, keys)
    return latest.select(*keys, F.col("first.source_file").alias("first_file"), "copies")


def hourly_hot_tracks(stream: DataFrame, readable_files: DataFrame, table: str,
                      checkpoint: str, min_plays: int = 20, min_share: float = 0.05
                      ) -> DataFrame:
    """Tracks with at least ``min_plays`` plays and ``min_share`` of their hour's plays.

    Late plays count in their own hour whenever they arrive, so the per-hour
    counts are kept without a watermark.
    """
    clean = clean_stream(stream, readable_files)
    counts = (clean.groupBy(F.date_trunc("hour", "listen_time").alias("hour_start"), "track_id")
              .agg(F.count(F.lit(1)).alias("plays")))
    _start_updates(counts, table, checkpoint)
    current = latest_values(stream.sparkSession, table, counts.schema,
                            ["hour_start", "track_id"])
    hour = Window.partitionBy("hour_start")
    shared = current.withColumn("share", F.col("plays") / F.sum("plays").over(hour))
    return shared.where((F.col("plays") >= min_plays) & (F.col("share") >= min_share))


_LISTING = "path string, modificationTime timestamp, length long, content binary"


def _first_line(spark: SparkSession, path: str) -> str:
    """The first line of a file, without reading the rest."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path.replace(" ", "%20")))
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def _plays_of_batch(spark: SparkSession, paths: list[str], fmt: str) -> DataFrame:
    """Play rows of the files of one micro-batch; each CSV file is bound by its own header.

    CSV files without every play column give no rows, as in the daily job.
    """
    if fmt != "csv":
        return spark.read.schema(PLAY_FILE_SCHEMA).parquet(*paths)
    headers = [(path, _first_line(spark, path)) for path in paths]
    return csv_batch_scan(spark, [(path, line) for path, line in headers
                                  if set(schemas.REQUIRED_PLAY_COLUMNS) <= set(line.split(","))])


def ingest_and_archive(spark: SparkSession, landing_dir: str, archive_dir: str,
                       readable_files: DataFrame | None, listeners: DataFrame, tracks: DataFrame,
                       store_root: str, checkpoint: str, fmt: str = "parquet",
                       run_date=None, files_per_trigger: int | None = None) -> None:
    """Ingest landed stream files once each, recompute touched days' KPIs, archive the files.

    A file stream remembers paths and would never read a name again. Landed
    files are therefore first moved to ``{store_root}/incoming`` under names of
    their own (see ``sources.arrivals``), where the stream lists them; each
    micro-batch reads its own. It stores their enriched plays under ``{store_root}/enriched/batch_id=N/``
    (a replayed batch rewrites its own folder), then recomputes the
    per-(date, genre) KPIs of the days it touched from everything stored so
    far and replaces those days in ``{store_root}/kpis``. ``readable_files``
    limits Parquet rows to files with a complete header; CSV files are judged
    by the header they have. When the stream has committed, every consumed
    file moves to ``archive_dir`` and keeps its own name, so none overwrites
    another. A restart resumes from ``checkpoint``: no file is skipped or read
    twice, and files an interrupted run left behind are archived.
    """
    incoming = f"{store_root}/incoming"
    _make_folder(spark, incoming)
    for file in arrivals(spark, landing_dir):
        move_file(spark, file.path, f"{incoming}/{file.name}")
    listing = (spark.readStream.format("binaryFile").schema(_LISTING)
               .options(**_share_of_files(files_per_trigger))
               .option("recursiveFileLookup", True).load(incoming).select("path"))

    def step(batch: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in batch.collect()]  # the names of one micro-batch's files
        plays = _plays_of_batch(spark, paths, fmt)
        clean = (enrich.drop_incomplete(enrich.parse_plays(plays)) if readable_files is None
                 or fmt == "csv" else clean_stream(plays, readable_files))
        batch_path = f"{store_root}/enriched/batch_id={batch_id}"
        (enrich.enrich(clean, listeners, tracks, run_date)
         .write.mode("overwrite").partitionBy("listen_date").parquet(batch_path))
        days = [r.listen_date for r in spark.read.schema(ENRICHED_SCHEMA).parquet(batch_path)
                .select("listen_date").distinct().collect()]
        if days:
            stored = (spark.read.schema(T.StructType(ENRICHED_SCHEMA.fields + [
                T.StructField("batch_id", T.LongType())])).parquet(f"{store_root}/enriched")
                .where(F.col("listen_date").isin(days)))
            touched = kpis.genre_kpis(kpis.kpi_rows_from_enriched(stored))
            (touched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("date").parquet(f"{store_root}/kpis"))

    _run(listing.writeStream.foreachBatch(step), checkpoint)
    root = urlsplit(incoming).path
    for file in arrivals(spark, incoming):  # all of them are consumed now
        name = unquote(urlsplit(file.path).path).removeprefix(root).lstrip("/")
        move_file(spark, file.path, f"{archive_dir}/{name}")


def _make_folder(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def closed_days(spark: SparkSession, table: str) -> DataFrame:
    """Counts of the days the watermark has closed, each emitted once (see daily_genre_counts)."""
    schema = T.StructType([T.StructField("date", T.DateType()),
                           T.StructField("track_genre", T.StringType()),
                           T.StructField("listen_count", T.LongType()),
                           T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{table}/closed")
