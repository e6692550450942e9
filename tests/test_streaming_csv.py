"""Streaming CSV landing files: each file's plays are enriched and stored exactly once.

File contents are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from playmetrics import schemas
from playmetrics.session import run_folder
from playmetrics.streaming import structured


def test_csv_files_stream_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text("user_id,track_id,listen_time\n"
                                   "1,t1,2024-06-25 08:00:00\n2,t2,2024-06-25 09:00:00\n")
    (landing / "b.csv").write_text("user_id,track_id,listen_time\n"
                                   "0001,t1,2024-06-26T10:00:00.5\nx,t2,2024-06-26 11:00:00\n")
    os.utime(landing / "a.csv", (1_700_000_000, 1_700_000_000))
    os.utime(landing / "b.csv", (1_700_000_100, 1_700_000_100))
    listeners = spark.createDataFrame(
        [(1, "Ana", 30, "PT", dt.date(2024, 1, 5)), (2, "Bo", 25, "SE", dt.date(2024, 2, 10))],
        schemas.LISTENERS)
    track_rows = []
    for tid, genre in (("t1", "pop"), ("t2", "jazz")):
        row = {f.name: None for f in schemas.TRACKS.fields}
        row.update(id=len(track_rows) + 1, track_id=tid, duration_ms="1000", track_genre=genre)
        track_rows.append(tuple(row[f.name] for f in schemas.TRACKS.fields))
    tracks = spark.createDataFrame(track_rows, schemas.TRACKS)
    paths = (spark.read.option("header", True).csv(str(landing))
             .select(F.col("_metadata.file_path").alias("path")).distinct())
    store, checkpoint = run_folder(spark, "csv_store"), run_folder(spark, "csv_ckpt")
    for _ in range(2):  # the second run finds nothing new
        stream = structured.play_file_stream(spark, str(landing), fmt="csv")
        structured.enriched_append(stream, paths, listeners, tracks, store, checkpoint)
    rows = structured.read_store(spark, store).collect()
    got = sorted((r.user_id, r.track_id, r.track_genre, r.source_file.rsplit("/", 1)[1])
                 for r in rows)
    assert got == [(1, "t1", "pop", "a.csv"), (1, "t1", "pop", "b.csv"),
                   (2, "t2", "jazz", "a.csv")]


def test_ingest_archives_and_loses_nothing(spark, tmp_path):
    """Files land in two steps; one lacks a play column; the day's KPIs cover all stored plays."""
    landing, archive = tmp_path / "in", tmp_path / "arch"
    landing.mkdir()
    head = "user_id,track_id,listen_time\n"
    (landing / "a.csv").write_text(head + "1,t1,2024-06-25 08:00:00\n1,t1,2024-06-25 09:00:00\n")
    (landing / "short.csv").write_text("user_id,track_id\n1,t1\n")
    (landing / "b.csv").write_text("device,listen_time,track_id,user_id\nx,2024-06-25 10:00:00,t1,2\n")
    listeners = spark.createDataFrame([(1, "Ana", 30, "PT", dt.date(2024, 1, 5))], schemas.LISTENERS)
    row = {f.name: None for f in schemas.TRACKS.fields} | {
        "id": 1, "track_id": "t1", "duration_ms": "1000", "track_genre": "pop"}
    tracks = spark.createDataFrame([tuple(row.values())], schemas.TRACKS)
    store, checkpoint = run_folder(spark, "store"), run_folder(spark, "ckpt")

    def run():
        structured.ingest_and_archive(spark, str(landing), str(archive), None, listeners, tracks,
                                      store, checkpoint, fmt="csv")
        return [(r.track_genre, r.listen_count, r.unique_listeners)
                for r in spark.read.parquet(f"{store}/kpis").collect()]

    assert run() == [("pop", 3, 2)]
    assert not list(landing.glob("*.csv")) and len(list(archive.glob("*.csv"))) == 3
    (landing / "c.csv").write_text(head + "1,t1,2024-06-25 11:00:00\n")
    assert run() == [("pop", 4, 2)]
    assert not list(landing.glob("*.csv")) and len(list(archive.glob("*.csv"))) == 4


def test_a_reused_file_name_is_a_new_file(spark, tmp_path):
    landing, archive = tmp_path / "in", tmp_path / "arch"
    landing.mkdir()
    dims = (spark.createDataFrame([], schemas.LISTENERS), spark.createDataFrame([], schemas.TRACKS))
    store, checkpoint = run_folder(spark, "store"), run_folder(spark, "ckpt")
    for count, hour in enumerate(("08", "09"), 1):
        (landing / "streams1.csv").write_text(
            f"user_id,track_id,listen_time\n1,t1,2024-06-25 {hour}:00:00\n")
        os.utime(landing / "streams1.csv", (1_700_000_000 + count,) * 2)
        structured.ingest_and_archive(spark, str(landing), str(archive), None, *dims, store,
                                      checkpoint, fmt="csv")
        assert [r.listen_count for r in spark.read.parquet(f"{store}/kpis").collect()] == [count]
        assert len(list(archive.glob("streams1.*.csv"))) == count
