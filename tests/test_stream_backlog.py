"""A backlog of landed files is read in one micro-batch, with the results of reading them one by one.

File contents are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playmetrics import schemas
from playmetrics.session import run_folder
from playmetrics.streaming import structured

FILES = [["1,t1,2024-06-01 08:00:00", "2,t1,2024-06-01 08:30:00"],
         ["1,t1,2024-06-05 09:00:00", "1,t1,2024-06-01 08:00:00"],
         ["2,t1,2024-06-01 10:00:00", "2,t1,2024-06-05 09:30:00"]]  # 1 June is closed by now


@pytest.fixture
def backlog(spark, tmp_path):
    for n, lines in enumerate(FILES):
        path = tmp_path / f"{n}.csv"
        path.write_text("\n".join(["user_id,track_id,listen_time", *lines, ""]))
        os.utime(path, (1_700_000_000 + n,) * 2)
    files = spark.read.text(str(tmp_path)).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at")).distinct()
    return str(tmp_path), files


@pytest.fixture
def dimensions(spark):
    return spark.createDataFrame([], schemas.LISTENERS), spark.createDataFrame([], schemas.TRACKS)


def micro_batches(checkpoint: str) -> int:
    return sum(name.isdigit() for name in os.listdir(checkpoint.removeprefix("file:") + "/commits"))


def test_watermark_moves_with_each_file_of_a_micro_batch(spark, backlog, dimensions):
    landing, files = backlog
    for share, batches in ((None, 1), (1, 3)):
        checkpoint = run_folder(spark, "ckpt")
        stream = structured.play_file_stream(spark, landing, "csv", **(
            {} if share is None else {"files_per_trigger": share}))
        counts = structured.daily_genre_counts(stream, files, *dimensions, run_folder(spark, "counts"), checkpoint)
        assert sorted((r.date.day, r.listen_count) for r in counts.collect()) == [(1, 3), (5, 2)]
        assert micro_batches(checkpoint) == batches


def test_repeats_within_a_backlog_are_counted_once(spark, backlog):
    landing, files = backlog
    checkpoint = run_folder(spark, "ckpt")
    plays = structured.dedup_plays(structured.play_file_stream(spark, landing, "csv"), files, files,
                                   run_folder(spark, "dedup"), checkpoint).collect()
    assert len(plays) == 5
    assert [r.first_file[-5:] for r in plays if r.copies == 2] == ["0.csv"]
    assert micro_batches(checkpoint) == 1


def test_a_backlog_is_appended_at_once(spark, backlog, dimensions):
    landing, files = backlog
    store, checkpoint = run_folder(spark, "store"), run_folder(spark, "ckpt")
    for _ in range(2):  # the second run finds nothing new
        structured.enriched_append(structured.play_file_stream(spark, landing, "csv"), files, *dimensions,
                                   store, checkpoint)
        assert structured.read_store(spark, store).count() == 6
        assert micro_batches(checkpoint) == 1


def test_hot_tracks_of_a_backlog(spark, backlog):
    landing, files = backlog
    checkpoint = run_folder(spark, "ckpt")
    hot = structured.hourly_hot_tracks(structured.play_file_stream(spark, landing, "csv"), files,
                                       run_folder(spark, "hot"), checkpoint, min_plays=2)
    assert sorted((r.hour_start.day, r.hour_start.hour, r.plays) for r in hot.collect()) == [
        (1, 8, 3), (5, 9, 2)]
    assert micro_batches(checkpoint) == 1


def test_a_backlog_is_ingested_and_archived_at_once(spark, backlog, dimensions, tmp_path_factory):
    landing, _ = backlog
    archive, checkpoint = tmp_path_factory.mktemp("archive"), run_folder(spark, "ckpt")
    store = run_folder(spark, "ingest")
    structured.ingest_and_archive(spark, landing, str(archive), None, *dimensions, store, checkpoint, "csv")
    assert sorted((r.date.day, r.listen_count) for r in spark.read.parquet(f"{store}/kpis").collect()) == [
        (1, 4), (5, 2)]
    assert micro_batches(checkpoint) == 1 and len(list(archive.glob("*.csv"))) == 3
