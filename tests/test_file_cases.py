"""File-level cases: missing inputs, batches with nothing usable, songs leaving the top three.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from playmetrics import schemas
from playmetrics.operators import files, serving
from playmetrics.sources.tables import TableSet

HEADER = "user_id,track_id,listen_time"


def _write_tables(spark, folder, plays, landing, manifest):
    tracks = []
    row = {f.name: None for f in schemas.TRACKS.fields}
    row.update(id=1, track_id="t1", duration_ms="1000", track_genre="pop")
    tracks.append(tuple(row[f.name] for f in schemas.TRACKS.fields))
    tables = {
        "listeners": spark.createDataFrame([(1, "Ana", 30, "PT", dt.date(2024, 1, 5))],
                                           schemas.LISTENERS),
        "tracks": spark.createDataFrame(tracks, schemas.TRACKS),
        "plays": spark.createDataFrame(plays, schemas.PLAYS),
        "landing_files": spark.createDataFrame(landing, schemas.LANDING_FILES),
        "file_manifest": spark.createDataFrame(manifest, schemas.FILE_MANIFEST),
        "ingest_log": spark.createDataFrame([], schemas.INGEST_LOG),
        "served_items": spark.createDataFrame([], schemas.SERVED_ITEMS),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return TableSet(spark, str(folder))


def test_missing_and_empty_files_fail_after_reporting(spark, tmp_path):
    when = dt.datetime(2024, 6, 2)
    t = _write_tables(
        spark, tmp_path, [],
        [("s/a.csv", 0, when, None)],
        [("s/a.csv", "streams", 1, list(schemas.REQUIRED_PLAY_COLUMNS)),
         ("s/b.csv", "streams", 2, list(schemas.REQUIRED_PLAY_COLUMNS))])
    report = {r.path: r.problem for r in files.manifest_audit(t.file_manifest,
                                                              t.landing_files).collect()}
    assert report == {"s/a.csv": "empty", "s/b.csv": "missing"}
    with pytest.raises(files.InputCheckFailed, match="2 problem"):
        files.fail_on_rows(files.manifest_audit(t.file_manifest, t.landing_files), "inputs")


def _song_items(spark, songs, loaded_at):
    rows = [(dt.date(2024, 6, 25), "pop", tid, tid.upper(), n, rank, "top_songs")
            for tid, n, rank in songs]
    top = spark.createDataFrame(rows, "date date, track_genre string, track_id string, "
                                      "track_name string, song_listen_count bigint, "
                                      "song_rank int, metric_type string")
    return serving.to_items("top_songs", top, serving.load_time_column(loaded_at))


def test_a_song_leaving_the_top_three(spark):
    empty = spark.createDataFrame([], schemas.SERVED_ITEMS)
    first = serving.upsert(empty, _song_items(
        spark, [("t1", 9, 1), ("t2", 8, 2), ("t3", 7, 3)], "2024-06-26 00:00:00"))
    later = _song_items(spark, [("t1", 12, 1), ("t4", 11, 2), ("t2", 10, 3)],
                        "2024-06-27 00:00:00")
    plain = {r.track_id for r in serving.upsert(first, later).collect()}
    replaced = {r.track_id for r in serving.replace_days_upsert(first, later).collect()}
    assert plain == {"t1", "t2", "t3", "t4"}
    assert replaced == {"t1", "t2", "t4"}
