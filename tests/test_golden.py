"""A hand-checked case: 17 plays over three stream files, with the odd rows that matter.

The rows are made up for the test. They cover a duplicate play, a track
listed under two genres, unknown listeners and tracks, a track with no length
and one with unreadable length, missing ids, an unreadable time and a play
at midnight.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from playmetrics import schemas
from playmetrics.plans import kpi_reports, quality_reports

DAY = dt.date(2024, 6, 25)
FILES = [f"landing/streams/s1/streams_{i}.csv" for i in (1, 2, 3)]
HEADER = "user_id,track_id,listen_time"

LISTENERS = [(1, "Ana", 30, "PT", dt.date(2024, 1, 5)),
             (2, "Bo", 25, "SE", dt.date(2024, 2, 10)),
             (3, "Cy", 41, "GH", dt.date(2024, 3, 15))]
SONGS = [("t1", "One", "200000", "pop"), ("t2", "Two", "100000", "pop"),
         ("t3", "Three", "150500", "pop"), ("t4", "Four", "60000", "pop"),
         ("t5", "Five", "180000", "rock"), ("t5", "Five", "180000", "metal"),
         ("t6", "Six", None, "jazz"), ("t7", "Seven", "abc", "jazz"),
         ("t8", "Eight", "240000", "folk"), ("t9", "Nine", "90000", "jazz")]
PLAYS = [
    (1, "1", "t1", "2024-06-25 08:00:00"), (1, "1", "t1", "2024-06-25 08:00:00"),
    (1, "2", "t2", "2024-06-25 09:00:00"), (1, "2", "t3", "2024-06-25 09:10:00"),
    (1, "3", "t4", "2024-06-25 23:59:59"), (1, "1", "t5", "2024-06-25 10:00:00"),
    (1, "2", "t6", "2024-06-25 11:00:00"), (1, "2", "t9", "2024-06-25 11:10:00"),
    (1, "3", "t7", "2024-06-25 11:30:00"), (1, "9", "t8", "2024-06-25 12:00:00"),
    (1, "1", "tX", "2024-06-25 13:00:00"), (1, None, "t1", "2024-06-25 14:00:00"),
    (1, "2", None, "2024-06-25 15:00:00"), (1, "3", "t1", "not-a-time"),
    (2, "1", "t2", "2024-06-25 16:00:00"), (2, "1", "t1", "2024-06-26 00:00:00"),
    (3, "2", "t1", "2024-06-25 17:00:00"),
]


def write_golden(spark, folder: str) -> str:
    """Write the golden case's input tables below ``folder``; return it."""
    track_rows = []
    for i, (tid, name, ms, genre) in enumerate(SONGS, start=1):
        row = {f.name: None for f in schemas.TRACKS.fields}
        row.update(id=i, track_id=tid, track_name=name, duration_ms=ms, track_genre=genre)
        track_rows.append(tuple(row[f.name] for f in schemas.TRACKS.fields))
    tables = {
        "listeners": spark.createDataFrame(LISTENERS, schemas.LISTENERS),
        "tracks": spark.createDataFrame(track_rows, schemas.TRACKS),
        "plays": spark.createDataFrame([(u, t, lt, FILES[b - 1]) for b, u, t, lt in PLAYS],
                                       schemas.PLAYS),
        "landing_files": spark.createDataFrame(
            [(f, 100, dt.datetime(2024, 6, 26, i), HEADER) for i, f in enumerate(FILES)],
            "path string, size_bytes bigint, modified_at timestamp, header_line string"),
        "file_manifest": spark.createDataFrame(
            [(f, "streams", i + 1, list(schemas.REQUIRED_PLAY_COLUMNS))
             for i, f in enumerate(FILES)],
            "path string, kind string, batch_no int, required_columns array<string>"),
        "ingest_log": spark.createDataFrame(
            [], "path string, run_id bigint, committed_at timestamp"),
        "served_items": spark.createDataFrame([], schemas.SERVED_ITEMS),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def _by_genre(rows):
    return {r.track_genre: r for r in rows}


def test_first_batch_profile(spark, root):
    profile = {r.source_file: r for r in quality_reports.null_profile(spark, root).collect()}
    first = profile[FILES[0]]
    assert (first.row_count, first.null_user_id, first.null_track_id,
            first.null_listen_time) == (14, 1, 1, 1)
    enriched = kpi_reports.enriched_plays(spark, root, run_date="2024-06-27")
    assert enriched.where(f"source_file = '{FILES[0]}'").count() == 12
    assert {r.processing_date for r in enriched.collect()} == {dt.date(2024, 6, 27)}


def test_top_songs_break_ties_by_track(spark, root):
    rows = (kpi_reports.top_songs(spark, root)
            .where("track_genre = 'pop' AND date = DATE'2024-06-25'").collect())
    ranked = [(r.song_rank, r.track_id) for r in sorted(rows, key=lambda r: r.song_rank)]
    assert ranked == [(1, "t1"), (2, "t2"), (3, "t3")]


def test_inner_variant(spark, root):
    assert kpi_reports.enriched_plays_inner(spark, root).count() == 14


def test_schema_of_empty_store_reads_back(spark, root):
    store = spark.read.parquet(f"{root}/served_items.parquet")
    assert store.count() == 0
    assert isinstance(store.schema["loaded_at"].dataType, T.TimestampType)
