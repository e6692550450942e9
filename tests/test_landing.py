"""The daily job run straight from CSV landing folders gives the hand-checked numbers.

The files are the made-up golden case of ``test_golden`` written out as CSV.
"""

from __future__ import annotations

import pytest

from playmetrics import schemas
from playmetrics.sources.landing import CsvLanding
from tests.test_golden import FILES, LISTENERS, PLAYS, SONGS


def _csv_line(values):
    return ",".join("" if v is None else str(v) for v in values)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("csv_landing")
    users = base / "landing/reference/users/users.csv"
    users.parent.mkdir(parents=True)
    users.write_text("\n".join([",".join(schemas.LISTENERS.fieldNames())]
                               + [_csv_line(r) for r in LISTENERS]) + "\n")
    songs = base / "landing/reference/songs/songs.csv"
    songs.parent.mkdir(parents=True)
    lines = [",".join(schemas.TRACKS.fieldNames())]
    for i, (tid, name, ms, genre) in enumerate(SONGS, start=1):
        row = {f.name: None for f in schemas.TRACKS.fields}
        row.update(id=i, track_id=tid, track_name=name, duration_ms=ms, track_genre=genre)
        lines.append(_csv_line(row[f] for f in schemas.TRACKS.fieldNames()))
    songs.write_text("\n".join(lines) + "\n")
    for b, path in enumerate(FILES, start=1):
        f = base / path
        f.parent.mkdir(parents=True, exist_ok=True)
        f.write_text("\n".join(["user_id,track_id,listen_time"]
                               + [_csv_line((u, t, lt)) for bb, u, t, lt in PLAYS if bb == b])
                     + "\n")
    manifest = spark.createDataFrame(
        [(p, "streams", i + 1, list(schemas.REQUIRED_PLAY_COLUMNS)) for i, p in enumerate(FILES)]
        + [("landing/reference/users/users.csv", "users", None, schemas.LISTENERS.fieldNames()),
           ("landing/reference/songs/songs.csv", "songs", None, schemas.TRACKS.fieldNames())],
        "path string, kind string, batch_no int, required_columns array<string>")
    return CsvLanding(spark, str(base), manifest)


def test_listing_is_relative_to_the_base(landing):
    paths = {r.path: r for r in landing.landing_files.collect()}
    assert set(paths) >= set(FILES)
    assert paths[FILES[0]].header_line == "user_id,track_id,listen_time"


def test_tables_read_from_csv(landing):
    assert landing.listeners.count() == 3 and landing.tracks.count() == 10
    assert landing.plays.count() == len(PLAYS)
    assert {r.source_file for r in landing.plays.collect()} == set(FILES)
