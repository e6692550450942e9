"""Reading CSV landing files: declared types, quoting, header checks and by-name binding.

All file contents here are made up for the test.
"""

from __future__ import annotations

import pytest

from playmetrics import schemas
from playmetrics.sources.csv import csv_batch_scan, csv_typed_scan, landing_listing


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path)


def test_dimension_with_doubled_quotes(spark, tmp_path):
    header = ",".join(schemas.TRACKS.fieldNames())
    row = ['1', 't1', 'A;B', 'Album', '"He said ""hi"", ok"', '50', '200000', 'False'] + \
          ['0.5'] * 7 + ['0.1', '0.2', '0.3', '120.0', '4.0', 'pop']
    path = _write(tmp_path / "songs.csv", header + "\n" + ",".join(row) + "\n")
    got = csv_typed_scan(spark, path, schemas.TRACKS).collect()
    assert got[0].track_name == 'He said "hi", ok'
    assert got[0].track_genre == "pop" and got[0].tempo == 120.0


def test_dimension_with_reordered_header_fails(spark, tmp_path):
    path = _write(tmp_path / "users.csv",
                  "user_name,user_id,user_age,user_country,created_at\nAna,1,30,PT,2024-01-05\n")
    with pytest.raises(Exception):
        csv_typed_scan(spark, path, schemas.LISTENERS).collect()


def test_unreadable_values_become_null(spark, tmp_path):
    path = _write(tmp_path / "users.csv",
                  "user_id,user_name,user_age,user_country,created_at\n"
                  "1,Ana,old,PT,2024-01-05\n")
    row = csv_typed_scan(spark, path, schemas.LISTENERS).collect()[0]
    assert row.user_id == 1 and row.user_age is None


def test_stream_files_bind_by_their_own_header(spark, tmp_path):
    a = _write(tmp_path / "s" / "a.csv", "user_id,track_id,listen_time\n1,t1,2024-06-25 08:00:00\n")
    b = _write(tmp_path / "s" / "b.csv",
               "track_id,listen_time,user_id,device_type\nt2,2024-06-25 09:00:00,2,phone\n")
    c = _write(tmp_path / "s" / "c.csv", "user_id,track_id,played_at\n3,t3,2024-06-25 10:00:00\n")
    files = [(a, "user_id,track_id,listen_time"),
             (b, "track_id,listen_time,user_id,device_type"),
             (c, "user_id,track_id,played_at")]
    rows = {r.track_id: r for r in csv_batch_scan(spark, files).collect()}
    assert (rows["t1"].user_id, rows["t1"].listen_time) == ("1", "2024-06-25 08:00:00")
    assert (rows["t2"].user_id, rows["t2"].listen_time) == ("2", "2024-06-25 09:00:00")
    assert rows["t3"].listen_time is None
    assert rows["t2"].source_file.endswith("b.csv")


def test_landing_listing(spark, tmp_path):
    _write(tmp_path / "landing" / "streams" / "a.csv", "user_id,track_id,listen_time\n1,t1,x\n")
    _write(tmp_path / "landing" / "streams" / "README.txt", "notes\n")
    rows = {r.path.rsplit("/", 1)[1]: r for r in
            landing_listing(spark, str(tmp_path / "landing")).collect()}
    assert rows["a.csv"].header_line == "user_id,track_id,listen_time"
    assert rows["a.csv"].size_bytes > 0
    assert rows["README.txt"].header_line == "notes"
