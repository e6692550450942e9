"""Text parsing of ids, times and lengths, including the odd values real exports hold."""

from __future__ import annotations

import datetime as dt

from playmetrics.functions import (
    date_rank_key,
    duration_seconds,
    duration_seconds_nullable,
    genre_date_key,
    genre_date_song_key,
    parse_listen_time,
    parse_user_id,
)


def test_user_ids(spark):
    texts = ["42", "000000001234", " 7 ", "x", "null", "N/A", "-", "", None, "12a",
             "99999999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_user_id("t").alias("v")).collect()]
    assert got == [42, 1234, 7, None, None, None, None, None, None, None, None]


def test_listen_times(spark):
    texts = ["2024-06-01 00:00:09", "2024-06-01T10:00:00.123", "2024-06-01T10:00:00.123456",
             "01/06/2024 10:00:00", "not-a-time", "0", "NaT", "tomorrow", None,
             "2024-02-30 00:00:00", "2024-06-01", "2024-06-01 10:00:00.1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_listen_time("t").alias("v")).collect()]
    assert got[0] == dt.datetime(2024, 6, 1, 0, 0, 9)
    assert got[1] == dt.datetime(2024, 6, 1, 10, 0, 0, 123000)
    assert got[2] == dt.datetime(2024, 6, 1, 10, 0, 0, 123456)
    assert got[3:] == [None] * 9


def test_track_lengths(spark):
    texts = ["134451", " 1500 ", "", "   ", None, "n/a", "3:45", "unknown", "2.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(duration_seconds("t").alias("job"),
                    duration_seconds_nullable("t").alias("nb")).collect()
    assert [r.job for r in got] == [134.451, 1.5, 0.0, 0.0, 0.0, None, None, None, 0.0025]
    assert [r.nb for r in got] == [134.451, 1.5, None, None, None, None, None, None, 0.0025]


def test_keys(spark):
    df = spark.createDataFrame(
        [("pop", dt.date(2024, 6, 25), "t1", 1), (None, dt.date(2024, 6, 25), "t2", 12),
         ("Jazz ", dt.date(2024, 6, 5), "t3", 3)],
        "track_genre string, date date, track_id string, rank int")
    got = df.select(genre_date_key().alias("g"), genre_date_song_key().alias("s"),
                    date_rank_key().alias("r")).collect()
    assert [tuple(r) for r in got] == [
        ("pop#2024-06-25", "pop#2024-06-25#t1", "2024-06-25#1"),
        (None, None, "2024-06-25#12"),
        ("Jazz #2024-06-05", "Jazz #2024-06-05#t3", "2024-06-05#3"),
    ]
