"""Forecasts and recommendations, checked on small series and plays the tests build."""

from __future__ import annotations

import datetime as dt

import pytest

from playmetrics.operators.forecast import forecast_plays

START = dt.date(2024, 6, 1)


def test_forecast_continues_a_trend_and_a_weekly_pattern(spark):
    weekly = [1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 2.0]
    rows = [(START + dt.timedelta(days=i), "pop", 100 + 2 * i) for i in range(28)]
    rows += [(START + dt.timedelta(days=i), "jazz",
              round(10 * weekly[(START + dt.timedelta(days=i)).weekday()])) for i in range(28)]
    df = spark.createDataFrame(rows, "date date, track_genre string, listen_count long")
    got = {(r.track_genre, r.forecast_date): r.forecast_plays
           for r in forecast_plays(df).collect()}
    assert len(got) == 14
    for i in range(7):
        day = START + dt.timedelta(days=28 + i)
        assert got[("pop", day)] == pytest.approx(100 + 2 * (28 + i))
        assert got[("jazz", day)] == pytest.approx(10 * weekly[day.weekday()], rel=0.05)


def test_forecast_fills_days_without_plays(spark):
    # A genre played only every other day: the gaps count as zero plays.
    rows = [(START + dt.timedelta(days=i), None, 40) for i in range(0, 28, 2)]
    rows += [(START + dt.timedelta(days=i), "pop", 5) for i in range(28)]
    df = spark.createDataFrame(rows, "date date, track_genre string, listen_count long")
    got = [r.forecast_plays for r in forecast_plays(df).collect() if r.track_genre is None]
    assert len(got) == 7 and all(10 <= v <= 30 for v in got)


def _plays(spark, pairs):
    rows = [(u, t, dt.datetime(2024, 6, 1, 12), "f.csv") for u, t, n in pairs for _ in range(n)]
    return spark.createDataFrame(
        rows, "user_id bigint, track_id string, listen_time timestamp, source_file string")
