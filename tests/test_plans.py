"""Physical plans: pushdown, pruning, per-group limits and no Python in the hot path."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from playmetrics import schemas
from playmetrics.plans import analytics_reports, kpi_reports
from playmetrics.plans.common import inputs, kpi_rows
from playmetrics.operators import enrich, kpis
from playmetrics.sinks.parquet import read_day, write_enriched
from playmetrics.session import run_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_top_k_uses_a_per_group_limit(spark, root):
    plan = _plan(kpi_reports.top_songs(spark, root))
    assert "WindowGroupLimit" in plan


def test_kpis_stay_in_the_jvm(spark, root):
    plan = _plan(kpis.genre_kpis(kpi_rows(inputs(spark, root))))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_kpis_read_only_the_columns_they_use(spark, root):
    plan = _plan(kpis.genre_kpis(kpi_rows(inputs(spark, root))))
    track_scans = [line for line in plan.splitlines() if "tracks.parquet" in line]
    assert track_scans and all("artists" not in line for line in track_scans)


def test_day_read_prunes_partitions(spark, root):
    t = inputs(spark, root)
    path = run_folder(spark, "plan_check")
    write_enriched(kpi_reports.enriched(t), path)
    plan = _plan(read_day(spark, path, "2024-06-15"))
    assert "PartitionFilters: [isnotnull(listen_date" in plan


def test_kpis_read_only_listener_ids(spark, root):
    plan = _plan(kpis.genre_kpis(kpi_rows(inputs(spark, root))))
    listener_scans = [line for line in plan.splitlines() if "listeners.parquet" in line]
    assert listener_scans
    assert all("user_name" not in line and "user_country" not in line for line in listener_scans)


@pytest.mark.parametrize("name", ["listening_sessions", "genre_rolling_7day",
                                  "genre_day_over_day", "approx_heavy_hitter_tracks",
                                  "daily_plays_forecast", "top_songs"])
def test_reports_read_the_plays_once(spark, root, name):
    module = analytics_reports if hasattr(analytics_reports, name) else kpi_reports
    df = getattr(module, name)(spark, root)
    df.write.format("noop").mode("overwrite").save()
    assert _plan(df).count("plays.parquet") <= 1


def test_plays_are_not_shuffled_by_file(spark, root):
    """The list of files is small and goes to the plays, however Spark estimates it."""
    from pyspark.sql import functions as F
    from playmetrics.operators import enrich
    plays = inputs(spark, root).plays
    files = spark.range(2000).select(F.concat(F.lit("landing/streams/"), "id").alias("path"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(enrich.plays_of_files(plays, files))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning(source_file" not in plan


def test_stored_plays_move_before_song_attributes_are_joined(spark):
    plays = spark.createDataFrame([("t1", 1, dt.datetime(2024, 6, 25, 8), "a.csv")],
                                  "track_id string, user_id long, listen_time timestamp, source_file string")
    listeners, tracks = (spark.createDataFrame([], s) for s in (schemas.LISTENERS, schemas.TRACKS))
    enriched = enrich.enrich(plays, listeners, tracks, together=["source_file", "listen_date"])
    plan = enriched._jdf.queryExecution().analyzed().toString()
    assert plan.count("RebalancePartitions") == 1
    assert plan.index("Join LeftOuter, (track_id") < plan.index("RebalancePartitions")
    assert enriched.count() == 1


def test_wide_plays_are_not_shuffled_again_by_day(spark):
    """With dimensions too large to be broadcast, the joins already shuffle the plays."""
    plays = spark.createDataFrame([("t1", 1, dt.datetime(2024, 6, 25, 8), "a.csv")],
                                  "track_id string, user_id long, listen_time timestamp, source_file string")
    listeners, tracks = (spark.createDataFrame([(None,) * len(s.fields)], s)
                         for s in (schemas.LISTENERS, schemas.TRACKS))
    spark.conf.set("playmetrics.broadcast.maxBytes", "1")
    try:
        moves = [enrich.enrich(plays, listeners, tracks, together=by)._jdf.queryExecution().analyzed()
                 .toString().count("RebalancePartitions") for by in (["listen_date"], ["source_file", "listen_date"])]
    finally:
        spark.conf.unset("playmetrics.broadcast.maxBytes")
    assert moves == [0, 1]
