"""Laws the reports must obey and the error bounds of the approximate ones."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from playmetrics.operators import kpis, serving
from playmetrics.plans import analytics_reports, kpi_reports
from playmetrics.plans.common import inputs, kpi_rows


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_upserting_twice_equals_once(spark, root):
    t = inputs(spark, root)
    items = serving.keyed_items(kpis.kpi_tables(kpi_rows(t), checkpoint=True),
                                serving.load_time_column("2024-07-01 00:00:00"))
    once = serving.upsert(t.served_items, items).checkpoint()
    twice = serving.upsert(once, items)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()),
                                                                 key=str)


def test_day_replace_serves_at_most_three_songs(spark, root):
    t = inputs(spark, root)
    items = serving.keyed_items(kpis.kpi_tables(kpi_rows(t), checkpoint=True),
                                serving.load_time_column("2024-07-01 00:00:00"))
    store = serving.replace_days_upsert(t.served_items, items)
    load_days = items.where("table_name = 'top_songs' AND item_key IS NOT NULL").select("date")
    per_group = (store.where("table_name = 'top_songs'").join(load_days.distinct(), "date")
                 .groupBy("date", "track_genre").count())
    assert per_group.where("count > 3").count() == 0


def test_listeners_never_exceed_plays(spark, root):
    k = kpis.genre_kpis(kpi_rows(inputs(spark, root)))
    assert k.where("unique_listeners > listen_count").count() == 0
    assert k.groupBy("date").agg(F.max("rank").alias("m"), F.count("*").alias("n")).where(
        "m <> n").count() == 0


def test_results_do_not_depend_on_partitioning(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = kpi_reports.genre_listen_count(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = kpi_reports.genre_listen_count(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def _keyed(rows, *key):
    return {tuple(r[k] for k in key): r for r in rows}


def test_approx_unique_listeners_within_bound(spark, root):
    exact = _keyed(kpi_reports.unique_listeners(spark, root).collect(), "date", "track_genre")
    est = _keyed(analytics_reports.approx_unique_listeners(spark, root).collect(),
                 "date", "track_genre")
    assert set(exact) == set(est)
    for key, r in exact.items():
        e = est[key].approx_unique_listeners
        assert e >= 1 and abs(e - r.unique_listeners) <= max(2, 0.05 * r.unique_listeners)


def test_approx_distinct_tracks_within_bound(spark, root):
    clean = analytics_reports.clean(inputs(spark, root))
    exact = {r.date: r.n for r in clean.groupBy(F.to_date("listen_time").alias("date"))
             .agg(F.count_distinct("track_id").alias("n")).collect()}
    est = {r.date: r.approx_distinct_tracks
           for r in analytics_reports.approx_distinct_tracks_daily(spark, root).collect()}
    assert set(exact) == set(est)
    for day, n in exact.items():
        assert abs(est[day] - n) <= max(2, 0.05 * n)


def test_heavy_hitters(spark, root):
    clean = analytics_reports.clean(inputs(spark, root))
    per = (clean.groupBy(F.to_date("listen_time").alias("date"), "track_id").count()
           .collect())
    totals: dict = {}
    for r in per:
        totals[r.date] = totals.get(r.date, 0) + r["count"]
    got = _keyed(analytics_reports.approx_heavy_hitter_tracks(spark, root).collect(),
                 "date", "track_id")
    for r in per:
        n, total = r["count"], totals[r.date]
        if n >= 0.02 * total:
            assert (r.date, r.track_id) in got
            assert abs(got[(r.date, r.track_id)].est_plays - n) <= 0.005 * total
        if n < 0.01 * total:
            assert (r.date, r.track_id) not in got


def test_quantiles_within_rank_error(spark, root):
    values: dict = {}
    for r in kpi_reports.user_listening_time(spark, root).collect():
        if r.user_listening_time is not None:
            values.setdefault((r.date, r.track_genre), []).append(r.user_listening_time)
    got = _keyed(analytics_reports.approx_listening_quantiles(spark, root).collect(),
                 "date", "track_genre")
    assert set(got) == set(values)
    for key, vals in values.items():
        n = len(vals)
        assert got[key].n_users == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[key][col]
            assert v in vals
            # Tied values share a rank interval; the target rank must fall near it.
            lowest = sum(1 for x in vals if x < v) + 1
            highest = sum(1 for x in vals if x <= v)
            target = math.ceil(q * n)
            gap = 0 if lowest <= target <= highest else min(abs(lowest - target),
                                                             abs(highest - target))
            assert gap <= max(1, 0.01 * n)


def _binomial_pmf(x: int, n: int, p: float) -> float:
    return math.exp(math.lgamma(n + 1) - math.lgamma(x + 1) - math.lgamma(n - x + 1)
                    + x * math.log(p) + (n - x) * math.log(1 - p))


def test_sampled_estimates(spark, root):
    exact = _keyed(kpi_reports.genre_listen_count(spark, root).collect(), "date", "track_genre")
    est = analytics_reports.sampled_genre_estimates(spark, root, seed=11).collect()
    again = analytics_reports.sampled_genre_estimates(spark, root, seed=11).collect()
    assert sorted(map(tuple, est), key=str) == sorted(map(tuple, again), key=str)
    # The sample keeps about 1% of all enriched rows (five binomial deviations).
    total = sum(r.listen_count for r in exact.values())
    kept = sum(r.sampled_rows for r in est)
    assert abs(kept - 0.01 * total) <= 5 * math.sqrt(0.0099 * total)
    for r in est:
        assert r.est_listen_count == 100 * r.sampled_rows
    # Groups outside 4*sqrt(99n): no more than a true 1% Bernoulli sample gives.
    # Small groups miss that bound with any sampled row, so the expected count
    # is computed from the binomial law rather than fixed at 1% of groups.
    expected = 0.0
    for r in exact.values():
        n = r.listen_count
        bound = 4 * math.sqrt(99 * n)
        expected += sum(_binomial_pmf(x, n, 0.01) for x in range(1, min(n, 500) + 1)
                        if abs(100 * x - n) > bound)
    outside = sum(1 for r in est
                  if abs(r.est_listen_count - exact[(r.date, r.track_genre)].listen_count)
                  > 4 * math.sqrt(99 * exact[(r.date, r.track_genre)].listen_count))
    assert outside <= expected + 5 * math.sqrt(expected) + 1


def test_genre_classifier_beats_majority_threefold(spark, root):
    pdf = analytics_reports.genre_from_audio_classifier(spark, root).toPandas()
    tracks = inputs(spark, root).tracks.where("id IS NOT NULL AND track_genre IS NOT NULL")
    assert len(pdf) == tracks.where("id % 5 = 0").count()
    accuracy = (pdf.track_genre == pdf.predicted_genre).mean()
    majority = pdf.track_genre.value_counts(normalize=True).max()
    assert accuracy >= 3 * majority
