"""Approximate and sampled metrics for dashboards that need them fast.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge across partitions with fixed memory per group; quantiles use Spark's
mergeable percentile sketch. Heavy hitters come from a frequent-items sketch
per day, whose size does not depend on how many tracks are played. Samples are
drawn by hashing each row's place in its file, so they do not depend on how the
rows are split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.operators.joins import sized_broadcast
from playmetrics.operators.kpis import listener_weights

# Relative standard deviation of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most 1 / accuracy of the values.
QUANTILE_ACCURACY = 10_000
# Tracks that a day's frequent-items sketch keeps; its counts err by far less than 0.5% of the day.
SKETCH_ITEMS = 8192
# Steps into which the hash of a row divides the chance of being sampled.
_CHANCES = 1 << 30


def approx_unique_listeners(rows: DataFrame) -> DataFrame:
    """Estimated distinct listeners per (date, genre) from KPI rows."""
    return (rows.groupBy("date", "track_genre")
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD)
                 .alias("approx_unique_listeners")))


def approx_distinct_tracks(clean: DataFrame) -> DataFrame:
    """Estimated distinct tracks played per day."""
    return (clean.groupBy(F.to_date("listen_time").alias("date"))
            .agg(F.approx_count_distinct("track_id", DISTINCT_RSD)
                 .alias("approx_distinct_tracks")))


def heavy_hitter_tracks(clean: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Tracks holding at least ``min_share`` of their day's plays, with their estimated plays.

    A quarter of the share is left for the sketch's error: every track at the
    share is found, and none below half of it.
    """
    most = int(2 / min_share)
    top = F.expr(f"approx_top_k(track_id, {most}, {SKETCH_ITEMS})")
    days = (clean.groupBy(F.to_date("listen_time").alias("date"))
            .agg(F.count(F.lit(1)).alias("day_plays"), top.alias("top")))
    return (days.select("date", "day_plays", F.explode("top").alias("found"))
            .where(F.col("found.count") >= F.lit(0.75 * min_share) * F.col("day_plays"))
            .select("date", F.col("found.item").alias("track_id"), F.col("found.count").alias("est_plays")))


def listening_quantiles(user_time: DataFrame) -> DataFrame:
    """Median and 90th percentile of per-listener seconds per (date, genre)."""
    values = user_time.where(F.col("user_listening_time").isNotNull())
    q = F.percentile_approx("user_listening_time", [0.5, 0.9], QUANTILE_ACCURACY)
    return (values.groupBy("date", "track_genre")
            .agg(F.count(F.lit(1)).alias("n_users"), q.alias("q"))
            .select("date", "track_genre", "n_users", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def sampled_genre_counts(clean: DataFrame, listeners: DataFrame, tracks: DataFrame,
                         fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Plays per (date, genre) estimated from a Bernoulli sample of enriched rows.

    ``clean.place`` tells plays apart. A play stands for one enriched row per
    matching listener and song row, and each of these is drawn on its own. The
    same seed and places give the same sample.
    """
    songs = tracks.groupBy("track_id", "track_genre").agg(F.count(F.lit(1)).alias("song_rows"))
    rows = (clean.join(sized_broadcast(listener_weights(listeners)), "user_id", "left")
            .join(sized_broadcast(songs), "track_id", "left"))
    copies = F.coalesce("listener_rows", F.lit(1)) * F.coalesce("song_rows", F.lit(1))
    drawn = F.size(F.filter(F.sequence(F.lit(1).cast("bigint"), copies), lambda copy: F.pmod(
        F.xxhash64(F.lit(seed), "place", "track_genre", copy), F.lit(_CHANCES)) < int(fraction * _CHANCES)))
    return (rows.select(F.to_date("listen_time").alias("date"), "track_genre", drawn.alias("drawn"))
            .where("drawn > 0").groupBy("date", "track_genre")
            .agg(F.sum("drawn").alias("sampled_rows"))
            .withColumn("est_listen_count",
                        F.round(F.col("sampled_rows") / F.lit(fraction)).cast("bigint")))
