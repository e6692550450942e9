"""The six per-day genre KPIs.

Everything is computed from a narrow "KPI rows" frame with one row per
play: ``date, track_genre, user_id, track_id, track_name, ms`` (plus ``hour``
and ``explicit``, pruned wherever unused) and a ``weight``. The weight is how many enriched rows the play stands for (how
many listener rows share its user id), which lets the KPIs skip the wide join
to listener attributes they never read while counting exactly what the
enriched table would hold.

Plan shape: one aggregation to (date, genre, user) that every listener metric
shares, a second to (date, genre), and one to (date, genre, song). All three
combine partially on the map side, so a track or account holding a large
share of all plays is pre-aggregated before any shuffle. Ranks are computed
only after aggregating, over the small per-day results, and the top-k cuts
filter directly on ``row_number`` so Spark applies a per-group limit before
the window's shuffle.

Milliseconds are summed and divided by 1000 once: whole milliseconds add up
exactly in a double, so sums do not depend on the order rows arrive in.

A NULL genre is a group of its own, and genre text is compared exactly.
Extra leading grouping columns (``by``) give per-batch variants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.parsing import duration_ms_value
from playmetrics.operators.joins import sized_broadcast
from playmetrics.operators.ranking import numbered

TOP_GENRES = 5
TOP_SONGS = 3


def listener_weights(listeners: DataFrame) -> DataFrame:
    """User ids listed on more than one listener row, with their row count."""
    return (listeners.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("listener_rows"))
            .where(F.col("listener_rows") > 1))


def kpi_rows_from_clean(clean: DataFrame, listeners: DataFrame, tracks: DataFrame,
                        by: Sequence[str] = ()) -> DataFrame:
    """KPI rows straight from clean plays.

    Joins only the repeated listener ids (for the weight) and the four song
    columns the KPIs read, instead of the full enriched width.
    """
    weights = sized_broadcast(listener_weights(listeners))
    songs = sized_broadcast(tracks.select("track_id", "track_genre", "track_name", "duration_ms",
                                          "explicit")
                            .where(F.col("track_id").isNotNull()))
    rows = clean.join(weights, "user_id", "left").join(songs, "track_id", "left")
    return rows.select(*by, F.to_date("listen_time").alias("date"), "track_genre", "user_id",
                       "track_id", "track_name",
                       duration_ms_value("duration_ms").alias("ms"),
                       F.coalesce(F.col("listener_rows"), F.lit(1)).alias("weight"),
                       F.hour("listen_time").alias("hour"), "explicit")


def kpi_rows_from_enriched(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """KPI rows from stored enriched plays, where each row already counts once."""
    return enriched.select(*by, F.col("listen_date").alias("date"), "track_genre", "user_id",
                           "track_id", "track_name",
                           duration_ms_value("duration_ms").alias("ms"),
                           F.lit(1).cast("bigint").alias("weight"),
                           F.hour("listen_time").alias("hour"), "explicit")


def user_totals(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (date, genre, user): enriched rows and summed milliseconds (NULL if all NULL)."""
    return (rows.groupBy(*by, "date", "track_genre", "user_id")
            .agg(F.sum("weight").alias("plays"),
                 F.sum(F.col("ms") * F.col("weight")).alias("user_ms")))


def user_listening_time(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Seconds each listener spent per day and genre, repeats counting."""
    return user_totals(rows, by).select(*by, "date", "track_genre", "user_id",
                                        (F.col("user_ms") / 1000.0).alias("user_listening_time"))


def genre_day_metrics(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (date, genre) from user totals: plays, listeners, total and mean per-user seconds.

    ``rank`` numbers a day's genres by plays, ties by genre text with NULL last.
    """
    metrics = (users.groupBy(*by, "date", "track_genre")
               .agg(F.sum("plays").alias("listen_count"),
                    F.count("user_id").alias("unique_listeners"),
                    (F.sum("user_ms") / 1000.0).alias("total_listening_seconds"),
                    (F.avg("user_ms") / 1000.0).alias("avg_listening_time_per_user")))
    day = Window.partitionBy(*by, "date").orderBy(F.desc("listen_count"),
                                                  F.asc_nulls_last("track_genre"))
    return metrics.withColumn("rank", F.row_number().over(day))


def genre_kpis(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All per-(date, genre) KPIs in one frame."""
    return genre_day_metrics(user_totals(rows, by), by).select(
        *by, "date", "track_genre", "listen_count", "rank", "unique_listeners",
        "total_listening_seconds", "avg_listening_time_per_user")


def genre_listen_count(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return kpis.select(*by, "date", "track_genre", "listen_count", "rank")


def unique_listeners(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return kpis.select(*by, "date", "track_genre", "unique_listeners",
                       F.lit("unique_listeners").alias("metric_type"))


def total_listening_time(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return kpis.select(*by, "date", "track_genre", "total_listening_seconds",
                       F.lit("total_listening_time").alias("metric_type"))


def avg_listening_time(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return kpis.select(*by, "date", "track_genre", "avg_listening_time_per_user",
                       F.lit("avg_listening_time").alias("metric_type"))


def top_genres(kpis: DataFrame, k: int = TOP_GENRES, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most played genres of each day; the NULL genre can hold a place."""
    return (kpis.where(F.col("rank") <= k)
            .select(*by, "date", "track_genre", "listen_count", "rank",
                    F.lit("top_genres").alias("metric_type")))


def song_listen_count(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays per song within each day and genre, ranked within the day and genre."""
    counts = (rows.groupBy(*by, "date", "track_genre", "track_id", "track_name")
              .agg(F.sum("weight").alias("song_listen_count")))
    # All tracks unknown to the catalog share the NULL genre, so a group can be very large.
    return numbered(counts, [*by, "date", "track_genre"], _song_order(), "song_rank")


def _song_order() -> list[Column]:
    return [F.desc("song_listen_count"), F.asc("track_id"), F.asc_nulls_last("track_name")]


def top_songs(rows: DataFrame, k: int = TOP_SONGS, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most played songs of each genre on each day."""
    counts = (rows.groupBy(*by, "date", "track_genre", "track_id", "track_name")
              .agg(F.sum("weight").alias("song_listen_count")))
    ranked = counts.withColumn("song_rank", F.row_number().over(
        Window.partitionBy(*by, "date", "track_genre").orderBy(*_song_order())))
    return (ranked.where(F.col("song_rank") <= k)
            .select(*by, "date", "track_genre", "track_id", "track_name", "song_listen_count",
                    "song_rank", F.lit("top_songs").alias("metric_type")))


def kpi_tables(rows: DataFrame, by: Sequence[str] = (), checkpoint: bool = False
               ) -> dict[str, DataFrame]:
    """The six KPI tables by name, from one set of KPI rows.

    Four tables are projections of one per-(date, genre) aggregate and two
    more come from the song aggregate. With ``checkpoint=True`` both small
    aggregates are computed once and saved to the checkpoint folder, so
    callers that combine several tables (serving loads) scan the plays twice
    in total rather than once per table.
    """
    kpis = genre_kpis(rows, by)
    songs = top_songs(rows, by=by)
    if checkpoint:
        kpis, songs = kpis.checkpoint(), songs.checkpoint()
    return kpi_tables_from(kpis, songs, by)


def kpi_tables_from(kpis: DataFrame, songs: DataFrame, by: Sequence[str] = ()
                    ) -> dict[str, DataFrame]:
    """The six KPI tables from the per-(date, genre) KPIs and the top songs."""
    return {
        "genre_listen_count": genre_listen_count(kpis, by),
        "unique_listeners": unique_listeners(kpis, by),
        "total_listening_time": total_listening_time(kpis, by),
        "avg_listening_time": avg_listening_time(kpis, by),
        "top_songs": songs,
        "top_genres": top_genres(kpis, by=by),
    }


def genre_kpis_with_part(rows: DataFrame, in_part: Column, prefix: str) -> DataFrame:
    """The per-(date, genre) KPIs of all rows beside those of the rows where ``in_part`` holds.

    The part's columns carry ``prefix``. A group without such rows has counts
    of 0, no rank, and NULL seconds. Both sets come from one pass.
    """
    weighted = F.col("ms") * F.col("weight")
    users = rows.groupBy("date", "track_genre", "user_id").agg(
        F.sum("weight").alias("plays"), F.sum(weighted).alias("user_ms"),
        F.sum(F.when(in_part, F.col("weight"))).alias("part_plays"),
        F.sum(F.when(in_part, weighted)).alias("part_user_ms"))

    def metrics(plays: str, user_ms: str, name: str) -> list[Column]:
        return [F.coalesce(F.sum(plays), F.lit(0)).alias(f"{name}listen_count"),
                F.count(plays).alias(f"{name}unique_listeners"),
                (F.sum(user_ms) / 1000.0).alias(f"{name}total_listening_seconds"),
                (F.avg(user_ms) / 1000.0).alias(f"{name}avg_listening_time_per_user")]

    found = users.groupBy("date", "track_genre").agg(
        *metrics("plays", "user_ms", ""), *metrics("part_plays", "part_user_ms", prefix))
    for name in ("", prefix):
        count = F.col(f"{name}listen_count")
        day = Window.partitionBy("date").orderBy(count.desc(), F.asc_nulls_last("track_genre"))
        found = found.withColumn(f"{name}rank", F.when(count > 0, F.row_number().over(day)))
    return found


def new_top_songs(rows: DataFrame, earlier: Column, k: int = TOP_SONGS) -> DataFrame:
    """Per (date, genre), how many of the top songs were not on top among the ``earlier`` rows."""
    songs = ["date", "track_genre", "track_id", "track_name"]
    counts = rows.groupBy(*songs).agg(
        F.sum("weight").alias("all_plays"),
        F.sum(F.when(earlier, F.col("weight"))).alias("earlier_plays")).checkpoint()

    def top(plays: str) -> DataFrame:
        order = Window.partitionBy("date", "track_genre").orderBy(
            F.desc(plays), "track_id", F.asc_nulls_last("track_name"))
        return (counts.where(F.col(plays) > 0).withColumn("place", F.row_number().over(order))
                .where(F.col("place") <= k).select(*songs))

    # One row per song and list: a song found once is on the final list only, or has left it.
    both = top("all_plays").withColumn("final", F.lit(1)).unionByName(
        top("earlier_plays").withColumn("final", F.lit(0)))
    return (both.groupBy(*songs).agg(F.min("final").alias("new"))
            .groupBy("date", "track_genre").agg(F.sum("new").cast("int").alias("new_top_songs")))
