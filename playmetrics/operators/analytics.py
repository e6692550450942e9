"""Listening analytics beyond the six KPIs.

Inputs are enriched plays (one row per play and matching dimension rows),
clean plays (one row per play), or the narrow weighted KPI rows of
``operators.kpis`` where only genre, listener, day and length are read, which
spares the join to the full listener table. Aggregations pre-aggregate before joining or
ranking wherever the result allows, so a track or account holding a large
share of all plays is combined on the map side. Windows only run over
already-aggregated rows whose partitions are small (a day's genres, a
listener's genres, an hour's tracks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.parsing import decimal_value, integer_value
from playmetrics.operators.joins import join_dimension

SESSION_GAP_SECONDS = 30 * 60
# Width of the time buckets sessions are first cut in (see listening_sessions).
SESSION_BUCKET_SECONDS = 15 * 60


def _day(c: str = "listen_time") -> F.Column:
    return F.to_date(c)


def _week_start(c: str) -> F.Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", F.col(c)).cast("date")


def country_genre_daily(enriched: DataFrame) -> DataFrame:
    """Plays and distinct listeners per day, listener country and genre."""
    return (enriched.groupBy(F.col("listen_date").alias("date"), "user_country", "track_genre")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("user_id").alias("listeners")))


def age_band_genre_daily(enriched: DataFrame) -> DataFrame:
    """Plays and distinct listeners per day, ten-year age band and genre."""
    band = (F.floor(F.col("user_age") / 10) * 10).cast("int")
    return (enriched.groupBy(F.col("listen_date").alias("date"), band.alias("age_band"),
                             "track_genre")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("user_id").alias("listeners")))


def hourly_genre_profile(rows: DataFrame) -> DataFrame:
    """How each genre's plays spread over the 24 UTC hours of the day, from KPI rows."""
    counts = (rows.groupBy("track_genre", "hour")
              .agg(F.sum("weight").cast("bigint").alias("plays")))
    genre = Window.partitionBy("track_genre")
    return counts.withColumn("share", F.col("plays") / F.sum("plays").over(genre))


def track_artists(tracks: DataFrame) -> DataFrame:
    """Distinct (track_id, artist) pairs: names split on ';', trimmed, empty names dropped."""
    names = F.explode(F.split(F.col("artists"), ";")).alias("artist")
    return (tracks.where(F.col("track_id").isNotNull())
            .select("track_id", names)
            .select("track_id", F.trim("artist").alias("artist"))
            .where(F.col("artist") != "")
            .distinct())


def daily_top_artists(clean: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played artists of each day; a play credits every artist of its track."""
    per_track = (clean.groupBy(_day().alias("date"), "track_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    credited = join_dimension(per_track, track_artists(tracks), "track_id", "inner")
    per_artist = credited.groupBy("date", "artist").agg(F.sum("n").alias("plays"))
    day = Window.partitionBy("date").orderBy(F.desc("plays"), F.asc("artist"))
    return (per_artist.withColumn("artist_rank", F.row_number().over(day))
            .where(F.col("artist_rank") <= k)
            .select("date", "artist_rank", "artist", "plays"))


def listener_daily_activity(clean: DataFrame) -> DataFrame:
    """Per listener and day: plays, distinct tracks, first and last play."""
    return (clean.groupBy("user_id", _day().alias("date"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("track_id").alias("distinct_tracks"),
                 F.min("listen_time").alias("first_play"),
                 F.max("listen_time").alias("last_play")))


def first_time_listeners(clean: DataFrame) -> DataFrame:
    """Per day: active listeners, split into first-time and returning ones."""
    user_days = clean.select("user_id", _day().alias("date")).distinct()
    first = user_days.withColumn("first_day", F.min("date").over(Window.partitionBy("user_id")))
    return (first.groupBy("date")
            .agg(F.count(F.lit(1)).alias("active_listeners"),
                 F.count(F.when(F.col("first_day") == F.col("date"), 1)).alias("new_listeners"))
            .withColumn("returning_listeners",
                        F.col("active_listeners") - F.col("new_listeners")))


def genre_share_daily(genre_counts: DataFrame) -> DataFrame:
    """Each genre's share of its day's enriched rows."""
    day = Window.partitionBy("date")
    return genre_counts.select("date", "track_genre", "listen_count",
                               (F.col("listen_count") / F.sum("listen_count").over(day))
                               .alias("share"))


def genre_day_over_day(genre_counts: DataFrame) -> DataFrame:
    """Each genre's plays beside the same genre's plays on the previous calendar day.

    A window over each genre's days (a few dozen rows) finds the previous row;
    it counts only when it is the calendar day before, otherwise the genre had
    no plays that day.
    """
    days = Window.partitionBy("track_genre").orderBy("date")
    prev = F.when(F.lag("date").over(days) == F.date_sub("date", 1),
                  F.lag("listen_count").over(days)).otherwise(F.lit(0)).cast("bigint")
    return (genre_counts.select("date", "track_genre", "listen_count",
                                prev.alias("prev_listen_count"))
            .withColumn("change", F.col("listen_count") - F.col("prev_listen_count")))


def genre_rolling_7day(rows: DataFrame, days: int = 7) -> DataFrame:
    """Plays and distinct listeners of each genre over the ``days`` days ending on each day.

    ``rows`` are KPI rows (date, track_genre, user_id, weight). A listener's
    active day stands for the end dates it reaches before the listener's next
    active day in the genre, so each listener counts once per end date and
    plain counts, which combine before the shuffle, are enough. Only (date,
    genre) pairs with plays on the end date are reported.
    """
    listener = Window.partitionBy("track_genre", "user_id").orderBy("day")
    last = F.least(F.date_add("day", days - 1), F.date_sub(F.lead("day").over(listener), 1))
    reached = (rows.groupBy("track_genre", "user_id", F.col("date").alias("day"))
               .agg(F.sum("weight").alias("n")).withColumn("last", last)
               .select("track_genre", "n", "day",
                       F.explode(F.sequence("day", "last")).alias("date")))
    daily = reached.groupBy("date", "track_genre").agg(
        F.count(F.lit(1)).alias("listeners_7d"),
        F.sum(F.when(F.col("day") == F.col("date"), F.col("n"))).alias("plays"))
    recent = (Window.partitionBy("track_genre").orderBy(F.unix_date("date"))
              .rangeBetween(1 - days, 0))
    return (daily.withColumn("plays_7d", F.sum("plays").over(recent).cast("bigint"))
            .where(F.col("plays").isNotNull())
            .select("date", "track_genre", "plays_7d", "listeners_7d"))


def genre_weekly_kpis(rows: DataFrame) -> DataFrame:
    """Genre plays, distinct listeners and listening seconds per ISO week, from KPI rows."""
    return (rows.groupBy(_week_start("date").alias("week_start"), "track_genre")
            .agg(F.sum("weight").cast("bigint").alias("listen_count"),
                 F.count_distinct("user_id").alias("unique_listeners"),
                 (F.sum(F.col("ms") * F.col("weight")) / 1000.0)
                 .alias("total_listening_seconds")))


def explicit_share_daily(rows: DataFrame) -> DataFrame:
    """Share of each genre's daily plays that are of tracks marked explicit, from KPI rows."""
    explicit = F.when(F.col("explicit") == "True", F.col("weight")).otherwise(F.lit(0))
    return (rows.groupBy("date", "track_genre")
            .agg(F.sum("weight").cast("bigint").alias("plays"),
                 F.sum(explicit).cast("bigint").alias("explicit_plays"))
            .withColumn("explicit_share", F.col("explicit_plays") / F.col("plays")))


def genre_audio_profile(tracks: DataFrame) -> DataFrame:
    """Average audio features of the catalog rows of each genre."""
    return (tracks.groupBy("track_genre")
            .agg(F.count(F.lit(1)).alias("track_rows"),
                 F.avg(decimal_value("danceability")).alias("avg_danceability"),
                 F.avg(decimal_value("energy")).alias("avg_energy"),
                 F.avg(decimal_value("valence")).alias("avg_valence"),
                 F.avg(decimal_value("loudness")).alias("avg_loudness"),
                 F.avg("tempo").alias("avg_tempo")))


def track_popularity_vs_plays(clean: DataFrame, tracks: DataFrame) -> DataFrame:
    """Catalog popularity of each track beside the plays and listeners it received."""
    catalog = (tracks.where(F.col("track_id").isNotNull()).groupBy("track_id")
               .agg(F.max(integer_value("popularity")).alias("popularity")))
    per_user = clean.groupBy("track_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    played = per_user.groupBy("track_id").agg(F.sum("n").alias("plays"),
                                              F.count(F.lit(1)).alias("listeners"))
    return (catalog.join(played, "track_id", "left")
            .select("track_id", "popularity",
                    F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
                    F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners")))


def listener_genre_affinity(rows: DataFrame) -> DataFrame:
    """Each listener's plays, share and rank per genre (KPI rows with a genre only)."""
    counts = (rows.where(F.col("track_genre").isNotNull())
              .groupBy("user_id", "track_genre")
              .agg(F.sum("weight").cast("bigint").alias("plays")))
    user = Window.partitionBy("user_id")
    ranked = Window.partitionBy("user_id").orderBy(F.desc("plays"), F.asc("track_genre"))
    return counts.select("user_id", "track_genre", "plays",
                         (F.col("plays") / F.sum("plays").over(user)).alias("share"),
                         F.row_number().over(ranked).alias("genre_rank"))


def signup_cohort_weekly_activity(clean: DataFrame, listeners: DataFrame) -> DataFrame:
    """Per sign-up month cohort and ISO week: active cohort listeners and retention."""
    cohorts = (listeners.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
               .groupBy("user_id")
               .agg(F.trunc(F.min("created_at"), "month").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_weeks = (clean.select("user_id", _week_start("listen_time").alias("week_start"))
                    .distinct())
    active = (join_dimension(active_weeks, cohorts, "user_id", "inner")
              .groupBy("cohort_month", "week_start")
              .agg(F.count(F.lit(1)).alias("active_listeners")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "week_start", "cohort_size", "active_listeners",
                    (F.col("active_listeners") / F.col("cohort_size")).alias("retention")))


def track_repeat_rate(clean: DataFrame) -> DataFrame:
    """Per played track: plays, listeners, listeners with repeats and plays per listener."""
    per_user = clean.groupBy("track_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_user.groupBy("track_id")
            .agg(F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"),
                 F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_listeners"))
            .select("track_id", "plays", "listeners", "repeat_listeners",
                    (F.col("plays") / F.col("listeners")).alias("repeat_rate")))


def track_first_play(clean: DataFrame) -> DataFrame:
    """When each track was first played and the (smallest) file delivering that play."""
    first = (clean.groupBy("track_id")
             .agg(F.min(F.struct("listen_time", "source_file")).alias("f")))
    return first.select("track_id", F.col("f.listen_time").alias("first_play"),
                        F.to_date("f.listen_time").alias("first_date"),
                        F.col("f.source_file").alias("first_file"))


def country_top_tracks(clean: DataFrame, listeners: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played tracks of each listener country over the whole period."""
    per_user = clean.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("n"))
    countries = listeners.where(F.col("user_id").isNotNull()).select("user_id", "user_country")
    placed = join_dimension(per_user, countries, "user_id", "left")
    per_country = placed.groupBy("user_country", "track_id").agg(F.sum("n").alias("plays"))
    country = Window.partitionBy("user_country").orderBy(F.desc("plays"), F.asc("track_id"))
    return (per_country.withColumn("country_rank", F.row_number().over(country))
            .where(F.col("country_rank") <= k)
            .select("user_country", "country_rank", "track_id",
                    F.col("plays").cast("bigint").alias("plays")))


def listening_sessions(clean: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                       bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Split each listener's plays into sessions separated by more than ``gap_seconds``.

    Plays of one time bucket are never further apart than the gap, so they
    belong together whatever their order: they are grouped by (listener,
    bucket, track), which combines before the shuffle, and only the buckets
    are chained per listener. Even an account holding a large share of all
    plays has just a few thousand buckets a month. The plays are read once:
    the grouped rows are saved to the checkpoint folder and feed both the
    session bounds and the distinct tracks.
    """
    if bucket_seconds > gap_seconds:
        raise ValueError("a bucket must not be longer than the gap between sessions")
    gap_us = gap_seconds * 1_000_000
    t = F.unix_micros("listen_time")
    bucket_tracks = (clean.select("user_id", "track_id", t.alias("t"),
                                  F.floor(t / F.lit(bucket_seconds * 1_000_000)).alias("bucket"))
                     .groupBy("user_id", "bucket", "track_id")
                     .agg(F.min("t").alias("t0"), F.max("t").alias("t1"),
                          F.count(F.lit(1)).alias("n"))
                     .checkpoint())
    buckets = (bucket_tracks.groupBy("user_id", "bucket")
               .agg(F.min("t0").alias("b_start"), F.max("t1").alias("b_end")))
    by_user = Window.partitionBy("user_id").orderBy("bucket")
    opens = F.when(F.col("b_start") - F.lag("b_end").over(by_user) <= gap_us, 0).otherwise(1)
    chained = buckets.withColumn("session", F.sum(opens).over(
        by_user.rowsBetween(Window.unboundedPreceding, 0))).select("user_id", "bucket", "session")
    sessions = (bucket_tracks.join(chained, ["user_id", "bucket"])
                .groupBy("user_id", "session")
                .agg(F.min("t0").alias("s_us"), F.max("t1").alias("e_us"),
                     F.sum("n").alias("plays"),
                     F.count_distinct("track_id").alias("distinct_tracks")))
    return sessions.select("user_id", F.timestamp_micros("s_us").alias("session_start"),
                           F.timestamp_micros("e_us").alias("session_end"),
                           F.col("plays").cast("bigint").alias("plays"), "distinct_tracks",
                           ((F.col("e_us") - F.col("s_us")) / 1e6).alias("session_seconds"))


def session_duration_daily(sessions: DataFrame) -> DataFrame:
    """Sessions per start day with their mean duration and mean plays."""
    return (sessions.groupBy(F.to_date("session_start").alias("date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.avg("session_seconds").alias("avg_session_seconds"),
                 F.avg("plays").alias("avg_plays_per_session")))
