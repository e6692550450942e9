"""Listening analytics and approximate metrics over all accepted stream files.

Each function takes ``(spark, root)`` and returns a DataFrame; the ``*_SQL``
constants state exact results in DuckDB SQL for the test suite. Approximate
and sampled reports have no SQL: their tests check the stated error bounds
against the exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.operators import (
    analytics,
    approx,
    enrich,
    forecast,
    genre_model,
    kpis,
    recommend,
    taste_clusters,
)
from playmetrics.operators.joins import sized_broadcast
from playmetrics.plans.common import (
    CLEAN_PLAYS_CTES,
    ENRICHED_PLAYS_CTES,
    accepted,
    clean,
    enriched,
    inputs,
    kpi_rows,
    sql_decimal,
    with_ctes,
)
from playmetrics.plans.kpi_reports import GENRE_KPIS_CTES


def country_genre_daily_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per day, listener country and genre."""
    return analytics.country_genre_daily(enriched(inputs(spark, root)))


COUNTRY_GENRE_DAILY_PLAYS_SQL = with_ctes(ENRICHED_PLAYS_CTES, """
SELECT listen_date AS date, user_country, track_genre, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM enriched GROUP BY ALL""")


def age_band_genre_daily(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per day, ten-year age band and genre."""
    return analytics.age_band_genre_daily(enriched(inputs(spark, root)))


AGE_BAND_GENRE_DAILY_SQL = with_ctes(ENRICHED_PLAYS_CTES, """
SELECT listen_date AS date, CAST(floor(user_age / 10) * 10 AS INTEGER) AS age_band,
       track_genre, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM enriched GROUP BY ALL""")


def hourly_genre_profile(spark: SparkSession, root: str) -> DataFrame:
    """How each genre's plays spread over the 24 hours of the day."""
    return analytics.hourly_genre_profile(kpi_rows(inputs(spark, root)))


HOURLY_GENRE_PROFILE_SQL = with_ctes(ENRICHED_PLAYS_CTES, """
, counts AS (
  SELECT track_genre, CAST(hour(listen_time) AS INTEGER) AS hour, count(*) AS plays
  FROM enriched GROUP BY ALL
)
SELECT *, plays / sum(plays) OVER (PARTITION BY track_genre) AS share FROM counts""")


def daily_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played artists of each day, crediting every artist of a track."""
    t = inputs(spark, root)
    return analytics.daily_top_artists(clean(t), t.tracks)


DAILY_TOP_ARTISTS_SQL = with_ctes(CLEAN_PLAYS_CTES, """
, artists AS (
  SELECT DISTINCT track_id, trim(a.artist) AS artist
  FROM tracks, unnest(string_split(artists, ';')) AS a(artist)
  WHERE track_id IS NOT NULL AND trim(a.artist) <> ''
), per_artist AS (
  SELECT CAST(c.listen_time AS DATE) AS date, a.artist, count(*) AS plays
  FROM clean c JOIN artists a ON a.track_id = c.track_id GROUP BY ALL
), ranked AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY plays DESC, artist) AS INTEGER)
           AS artist_rank, artist, plays
  FROM per_artist
)
SELECT * FROM ranked WHERE artist_rank <= 10""")


def listener_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and day: plays, distinct tracks, first and last play times."""
    return analytics.listener_daily_activity(clean(inputs(spark, root)))


LISTENER_DAILY_ACTIVITY_SQL = with_ctes(CLEAN_PLAYS_CTES, """
SELECT user_id, CAST(listen_time AS DATE) AS date, count(*) AS plays,
       count(DISTINCT track_id) AS distinct_tracks, min(listen_time) AS first_play,
       max(listen_time) AS last_play
FROM clean GROUP BY ALL""")


def first_time_listeners_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, active listeners split into first-time and returning ones."""
    return analytics.first_time_listeners(clean(inputs(spark, root)))


FIRST_TIME_LISTENERS_DAILY_SQL = with_ctes(CLEAN_PLAYS_CTES, """
, user_days AS (SELECT DISTINCT user_id, CAST(listen_time AS DATE) AS date FROM clean),
firsts AS (SELECT user_id, min(date) AS first_day FROM user_days GROUP BY user_id)
SELECT d.date, count(*) AS active_listeners,
       count(*) FILTER (WHERE f.first_day = d.date) AS new_listeners,
       count(*) FILTER (WHERE f.first_day <> d.date) AS returning_listeners
FROM user_days d JOIN firsts f USING (user_id) GROUP BY d.date""")


def genre_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each genre's share of a day's plays."""
    return analytics.genre_share_daily(kpis.genre_kpis(kpi_rows(inputs(spark, root))))


GENRE_SHARE_DAILY_SQL = with_ctes(GENRE_KPIS_CTES, """
SELECT date, track_genre, listen_count,
       listen_count / sum(listen_count) OVER (PARTITION BY date) AS share
FROM genre_kpis""")


def genre_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Change of each genre's plays from the previous calendar day."""
    return analytics.genre_day_over_day(kpis.genre_kpis(kpi_rows(inputs(spark, root))))


GENRE_DAY_OVER_DAY_SQL = with_ctes(GENRE_KPIS_CTES, """
SELECT g.date, g.track_genre, g.listen_count,
       CAST(coalesce(p.listen_count, 0) AS BIGINT) AS prev_listen_count,
       g.listen_count - coalesce(p.listen_count, 0) AS change
FROM genre_kpis g LEFT JOIN genre_kpis p
  ON p.date = g.date - INTERVAL 1 DAY AND p.track_genre IS NOT DISTINCT FROM g.track_genre""")


def genre_rolling_7day(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners of each genre over the seven days ending on each day."""
    return analytics.genre_rolling_7day(kpi_rows(inputs(spark, root)))


GENRE_ROLLING_7DAY_SQL = with_ctes(GENRE_KPIS_CTES, """
SELECT g.date, g.track_genre, count(*) AS plays_7d, count(DISTINCT e.user_id) AS listeners_7d
FROM genre_kpis g JOIN enriched e
  ON e.track_genre IS NOT DISTINCT FROM g.track_genre
 AND e.listen_date BETWEEN g.date - INTERVAL 6 DAY AND g.date
GROUP BY g.date, g.track_genre""")


def genre_weekly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Genre plays, distinct listeners and listening seconds per ISO week."""
    return analytics.genre_weekly_kpis(kpi_rows(inputs(spark, root)))


GENRE_WEEKLY_KPIS_SQL = with_ctes(ENRICHED_PLAYS_CTES, """
SELECT CAST(date_trunc('week', listen_date) AS DATE) AS week_start, track_genre,
       count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
       sum(ms) / 1000.0 AS total_listening_seconds
FROM enriched GROUP BY ALL""")


def explicit_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of each genre's daily plays that are of tracks marked explicit."""
    return analytics.explicit_share_daily(kpi_rows(inputs(spark, root)))


EXPLICIT_SHARE_DAILY_SQL = with_ctes(ENRICHED_PLAYS_CTES, """
SELECT listen_date AS date, track_genre, count(*) AS plays,
       count(*) FILTER (WHERE explicit = 'True') AS explicit_plays,
       count(*) FILTER (WHERE explicit = 'True') / count(*) AS explicit_share
FROM enriched GROUP BY ALL""")


def genre_audio_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average audio features of the catalog rows of each genre."""
    return analytics.genre_audio_profile(inputs(spark, root).tracks)


GENRE_AUDIO_PROFILE_SQL = f"""
SELECT track_genre, count(*) AS track_rows,
       avg({sql_decimal('danceability')}) AS avg_danceability,
       avg({sql_decimal('energy')}) AS avg_energy,
       avg({sql_decimal('valence')}) AS avg_valence,
       avg({sql_decimal('loudness')}) AS avg_loudness,
       avg(tempo) AS avg_tempo
FROM tracks GROUP BY track_genre"""


def track_popularity_vs_plays(spark: SparkSession, root: str) -> DataFrame:
    """Catalog popularity of each track beside the plays it actually received."""
    t = inputs(spark, root)
    return analytics.track_popularity_vs_plays(clean(t), t.tracks)


TRACK_POPULARITY_VS_PLAYS_SQL = with_ctes(CLEAN_PLAYS_CTES, """
, catalog AS (
  SELECT track_id,
         max(CASE WHEN regexp_full_match(popularity, ' *[+-]?[0-9]+ *')
                  THEN TRY_CAST(trim(popularity) AS INTEGER) END) AS popularity
  FROM tracks WHERE track_id IS NOT NULL GROUP BY track_id
), played AS (
  SELECT track_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
  FROM clean GROUP BY track_id
)
SELECT c.track_id, c.popularity, coalesce(p.plays, 0) AS plays,
       coalesce(p.listeners, 0) AS listeners
FROM catalog c LEFT JOIN played p USING (track_id)""")


def listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's plays split into sessions at gaps of more than thirty minutes."""
    return analytics.listening_sessions(clean(inputs(spark, root)))


SESSIONS_CTES = CLEAN_PLAYS_CTES + """,
gaps AS (
  SELECT *, CASE WHEN epoch_us(listen_time) - epoch_us(lag(listen_time) OVER w) <= 1800000000
                 THEN 0 ELSE 1 END AS opens
  FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY listen_time)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY listen_time, opens DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps
), sessions AS (
  SELECT user_id, min(listen_time) AS session_start, max(listen_time) AS session_end,
         count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
         (epoch_us(max(listen_time)) - epoch_us(min(listen_time))) / 1e6 AS session_seconds
  FROM numbered GROUP BY user_id, session
)"""
LISTENING_SESSIONS_SQL = with_ctes(SESSIONS_CTES, "SELECT * FROM sessions")


def avg_session_duration_daily(spark: SparkSession, root: str) -> DataFrame:
    """Listening sessions per day and their average duration and plays."""
    return analytics.session_duration_daily(listening_sessions(spark, root))


AVG_SESSION_DURATION_DAILY_SQL = with_ctes(SESSIONS_CTES, """
SELECT CAST(session_start AS DATE) AS date, count(*) AS sessions,
       avg(session_seconds) AS avg_session_seconds, avg(plays) AS avg_plays_per_session
FROM sessions GROUP BY ALL""")


def listener_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's share of plays per genre and that genre's place in their taste."""
    return analytics.listener_genre_affinity(kpi_rows(inputs(spark, root)))


LISTENER_GENRE_AFFINITY_SQL = with_ctes(ENRICHED_PLAYS_CTES, """
, counts AS (
  SELECT user_id, track_genre, count(*) AS plays FROM enriched
  WHERE track_genre IS NOT NULL GROUP BY ALL
)
SELECT user_id, track_genre, plays, plays / sum(plays) OVER (PARTITION BY user_id) AS share,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, track_genre)
            AS INTEGER) AS genre_rank
FROM counts""")


def signup_cohort_weekly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per sign-up month cohort and ISO week: active listeners and retention."""
    t = inputs(spark, root)
    return analytics.signup_cohort_weekly_activity(clean(t), t.listeners)


SIGNUP_COHORT_WEEKLY_ACTIVITY_SQL = with_ctes(CLEAN_PLAYS_CTES, """
, cohorts AS (
  SELECT user_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort_month
  FROM listeners WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY user_id
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
active AS (
  SELECT c.cohort_month, CAST(date_trunc('week', p.listen_time) AS DATE) AS week_start,
         count(DISTINCT p.user_id) AS active_listeners
  FROM clean p JOIN cohorts c USING (user_id) GROUP BY ALL
)
SELECT a.cohort_month, a.week_start, s.cohort_size, a.active_listeners,
       a.active_listeners / s.cohort_size AS retention
FROM active a JOIN sizes s USING (cohort_month)""")


def track_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Plays per distinct listener for every played track."""
    return analytics.track_repeat_rate(clean(inputs(spark, root)))


TRACK_REPEAT_RATE_SQL = with_ctes(CLEAN_PLAYS_CTES, """
, per_user AS (SELECT track_id, user_id, count(*) AS n FROM clean GROUP BY ALL)
SELECT track_id, CAST(sum(n) AS BIGINT) AS plays, count(*) AS listeners,
       count(*) FILTER (WHERE n >= 2) AS repeat_listeners, sum(n) / count(*) AS repeat_rate
FROM per_user GROUP BY track_id""")


def track_first_play(spark: SparkSession, root: str) -> DataFrame:
    """When each track was first played and which file delivered that play."""
    return analytics.track_first_play(clean(inputs(spark, root)))


TRACK_FIRST_PLAY_SQL = with_ctes(CLEAN_PLAYS_CTES, """
, firsts AS (SELECT track_id, min(listen_time) AS first_play FROM clean GROUP BY track_id)
SELECT f.track_id, f.first_play, CAST(f.first_play AS DATE) AS first_date,
       min(c.source_file) AS first_file
FROM firsts f JOIN clean c ON c.track_id = f.track_id AND c.listen_time = f.first_play
GROUP BY ALL""")


def country_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The five most played tracks of each listener country over the whole period."""
    t = inputs(spark, root)
    return analytics.country_top_tracks(clean(t), t.listeners)


COUNTRY_TOP_TRACKS_SQL = with_ctes(CLEAN_PLAYS_CTES, """
, per_country AS (
  SELECT u.user_country, c.track_id, count(*) AS plays
  FROM clean c LEFT JOIN listeners u ON u.user_id = c.user_id GROUP BY ALL
), ranked AS (
  SELECT user_country,
         CAST(row_number() OVER (PARTITION BY user_country ORDER BY plays DESC, track_id)
              AS INTEGER) AS country_rank, track_id, plays
  FROM per_country
)
SELECT * FROM ranked WHERE country_rank <= 5""")


def approx_unique_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per day and genre (HyperLogLog++)."""
    return approx.approx_unique_listeners(kpi_rows(inputs(spark, root)))


def approx_distinct_tracks_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct tracks played per day (HyperLogLog++)."""
    return approx.approx_distinct_tracks(clean(inputs(spark, root)))


def approx_heavy_hitter_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks holding at least two percent of a day's plays."""
    return approx.heavy_hitter_tracks(clean(inputs(spark, root)))


def approx_listening_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of per-listener listening seconds per day and genre."""
    return approx.listening_quantiles(kpis.user_listening_time(kpi_rows(inputs(spark, root))))


def sampled_genre_estimates(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Plays per day and genre estimated from a one-percent sample of enriched plays."""
    t = inputs(spark, root)
    placed = t.table("plays").select("*", F.xxhash64("_metadata.file_name", "_metadata.row_index")
                                     .alias("place"))
    return approx.sampled_genre_counts(enrich.clean_plays(placed, accepted(t), ["place"]), t.listeners,
                                       t.tracks, 0.01, seed)


def genre_from_audio_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Genre predicted from audio features for held-out catalog rows (id % 5 = 0)."""
    return genre_model.predict_genres(inputs(spark, root).tracks)


def listener_taste_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Active listeners in eight taste clusters by how their plays spread over genres."""
    return taste_clusters.taste_clusters(kpi_rows(inputs(spark, root)), k=8)


def daily_plays_forecast(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Plays per genre forecast for the ``horizon`` days after the history ends."""
    daily = kpis.genre_kpis(kpi_rows(inputs(spark, root))).select(
        "date", "track_genre", "listen_count")
    return forecast.forecast_plays(daily, horizon)


def recommend_tracks_implicit(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten tracks per listener they never played, from latent factors of their plays."""
    t = inputs(spark, root)
    # Ids the catalog lacks, such as misspelt ones, can neither be learned from nor recommended.
    known = clean(t).join(sized_broadcast(t.tracks.select("track_id").distinct()), "track_id",
                          "left_semi")
    return recommend.recommend_unplayed(known, k=k)
