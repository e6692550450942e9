"""Enriched plays and the six genre KPIs over all accepted stream files.

Each function takes ``(spark, root)`` and returns a DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the
input tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics import schemas
from playmetrics.functions import parsing
from playmetrics.operators import enrich, kpis
from playmetrics.operators.joins import sized_broadcast
from playmetrics.plans.common import (
    ENRICHED_PLAYS_CTES,
    accepted,
    enriched,
    inputs,
    kpi_rows,
    landed_streams,
    sql_decimal,
    sql_duration_ms,
    sql_listen_time,
    sql_user_id,
    with_ctes,
)
from playmetrics.session import run_folder
from playmetrics.sinks.parquet import read_day, read_enriched, write_enriched


def enriched_plays(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Clean plays of all accepted files with listener and song attributes.

    The rows are stored as Parquet with one folder per listen_date below the
    session's checkpoint folder, and the stored table is returned.
    """
    t = inputs(spark, root)
    path = run_folder(spark, "enriched_plays")
    write_enriched(enriched(t, run_date, ["listen_date"]), path)
    return read_enriched(spark, path)


ENRICHED_PLAYS_COLUMNS_SQL = ", ".join(schemas.ENRICHED_COLUMNS)
ENRICHED_PLAYS_SQL = with_ctes(
    ENRICHED_PLAYS_CTES, f"SELECT {ENRICHED_PLAYS_COLUMNS_SQL} FROM enriched")


def enriched_plays_inner(spark: SparkSession, root: str) -> DataFrame:
    """Plays of all landed stream files matching a known listener and song; no-time rows stay."""
    t = inputs(spark, root)
    parsed = enrich.parse_plays(enrich.plays_of_files(t.plays, landed_streams(t)))
    return enrich.enrich_inner(parsed, t.listeners, t.tracks)


INNER_PLAYS_CTES = f"""
landed AS (
  SELECT m.path FROM file_manifest m JOIN landing_files l ON l.path = m.path
  WHERE m.kind = 'streams' AND l.size_bytes > 0
), inner_plays AS (
  SELECT p.track_id, {sql_user_id('p.user_id')} AS user_id,
         {sql_listen_time('p.listen_time')} AS listen_time
  FROM plays p WHERE p.source_file IN (SELECT path FROM landed)
), joined AS (
  SELECT i.track_id, i.user_id, i.listen_time, u.user_name, u.user_age, u.user_country,
         u.created_at, t.id, t.artists, t.album_name, t.track_name, t.popularity,
         t.duration_ms, t.explicit, t.danceability, t.energy, t.key, t.loudness, t.mode,
         t.speechiness, t.acousticness, t.instrumentalness, t.liveness, t.valence, t.tempo,
         t.time_signature, t.track_genre
  FROM inner_plays i
  JOIN listeners u ON u.user_id = i.user_id
  JOIN tracks t ON t.track_id = i.track_id
)"""
ENRICHED_PLAYS_INNER_SQL = with_ctes(INNER_PLAYS_CTES, "SELECT * FROM joined")


def notebook_combined_plays(spark: SparkSession, root: str) -> DataFrame:
    """The exploration notebook's wide table: inner-joined plays, sign-up date, nullable seconds."""
    return enrich.notebook_columns(enriched_plays_inner(spark, root))


NOTEBOOK_COMBINED_PLAYS_SQL = with_ctes(INNER_PLAYS_CTES, f"""
SELECT *, CAST(created_at AS DATE) AS processing_date,
       {sql_decimal('duration_ms')} / 1000.0 AS duration_seconds
FROM joined""")


def genre_listen_count(spark: SparkSession, root: str) -> DataFrame:
    """Plays per day and genre with each genre's rank within its day."""
    return kpis.genre_listen_count(kpis.genre_kpis(kpi_rows(inputs(spark, root))))


# Per-(date, genre) KPIs in DuckDB: user totals first, then the genre level.
GENRE_KPIS_CTES = ENRICHED_PLAYS_CTES + """,
user_totals AS (
  SELECT listen_date AS date, track_genre, user_id, count(*) AS plays, sum(ms) AS user_ms
  FROM enriched GROUP BY ALL
), genre_kpis AS (
  SELECT date, track_genre, CAST(sum(plays) AS BIGINT) AS listen_count,
         count(user_id) AS unique_listeners,
         sum(user_ms) / 1000.0 AS total_listening_seconds,
         avg(user_ms) / 1000.0 AS avg_listening_time_per_user,
         CAST(row_number() OVER (PARTITION BY date
              ORDER BY sum(plays) DESC, track_genre ASC NULLS LAST) AS INTEGER) AS rank
  FROM user_totals GROUP BY date, track_genre
)"""
GENRE_LISTEN_COUNT_SQL = with_ctes(
    GENRE_KPIS_CTES, "SELECT date, track_genre, listen_count, rank FROM genre_kpis")


def unique_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct listeners per day and genre."""
    return kpis.unique_listeners(kpis.genre_kpis(kpi_rows(inputs(spark, root))))


UNIQUE_LISTENERS_SQL = with_ctes(GENRE_KPIS_CTES, """
SELECT date, track_genre, unique_listeners, 'unique_listeners' AS metric_type FROM genre_kpis""")


def total_listening_time(spark: SparkSession, root: str) -> DataFrame:
    """Total seconds of full track length played per day and genre."""
    return kpis.total_listening_time(kpis.genre_kpis(kpi_rows(inputs(spark, root))))


TOTAL_LISTENING_TIME_SQL = with_ctes(GENRE_KPIS_CTES, """
SELECT date, track_genre, total_listening_seconds, 'total_listening_time' AS metric_type
FROM genre_kpis""")


def user_listening_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each listener spent per day and genre, the base of the per-user mean."""
    return kpis.user_listening_time(kpi_rows(inputs(spark, root)))


USER_LISTENING_TIME_SQL = with_ctes(GENRE_KPIS_CTES, """
SELECT date, track_genre, user_id, user_ms / 1000.0 AS user_listening_time FROM user_totals""")


def avg_listening_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-listener listening seconds per day and genre."""
    return kpis.avg_listening_time(kpis.genre_kpis(kpi_rows(inputs(spark, root))))


AVG_LISTENING_TIME_SQL = with_ctes(GENRE_KPIS_CTES, """
SELECT date, track_genre, avg_listening_time_per_user, 'avg_listening_time' AS metric_type
FROM genre_kpis""")


def top_genres(spark: SparkSession, root: str) -> DataFrame:
    """The five most played genres of each day."""
    return kpis.top_genres(kpis.genre_kpis(kpi_rows(inputs(spark, root))))


TOP_GENRES_SQL = with_ctes(GENRE_KPIS_CTES, """
SELECT date, track_genre, listen_count, rank, 'top_genres' AS metric_type
FROM genre_kpis WHERE rank <= 5""")


SONG_COUNTS_CTES = ENRICHED_PLAYS_CTES + """,
song_counts AS (
  SELECT listen_date AS date, track_genre, track_id, track_name,
         count(*) AS song_listen_count,
         CAST(row_number() OVER (PARTITION BY listen_date, track_genre
              ORDER BY count(*) DESC, track_id ASC, track_name ASC NULLS LAST) AS INTEGER)
           AS song_rank
  FROM enriched GROUP BY listen_date, track_genre, track_id, track_name
)"""


def song_listen_count(spark: SparkSession, root: str) -> DataFrame:
    """Plays per song within each day and genre, ranked within the day and genre."""
    return kpis.song_listen_count(kpi_rows(inputs(spark, root)))


SONG_LISTEN_COUNT_SQL = with_ctes(SONG_COUNTS_CTES, "SELECT * FROM song_counts")


def top_songs(spark: SparkSession, root: str) -> DataFrame:
    """The three most played songs of each genre on each day."""
    return kpis.top_songs(kpi_rows(inputs(spark, root)))


TOP_SONGS_SQL = with_ctes(SONG_COUNTS_CTES, """
SELECT *, 'top_songs' AS metric_type FROM song_counts WHERE song_rank <= 3""")


def parse_listen_time(spark: SparkSession, root: str) -> DataFrame:
    """Every play row's time text beside the timestamp read from it (NULL when unreadable)."""
    t = inputs(spark, root)
    return t.plays.select("source_file", F.col("listen_time").alias("listen_time_text"),
                          parsing.parse_listen_time("listen_time").alias("listen_time"))


PARSE_LISTEN_TIME_SQL = f"""
SELECT source_file, listen_time AS listen_time_text,
       {sql_listen_time('listen_time')} AS listen_time
FROM plays"""


def track_duration_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Track length in seconds for every catalog row under the job's and the notebook's rule."""
    t = inputs(spark, root)
    return t.tracks.select("id", "track_id", "duration_ms",
                           parsing.duration_seconds("duration_ms").alias("duration_seconds"),
                           parsing.duration_seconds_nullable("duration_ms")
                           .alias("duration_seconds_nullable"))


TRACK_DURATION_SECONDS_SQL = f"""
SELECT id, track_id, duration_ms, {sql_duration_ms('duration_ms')} / 1000.0 AS duration_seconds,
       {sql_decimal('duration_ms')} / 1000.0 AS duration_seconds_nullable
FROM tracks"""


def union_accepted_batches(spark: SparkSession, root: str) -> DataFrame:
    """All play rows of the accepted files as one table, unparsed, with each row's batch."""
    t = inputs(spark, root)
    files = sized_broadcast(accepted(t).withColumnRenamed("path", "source_file"))
    return t.plays.join(files, "source_file", "inner").select(
        "batch_no", "source_file", "user_id", "track_id", "listen_time")


UNION_ACCEPTED_BATCHES_SQL = with_ctes(ENRICHED_PLAYS_CTES, """
SELECT a.batch_no, p.source_file, p.user_id, p.track_id, p.listen_time
FROM plays p JOIN accepted a ON a.path = p.source_file""")


PREVIEW_COLUMNS = ["listen_time", "user_id", "track_id", "id", "track_name", "track_genre",
                   "user_country", "source_file"]


def preview_enriched(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` enriched plays in a fixed order, for a quick look at the joined data.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and one small
    final merge, never a full sort of the enriched rows.
    """
    rows = enriched(inputs(spark, root)).select(*PREVIEW_COLUMNS)
    return rows.orderBy(*[F.asc_nulls_last(c) for c in PREVIEW_COLUMNS]).limit(n)


PREVIEW_ENRICHED_SQL = with_ctes(ENRICHED_PLAYS_CTES, """
SELECT listen_time, user_id, track_id, id, track_name, track_genre, user_country, source_file
FROM enriched
ORDER BY listen_time ASC NULLS LAST, user_id ASC NULLS LAST, track_id ASC NULLS LAST,
         id ASC NULLS LAST, track_name ASC NULLS LAST, track_genre ASC NULLS LAST,
         user_country ASC NULLS LAST, source_file ASC NULLS LAST
LIMIT 20""")


DAY_PARTITION_COLUMNS = ["track_id", "user_id", "listen_time", "track_genre", "track_name",
                         "duration_seconds", "listen_date", "source_file"]


def day_partition_read(spark: SparkSession, root: str, day: str = "2024-06-15") -> DataFrame:
    """Store enriched plays by day, then read back only the stored folder of ``day``."""
    t = inputs(spark, root)
    path = run_folder(spark, "enriched_plays")
    write_enriched(enriched(t, together=["listen_date"]), path)
    return read_day(spark, path, day).select(*DAY_PARTITION_COLUMNS)


DAY_PARTITION_READ_SQL = with_ctes(ENRICHED_PLAYS_CTES, """
SELECT track_id, user_id, listen_time, track_genre, track_name, duration_seconds, listen_date,
       source_file
FROM enriched WHERE listen_date = DATE '2024-06-15'""")
