"""Shared building blocks of the runnable reports: inputs, accepted files, clean plays.

Every report takes ``(spark, root)``, where ``root`` is a folder of Parquet
input tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.operators import enrich, files, kpis
from playmetrics.session import configure
from playmetrics.sources.tables import TableSet


def inputs(spark: SparkSession, root: str) -> TableSet:
    """The input tables under ``root``, with the session set up for the jobs."""
    configure(spark)
    return TableSet(spark, root)


def accepted(t: TableSet) -> DataFrame:
    """Stream files the daily job accepts (listed, landed non-empty, header complete)."""
    return files.accepted_files(t.file_manifest, t.landing_files)


def landed_streams(t: TableSet) -> DataFrame:
    """Listed stream files that landed non-empty, whatever their header."""
    return files.landed_expected_files(
        t.file_manifest.where(F.col("kind") == "streams"), t.landing_files).select("path")


def clean(t: TableSet) -> DataFrame:
    """Clean plays of the accepted files: parsed, complete, each play once, repeats kept."""
    return enrich.clean_plays(t.plays, accepted(t))


def enriched(t: TableSet, run_date=None, together: Sequence[str] = ()) -> DataFrame:
    """Enriched plays of all accepted files."""
    return enrich.enrich(clean(t), t.listeners, t.tracks, run_date, together)


def kpi_rows(t: TableSet, by: Sequence[str] = ()) -> DataFrame:
    """Narrow KPI rows of all accepted files (see ``operators.kpis``)."""
    return kpis.kpi_rows_from_clean(clean(t), t.listeners, t.tracks, by)


# DuckDB SQL shared by the reports' tests: the same inputs as views named
# after the tables, the accepted files, parsed and clean plays, and enriched plays.
ACCEPTED_FILES_CTE = r"""
accepted AS (
  SELECT m.path, m.batch_no
  FROM file_manifest m JOIN landing_files l ON l.path = m.path
  WHERE m.kind = 'streams' AND l.size_bytes > 0
    AND list_contains(string_split(l.header_line, ','), 'user_id')
    AND list_contains(string_split(l.header_line, ','), 'track_id')
    AND list_contains(string_split(l.header_line, ','), 'listen_time')
)"""

PARSE_USER_ID_EXPR = r"""CASE WHEN regexp_full_match({c}, ' *[0-9]+ *')
    THEN TRY_CAST(trim({c}) AS BIGINT) END"""
PARSE_LISTEN_TIME_EXPR = r"""CASE WHEN regexp_full_match({c},
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?')
    THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"""
DECIMAL_EXPR = r"""CASE WHEN regexp_full_match({c}, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
    THEN TRY_CAST(trim({c}) AS DOUBLE) END"""
DURATION_MS_EXPR = ("CASE WHEN {c} IS NULL OR regexp_full_match({c}, ' *') THEN 0.0 ELSE "
                   + DECIMAL_EXPR + " END")


def sql_user_id(c: str) -> str:
    return PARSE_USER_ID_EXPR.format(c=c)


def sql_listen_time(c: str) -> str:
    return PARSE_LISTEN_TIME_EXPR.format(c=c)


def sql_decimal(c: str) -> str:
    return DECIMAL_EXPR.format(c=c)


def sql_duration_ms(c: str) -> str:
    return DURATION_MS_EXPR.format(c=c)


CLEAN_PLAYS_CTES = ACCEPTED_FILES_CTE + f""",
parsed AS (
  SELECT p.track_id, {sql_user_id('p.user_id')} AS user_id,
         {sql_listen_time('p.listen_time')} AS listen_time, p.source_file
  FROM plays p WHERE p.source_file IN (SELECT path FROM accepted)
), clean AS (
  SELECT * FROM parsed
  WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL
)"""

ENRICHED_PLAYS_CTES = CLEAN_PLAYS_CTES + f""",
enriched AS (
  SELECT c.track_id, c.user_id, c.listen_time, u.user_name, u.user_age, u.user_country,
         u.created_at, t.id, t.artists, t.album_name, t.track_name, t.popularity,
         t.duration_ms, t.explicit, t.danceability, t.energy, t.key, t.loudness, t.mode,
         t.speechiness, t.acousticness, t.instrumentalness, t.liveness, t.valence, t.tempo,
         t.time_signature, t.track_genre, CURRENT_DATE AS processing_date,
         CAST(c.listen_time AS DATE) AS listen_date,
         {sql_duration_ms('t.duration_ms')} / 1000.0 AS duration_seconds,
         {sql_duration_ms('t.duration_ms')} AS ms,
         c.source_file
  FROM clean c
  LEFT JOIN listeners u ON u.user_id = c.user_id
  LEFT JOIN tracks t ON t.track_id = c.track_id
)"""


def with_ctes(ctes: str, body: str) -> str:
    """A full statement: ``WITH`` + shared CTEs + the report's own query."""
    return "WITH " + ctes.strip() + "\n" + body.strip() + "\n"
