"""Input checks and data-quality reports.

Each function takes ``(spark, root)`` and returns a DataFrame; the ``*_SQL``
constants state the same results in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics import schemas
from playmetrics.operators import files, quality
from playmetrics.plans.common import (
    ACCEPTED_FILES_CTE,
    CLEAN_PLAYS_CTES,
    accepted,
    clean,
    inputs,
    landed_streams,
    sql_listen_time,
    sql_user_id,
    with_ctes,
)


def manifest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every expected input file that has not landed or landed empty."""
    t = inputs(spark, root)
    return files.manifest_audit(t.file_manifest, t.landing_files)


MANIFEST_AUDIT_SQL = """
SELECT m.path, m.kind, CASE WHEN l.path IS NULL THEN 'missing' ELSE 'empty' END AS problem
FROM file_manifest m LEFT JOIN landing_files l ON l.path = m.path
WHERE l.path IS NULL OR l.size_bytes = 0"""


def header_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each required column name missing from the header of each landed, non-empty expected file."""
    t = inputs(spark, root)
    return files.header_audit(t.file_manifest, t.landing_files)


HEADER_AUDIT_SQL = """
SELECT DISTINCT m.path, m.kind, r.column_name
FROM file_manifest m JOIN landing_files l ON l.path = m.path,
     unnest(m.required_columns) AS r(column_name)
WHERE l.size_bytes > 0
  AND NOT list_contains(coalesce(string_split(l.header_line, ','), []), r.column_name)"""


def batch_gate(spark: SparkSession, root: str) -> DataFrame:
    """Which landed stream files the daily job processes, and what the others lack."""
    t = inputs(spark, root)
    return files.batch_gate(t.file_manifest, t.landing_files)


BATCH_GATE_SQL = """
WITH checked AS (
  SELECT m.path, CAST(m.batch_no AS INTEGER) AS batch_no,
         list_filter(['user_id', 'track_id', 'listen_time'],
                     lambda x: NOT list_contains(coalesce(string_split(l.header_line, ','), []), x))
           AS missing_columns
  FROM file_manifest m JOIN landing_files l ON l.path = m.path
  WHERE m.kind = 'streams' AND l.size_bytes > 0
)
SELECT path, batch_no, len(missing_columns) = 0 AS accepted, missing_columns FROM checked"""


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted stream file: rows, and rows whose user, track or time is missing or unreadable."""
    t = inputs(spark, root)
    return quality.null_profile(t.plays, accepted(t))


NULL_PROFILE_SQL = with_ctes(ACCEPTED_FILES_CTE, f"""
SELECT a.path AS source_file, count(p.source_file) AS row_count,
       count(p.source_file) - count({sql_user_id('p.user_id')}) AS null_user_id,
       count(p.source_file) - count(p.track_id) AS null_track_id,
       count(p.source_file) - count({sql_listen_time('p.listen_time')}) AS null_listen_time
FROM accepted a LEFT JOIN plays p ON p.source_file = a.path
GROUP BY a.path""")


def input_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the two dimensions and of every landed, non-empty expected stream file."""
    t = inputs(spark, root)
    return quality.row_counts(t.listeners, t.tracks, t.plays, landed_streams(t))


INPUT_ROW_COUNTS_SQL = """
SELECT 'listeners' AS source, count(*) AS row_count FROM listeners
UNION ALL SELECT 'tracks', count(*) FROM tracks
UNION ALL
SELECT m.path, count(p.source_file)
FROM file_manifest m JOIN landing_files l ON l.path = m.path
LEFT JOIN plays p ON p.source_file = m.path
WHERE m.kind = 'streams' AND l.size_bytes > 0
GROUP BY m.path"""


def dimension_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension column: missing values and text values that do not read as their type."""
    t = inputs(spark, root)
    return quality.dimension_quality(t.listeners, "listeners").unionByName(
        quality.dimension_quality(t.tracks, "tracks",
                                  numeric_text=schemas.NUMERIC_TEXT_TRACK_COLUMNS,
                                  boolean_text=schemas.BOOLEAN_TEXT_TRACK_COLUMNS))


def _dimension_quality_sql() -> str:
    decimal = r"' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *'"
    parts = []
    for table, schema in (("listeners", schemas.LISTENERS), ("tracks", schemas.TRACKS)):
        for f in schema.fields:
            c = f'"{f.name}"'
            if table == "tracks" and f.name in schemas.NUMERIC_TEXT_TRACK_COLUMNS:
                invalid = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, {decimal}))"
            elif table == "tracks" and f.name in schemas.BOOLEAN_TEXT_TRACK_COLUMNS:
                invalid = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ('True', 'False'))"
            else:
                invalid = "CAST(0 AS BIGINT)"
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) - count({c}) AS null_count, {invalid} AS invalid_count "
                         f"FROM {table}")
    return "\nUNION ALL ".join(parts)


DIMENSION_QUALITY_REPORT_SQL = _dimension_quality_sql()


def duplicate_play_report(spark: SparkSession, root: str) -> DataFrame:
    """Play rows delivered more than once, within a file or across files."""
    return quality.duplicate_plays(inputs(spark, root).plays)


DUPLICATE_PLAY_REPORT_SQL = """
SELECT user_id, track_id, listen_time, count(*) AS occurrences,
       count(DISTINCT source_file) AS file_count
FROM plays GROUP BY user_id, track_id, listen_time HAVING count(*) > 1"""


def duplicate_listener_rows(spark: SparkSession, root: str) -> DataFrame:
    """Listener ids on more than one dimension row, which multiply their plays when joined."""
    return quality.duplicate_listeners(inputs(spark, root).listeners)


DUPLICATE_LISTENER_ROWS_SQL = """
WITH whole AS (
  SELECT user_id, count(*) AS n FROM listeners
  GROUP BY user_id, user_name, user_age, user_country, created_at
)
SELECT user_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM whole GROUP BY user_id HAVING sum(n) > 1"""


def multi_genre_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Catalog track ids listed under more than one genre."""
    return quality.multi_genre_tracks(inputs(spark, root).tracks)


MULTI_GENRE_TRACKS_SQL = """
SELECT track_id, CAST(count(DISTINCT track_genre) AS INTEGER) AS genre_count,
       list_sort(list_distinct(list(track_genre) FILTER (WHERE track_genre IS NOT NULL)))
         AS genres,
       count(*) AS row_count
FROM tracks WHERE track_id IS NOT NULL
GROUP BY track_id HAVING count(DISTINCT track_genre) >= 2"""


def orphan_play_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean plays per day whose listener or track is unknown to the dimensions."""
    t = inputs(spark, root)
    return quality.orphan_plays(clean(t), t.listeners, t.tracks)


ORPHAN_PLAY_REPORT_SQL = with_ctes(CLEAN_PLAYS_CTES, """
, orphans AS (
  SELECT CAST(listen_time AS DATE) AS listen_date, 'unknown_user' AS kind,
         CAST(user_id AS VARCHAR) AS id
  FROM clean WHERE user_id NOT IN (SELECT user_id FROM listeners WHERE user_id IS NOT NULL)
  UNION ALL
  SELECT CAST(listen_time AS DATE), 'unknown_track', track_id
  FROM clean WHERE track_id NOT IN (SELECT track_id FROM tracks WHERE track_id IS NOT NULL)
)
SELECT listen_date, kind, count(*) AS plays, count(DISTINCT id) AS distinct_ids
FROM orphans GROUP BY listen_date, kind""")


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per stream file: plays that arrived more than a day after they happened, largest delay."""
    t = inputs(spark, root)
    return quality.late_arrivals(t.plays, t.landing_files)


LATE_ARRIVAL_REPORT_SQL = f"""
WITH timed AS (
  SELECT p.source_file, {sql_listen_time('p.listen_time')} AS lt,
         CAST(l.modified_at AS TIMESTAMP) AS arrival
  FROM plays p JOIN landing_files l ON l.path = p.source_file
)
SELECT source_file, count(lt) AS timed_rows,
       count(*) FILTER (WHERE epoch_us(arrival) - epoch_us(lt) > 86400000000) AS late_rows,
       count(*) FILTER (WHERE lt > arrival) AS future_rows,
       max(epoch_us(arrival) - epoch_us(lt)) / 3600000000.0 AS max_lag_hours
FROM timed GROUP BY source_file"""

