"""From raw play text to enriched plays.

Parsing never raises: unreadable ids and times become NULL and the cleaning
step drops them. Joins are by name, so each key column appears once; an
unmatched listener or track leaves its attributes NULL (left joins), and a
listener or track listed on several dimension rows multiplies the play, as
the daily job has always counted it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics import schemas
from playmetrics.functions.parsing import (
    duration_seconds,
    duration_seconds_nullable,
    parse_listen_time,
    parse_user_id,
)
from playmetrics.operators.joins import (
    broadcast_limit,
    join_dimension,
    measured_bytes,
    sized_broadcast,
)


def parse_plays(plays: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Play rows with user_id as bigint and listen_time as timestamp (NULL when unreadable).

    Further columns named in ``keep`` stay.
    """
    return plays.select(
        F.col("track_id"),
        parse_user_id("user_id").alias("user_id"),
        parse_listen_time("listen_time").alias("listen_time"),
        F.col("source_file"), *keep)


def plays_of_files(plays: DataFrame, files: DataFrame) -> DataFrame:
    """The play rows delivered by the files listed in ``files.path``."""
    listed = sized_broadcast(files.select(F.col("path").alias("source_file")))
    return plays.join(listed, "source_file", "left_semi")


def drop_incomplete(parsed: DataFrame) -> DataFrame:
    """Keep plays whose user, track and time are all known; repeats stay."""
    return parsed.dropna(subset=["user_id", "track_id", "listen_time"])


def clean_plays(plays: DataFrame, files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed, complete plays of the given files (each play once, repeats kept)."""
    return drop_incomplete(parse_plays(plays_of_files(plays, files), keep))


def run_date_column(run_date: dt.date | str | None) -> Column:
    """The run's date: a fixed date when given (repeatable runs), else today's."""
    if run_date is None:
        return F.current_date()
    return F.lit(str(run_date)).cast("date")


def enrich(clean: DataFrame, listeners: DataFrame, tracks: DataFrame,
           run_date: dt.date | str | None = None, together: Sequence[str] = ()) -> DataFrame:
    """Clean plays joined to listener and song attributes, with day, run date and seconds.

    With ``together``, rows that are equal in these columns (of ``source_file``
    and ``listen_date``) are gathered for a partitioned write. They move before
    attributes widen them, but not before a join that is itself a shuffle. Behind
    such a join with a large catalog, wide rows are gathered only by file: days
    are few enough for every task to write to each of them.
    """
    wide_join = [bool(together) and measured_bytes(dim) > broadcast_limit(dim) for dim in (listeners, tracks)]

    def gathered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("listen_date", F.to_date("listen_time")).hint("rebalance", *together)

    joined = gathered(clean) if together and not any(wide_join) else clean
    joined = join_dimension(joined, listeners, "user_id", "left")
    if wide_join == [True, False]:
        joined = gathered(joined)
    joined = join_dimension(joined, tracks, "track_id", "left")
    derived = {
        "processing_date": run_date_column(run_date),
        "listen_date": F.to_date("listen_time"),
        "duration_seconds": duration_seconds("duration_ms"),
    }
    enriched = joined.select(*schemas.JOINED_COLUMNS,
                             *[expr.alias(name) for name, expr in derived.items()],
                             "source_file")
    return enriched.hint("rebalance", *together) if wide_join[1] and "source_file" in together else enriched


def enrich_inner(parsed: DataFrame, listeners: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays matching a known listener and a known song; plays with no time stay."""
    joined = join_dimension(parsed, listeners, "user_id", "inner")
    joined = join_dimension(joined, tracks, "track_id", "inner")
    return joined.select(*schemas.JOINED_COLUMNS)


def notebook_columns(inner: DataFrame) -> DataFrame:
    """The exploration variant's two extra columns: sign-up date and nullable seconds."""
    return inner.select(*schemas.JOINED_COLUMNS,
                        F.to_date("created_at").alias("processing_date"),
                        duration_seconds_nullable("duration_ms").alias("duration_seconds"))
