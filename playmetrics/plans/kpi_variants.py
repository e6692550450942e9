"""The genre KPIs seen another way: by country, before late plays came in, and as time really heard.

Each function takes ``(spark, root)`` and returns a DataFrame. The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the
input tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.operators import kpis
from playmetrics.operators.joins import sized_broadcast
from playmetrics.plans.common import ENRICHED_PLAYS_CTES, clean, enriched, inputs, with_ctes

LATE_AFTER_HOURS = 24


def country_kpi_tables(spark: SparkSession, root: str, country: str | None) -> dict[str, DataFrame]:
    """The six KPI tables of one listener country (None: plays without a known country)."""
    rows = enriched(inputs(spark, root)).where(F.col("user_country").eqNullSafe(F.lit(country)))
    return kpis.kpi_tables(kpis.kpi_rows_from_enriched(rows))


def genre_kpis_by_country_scope(spark: SparkSession, root: str) -> DataFrame:
    """All daily genre KPIs within every listener country, with each genre's top songs."""
    by = ["user_country"]
    rows = kpis.kpi_rows_from_enriched(enriched(inputs(spark, root)), by)
    group = [*by, "date", "track_genre"]
    songs = kpis.top_songs(rows, by=by).groupBy(*group).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("song_rank", "track_id"))),
        lambda song: song["track_id"]).alias("top_track_ids"))
    # Both sides have exactly one row per group, so a union and a grouping join them, NULLs too.
    both = kpis.genre_kpis(rows, by).unionByName(songs, allowMissingColumns=True)
    return both.groupBy(*group).agg(*[
        F.first(name, ignorenulls=True).alias(name) for name in both.columns if name not in group])


GENRE_KPIS_BY_COUNTRY_SCOPE_SQL = with_ctes(ENRICHED_PLAYS_CTES, """,
users AS (
  SELECT user_country, listen_date AS date, track_genre, user_id, count(*) AS plays, sum(ms) AS ms
  FROM enriched GROUP BY ALL
), songs AS (
  SELECT user_country, listen_date AS date, track_genre, track_id,
         row_number() OVER (PARTITION BY user_country, listen_date, track_genre
                            ORDER BY count(*) DESC, track_id, track_name NULLS LAST) AS place
  FROM enriched GROUP BY user_country, listen_date, track_genre, track_id, track_name
), top AS (
  SELECT user_country, date, track_genre, list(track_id ORDER BY place) AS top_track_ids
  FROM songs WHERE place <= 3 GROUP BY ALL
), genres AS (
  SELECT user_country, date, track_genre, CAST(sum(plays) AS BIGINT) AS listen_count,
         CAST(row_number() OVER (PARTITION BY user_country, date
              ORDER BY sum(plays) DESC, track_genre NULLS LAST) AS INTEGER) AS rank,
         count(*) AS unique_listeners, sum(ms) / 1000.0 AS total_listening_seconds,
         avg(ms) / 1000.0 AS avg_listening_time_per_user
  FROM users GROUP BY user_country, date, track_genre
)
SELECT g.*, t.top_track_ids FROM genres g JOIN top t
  ON g.user_country IS NOT DISTINCT FROM t.user_country AND g.date = t.date
 AND g.track_genre IS NOT DISTINCT FROM t.track_genre""")


def late_plays_kpi_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every genre KPI without and with the plays that landed over a day after they were heard."""
    t = inputs(spark, root)
    landed = sized_broadcast(t.landing_files.select(F.col("path").alias("source_file"), "modified_at"))
    late = F.col("modified_at") > F.col("listen_time") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    plays = clean(t).join(landed, "source_file", "left").withColumn(
        "on_time", ~F.coalesce(late, F.lit(False)))
    rows = kpis.kpi_rows_from_clean(plays, t.listeners, t.tracks, ["on_time"])
    songs = kpis.new_top_songs(rows, F.col("on_time"))
    found = kpis.genre_kpis_with_part(rows, F.col("on_time"), "on_time_")
    joined = found.join(songs.withColumnsRenamed({"date": "day", "track_genre": "genre"}), (
        F.col("date") == F.col("day")) & F.col("track_genre").eqNullSafe(F.col("genre")))
    measures = ("listen_count", "rank", "unique_listeners", "total_listening_seconds",
                "avg_listening_time_per_user")
    return joined.select("date", "track_genre", *[
        prefix + name for name in measures for prefix in ("on_time_", "")], "new_top_songs")


def _late_kpis_sql(condition: str) -> str:
    """Genre KPIs in DuckDB over the timed plays that meet a condition."""
    return f"""
  SELECT date, track_genre, CAST(sum(plays) AS BIGINT) AS listen_count,
         CAST(row_number() OVER (PARTITION BY date
              ORDER BY sum(plays) DESC, track_genre NULLS LAST) AS INTEGER) AS rank,
         count(*) AS unique_listeners, sum(ms) / 1000.0 AS seconds, avg(ms) / 1000.0 AS mean
  FROM (SELECT listen_date AS date, track_genre, user_id, count(*) AS plays, sum(ms) AS ms
        FROM timed WHERE {condition} GROUP BY ALL) GROUP BY date, track_genre"""


def _late_songs_sql(condition: str) -> str:
    """The top three songs in DuckDB over the timed plays that meet a condition."""
    return f"""
  SELECT listen_date AS date, track_genre, track_id, track_name FROM timed WHERE {condition}
  GROUP BY listen_date, track_genre, track_id, track_name QUALIFY row_number() OVER (PARTITION BY listen_date, track_genre
                       ORDER BY count(*) DESC, track_id, track_name NULLS LAST) <= 3"""


LATE_PLAYS_KPI_IMPACT_SQL = with_ctes(ENRICHED_PLAYS_CTES, f""",
timed AS (
  SELECT e.*, coalesce(l.modified_at > e.listen_time + INTERVAL 24 HOURS, false) AS late
  FROM enriched e JOIN landing_files l ON l.path = e.source_file
), final AS ({_late_kpis_sql("true")}
), early AS ({_late_kpis_sql("NOT late")}
), fresh AS (
  SELECT date, track_genre, count(*) AS n
  FROM ({_late_songs_sql("true")} EXCEPT {_late_songs_sql("NOT late")}) GROUP BY ALL
)
SELECT f.date, f.track_genre, coalesce(e.listen_count, 0) AS on_time_listen_count, f.listen_count,
       e.rank AS on_time_rank, f.rank, coalesce(e.unique_listeners, 0) AS on_time_unique_listeners,
       f.unique_listeners, e.seconds AS on_time_total_listening_seconds,
       f.seconds AS total_listening_seconds, e.mean AS on_time_avg_listening_time_per_user,
       f.mean AS avg_listening_time_per_user, CAST(coalesce(s.n, 0) AS INTEGER) AS new_top_songs
FROM final f
LEFT JOIN early e ON e.date = f.date AND e.track_genre IS NOT DISTINCT FROM f.track_genre
LEFT JOIN fresh s ON s.date = f.date AND s.track_genre IS NOT DISTINCT FROM f.track_genre
""")


def with_next_play(plays: DataFrame) -> DataFrame:
    """Add ``gap_ms``, the milliseconds until the listener's next strictly later play.

    Plays are ordered within a listener's day; only each day's first play is
    compared across days, so no task sorts the whole history of a busy account.
    """
    plays = plays.withColumn("day", F.to_date("listen_time"))
    latest_first = Window.partitionBy("user_id", "day").orderBy(F.desc("listen_time"))
    before = F.lag("listen_time").over(latest_first)
    days = plays.groupBy("user_id", "day").agg(F.min("listen_time").alias("first_play"))
    days = days.select("user_id", "day", F.lead("first_play").over(
        Window.partitionBy("user_id").orderBy("day")).alias("next_day"))
    # Plays at the same time share the one later time that the first of them sees.
    later = (plays.withColumn("later", F.when(before > F.col("listen_time"), before))
             .withColumn("later", F.last("later", ignorenulls=True).over(latest_first)))
    following = F.coalesce("later", "next_day")
    return later.join(days, ["user_id", "day"]).withColumn(
        "gap_ms", (F.unix_micros(following) - F.unix_micros("listen_time")) / 1000.0).drop(
            "day", "later", "next_day")


def heard_listening_time(spark: SparkSession, root: str) -> DataFrame:
    """Listening time per day and genre when a play ends as its listener starts the next one."""
    t = inputs(spark, root)
    rows = kpis.kpi_rows_from_clean(with_next_play(clean(t)), t.listeners, t.tracks, ["gap_ms"])
    cut_short = F.col("gap_ms") < F.col("ms")
    heard = F.when(cut_short, F.col("gap_ms")).otherwise(F.col("ms"))
    return rows.groupBy("date", "track_genre").agg(
        (F.sum(heard * F.col("weight")) / 1000.0).alias("heard_seconds"),
        (F.sum(F.col("ms") * F.col("weight")) / 1000.0).alias("total_listening_seconds"),
        F.sum(F.when(cut_short, F.col("weight")).otherwise(0)).alias("cut_short_plays"))


HEARD_LISTENING_TIME_SQL = with_ctes(ENRICHED_PLAYS_CTES, """,
times AS (
  SELECT user_id, listen_time, lead(listen_time) OVER (PARTITION BY user_id ORDER BY listen_time)
         AS following
  FROM (SELECT DISTINCT user_id, listen_time FROM enriched)
), gaps AS (
  SELECT e.listen_date, e.track_genre, e.ms,
         (epoch_us(t.following) - epoch_us(e.listen_time)) / 1000.0 AS gap_ms
  FROM enriched e JOIN times t ON t.user_id = e.user_id AND t.listen_time = e.listen_time
)
SELECT listen_date AS date, track_genre,
       sum(CASE WHEN gap_ms < ms THEN gap_ms ELSE ms END) / 1000.0 AS heard_seconds,
       sum(ms) / 1000.0 AS total_listening_seconds,
       count(*) FILTER (WHERE gap_ms < ms) AS cut_short_plays
FROM gaps GROUP BY ALL""")
