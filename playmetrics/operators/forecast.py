"""Forecasting the next days of plays per genre from the daily history.

Model per genre: a least-squares linear trend over the day number, times a
day-of-week factor (the mean plays on that weekday over the mean plays of
the genre). Days a genre had no plays count as zero. Everything is a grouped
aggregate over the per-(date, genre) counts, which hold one row per day and
genre however many plays there are, so the fit stays small at any volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 7


def daily_series(genre_counts: DataFrame) -> DataFrame:
    """Plays per (genre, date) over the full calendar of the history, zeros filled in."""
    bounds = genre_counts.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds.lo is None:
        return genre_counts.select("track_genre", "date",
                                   F.col("listen_count").cast("double").alias("plays"))
    genres = genre_counts.select("track_genre").distinct()
    calendar = genres.select("track_genre", F.explode(F.sequence(
        F.lit(bounds.lo), F.lit(bounds.hi))).alias("date"))
    counts = genre_counts.select(F.col("track_genre").alias("g"), F.col("date").alias("d"),
                                 "listen_count")
    cond = calendar["track_genre"].eqNullSafe(counts["g"]) & (calendar["date"] == counts["d"])
    return (calendar.join(counts, cond, "left")
            .select("track_genre", "date",
                    F.coalesce(F.col("listen_count"), F.lit(0)).cast("double").alias("plays")))


def forecast_plays(genre_counts: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The next ``horizon`` days of plays per genre after the last day of the history.

    Classical decomposition: a weekday factor is the mean ratio of plays to
    the centred seven-day moving average on that weekday (factors scaled to
    average 1); the trend is a least-squares line through the plays divided
    by their weekday factor; the forecast is trend times factor. A pure trend
    or a pure weekly pattern is continued exactly.

    The per-(date, genre) counts (one row per day and genre) are saved to the
    checkpoint folder first, since every step of the fit reads them.
    """
    series = daily_series(genre_counts.checkpoint()).checkpoint()
    first_day = series.agg(F.min("date")).first()[0]
    if first_day is None:
        return series.select(F.col("date").alias("forecast_date"), "track_genre",
                             F.col("plays").alias("forecast_plays"))
    day_no = F.datediff("date", F.lit(first_day)).cast("double")
    around = Window.partitionBy("track_genre").orderBy("date").rowsBetween(-3, 3)
    smoothed = series.select("track_genre", "date", "plays",
                             F.avg("plays").over(around).alias("ma"),
                             F.count(F.lit(1)).over(around).alias("width"))
    raw = (smoothed.where((F.col("width") == 7) & (F.col("ma") > 0))
           .groupBy("track_genre", F.dayofweek("date").alias("dow"))
           .agg(F.avg(F.col("plays") / F.col("ma")).alias("raw_factor")))
    per_genre = Window.partitionBy("track_genre")
    factors = raw.select(F.col("track_genre").alias("f_genre"), "dow",
                         (F.col("raw_factor") * F.count(F.lit(1)).over(per_genre)
                          / F.sum("raw_factor").over(per_genre)).alias("factor"))

    def with_factor(df: DataFrame) -> DataFrame:
        cond = df["track_genre"].eqNullSafe(F.col("f_genre")) & (
            F.dayofweek(df["date"]) == F.col("dow"))
        return df.join(factors, cond, "left").drop("f_genre", "dow")

    usable = F.col("factor").isNotNull() & (F.col("factor") > 0)
    level = F.when(usable, F.col("plays") / F.col("factor")).otherwise(F.col("plays"))
    fit = (with_factor(series).groupBy("track_genre")
           .agg(F.coalesce(F.regr_slope(level, day_no), F.lit(0.0)).alias("slope"),
                F.coalesce(F.regr_intercept(level, day_no), F.avg(level)).alias("intercept"),
                F.max("date").alias("last")))
    future = fit.select("track_genre", "slope", "intercept",
                        F.explode(F.sequence(F.date_add("last", 1),
                                             F.date_add("last", horizon))).alias("date"))
    trend = F.col("intercept") + F.col("slope") * day_no
    value = trend * F.when(usable, F.col("factor")).otherwise(F.lit(1.0))
    return with_factor(future).select(F.col("date").alias("forecast_date"), "track_genre",
                                      F.greatest(value, F.lit(0.0)).alias("forecast_plays"))
