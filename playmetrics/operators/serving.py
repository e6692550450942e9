"""Publishing KPI tables as keyed serving items.

The serving store holds one item per ``(table_name, item_key)``; columns a
table does not use are NULL. Loading is an upsert: a new item replaces the
whole stored item with the same key and every other stored item stays.
Items whose key is NULL (the NULL genre) cannot be stored and go to a
rejects output instead.

Loads are declarative: several ordered loads collapse to "the last load of a
key wins", which one keyed shuffle computes, instead of a driver-side loop
over loads. The new store is written as a new version, never over the
version being read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics import schemas
from playmetrics.functions.keys import date_rank_key, genre_date_key, genre_date_song_key

ITEM_KEY = ["table_name", "item_key"]
VALUE_COLUMNS = ["listen_count", "rank", "unique_listeners", "total_listening_seconds",
                 "avg_listening_time_per_user", "track_id", "track_name", "song_listen_count",
                 "song_rank", "track_genre"]
DOUBLE_VALUE_COLUMNS = {"total_listening_seconds", "avg_listening_time_per_user"}

# Key expression of each KPI table.
ITEM_KEYS = {
    "genre_listen_count": genre_date_key,
    "unique_listeners": genre_date_key,
    "total_listening_time": genre_date_key,
    "avg_listening_time": genre_date_key,
    "top_songs": genre_date_song_key,
    "top_genres": date_rank_key,
}


def load_time_column(loaded_at: dt.datetime | str | None) -> Column:
    """The load time: fixed when given (repeatable loads), else now."""
    if loaded_at is None:
        return F.current_timestamp()
    return F.lit(str(loaded_at)).cast("timestamp")


def to_items(table_name: str, kpi: DataFrame, loaded_at: Column,
             by: Sequence[str] = ()) -> DataFrame:
    """One KPI table as serving items with its key; unused item columns are NULL."""
    keyed = kpi.select(F.lit(table_name).alias("table_name"),
                       ITEM_KEYS[table_name]().alias("item_key"), *kpi.columns)
    columns = []
    for f in schemas.SERVED_ITEMS.fields:
        if f.name in ("table_name", "item_key"):
            columns.append(F.col(f.name))
        elif f.name == "loaded_at":
            columns.append(loaded_at.alias("loaded_at"))
        elif f.name in kpi.columns:
            columns.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            columns.append(F.lit(None).cast(f.dataType).alias(f.name))
    return keyed.select(*[F.col(c) for c in by], *columns)


def keyed_items(tables: Mapping[str, DataFrame], loaded_at: Column,
                by: Sequence[str] = ()) -> DataFrame:
    """All KPI tables as one frame of serving items (NULL keys included)."""
    frames = [to_items(name, df, loaded_at, by) for name, df in tables.items()]
    items = frames[0]
    for frame in frames[1:]:
        items = items.unionByName(frame)
    return items


def rejects(items: DataFrame) -> DataFrame:
    """Items that cannot be served because their key is NULL."""
    rank = (F.when(F.col("table_name") == "top_songs", F.col("song_rank"))
            .when(F.col("table_name") == "genre_listen_count", F.col("rank")))
    return (items.where(F.col("item_key").isNull())
            .select("table_name", "date",
                    F.when(F.col("table_name") == "top_songs", F.col("track_id"))
                    .alias("track_id"),
                    rank.cast("int").alias("item_rank")))


def servable(items: DataFrame) -> DataFrame:
    """Items with a key."""
    return items.where(F.col("item_key").isNotNull())


def one_per_key(items: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Keep one item per key: the first by ``order`` (a tiny per-key group)."""
    w = Window.partitionBy(*ITEM_KEY).orderBy(*order)
    return (items.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))


def within_load_order() -> list[Column]:
    """Among equal keys in one load the best (lowest) song rank wins; then a stable order."""
    return [F.asc_nulls_last("song_rank"), F.asc_nulls_last("track_name"),
            F.asc_nulls_last("track_genre")]


def stored_items(store: DataFrame) -> DataFrame:
    """The store with one row per key (stored copies of a key are identical)."""
    return store.select(*[f.name for f in schemas.SERVED_ITEMS.fields]).dropDuplicates(ITEM_KEY)


def upsert(store: DataFrame, items: DataFrame) -> DataFrame:
    """Put ``items`` by key: each replaces the whole stored item, other items stay."""
    new = one_per_key(servable(items), within_load_order()).select(
        *[f.name for f in schemas.SERVED_ITEMS.fields])
    kept = stored_items(store).join(new.select(*ITEM_KEY), ITEM_KEY, "left_anti")
    return kept.unionByName(new)


def replace_days_upsert(store: DataFrame, items: DataFrame,
                        table_name: str = "top_songs") -> DataFrame:
    """Upsert, but first drop every stored ``table_name`` item of a day the load covers.

    A song that left a day's top three then stops being served.
    """
    new_days = (servable(items).where(F.col("table_name") == table_name)
                .select("table_name", "date").distinct())
    remaining = stored_items(store).join(new_days, ["table_name", "date"], "left_anti")
    return upsert(remaining, items)


def ordered_loads_upsert(store: DataFrame, items: DataFrame, load_order: str) -> DataFrame:
    """Apply several loads in ``load_order``: per key, the item of the latest load wins."""
    latest = one_per_key(servable(items),
                         [F.desc(load_order)] + within_load_order()).drop(load_order)
    return upsert(store, latest)


def _same(a: Column, b: Column, double: bool) -> Column:
    if not double:
        return a.eqNullSafe(b)
    close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & close)


def drift(store: DataFrame, items: DataFrame, days: DataFrame) -> DataFrame:
    """Items of ``days`` that only the store holds, only the recomputation holds, or that differ."""
    served = stored_items(store).join(days.select("date").distinct(), "date", "left_semi")
    fresh = one_per_key(servable(items), within_load_order()).join(
        days.select("date").distinct(), "date", "left_semi")
    s = served.select(*ITEM_KEY, "date", *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS],
                      F.lit(True).alias("in_served"))
    r = fresh.select(*ITEM_KEY, F.col("date").alias("r_date"),
                     *[F.col(c).alias(f"r_{c}") for c in VALUE_COLUMNS],
                     F.lit(True).alias("in_fresh"))
    both = s.join(r, ITEM_KEY, "full_outer")
    equal = F.lit(True)
    for c in VALUE_COLUMNS:
        equal = equal & _same(F.col(f"s_{c}"), F.col(f"r_{c}"), c in DOUBLE_VALUE_COLUMNS)
    status = (F.when(F.col("in_fresh").isNull(), F.lit("only_served"))
              .when(F.col("in_served").isNull(), F.lit("only_recomputed"))
              .when(~equal, F.lit("differs")))
    return (both.select(*ITEM_KEY, F.coalesce("r_date", "date").alias("date"),
                        status.alias("status"))
            .where(F.col("status").isNotNull()))
