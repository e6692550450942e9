"""Serving keys of the KPI items.

``concat`` is NULL when any part is NULL, so an item of the NULL genre gets
a NULL key and is routed to the rejects output instead of the store.
``concat_ws`` would silently skip the NULL part and is deliberately not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "#"


def _day(c: str) -> Column:
    return F.date_format(F.col(c), "yyyy-MM-dd")


def genre_date_key(genre: str = "track_genre", date: str = "date") -> Column:
    """'genre#YYYY-MM-DD', for example 'pop#2024-06-25'; genre text kept as is."""
    return F.concat(F.col(genre), F.lit(KEY_SEPARATOR), _day(date))


def genre_date_song_key(genre: str = "track_genre", date: str = "date",
                        track_id: str = "track_id") -> Column:
    """'genre#YYYY-MM-DD#track_id', the key of a top-songs item."""
    return F.concat(genre_date_key(genre, date), F.lit(KEY_SEPARATOR), F.col(track_id))


def date_rank_key(date: str = "date", rank: str = "rank") -> Column:
    """'YYYY-MM-DD#rank' with the rank unpadded, the key of a top-genres item."""
    return F.concat(_day(date), F.lit(KEY_SEPARATOR), F.col(rank).cast("string"))
