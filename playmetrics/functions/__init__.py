"""Scalar column expressions: text parsing and serving keys."""

from playmetrics.functions.keys import date_rank_key, genre_date_key, genre_date_song_key
from playmetrics.functions.parsing import (
    decimal_value,
    duration_ms_value,
    duration_seconds,
    duration_seconds_nullable,
    header_names,
    integer_value,
    is_decimal_text,
    parse_listen_time,
    parse_user_id,
)

__all__ = [
    "date_rank_key", "genre_date_key", "genre_date_song_key", "decimal_value",
    "duration_ms_value", "duration_seconds", "duration_seconds_nullable", "header_names",
    "integer_value", "is_decimal_text", "parse_listen_time", "parse_user_id",
]
