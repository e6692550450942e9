"""Declared schemas of the inputs and column lists of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Listener dimension, in file order.
LISTENERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_age", T.IntegerType()),
    T.StructField("user_country", T.StringType()),
    T.StructField("created_at", T.DateType()),
])

# Song catalog, in file order. Most audio features arrive as text.
TRACKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("popularity", T.StringType()),
    T.StructField("duration_ms", T.StringType()),
    T.StructField("explicit", T.StringType()),
    T.StructField("danceability", T.StringType()),
    T.StructField("energy", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("loudness", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("speechiness", T.StringType()),
    T.StructField("acousticness", T.StringType()),
    T.StructField("instrumentalness", T.DoubleType()),
    T.StructField("liveness", T.StringType()),
    T.StructField("valence", T.StringType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("time_signature", T.DoubleType()),
    T.StructField("track_genre", T.StringType()),
])

# Play rows keep the text their stream files hold; source_file names the file.
PLAY_COLUMNS = ["user_id", "track_id", "listen_time"]
PLAYS = T.StructType([T.StructField(c, T.StringType()) for c in PLAY_COLUMNS]
                     + [T.StructField("source_file", T.StringType())])

# Columns a stream file's header must name for the daily job to accept it.
REQUIRED_PLAY_COLUMNS = ("user_id", "track_id", "listen_time")

# Track columns that hold numbers as text, and the one holding a boolean as text.
NUMERIC_TEXT_TRACK_COLUMNS = ("popularity", "duration_ms", "danceability", "energy", "key",
                              "loudness", "mode", "speechiness", "acousticness", "liveness",
                              "valence")
BOOLEAN_TEXT_TRACK_COLUMNS = ("explicit",)

LISTENER_ATTRIBUTES = ["user_name", "user_age", "user_country", "created_at"]
TRACK_ATTRIBUTES = [f.name for f in TRACKS.fields if f.name != "track_id"]

# Enriched plays: the play keys, listener and song attributes, then derived columns.
JOINED_COLUMNS = ["track_id", "user_id", "listen_time"] + LISTENER_ATTRIBUTES + TRACK_ATTRIBUTES
ENRICHED_COLUMNS = JOINED_COLUMNS + ["processing_date", "listen_date", "duration_seconds",
                                     "source_file"]

# Listing of the landing folders.
LANDING_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("header_line", T.StringType()),
])

# Files the job expects.
FILE_MANIFEST = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("required_columns", T.ArrayType(T.StringType())),
])

# Lines of raw CSV files; line 1 of a file is its header.
FILE_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Listeners who asked to have their data removed.
ERASURE_REQUESTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

# Consumed-files log written by incremental runs.
INGEST_LOG = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# The serving store: one row per (table_name, item_key); unused columns are NULL.
SERVED_ITEMS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("item_key", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("track_genre", T.StringType()),
    T.StructField("listen_count", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("unique_listeners", T.LongType()),
    T.StructField("total_listening_seconds", T.DoubleType()),
    T.StructField("avg_listening_time_per_user", T.DoubleType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("song_listen_count", T.LongType()),
    T.StructField("song_rank", T.IntegerType()),
    T.StructField("metric_type", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# The six KPI tables and the key each is served under.
KPI_TABLES = ("genre_listen_count", "unique_listeners", "total_listening_time",
              "avg_listening_time", "top_songs", "top_genres")

# Declared schema of each input table, by table name.
INPUT_TABLES = {
    "listeners": LISTENERS,
    "tracks": TRACKS,
    "plays": PLAYS,
    "landing_files": LANDING_FILES,
    "file_manifest": FILE_MANIFEST,
    "ingest_log": INGEST_LOG,
    "served_items": SERVED_ITEMS,
    "file_lines": FILE_LINES,
    "erasure_requests": ERASURE_REQUESTS,
}
