"""Declared schemas of every table the library reads or writes.

Reading with a declared schema means extra file columns are ignored and missing
ones read as NULL, so old and new snapshot files can be read together.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Fields of one stream record in an API page, in the API's order.
RECORD_FIELDS = (
    ("id", StringType()),
    ("user_id", StringType()),
    ("user_login", StringType()),
    ("user_name", StringType()),
    ("game_id", StringType()),
    ("game_name", StringType()),
    ("type", StringType()),
    ("title", StringType()),
    ("viewer_count", LongType()),
    ("started_at", StringType()),
    ("language", StringType()),
    ("thumbnail_url", StringType()),
    ("tags", ArrayType(StringType())),
    ("is_mature", BooleanType()),
)
RECORD = _struct(*RECORD_FIELDS)
DECLARED_RECORD_FIELDS = tuple(name for name, _ in RECORD_FIELDS)

PAGE_BODY = _struct(
    ("data", ArrayType(RECORD)),
    ("pagination", _struct(("cursor", StringType()))),
)

RESPONSE_PAGES = _struct(
    ("fetch_id", LongType()),
    ("polled_at", TimestampType()),
    ("page_no", IntegerType()),
    ("body", StringType()),
)

# A record with what its declared fields did not take.
RESCUED_RECORDS = _struct(
    ("fetch_id", LongType()),
    ("polled_at", TimestampType()),
    ("position", IntegerType()),
    *RECORD_FIELDS,
    ("rescued_fields", ArrayType(StringType())),
    ("rescued", StringType()),
)

# A captured snapshot row: the record with id renamed, plus the poll instant.
CAPTURED = _struct(
    ("stream_id", StringType()),
    *RECORD_FIELDS[1:],
    ("timestamp", TimestampType()),
)

# A landed snapshot row as stored in the landing history, with its arrival time.
SNAPSHOTS = _struct(*[(f.name, f.dataType) for f in CAPTURED.fields], ("landed_at", TimestampType()))

BRONZE = _struct(
    ("stream_id", StringType()),
    ("user_id", StringType()),
    ("user_login", StringType()),
    ("user_name", StringType()),
    ("game_id", StringType()),
    ("game_name", StringType()),
    ("viewer_count", LongType()),
    ("started_at", StringType()),
    ("language", StringType()),
    ("timestamp", TimestampType()),
    ("is_mature", BooleanType()),
)

SILVER = _struct(
    ("stream_id", StringType()),
    ("timestamp", TimestampType()),
    ("viewer_count", LongType()),
    ("user_name", StringType()),
    ("user_id", StringType()),
    ("game_name", StringType()),
    ("game_id", StringType()),
    ("language", StringType()),
    ("started_at", TimestampType()),
)

GOLD = _struct(
    ("timestamp", TimestampType()),
    ("game_id", StringType()),
    ("game_name", StringType()),
    ("total_streamers", LongType()),
    ("total_viewer_count", LongType()),
)

SITE_TOTALS = _struct(
    ("timestamp", TimestampType()),
    ("total_viewers", LongType()),
    ("streams", LongType()),
    ("games", LongType()),
)

# One current row per broadcast.
STREAM_STATE = _struct(
    ("stream_id", StringType()),
    ("first_seen", TimestampType()),
    ("last_seen", TimestampType()),
    ("observations", LongType()),
    ("user_id", StringType()),
    ("user_name", StringType()),
    ("game_id", StringType()),
    ("game_name", StringType()),
    ("viewer_count", LongType()),
    ("started_at", TimestampType()),
)

# Display names of channels, each with the time it was used.
NAME_HISTORY = _struct(
    ("user_id", StringType()),
    ("user_name", StringType()),
    ("valid_from", TimestampType()),
    ("valid_to", TimestampType()),
    ("is_current", BooleanType()),
)

# Per day and game: rows and a mergeable sketch of the distinct channels.
CHANNEL_SKETCHES = _struct(
    ("game_id", StringType()),
    ("game_name", StringType()),
    ("observations", LongType()),
    ("empty_id", IntegerType()),
    ("channels", BinaryType()),
)

# Per day and game, and per day and streamer: totals that add up to those of longer windows.
GAME_DAYS = _struct(
    ("game_id", StringType()),
    ("game_name", StringType()),
    ("viewer_samples", LongType()),
    ("observations", LongType()),
    ("max_viewer_count", LongType()),
    ("max_streamers_count", LongType()),
)
STREAMER_DAYS = _struct(
    ("user_id", StringType()),
    ("user_name", StringType()),
    ("viewer_samples", LongType()),
    ("max_viewers", LongType()),
)

GAME_CATALOG = _struct(
    ("game_id", StringType()),
    ("name", StringType()),
    ("box_art_url", StringType()),
    ("igdb_id", StringType()),
    ("genres", ArrayType(StringType())),
    ("first_release", DateType()),
)

DASHBOARD_REQUESTS = _struct(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("session_id", StringType()),
    ("view", StringType()),
    ("timescale", StringType()),
    ("argument", StringType()),
)

PAST_VIDEOS = _struct(
    ("video_id", LongType()),
    ("user_id", StringType()),
    ("title", StringType()),
    ("language", StringType()),
    ("created_at", TimestampType()),
)

# Stored bronze, silver and gold tables carry this partition column (UTC date of
# the poll), so trailing-window reads prune whole days.
PARTITION_COLUMN = "snapshot_date"


def with_partition(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(PARTITION_COLUMN, DateType(), True)])
