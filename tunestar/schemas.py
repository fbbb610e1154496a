"""Table definitions: column types, NOT NULL columns, keys and storage layout.

One ``TableSpec`` per table drives creation, NOT NULL checks and writes, so the
schema lives in a single place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Width of the warehouse's text columns, in UTF-8 bytes.
TEXT_LIMIT_BYTES = 256

STAGING_EVENTS = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DecimalType(18, 0)),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.StringType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.IntegerType()),
    ]
)

STAGING_SONGS = T.StructType(
    [
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DecimalType(18, 0)),
        T.StructField("artist_longitude", T.DecimalType(18, 0)),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DecimalType(18, 0)),
        T.StructField("year", T.IntegerType()),
    ]
)

SONGPLAYS = T.StructType(
    [
        T.StructField("songplay_id", T.LongType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DecimalType(18, 0)),
        T.StructField("longitude", T.DecimalType(18, 0)),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]
)

SONGS = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.IntegerType()),
    ]
)

TIME = T.StructType(
    [
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
    ]
)

# The listening log as the service delivers it, one row per page event.
LISTEN_EVENTS = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("log_file", T.StringType()),
    ]
)

# Storage-only partition column of the time-keyed tables; readers drop it.
DATE_PARTITION = "start_date"


@dataclass(frozen=True)
class TableSpec:
    """Everything the warehouse needs to know about one table."""

    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    key: str | None = None
    sort_by: str | None = None
    bucket_by: str | None = None
    partition_by_date: bool = False
    guarded: bool = True  # created with IF NOT EXISTS
    columns: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "columns", tuple(f.name for f in self.schema.fields))


STAGING_EVENTS_SPEC = TableSpec("staging_events", STAGING_EVENTS, guarded=False)
STAGING_SONGS_SPEC = TableSpec("staging_songs", STAGING_SONGS, guarded=False)
SONGPLAYS_SPEC = TableSpec(
    "songplays",
    SONGPLAYS,
    not_null=("songplay_id", "start_time", "user_id", "song_id", "artist_id", "session_id"),
    key="songplay_id",
    sort_by="start_time",
    partition_by_date=True,
)
ARTISTS_SPEC = TableSpec("artists", ARTISTS, not_null=("artist_id", "name"), key="artist_id", bucket_by="artist_id")
USERS_SPEC = TableSpec(
    "users", USERS, not_null=("user_id", "first_name", "last_name", "level"), key="user_id", sort_by="user_id"
)
SONGS_SPEC = TableSpec(
    "songs", SONGS, not_null=("song_id", "title", "artist_id", "year", "duration"), key="song_id", sort_by="song_id"
)
TIME_SPEC = TableSpec(
    "time",
    TIME,
    not_null=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    key="start_time",
    sort_by="start_time",
    partition_by_date=True,
)

# Creation order: staging first and the fact last, so its references exist.
CREATE_ORDER = (STAGING_EVENTS_SPEC, STAGING_SONGS_SPEC, TIME_SPEC, USERS_SPEC, ARTISTS_SPEC, SONGS_SPEC, SONGPLAYS_SPEC)
# Drop order: the fact before the dimensions it references.
DROP_ORDER = (STAGING_EVENTS_SPEC, STAGING_SONGS_SPEC, SONGPLAYS_SPEC, USERS_SPEC, SONGS_SPEC, ARTISTS_SPEC, TIME_SPEC)
# Load order of the five warehouse tables.
LOAD_ORDER = ("artists", "songs", "time", "users", "songplays")

SPECS = {s.name: s for s in CREATE_ORDER}
