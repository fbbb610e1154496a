"""The single steps the loads are built from, each applied to a whole delivered table.

These expose each step on its own (type coercion, the play filter, the renaming
projection, key lists, time conversions, calendar parts, the assignment cast) so it can
be checked and reused apart from the builders that combine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar import schemas
from tunestar.functions import (
    epoch_ms_to_seconds,
    epoch_ms_to_start_time,
    round_half_away,
    user_id_int,
    weekday_sunday_zero,
)
from tunestar.operators import not_in, plays_of


def coerce_to_schema(events: DataFrame) -> DataFrame:
    """Delivered events converted to the staging_events types.

    Text ids become INT ('' is NULL, anything else non-numeric fails the query), lengths
    are rounded half away from zero to DECIMAL(18,0) and the event time is kept as text. Text
    over 256 bytes and a gender of more than one character fail the query too.
    """
    converted = {
        "userId": user_id_int("userId"),
        "length": round_half_away("length"),
        "ts": F.col("ts").cast("string"),
    }

    def fitting(name: str, value: Column) -> Column:
        too_wide = F.octet_length(value) > schemas.TEXT_LIMIT_BYTES
        if name == "gender":
            too_wide = F.char_length(value) > 1
        return F.when(too_wide, F.raise_error(F.lit(f"value too wide for column {name}"))).otherwise(value)

    columns = []
    for f in schemas.STAGING_EVENTS.fields:
        value = converted.get(f.name, F.col(f.name)).cast(f.dataType)
        columns.append((fitting(f.name, value) if isinstance(f.dataType, T.StringType) else value).alias(f.name))
    return events.select(*columns)


COERCE_TO_SCHEMA_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, CAST(length AS DECIMAL(18,0)) AS length, level,
       location, method, page, registration, sessionId, song, status, CAST(ts AS VARCHAR) AS ts, userAgent,
       CAST(NULLIF(userId, '') AS INTEGER) AS userId
FROM listen_events
"""


def filter_plays(events: DataFrame) -> DataFrame:
    """Events whose page is exactly 'NextSong'."""
    return plays_of(events)


FILTER_PLAYS_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"


def project_rename(events: DataFrame) -> DataFrame:
    """Play columns under their warehouse names, before any deduplication."""
    return plays_of(events).select(
        epoch_ms_to_start_time("ts").alias("start_time"),
        user_id_int("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


PROJECT_RENAME_SQL = """
SELECT date_trunc('second', make_timestamp(ts * 1000)) AS start_time, CAST(NULLIF(userId, '') AS INTEGER) AS user_id,
       firstName AS first_name, lastName AS last_name, gender, level, sessionId AS session_id, location,
       userAgent AS user_agent
FROM listen_events WHERE page = 'NextSong'
"""


def reuse_derived_column(events: DataFrame) -> DataFrame:
    """A derived column (the event second) reused by later expressions and a filter."""
    timed = events.withColumn("start_time", epoch_ms_to_start_time("ts"))
    return timed.where(F.hour("start_time") >= 18).select(
        "start_time", F.hour("start_time").alias("hour"), weekday_sunday_zero("start_time").alias("weekday")
    )


REUSE_DERIVED_COLUMN_SQL = """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT date_trunc('second', make_timestamp(ts * 1000)) AS start_time FROM listen_events)
WHERE hour(start_time) >= 18
"""


def distinct_rows(songs: DataFrame) -> DataFrame:
    """Whole-row distinct catalogue records, NULLs equal."""
    return songs.distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM song_catalog"


def distinct_keys(users: DataFrame) -> DataFrame:
    """The keys already present in the users table."""
    return users.select("user_id").distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT user_id FROM known_users"


def new_keys_only(songs: DataFrame, known_songs: DataFrame) -> DataFrame:
    """Catalogue song ids that pass ``song_id NOT IN (known song ids)``."""
    return not_in(songs.select("song_id").distinct(), known_songs, "song_id")


NEW_KEYS_ONLY_SQL = """
SELECT DISTINCT song_id FROM song_catalog WHERE song_id NOT IN (SELECT song_id FROM known_songs)
"""


def epoch_parts(events: DataFrame) -> DataFrame:
    """Event time as delivered text, as epoch milliseconds, whole seconds and UTC second."""
    text = F.col("ts").cast("string")
    return events.select(
        text.alias("ts"),
        text.cast("bigint").alias("epoch_ms"),
        epoch_ms_to_seconds(text).alias("epoch_seconds"),
        epoch_ms_to_start_time(text).alias("start_time"),
    )


def parse_epoch_ms(events: DataFrame) -> DataFrame:
    return epoch_parts(events).select("ts", "epoch_ms")


def ms_to_seconds(events: DataFrame) -> DataFrame:
    return epoch_parts(events).select("ts", "epoch_seconds")


def epoch_to_timestamp(events: DataFrame) -> DataFrame:
    return epoch_parts(events).select("ts", "start_time")


PARSE_EPOCH_MS_SQL = "SELECT CAST(ts AS VARCHAR) AS ts, ts AS epoch_ms FROM listen_events"
MS_TO_SECONDS_SQL = "SELECT CAST(ts AS VARCHAR) AS ts, CAST(floor(ts / 1000) AS BIGINT) AS epoch_seconds FROM listen_events"
EPOCH_TO_TIMESTAMP_SQL = (
    "SELECT CAST(ts AS VARCHAR) AS ts, date_trunc('second', make_timestamp(ts * 1000)) AS start_time FROM listen_events"
)

# Calendar part name -> Spark expression over the UTC event second.
CALENDAR = {
    "hour": F.hour,
    "day": F.dayofmonth,
    "week": F.weekofyear,
    "month": F.month,
    "year": F.year,
    "weekday": weekday_sunday_zero,
}


def calendar_part(events: DataFrame, part: str) -> DataFrame:
    """One calendar part of every event's UTC second."""
    start = epoch_ms_to_start_time("ts")
    return events.select(start.alias("start_time"), CALENDAR[part](start).cast("int").alias(part))


def calendar_sql(part: str) -> str:
    duck = {"hour": "hour", "day": "day", "week": "week", "month": "month", "year": "year", "weekday": "dayofweek"}[part]
    return (
        f"SELECT start_time, CAST({duck}(start_time) AS INTEGER) AS {part} FROM "
        "(SELECT date_trunc('second', make_timestamp(ts * 1000)) AS start_time FROM listen_events)"
    )


EXTRACT_HOUR_SQL = calendar_sql("hour")
EXTRACT_DAY_SQL = calendar_sql("day")
EXTRACT_WEEK_SQL = calendar_sql("week")
EXTRACT_MONTH_SQL = calendar_sql("month")
EXTRACT_YEAR_SQL = calendar_sql("year")
EXTRACT_WEEKDAY_SQL = calendar_sql("weekday")


def assignment_cast(songs: DataFrame) -> DataFrame:
    """Catalogue durations as stored: rounded half away from zero, then held as INT."""
    return songs.select("song_id", "duration", round_half_away("duration").cast("int").alias("duration_seconds"))


ASSIGNMENT_CAST_SQL = """
SELECT song_id, duration, CAST(CAST(duration AS DECIMAL(18,0)) AS INTEGER) AS duration_seconds FROM song_catalog
"""
