"""Builders of the star schema's five tables from staged events and song records.

Each builder is a pure function from DataFrames to a DataFrame. They accept either the
typed staging tables or the delivered event log and catalogue (whose ``userId`` is text
and ``ts`` a number): the few conversions look at the input column types.

Dimension rows are whole-row distinct, so a listener seen at two levels, or an artist
credited under two names, has two rows; keys are not made unique. Dimensions are
insert-only: given the current table, only rows whose key passes SQL ``NOT IN`` against
it are produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar import schemas
from tunestar.functions import calendar_parts, epoch_ms_to_start_time, round_half_away, user_id_int
from tunestar.operators import distinct_with_ids, enforce_not_null, match_plays, not_in, plays_of, rows_not_in, subtract_rows

FACT_COLUMNS = [c for c in schemas.SONGPLAYS_SPEC.columns if c != "songplay_id"]


def user_id_of(df: DataFrame, column: str = "userId") -> Column:
    """The listener id as INT, whether the input holds it as text or as a number."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return user_id_int(column)
    return F.col(column).cast("int")


def songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The fact's eight columns for every matched play, before deduplication."""
    matched = match_plays(plays_of(events), songs)
    return matched.select(
        epoch_ms_to_start_time("ts").alias("start_time"),
        user_id_of(events).alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").cast("int").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    )


def build_songplays(
    events: DataFrame,
    songs: DataFrame,
    id_start: int = 0,
    existing: DataFrame | None = None,
    check: bool = True,
) -> DataFrame:
    """The song-play fact: one row per distinct matched play, with a surrogate id.

    Plays within one second, repeated events and repeated catalogue records collapse;
    two catalogue songs sharing title and artist name give two facts. With
    ``existing``, facts equal (NULLs equal, id ignored) to an existing row are left out
    before ids are given, so a rerun adds nothing. Ids start at ``id_start``.
    """
    rows = songplay_rows(events, songs)
    if existing is not None:
        rows = rows_not_in(rows, existing.select(*FACT_COLUMNS))
    if check:
        rows = enforce_not_null(rows, schemas.SONGPLAYS_SPEC.not_null, "songplays")
    return distinct_with_ids(rows, "songplay_id", start=id_start)


def user_rows(events: DataFrame) -> DataFrame:
    """Distinct listener variants of plays."""
    return (
        plays_of(events)
        .select(
            user_id_of(events).alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            F.col("gender"),
            F.col("level"),
        )
        .distinct()
    )


def build_users(events: DataFrame, existing: DataFrame | None = None, check: bool = True) -> DataFrame:
    """The users dimension: every distinct listener variant of plays, new keys only."""
    rows = user_rows(events)
    if existing is not None:
        rows = not_in(rows, existing, "user_id")
    return enforce_not_null(rows, schemas.USERS_SPEC.not_null, "users") if check else rows


def song_rows(songs: DataFrame) -> DataFrame:
    """Distinct song variants of the catalogue, duration rounded half away from zero."""
    return songs.select(
        F.col("song_id"),
        F.col("title"),
        F.col("artist_id"),
        F.col("year").cast("int").alias("year"),
        round_half_away("duration").cast("int").alias("duration"),
    ).distinct()


def build_songs(songs: DataFrame, existing: DataFrame | None = None, check: bool = True) -> DataFrame:
    """The songs dimension: every distinct catalogue song variant, new keys only."""
    rows = song_rows(songs)
    if existing is not None:
        rows = not_in(rows, existing, "song_id")
    return enforce_not_null(rows, schemas.SONGS_SPEC.not_null, "songs") if check else rows


def artist_rows(songs: DataFrame) -> DataFrame:
    """Distinct artist variants of the catalogue, coordinates rounded to whole degrees."""
    return songs.select(
        F.col("artist_id"),
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        round_half_away("artist_latitude").alias("latitude"),
        round_half_away("artist_longitude").alias("longitude"),
    ).distinct()


def build_artists(songs: DataFrame, existing: DataFrame | None = None, check: bool = True) -> DataFrame:
    """The artists dimension: every distinct artist variant, new keys only."""
    rows = artist_rows(songs)
    if existing is not None:
        rows = not_in(rows, existing, "artist_id")
    return enforce_not_null(rows, schemas.ARTISTS_SPEC.not_null, "artists") if check else rows


def time_rows(events: DataFrame) -> DataFrame:
    """Every distinct event second, any page, with its calendar parts."""
    seconds = events.select(epoch_ms_to_start_time("ts").alias("start_time")).distinct()
    return seconds.select(F.col("start_time"), *calendar_parts("start_time"))


def build_time(events: DataFrame, existing: DataFrame | None = None, check: bool = True) -> DataFrame:
    """The time dimension; with ``existing``, seconds already present are left out."""
    rows = time_rows(events)
    if existing is not None:
        rows = subtract_rows(rows, existing, list(schemas.TIME_SPEC.columns))
    return enforce_not_null(rows, schemas.TIME_SPEC.not_null, "time") if check else rows


def match_pairs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every (play, catalogue record) pair with equal title and artist name, undeduplicated."""
    return match_plays(plays_of(events), songs, ["song_id", "artist_id", "duration"]).select(
        "ts", "userId", "sessionId", "itemInSession", "song", "artist", "song_id", "artist_id", "duration"
    )


# Reference SQL (DuckDB dialect) over the delivered tables, stating what each builder returns.

BUILD_SONGPLAYS_SQL = """
WITH facts AS (
  SELECT DISTINCT
    date_trunc('second', make_timestamp(e.ts * 1000)) AS start_time,
    CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id,
    e.level AS level, s.song_id AS song_id, s.artist_id AS artist_id,
    e.sessionId AS session_id, e.location AS location, e.userAgent AS user_agent
  FROM listen_events e
  JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
  WHERE e.page = 'NextSong'
)
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
         song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
         user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, *
FROM facts
"""

BUILD_USERS_SQL = """
SELECT DISTINCT CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'
"""

BUILD_USERS_INCREMENTAL_SQL = """
SELECT * FROM (
  SELECT DISTINCT CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName AS first_name,
         lastName AS last_name, gender, level
  FROM listen_events WHERE page = 'NextSong'
) WHERE user_id NOT IN (SELECT user_id FROM known_users)
"""

BUILD_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
       CAST(CAST(duration AS DECIMAL(18,0)) AS INTEGER) AS duration
FROM song_catalog
"""

BUILD_SONGS_INCREMENTAL_SQL = """
SELECT * FROM (
  SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
         CAST(CAST(duration AS DECIMAL(18,0)) AS INTEGER) AS duration
  FROM song_catalog
) WHERE song_id NOT IN (SELECT song_id FROM known_songs)
"""

BUILD_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS DECIMAL(18,0)) AS latitude,
       CAST(artist_longitude AS DECIMAL(18,0)) AS longitude
FROM song_catalog
"""

BUILD_ARTISTS_INCREMENTAL_SQL = """
SELECT * FROM (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         CAST(artist_latitude AS DECIMAL(18,0)) AS latitude,
         CAST(artist_longitude AS DECIMAL(18,0)) AS longitude
  FROM song_catalog
) WHERE artist_id NOT IN (SELECT artist_id FROM known_artists)
"""

BUILD_TIME_SQL = """
WITH seconds AS (
  SELECT DISTINCT date_trunc('second', make_timestamp(ts * 1000)) AS start_time FROM listen_events
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM seconds
"""

MATCH_PLAYS_SQL = """
SELECT e.ts, e.userId, e.sessionId, e.itemInSession, e.song, e.artist, s.song_id, s.artist_id, s.duration
FROM listen_events e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong'
"""

APPEND_SONGPLAYS_NEW_ONLY_SQL = """
WITH facts AS (
  SELECT DISTINCT
    date_trunc('second', make_timestamp(e.ts * 1000)) AS start_time,
    CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id,
    e.level AS level, s.song_id AS song_id, s.artist_id AS artist_id,
    e.sessionId AS session_id, e.location AS location, e.userAgent AS user_agent
  FROM listen_events e
  JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
  WHERE e.page = 'NextSong'
  EXCEPT
  SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM prior_songplays
)
SELECT CAST((SELECT coalesce(max(songplay_id) + 1, 0) FROM prior_songplays)
         + row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
         song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
         user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, *
FROM facts
"""

SCAN_SONGPLAYS_BY_DATE_SQL = """
SELECT * FROM prior_songplays
WHERE CAST(start_time AS DATE) BETWEEN DATE '2024-10-14' AND DATE '2024-10-20'
"""

APPEND_USERS_SQL = """
SELECT * FROM known_users
UNION ALL
SELECT * FROM (
  SELECT DISTINCT CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName AS first_name,
         lastName AS last_name, gender, level
  FROM listen_events WHERE page = 'NextSong'
) WHERE user_id NOT IN (SELECT user_id FROM known_users)
"""

SCAN_TABLE_SQL = "SELECT * FROM prior_songplays"
