"""Data-quality checks: declared keys, references, NOT NULL columns, text widths and ids.

The warehouse declares primary and foreign keys but never enforces them, and Parquet
does not enforce NOT NULL, so these reports show what a load would leave behind or
reject before it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar import schemas
from tunestar.functions import has_non_ascii, is_blank, utf8_bytes
from tunestar.operators import null_counts
from tunestar.plans import builders

# (child table, child column, parent table, parent column) of the declared references.
FOREIGN_KEYS = (
    ("prior_songplays", "user_id", "known_users", "user_id"),
    ("prior_songplays", "song_id", "known_songs", "song_id"),
    ("prior_songplays", "artist_id", "known_artists", "artist_id"),
    ("known_songs", "artist_id", "known_artists", "artist_id"),
)

PRIMARY_KEYS = (
    ("known_users", "user_id"),
    ("known_songs", "song_id"),
    ("known_artists", "artist_id"),
    ("prior_songplays", "songplay_id"),
)


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by two or more rows, with their row counts (NULL keys form one group)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count")
    )


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_keys(tables[t], k, t) for t, k in PRIMARY_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


AUDIT_PRIMARY_KEYS_SQL = """
SELECT 'known_users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS row_count
  FROM known_users GROUP BY user_id HAVING count(*) > 1
UNION ALL SELECT 'known_songs', song_id, count(*) FROM known_songs GROUP BY song_id HAVING count(*) > 1
UNION ALL SELECT 'known_artists', artist_id, count(*) FROM known_artists GROUP BY artist_id HAVING count(*) > 1
UNION ALL SELECT 'prior_songplays', CAST(songplay_id AS VARCHAR), count(*) FROM prior_songplays
  GROUP BY songplay_id HAVING count(*) > 1
"""


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child values equal to no parent key, with the number of child rows holding each.

    Children are counted per value first, so the anti join moves one row per value.
    """
    counts = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("row_count"))
    keys = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return counts.join(keys, counts[child_col] == keys["_parent_key"], "left_anti")


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        part = orphans(tables[child], ccol, tables[parent], pcol).select(
            F.lit(child).alias("child_table"),
            F.lit(ccol).alias("child_column"),
            F.col(ccol).cast("string").alias("key_value"),
            "row_count",
        )
        out = part if out is None else out.unionByName(part)
    return out


AUDIT_FOREIGN_KEYS_SQL = """
SELECT 'prior_songplays' AS child_table, 'user_id' AS child_column, CAST(user_id AS VARCHAR) AS key_value,
       count(*) AS row_count
  FROM prior_songplays WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM known_users WHERE user_id IS NOT NULL)
  GROUP BY user_id
UNION ALL SELECT 'prior_songplays', 'song_id', song_id, count(*) FROM prior_songplays
  WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM known_songs WHERE song_id IS NOT NULL) GROUP BY song_id
UNION ALL SELECT 'prior_songplays', 'artist_id', artist_id, count(*) FROM prior_songplays
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM known_artists WHERE artist_id IS NOT NULL)
  GROUP BY artist_id
UNION ALL SELECT 'known_songs', 'artist_id', artist_id, count(*) FROM known_songs
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM known_artists WHERE artist_id IS NOT NULL)
  GROUP BY artist_id
"""


def enforce_not_null_report(events: DataFrame, songs: DataFrame) -> DataFrame:
    """NULL counts of every NOT NULL column of the five tables a load would form."""
    formed = {
        "songplays": builders.songplay_rows(events, songs).distinct(),
        "users": builders.user_rows(events),
        "songs": builders.song_rows(songs),
        "artists": builders.artist_rows(songs),
        "time": builders.time_rows(events),
    }
    out = None
    for table, rows in formed.items():
        required = [c for c in schemas.SPECS[table].not_null if c != "songplay_id"]
        part = null_counts(rows, required).select(F.lit(table).alias("table_name"), "column_name", "null_rows")
        out = part if out is None else out.unionByName(part)
    return out


ENFORCE_NOT_NULL_REPORT_SQL = """
WITH sp AS (
  SELECT DISTINCT date_trunc('second', make_timestamp(e.ts * 1000)) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent
  FROM listen_events e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
  WHERE e.page = 'NextSong'),
u AS (SELECT DISTINCT CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName AS first_name,
             lastName AS last_name, gender, level FROM listen_events WHERE page = 'NextSong'),
so AS (SELECT DISTINCT song_id, title, artist_id, year, CAST(CAST(duration AS DECIMAL(18,0)) AS INTEGER) AS duration
       FROM song_catalog),
a AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location,
             CAST(artist_latitude AS DECIMAL(18,0)) AS lat, CAST(artist_longitude AS DECIMAL(18,0)) AS lon
      FROM song_catalog),
t AS (SELECT DISTINCT date_trunc('second', make_timestamp(ts * 1000)) AS start_time FROM listen_events)
SELECT 'songplays' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE start_time IS NULL) AS null_rows FROM sp
UNION ALL SELECT 'songplays', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM sp
UNION ALL SELECT 'songplays', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM sp
UNION ALL SELECT 'songplays', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM sp
UNION ALL SELECT 'songplays', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM sp
UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM u
UNION ALL SELECT 'users', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM u
UNION ALL SELECT 'users', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM u
UNION ALL SELECT 'users', 'level', count(*) FILTER (WHERE level IS NULL) FROM u
UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM so
UNION ALL SELECT 'songs', 'title', count(*) FILTER (WHERE title IS NULL) FROM so
UNION ALL SELECT 'songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM so
UNION ALL SELECT 'songs', 'year', count(*) FILTER (WHERE year IS NULL) FROM so
UNION ALL SELECT 'songs', 'duration', count(*) FILTER (WHERE duration IS NULL) FROM so
UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM a
UNION ALL SELECT 'artists', 'name', count(*) FILTER (WHERE name IS NULL) FROM a
UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM t
UNION ALL SELECT 'time', 'hour', count(*) FILTER (WHERE start_time IS NULL) FROM t
UNION ALL SELECT 'time', 'day', count(*) FILTER (WHERE start_time IS NULL) FROM t
UNION ALL SELECT 'time', 'week', count(*) FILTER (WHERE start_time IS NULL) FROM t
UNION ALL SELECT 'time', 'month', count(*) FILTER (WHERE start_time IS NULL) FROM t
UNION ALL SELECT 'time', 'year', count(*) FILTER (WHERE start_time IS NULL) FROM t
UNION ALL SELECT 'time', 'weekday', count(*) FILTER (WHERE start_time IS NULL) FROM t
"""


def event_null_profile(events: DataFrame) -> DataFrame:
    """Per column of the event log: rows, NULL values and empty or blank strings."""
    text_cols = {f.name for f in events.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in events.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        empty = F.count_if(is_blank(c)) if c in text_cols else F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"e_{c}"))
    row = events.agg(*aggs)
    stack = ", ".join(f"'{c}', `n_{c}`, `e_{c}`" for c in events.columns)
    return row.selectExpr(
        "_rows AS rows", f"stack({len(events.columns)}, {stack}) AS (column_name, null_rows, empty_rows)"
    ).select("column_name", "rows", "null_rows", "empty_rows")


def text_length_check(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per text column: the widest value in UTF-8 bytes, values over the limit, non-ASCII values."""
    out = None
    for table, df, skip in (("listen_events", events, {"log_file"}), ("song_catalog", songs, set())):
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]
        aggs = []
        for c in cols:
            aggs += [
                F.max(utf8_bytes(c)).cast("int").alias(f"m_{c}"),
                F.count_if(utf8_bytes(c) > schemas.TEXT_LIMIT_BYTES).alias(f"o_{c}"),
                F.count_if(has_non_ascii(c)).alias(f"a_{c}"),
            ]
        stack = ", ".join(f"'{c}', `m_{c}`, `o_{c}`, `a_{c}`" for c in cols)
        part = df.agg(*aggs).selectExpr(
            f"'{table}' AS table_name", f"stack({len(cols)}, {stack}) AS (column_name, max_bytes, over_limit, non_ascii)"
        )
        out = part if out is None else out.unionByName(part)
    return out


INT_MAX_TEXT = "2147483647"


def user_id_check(events: DataFrame) -> DataFrame:
    """Classify the text listener ids: valid, empty, out of range, invalid or NULL."""
    u = F.col("userId")
    digits = F.regexp_like(u, F.lit(r"\A[0-9]+\z"))
    significant = F.regexp_replace(u, r"^0+(?=[0-9])", "")
    in_range = (F.length(significant) < 10) | (
        (F.length(significant) == 10) & (significant <= F.lit(INT_MAX_TEXT))
    )
    cls = (
        F.when(u.isNull(), F.lit("null"))
        .when(is_blank(u), F.lit("empty"))
        .when(digits & in_range, F.lit("valid"))
        .when(digits, F.lit("out_of_range"))
        .otherwise(F.lit("invalid"))
    )
    return events.groupBy(cls.alias("class")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("userId").alias("distinct_values"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
    )


USER_ID_CHECK_SQL = """
SELECT cls AS class, count(*) AS rows, count(DISTINCT userId) AS distinct_values,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM (SELECT *, CASE WHEN userId IS NULL THEN 'null'
                     WHEN regexp_full_match(userId, '\\s*') THEN 'empty'
                     WHEN regexp_full_match(userId, '[0-9]+') AND TRY_CAST(userId AS HUGEINT) <= 2147483647 THEN 'valid'
                     WHEN regexp_full_match(userId, '[0-9]+') THEN 'out_of_range'
                     ELSE 'invalid' END AS cls FROM listen_events)
GROUP BY cls
"""


def _event_null_profile_sql() -> str:
    parts = []
    for f in schemas.LISTEN_EVENTS.fields:
        empty = (
            f"count(*) FILTER (WHERE regexp_full_match(\"{f.name}\", '\\s*'))"
            if isinstance(f.dataType, T.StringType)
            else "0"
        )
        parts.append(
            f"SELECT '{f.name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS "
            f"null_rows, CAST({empty} AS BIGINT) AS empty_rows FROM listen_events"
        )
    return "\nUNION ALL\n".join(parts)


_SONG_TEXT_COLUMNS = ("artist_id", "artist_location", "artist_name", "song_id", "title")


def _text_length_check_sql() -> str:
    cols = [("listen_events", f.name) for f in schemas.LISTEN_EVENTS.fields
            if isinstance(f.dataType, T.StringType) and f.name != "log_file"]
    cols += [("song_catalog", c) for c in _SONG_TEXT_COLUMNS]
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(max(octet_length(encode(\"{c}\"))) AS INTEGER) AS "
        f"max_bytes, count(*) FILTER (WHERE octet_length(encode(\"{c}\")) > 256) AS over_limit, "
        f"count(*) FILTER (WHERE regexp_matches(\"{c}\", '[^\\x00-\\x7F]')) AS non_ascii FROM {t}"
        for t, c in cols
    ]
    return "\nUNION ALL\n".join(parts)


EVENT_NULL_PROFILE_SQL = _event_null_profile_sql()
TEXT_LENGTH_CHECK_SQL = _text_length_check_sql()
