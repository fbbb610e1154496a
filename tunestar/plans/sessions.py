"""Sessions, transitions and listener histories: reports that depend on event order.

Order-dependent steps use ``tunestar.operators.sequence``, which cuts each listener's
timeline into chunks, so a listener with a large share of the log is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions import epoch_ms_to_start_time, user_id_int
from tunestar.operators import distinct_rows_with, plays_of
from tunestar.operators.sequence import DEFAULT_CHUNK_MS, with_previous

GAP_MS = 1_800_000


def session_summary(events: DataFrame) -> DataFrame:
    """One row per logged (userId, sessionId), logged-out rows included, over distinct rows."""
    rows = events.distinct()
    is_play = F.col("page") == "NextSong"
    return rows.groupBy("userId", "sessionId").agg(
        F.min("ts").alias("_min"),
        F.max("ts").alias("_max"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        F.count_distinct(
            F.when(is_play & F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
        ).alias("distinct_songs"),
        F.coalesce(F.sum(F.when(is_play, F.col("length").cast("double"))), F.lit(0.0)).alias("seconds_played"),
    ).select(
        user_id_int("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        epoch_ms_to_start_time("_min").alias("start_time"),
        epoch_ms_to_start_time("_max").alias("end_time"),
        "events",
        "plays",
        "distinct_songs",
        "seconds_played",
    )


SESSION_SUMMARY_SQL = """
SELECT CAST(NULLIF(userId, '') AS INTEGER) AS user_id, sessionId AS session_id,
       date_trunc('second', make_timestamp(min(ts) * 1000)) AS start_time,
       date_trunc('second', make_timestamp(max(ts) * 1000)) AS end_time,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL THEN (song, artist) END)
         AS distinct_songs,
       coalesce(sum(CASE WHEN page = 'NextSong' THEN CAST(length AS DOUBLE) END), 0.0) AS seconds_played
FROM (SELECT DISTINCT * FROM listen_events) GROUP BY userId, sessionId
"""


def gap_sessions(events: DataFrame, gap_ms: int = GAP_MS, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Each listener's activity cut into sessions wherever the gap between rows exceeds ``gap_ms``.

    Rows are cut into runs inside each (listener, hour) with one window, the runs are
    reduced to (first, last, events, plays), and runs are then joined across hour
    boundaries with a window over the run table, which has at most a few rows per
    listener-hour. No task ever holds all of one listener's rows.
    """
    rows = events.where(F.col("userId") != "").distinct()
    chunk = F.floor(F.col("ts") / F.lit(chunk_ms)).cast("bigint")
    within = Window.partitionBy("userId", "_chunk").orderBy("ts")
    gap = F.col("ts") - F.lag("ts").over(within)
    local = rows.select("userId", "ts", (F.col("page") == "NextSong").alias("_play"), chunk.alias("_chunk"))
    local = local.withColumn("_cut", F.coalesce(gap > F.lit(gap_ms), F.lit(True)).cast("int")).withColumn(
        "_run", F.sum("_cut").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = local.groupBy("userId", "_chunk", "_run").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("_play").alias("plays"),
    )
    per_user = Window.partitionBy("userId").orderBy("first_ts")
    joined = runs.withColumn(
        "_new", F.coalesce((F.col("first_ts") - F.lag("last_ts").over(per_user)) > F.lit(gap_ms), F.lit(True)).cast("int")
    ).withColumn("session_no", F.sum("_new").over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return joined.groupBy("userId", "session_no").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("plays").cast("bigint").alias("plays"),
    ).select(
        user_id_int("userId").alias("user_id"),
        F.col("session_no").cast("int"),
        "first_ts",
        "last_ts",
        "events",
        "plays",
    )


GAP_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_events WHERE userId <> ''),
s AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                      OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS st FROM r),
n AS (SELECT *, sum(st) OVER (PARTITION BY userId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM s)
SELECT CAST(userId AS INTEGER) AS user_id, CAST(sno AS INTEGER) AS session_no, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY userId, sno
"""


def transitions(events: DataFrame) -> DataFrame:
    """Consecutive play pairs within each logged session, ordered by ts then itemInSession."""
    plays = plays_of(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    plays = distinct_rows_with(plays, "userId", "sessionId", "ts", "itemInSession", "song", "artist")
    prev = with_previous(plays, ["userId", "sessionId"], ["ts", "itemInSession"], ["song", "artist"])
    return prev.where(F.col("prev_exists")).select(
        "userId",
        "sessionId",
        F.col("prev_song").alias("from_song"),
        F.col("prev_artist").alias("from_artist"),
        F.col("song").alias("to_song"),
        F.col("artist").alias("to_artist"),
    )


def song_transitions(events: DataFrame) -> DataFrame:
    """How often one song text directly follows another within a session."""
    return (
        transitions(events)
        .groupBy("from_song", "from_artist", "to_song", "to_artist")
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("userId", "sessionId").alias("sessions"))
    )


SONG_TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_events),
q AS (SELECT userId, sessionId, song, artist,
             lag(song) OVER w AS from_song, lag(artist) OVER w AS from_artist, row_number() OVER w AS rn
      FROM p WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
      WINDOW w AS (PARTITION BY userId, sessionId ORDER BY ts, itemInSession))
SELECT from_song, from_artist, song AS to_song, artist AS to_artist, count(*) AS transitions,
       count(DISTINCT (userId, sessionId)) AS sessions
FROM q WHERE rn > 1 GROUP BY 1, 2, 3, 4
"""


def level_changes(events: DataFrame) -> DataFrame:
    """Every change of a listener's level between consecutive rows (ts, sessionId, itemInSession)."""
    rows = events.where((F.col("userId") != "") & F.col("level").isNotNull()).distinct()
    rows = rows.select("userId", "ts", "sessionId", "itemInSession", "level")
    prev = with_previous(rows, ["userId"], ["ts", "sessionId", "itemInSession"], ["level"])
    return prev.where(F.col("prev_exists") & (F.col("prev_level") != F.col("level"))).select(
        user_id_int("userId").alias("user_id"),
        F.col("ts").alias("changed_ts"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


LEVEL_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_events WHERE userId <> '' AND level IS NOT NULL),
q AS (SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS prev FROM r)
SELECT CAST(userId AS INTEGER) AS user_id, ts AS changed_ts, prev AS from_level, level AS to_level
FROM q WHERE prev IS NOT NULL AND prev <> level
"""

_ATTRS = ["firstName", "lastName", "gender", "level"]


VERSION_ORDER = ["ts", "sessionId", "itemInSession"]


def user_versions(events: DataFrame) -> DataFrame:
    """The plays at which a listener's (names, gender, level) differ from those of the play before."""
    plays = plays_of(events).where(F.col("userId") != "").select("userId", *VERSION_ORDER, *_ATTRS).distinct()
    prev = with_previous(plays, ["userId"], VERSION_ORDER, _ATTRS)
    same = F.lit(True)
    for a in _ATTRS:
        same = same & F.col(a).eqNullSafe(F.col("prev_" + a))
    return prev.where(~F.col("prev_exists") | ~same).select("userId", *VERSION_ORDER, *_ATTRS)


def users_level_history(events: DataFrame) -> DataFrame:
    """Validity intervals of each listener's (names, gender, level), as runs of equal rows."""
    starts = user_versions(events)
    # Few rows start a version. The same full order closes them, so tied rows cannot swap.
    versions = Window.partitionBy("userId").orderBy(*[F.col(c).asc_nulls_first() for c in (*VERSION_ORDER, *_ATTRS)])
    return starts.withColumn("next_ts", F.lead("ts").over(versions)).select(
        user_id_int("userId").alias("user_id"),
        F.col("ts").alias("valid_from"),
        F.col("next_ts").alias("valid_to"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        F.col("next_ts").isNull().alias("is_current"),
    )


USERS_LEVEL_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND userId <> ''),
q AS (SELECT *, lag((firstName, lastName, gender, level)) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS pv,
             row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS rn FROM p),
s AS (SELECT * FROM q WHERE rn = 1 OR pv IS DISTINCT FROM (firstName, lastName, gender, level))
SELECT CAST(userId AS INTEGER) AS user_id, ts AS valid_from,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS valid_to,
       firstName AS first_name, lastName AS last_name, gender, level,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) IS NULL AS is_current
FROM s
"""


def upsert_users_latest(events: DataFrame, known_users: DataFrame) -> DataFrame:
    """One row per user id: latest attributes from plays, else the least known row."""
    latest = (
        plays_of(events)
        .where(F.col("userId") != "")
        .groupBy("userId")
        .agg(
            F.max_by(
                F.struct(*[F.col(a) for a in _ATTRS]),
                F.struct("ts", "sessionId", "itemInSession", "level"),
            ).alias("_r")
        )
        .select(
            user_id_int("userId").alias("user_id"),
            F.col("_r.firstName").alias("first_name"),
            F.col("_r.lastName").alias("last_name"),
            F.col("_r.gender").alias("gender"),
            F.col("_r.level").alias("level"),
            F.lit("events").alias("source"),
        )
    )
    known = (
        known_users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct("first_name", "last_name", "gender", "level")).alias("_r"))
        .select("user_id", "_r.*", F.lit("known").alias("source"))
    )
    only_known = known.join(latest.select("user_id"), "user_id", "left_anti")
    return latest.unionByName(only_known)


UPSERT_USERS_LATEST_SQL = """
WITH l AS (SELECT CAST(userId AS INTEGER) AS user_id,
                  arg_max((firstName, lastName, gender, level), (ts, sessionId, itemInSession, level)) AS r
           FROM listen_events WHERE page = 'NextSong' AND userId <> '' GROUP BY userId),
k AS (SELECT user_id, min((first_name, last_name, gender, level)) AS r FROM known_users WHERE user_id IS NOT NULL
      GROUP BY user_id)
SELECT user_id, r[1] AS first_name, r[2] AS last_name, r[3] AS gender, r[4] AS level, 'events' AS source FROM l
UNION ALL
SELECT user_id, r[1], r[2], r[3], r[4], 'known' FROM k WHERE user_id NOT IN (SELECT user_id FROM l)
"""
