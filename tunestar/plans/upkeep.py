"""Upkeep of loaded tables: repeated facts, erased listeners, withdrawn deliveries, and dimensions that fell behind."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.operators import rows_not_in
from tunestar.plans import builders
from tunestar.session import materialize


def remove_repeated_songplays(facts: DataFrame) -> DataFrame:
    """Each play once, under its smallest id; rows are the same play if all else is equal, NULLs too."""
    return facts.groupBy(*builders.FACT_COLUMNS).agg(F.min("songplay_id").alias("songplay_id")).select("songplay_id", *builders.FACT_COLUMNS)


REMOVE_REPEATED_SONGPLAYS_SQL = """
SELECT min(songplay_id) AS songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM prior_songplays GROUP BY ALL
"""


def without_listeners(rows: DataFrame, column: str, user_ids: DataFrame) -> DataFrame:
    """``rows`` except those whose ``column``, as an int, is in ``user_ids`` (user_id); rows without an id stay."""
    erased = user_ids.select(F.col("user_id").alias("_erased")).distinct()
    return rows.join(erased, F.expr(f"try_cast(`{column}` AS INT)") == F.col("_erased"), "left_anti")


ERASE_LISTENERS_SQL = """
WITH c AS (SELECT DISTINCT CAST(userId AS INTEGER) AS id FROM listen_events
           WHERE userId <> '' AND page = 'Cancellation Confirmation'),
t AS (SELECT 'listen_events' AS table_name, CAST(NULLIF(userId, '') AS INTEGER) AS id FROM listen_events
      UNION ALL SELECT 'known_users', user_id FROM known_users
      UNION ALL SELECT 'prior_songplays', user_id FROM prior_songplays)
SELECT table_name, count(*) AS rows_before, count(c.id) AS rows_removed, count(*) - count(c.id) AS rows_after
FROM t LEFT JOIN c ON c.id = t.id GROUP BY table_name
"""


def changed_keys(table_name: str, key: str, loaded: DataFrame, source: DataFrame) -> DataFrame:
    """Keys whose distinct rows differ between a loaded table and its source.

    Both sides are counted in one aggregation per row and one per key, with no join.
    """
    columns = source.columns
    tagged = loaded.select(*columns, F.lit(1).alias("l"), F.lit(0).alias("s")).unionAll(source.select(*columns, F.lit(0), F.lit(1)))
    rows = tagged.where(F.col(key).isNotNull()).groupBy(*columns).agg(F.max("l").alias("l"), F.max("s").alias("s"))
    keys = rows.groupBy(key).agg(
        F.sum("l").alias("loaded_rows"), F.sum("s").alias("source_rows"), F.min(F.least("l", "s")).alias("same")
    )
    state = F.when(F.col("loaded_rows") == 0, "missing").when(F.col("source_rows") == 0, "gone").otherwise("changed")
    return keys.where("same = 0").select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"), state.alias("state"), "loaded_rows", "source_rows"
    )


def reconcile_dimensions(events: DataFrame, songs: DataFrame, users: DataFrame, known_songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Keys of the users, songs and artists tables that are missing, gone or changed against their sources."""
    return (
        changed_keys("users", "user_id", users, builders.user_rows(events))
        .unionAll(changed_keys("songs", "song_id", known_songs, builders.song_rows(songs)))
        .unionAll(changed_keys("artists", "artist_id", artists, builders.artist_rows(songs)))
    )


def delivered_on(log_date: str) -> Column:
    """Whether an event came in a log file of that date (YYYY-MM-DD), whatever its own time."""
    return F.coalesce(F.startswith("log_file", F.lit(f"log_data/{date.fromisoformat(log_date):%Y/%m/%d}/")), F.lit(False))


def without_facts(table: DataFrame, gone: DataFrame) -> DataFrame:
    """``table`` except rows equal to one of ``gone`` in the columns of ``gone``, NULLs equal.

    Both have a ``start_time``. Rows in an hour without any of ``gone`` stay as they are and are not shuffled.
    """
    gone = materialize(gone, "rows-to-withdraw")
    hour = F.date_trunc("hour", "start_time")
    # One row per hour of the log at most.
    hours = F.broadcast(gone.select(hour.alias("_hour")).distinct())
    same_hour = hour.eqNullSafe(F.col("_hour"))
    return table.join(hours, same_hour, "left_anti").unionAll(rows_not_in(table.join(hours, same_hour, "left_semi"), gone))


def withdraw_delivery(
    events: DataFrame, users: DataFrame, time: DataFrame, songplays: DataFrame, songs: DataFrame, log_date: str
) -> dict[str, DataFrame]:
    """The tables without what only the log files of ``log_date`` brought; other facts keep their ids.

    Only rows built from the withdrawn events can go. Of the other events, only those of the same listeners or seconds
    can still support them, so the work beyond one pass over each table is that of the withdrawn day.
    """
    gone, rest = events.where(delivered_on(log_date)), events.where(~delivered_on(log_date))
    second = F.floor(F.col("ts") / 1000)
    same_listener = rest.join(gone.select("userId").distinct(), "userId", "left_semi")
    same_second = rest.withColumn("_second", second).join(gone.select(second.alias("_second")).distinct(), "_second", "left_semi")
    return {
        "listen_events": rest,
        "users": rows_not_in(users, builders.user_rows(gone).subtract(builders.user_rows(same_listener))),
        "time": without_facts(time, builders.time_rows(gone).subtract(builders.time_rows(same_second))),
        "songplays": without_facts(songplays, builders.songplay_rows(gone, songs).subtract(builders.songplay_rows(same_second, songs))),
    }


WITHDRAW_DELIVERY_SQL = """
WITH e AS (SELECT *, coalesce(log_file LIKE 'log_data/2024/12/16/%', false) AS gone FROM listen_events),
u AS (SELECT bool_and(gone) AS gone FROM e WHERE page = 'NextSong' GROUP BY NULLIF(userId, ''), firstName, lastName, gender, level),
t AS (SELECT bool_and(gone) AS gone FROM e GROUP BY ts // 1000),
f AS (SELECT bool_and(gone) AS gone FROM e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
      WHERE page = 'NextSong'
      GROUP BY ts // 1000, NULLIF(userId, ''), level, song_id, artist_id, sessionId, location, userAgent),
a AS (SELECT 'listen_events' AS table_name, gone FROM e UNION ALL SELECT 'users', gone FROM u
      UNION ALL SELECT 'time', gone FROM t UNION ALL SELECT 'songplays', gone FROM f)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE gone) AS rows_removed, count(*) FILTER (WHERE NOT gone) AS rows_after
FROM a GROUP BY table_name
"""
