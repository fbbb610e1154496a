"""Reports that need to know which one song a row of the event log is about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions import user_id_int
from tunestar.operators import match_plays, plays_of
from tunestar.operators.sequence import with_latest

FEEDBACK = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def link_plays_to_one_song(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Each play with the one catalogue song of its title and artist whose duration is nearest to the play's length.

    Ties, and plays without a length, go to the least song id. Plays that match no song are left out.
    """
    columns = ["ts", "userId", "sessionId", "itemInSession", "song", "artist", "length"]
    # Different rows can agree in these columns; each of them counts as a play.
    plays = plays_of(events.distinct()).groupBy(*columns).agg(F.count("*").cast("int").alias("rows"))
    catalogue = songs.groupBy("title", "artist_name", "song_id").agg(F.min(F.struct("duration", "artist_id")).alias("s"))
    catalogue = catalogue.select("title", "artist_name", "song_id", "s.*")
    pairs = match_plays(plays, catalogue, ["song_id", "artist_id", "duration"])
    nearest = F.min(F.struct(F.abs(F.col("duration") - F.col("length")).alias("off"), "song_id", "artist_id"))
    linked = pairs.groupBy(*columns, "rows").agg(nearest.alias("s"), F.count("*").alias("candidates"))
    return linked.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "ts", user_id_int("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "s.song_id", "s.artist_id", "candidates",
    )


LINK_PLAYS_TO_ONE_SONG_SQL = """
WITH p AS (SELECT *, row_number() OVER () AS play FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong'),
c AS (SELECT DISTINCT song_id, artist_id, title, artist_name, duration FROM song_catalog),
m AS (SELECT p.*, c.song_id, c.artist_id, count(*) OVER (PARTITION BY play) AS candidates,
             row_number() OVER (PARTITION BY play ORDER BY abs(c.duration - p.length) NULLS FIRST, c.song_id) AS place
      FROM p JOIN c ON p.song = c.title AND p.artist = c.artist_name)
SELECT ts, CAST(NULLIF(userId, '') AS INTEGER) AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
       song_id, artist_id, candidates
FROM m WHERE place = 1
"""


def song_feedback(events: DataFrame) -> DataFrame:
    """Plays, likes, dislikes and playlist additions per song text.

    The log names no song on feedback, so it belongs to the last play before it in the same session. Feedback
    without an earlier play counts for no song.
    """
    rows = events.distinct().select(
        F.struct("userId", "sessionId").alias("session"),
        # At one place in a session feedback comes first, as only earlier plays count for it.
        F.struct("ts", "itemInSession", (F.col("page") == "NextSong").alias("play")).alias("at"),
        "page", "song", "artist",
    )
    plays, feedback = plays_of(rows), rows.where(F.col("page").isin(*FEEDBACK)).select("session", "at", "page")
    played = plays.groupBy("session", "at").agg(F.min(F.struct("song", "artist")).alias("heard")).select("session", "at", "heard.*")
    hour = F.floor(F.col("at.ts") / 3_600_000)
    given = with_latest(feedback, played, "session", "at", ["at"], ["song", "artist"], hour)
    counted = plays.select("page", "song", "artist").unionByName(given.select("page", "song", "artist"))
    counts = [F.count_if(F.col("page") == page).alias(name) for page, name in {"NextSong": "plays", **FEEDBACK}.items()]
    return counted.groupBy("song", "artist").agg(*counts)


SONG_FEEDBACK_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_events),
p AS (SELECT userId, sessionId, ts * 1000000 + itemInSession AS place,
             first({'s': song, 'a': artist} ORDER BY song NULLS FIRST, artist NULLS FIRST) AS heard
      FROM d WHERE page = 'NextSong' GROUP BY ALL),
f AS (SELECT userId, sessionId, ts * 1000000 + itemInSession AS place, page
      FROM d WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
r AS (SELECT page, heard.s AS song, heard.a AS artist
      FROM f ASOF LEFT JOIN p ON f.userId = p.userId AND f.sessionId = p.sessionId AND f.place > p.place
      UNION ALL SELECT page, song, artist FROM d WHERE page = 'NextSong')
SELECT song, artist, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
FROM r GROUP BY ALL
"""
