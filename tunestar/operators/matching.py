"""Matching played songs to catalogue records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"


def plays_of(events: DataFrame) -> DataFrame:
    """Rows of the event log that are song plays (page exactly 'NextSong')."""
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def match_plays(plays: DataFrame, songs: DataFrame, song_cols: list[str] | None = None) -> DataFrame:
    """Inner equi-join of plays to catalogue records on exact title and artist name.

    The join is many-to-many: repeated plays and repeated records each give their own
    pair, and two songs that share a title and artist name both match. NULL never
    matches, and text is compared exactly (case, blanks and Unicode form matter).
    Spark picks the join strategy from runtime sizes; with adaptive execution a skewed
    title/artist pair is split across tasks instead of landing in one.
    """
    song_cols = song_cols or ["song_id", "artist_id"]
    s = songs.select(
        F.col("title").alias("_m_title"),
        F.col("artist_name").alias("_m_artist"),
        *[F.col(c) for c in song_cols],
    )
    cond = (plays["song"] == s["_m_title"]) & (plays["artist"] == s["_m_artist"])
    return plays.join(s, cond, "inner").drop("_m_title", "_m_artist")
