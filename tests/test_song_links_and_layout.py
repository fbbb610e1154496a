"""Songs that plays and feedback belong to, the file layout of the fact, and withdrawn deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, normalized
from tunestar import jobs
from tunestar.plans import builders, song_links, upkeep

SQL_CASES = {
    "link_plays_to_one_song": song_links.LINK_PLAYS_TO_ONE_SONG_SQL,
    "song_feedback": song_links.SONG_FEEDBACK_SQL,
    "withdraw_delivery": upkeep.WITHDRAW_DELIVERY_SQL,
}


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), SQL_CASES[name], sf001)


def test_nearest_duration_wins(spark):
    plays = [(1, "5", 200.0, "x"), (1, "5", 200.0, "y"), (2, "", None, "x"), (3, "5", 250.0, "x")]
    events = spark.createDataFrame(plays, "ts long, userId string, length double, userAgent string").selectExpr(
        "*", "'NextSong' page", "1 sessionId", "1 itemInSession", "'T' song", "'A' artist"
    )
    songs = [("s2", 190.0), ("s1", 210.0), ("s3", 260.0), ("s3", 260.0)]
    songs = spark.createDataFrame(songs, "song_id string, duration double").selectExpr("*", "'T' title", "'A' artist_name", "'a' artist_id")
    got = song_links.link_plays_to_one_song(events, songs).select("ts", "user_id", "song_id", "candidates")
    assert normalized(got.collect()) == normalized([(1, 5, "s1", 3), (1, 5, "s1", 3), (2, None, "s1", 3), (3, 5, "s3", 3)])


def test_feedback_goes_to_the_last_earlier_play(spark):
    hour = 3_600_000
    rows = [
        (0, 0, "Thumbs Up", None), (5, 1, "NextSong", "a"), (5, 1, "Thumbs Down", None), (5, 2, "Thumbs Up", None),
        (6, 3, "NextSong", "c"), (6, 3, "NextSong", "b"), (5 * hour, 4, "Add to Playlist", None),
    ]
    events = spark.createDataFrame(rows, "ts long, itemInSession int, page string, song string").selectExpr("*", "'1' userId", "1 sessionId", "song artist")
    got = {r.song: tuple(r)[2:] for r in song_links.song_feedback(events).collect()}
    assert got == {None: (0, 1, 1, 0), "a": (1, 1, 0, 0), "b": (1, 0, 0, 1), "c": (1, 0, 0, 0)}


def test_withdrawn_rows_that_others_support_stay(spark):
    log = "artist string, firstName string, gender string, lastName string, level string, location string, page string, " \
        "sessionId int, song string, ts long, userAgent string, userId string, log_file string"
    day, other = "log_data/2024/12/16/e.json", "log_data/2024/12/17/e.json"
    play = lambda ts, user, file: ("A", "F", None, "L", "free", None, "NextSong", 1, "T", ts, "w", user, file)
    events = spark.createDataFrame([play(1000, "1", day), play(1500, "1", other), play(9000, "2", day), play(9000, "3", None)], log)
    songs = spark.createDataFrame([("s", "a", "T", "A")], "song_id string, artist_id string, title string, artist_name string")
    facts = builders.build_songplays(events, songs)
    tables = (events, builders.build_users(events), builders.build_time(events), facts)
    kept = upkeep.withdraw_delivery(*tables, songs, "2024-12-16")
    assert {name: rows.count() for name, rows in kept.items()} == {"listen_events": 2, "users": 2, "time": 2, "songplays": 2}
    assert {(r.songplay_id, r.user_id) for r in kept["songplays"].collect()} == {(0, 1), (2, 3)}
    none = upkeep.withdraw_delivery(*tables, songs, "2001-01-01")
    assert [rows.count() for rows in none.values()] == [rows.count() for rows in tables]
