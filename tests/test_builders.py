"""Star schema builders against reference SQL, plus the edge cases of their semantics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tunestar import jobs
from tunestar.operators import not_in
from tunestar.plans import builders

CASES = [
    ("build_songplays", builders.BUILD_SONGPLAYS_SQL),
    ("build_users", builders.BUILD_USERS_SQL),
    ("build_users_incremental", builders.BUILD_USERS_INCREMENTAL_SQL),
    ("build_songs", builders.BUILD_SONGS_SQL),
    ("build_songs_incremental", builders.BUILD_SONGS_INCREMENTAL_SQL),
    ("build_artists", builders.BUILD_ARTISTS_SQL),
    ("build_artists_incremental", builders.BUILD_ARTISTS_INCREMENTAL_SQL),
    ("build_time", builders.BUILD_TIME_SQL),
    ("match_plays", builders.MATCH_PLAYS_SQL),
    ("append_songplays_new_only", builders.APPEND_SONGPLAYS_NEW_ONLY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_builder_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sql, sf001)


EVENT_COLS = (
    "artist string, auth string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, method string, page string, registration double, "
    "sessionId int, song string, status int, ts bigint, userAgent string, userId string"
)
SONG_COLS = (
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, artist_location string, "
    "artist_name string, song_id string, title string, duration double, year int"
)


def _event(ts, user, level, song, artist, page="NextSong", session=10, first="Ann", last="Lee", gender="F"):
    return (artist, "Logged In", first, gender, 0, last, 200.0, level, "Harbor", "PUT", page, 1.5e12,
            session, song, 200, ts, "UA1", user)


@pytest.fixture()
def small(spark):
    # Invented listeners and songs, shaped to hit each rule once.
    songs = spark.createDataFrame(
        [
            (1, "AR1", 35.5, -73.5, "Harbor", "Ada Vale", "SO1", "North", 218.5, 2004),
            (1, "AR1", 35.5, -73.5, "Harbor", "Ada Vale", "SO1", "North", 218.5, 2004),
            (1, "AR1", 35.5, -73.5, "Harbor", "Ada Vale feat. Bo", "SO2", "Duet", 100.49, 0),
            (1, "AR2", None, None, "", "Cy Moss", "SO3", "Echo", 180.2, 1999),
            (1, "AR2", None, None, "", "Cy Moss", "SO4", "Echo", 240.7, 2001),
            (1, "AR1", 35.9, -73.6, "Harbor", "Ada Vale", "SO5", "South", 59.5, 2010),
        ],
        SONG_COLS,
    )
    events = spark.createDataFrame(
        [
            _event(1541289600100, "1", "free", "North", "Ada Vale"),
            _event(1541289600999, "1", "free", "North", "Ada Vale"),
            _event(1541293200000, "1", "paid", "Echo", "Cy Moss", session=11),
            _event(1541376000000, "2", "free", "north", "Ada Vale", session=20, first="Bob", last="Ray", gender="M"),
            _event(1541376000500, "2", "free", None, None, session=20, first="Bob", last="Ray", gender="M"),
            _event(1541894399000, "3", "free", "North", "Ada Vale", page="Home", first="Cam", last="Orr"),
            _event(1546214400000, "", "free", None, None, page="Home", first=None, last=None, gender=None),
        ],
        EVENT_COLS,
    )
    return events, songs


def test_fixture_rows(small):
    events, songs = small
    artists = {tuple(r) for r in builders.build_artists(songs).collect()}
    assert len(artists) == 3
    assert ("AR2", "Cy Moss", "", None, None) in artists
    song_rows = {(r.song_id, r.duration, r.year) for r in builders.build_songs(songs).collect()}
    assert song_rows == {("SO1", 219, 2004), ("SO2", 100, 0), ("SO3", 180, 1999), ("SO4", 241, 2001), ("SO5", 60, 2010)}
    facts = builders.build_songplays(events, songs).collect()
    assert sorted(r.songplay_id for r in facts) == [0, 1, 2]
    assert sorted((r.start_time, r.song_id) for r in facts) == [
        (dt.datetime(2018, 11, 4, 0, 0, 0), "SO1"),
        (dt.datetime(2018, 11, 4, 1, 0, 0), "SO3"),
        (dt.datetime(2018, 11, 4, 1, 0, 0), "SO4"),
    ]
    time_rows = {r.start_time: r for r in builders.build_time(events).collect()}
    assert len(time_rows) == 5
    sunday = time_rows[dt.datetime(2018, 11, 4, 0, 0, 0)]
    assert (sunday.weekday, sunday.week) == (0, 44)
    new_year_eve = time_rows[dt.datetime(2018, 12, 31, 0, 0, 0)]
    assert (new_year_eve.week, new_year_eve.year, new_year_eve.weekday) == (1, 2018, 1)
    assert time_rows[dt.datetime(2018, 11, 10, 23, 59, 59)].weekday == 6
    users = {(r.user_id, r.level) for r in builders.build_users(events).collect()}
    assert users == {(1, "free"), (1, "paid"), (2, "free")}


def test_not_null_check_fails_the_query(spark, small):
    events, songs = small
    bad = events.withColumn("firstName", F.lit(None).cast("string"))
    with pytest.raises(PySparkException):
        builders.build_users(bad).collect()


@pytest.mark.parametrize(
    "existing,kept",
    [([], {1, 2, None}), ([1], {2}), ([1, None], set())],
    ids=["empty", "no-null", "with-null"],
)
def test_not_in_truth_table(spark, existing, kept):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    target = spark.createDataFrame([(k,) for k in existing], "k int")
    assert {r.k for r in not_in(df, target, "k").collect()} == kept


def test_ids_continue_and_are_unique(spark, small):
    events, songs = small
    first = builders.build_songplays(events, songs)
    again = builders.build_songplays(events, songs, id_start=100)
    assert sorted(r.songplay_id for r in again.collect()) == [100, 101, 102]
    assert builders.build_songplays(events, songs, existing=first).count() == 0


def test_result_does_not_depend_on_partitioning(spark, small):
    events, songs = small
    a = sorted(builders.build_songplays(events.repartition(5), songs.repartition(3)).collect())
    b = sorted(builders.build_songplays(events.coalesce(1), songs.coalesce(1)).collect())
    assert a == b
