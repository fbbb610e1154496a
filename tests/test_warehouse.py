"""The warehouse: layouts, appends, load modes, failures and restarts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tunestar import jobs
from tunestar.plans import audits, builders, primitives, warehouse
from tunestar.plans.warehouse import Warehouse, load_warehouse, run_etl, stage_sources

SONG_COLS = (
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, artist_location string, "
    "artist_name string, song_id string, title string, duration double, year int"
)
EVENT_COLS = (
    "artist string, auth string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, method string, page string, registration double, "
    "sessionId int, song string, status int, ts bigint, userAgent string, userId string"
)


def _e(ts, user, level, song, artist, page="NextSong", session=10, first="Ann", last="Lee", gender="F"):
    return (artist, "Logged In", first, gender, 0, last, 200.0, level, "Harbor", "PUT", page, 1.5e12, session,
            song, 200, ts, "UA1", user)


@pytest.fixture()
def batches(spark):
    # Invented catalogue and two event batches.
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
    first = spark.createDataFrame(
        [
            _e(1541289600100, "1", "free", "North", "Ada Vale"),
            _e(1541289600999, "1", "free", "North", "Ada Vale"),
            _e(1541293200000, "1", "paid", "Echo", "Cy Moss", session=11),
            _e(1541376000000, "2", "free", "north", "Ada Vale", session=20, first="Bob", last="Ray", gender="M"),
            _e(1541376000500, "2", "free", None, None, session=20, first="Bob", last="Ray", gender="M"),
            _e(1541376001000, "2", "free", "North", "Cy Moss", session=20, first="Bob", last="Ray", gender="M"),
            _e(1541894399000, "3", "free", "North", "Ada Vale", page="Home", first="Cam", last="Orr"),
            _e(1546214400000, "", "free", None, None, page="Home", first=None, last=None, gender=None),
        ],
        EVENT_COLS,
    )
    second = spark.createDataFrame(
        [
            _e(1541980800000, "2", "paid", "South", "Ada Vale", session=21, first="Bob", last="Ray", gender="M"),
            _e(1541984400000, "4", "free", "Duet", "Ada Vale feat. Bo", session=50, first="Di", last="Fox"),
        ],
        EVENT_COLS,
    )
    return songs, first, second


ORDER = ("artists", "songs", "time", "users", "songplays")


def _counts(wh):
    return tuple(wh.count(t) for t in ORDER)


@pytest.mark.parametrize(
    "mode,second_input,expected",
    [
        ("append", "same", (3, 5, 12, 3, 6)),
        ("append", "second", (3, 5, 14, 4, 8)),
        ("new_only", "same", (3, 5, 6, 3, 3)),
        ("new_only", "second", (3, 5, 8, 4, 5)),
    ],
)
def test_load_modes(spark, batches, mode, second_input, expected):
    songs, first, second = batches
    wh = Warehouse(spark)
    wh.create()
    load_warehouse(wh, first, songs, mode=mode)
    assert _counts(wh) == (3, 5, 6, 3, 3)
    # Staging is never cleared between runs, so the second load reads everything staged so far.
    staged = first.unionByName(first if second_input == "same" else second)
    load_warehouse(wh, staged, songs.unionByName(songs) if second_input == "same" else songs, mode=mode)
    assert _counts(wh) == expected
    ids = [r.songplay_id for r in wh.table("songplays").collect()]
    assert len(ids) == len(set(ids))


def test_failed_step_leaves_table_and_skips_rest(spark, batches):
    songs, first, _ = batches
    broken = first.withColumn("lastName", F.when(F.col("userId") == "2", None).otherwise(F.col("lastName")))
    wh = Warehouse(spark)
    wh.create()
    results = load_warehouse(wh, broken, songs)
    assert [(r.table_name, r.status) for r in results] == [
        ("artists", "loaded"), ("songs", "loaded"), ("time", "loaded"), ("users", "failed"), ("songplays", "skipped")
    ]
    assert _counts(wh) == (3, 5, 6, 0, 0)
    assert results[3].message == "NOT NULL constraint violated: users.last_name"


def test_a_bad_value_fails_its_step_and_other_errors_are_raised(spark, batches, tmp_path):
    songs, first, _ = batches
    wh = Warehouse(spark)
    wh.create()
    bad_id = first.withColumn("userId", F.when(F.col("userId") == "2", "two").otherwise(F.col("userId")))
    failed = load_warehouse(wh, bad_id, songs)[3]
    assert failed.status == "failed" and "CAST_INVALID_INPUT" in failed.message
    lost = str(tmp_path / "lost")
    songs.write.parquet(lost)
    gone = spark.read.parquet(lost)
    for part in (tmp_path / "lost").glob("part-*"):
        part.unlink()
    with pytest.raises(Exception, match="(?i)exist|not found"):
        load_warehouse(wh, first, gone)


def test_new_only_loads_compare_only_the_days_they_cover(spark, batches):
    songs, first, _ = batches
    wh = Warehouse(spark)
    wh.create()
    load_warehouse(wh, first, songs)
    days = warehouse.days_of(first)
    assert days == ("2018-11-04", "2018-12-31")
    facts = builders.build_songplays(first, songs, existing=wh.table("songplays", "2018-11-04", "2018-11-04"))
    assert facts.count() == 0
    plan = builders.build_time(first, existing=wh.table("time", *days))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_date" in plan


def test_restart_after_interruption_adds_nothing_twice(spark, batches):
    songs, first, _ = batches
    wh = Warehouse(spark)
    wh.create()
    load_warehouse(wh, first, songs, stop_after="songs")
    assert _counts(wh) == (3, 5, 0, 0, 0)
    assert {r.table_name for r in wh.committed_steps().collect()} == {"artists", "songs"}
    load_warehouse(wh, first, songs, mode="new_only")
    assert _counts(wh) == (3, 5, 6, 3, 3)


def test_create_and_drop(spark):
    wh = Warehouse(spark)
    wh.create()
    names = {r.tableName for r in wh.tables().collect()}
    assert names == {"staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"}
    with pytest.raises(Exception):
        wh.create()  # staging tables are created without IF NOT EXISTS: a second create fails
    wh.drop()
    assert wh.tables().count() == 0


def test_layouts(spark, batches):
    songs, first, _ = batches
    wh = Warehouse(spark, artist_buckets=4)
    wh.create()
    load_warehouse(wh, first, songs)
    artists = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('artists')}").collect()
    info = {r.col_name: r.data_type for r in artists}
    assert info.get("Num Buckets") == "4" and "artist_id" in info.get("Bucket Columns", "")
    plan = wh.table("songplays", "2018-11-04", "2018-11-04")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "start_date" in plan
    assert wh.table("songplays", "2018-11-04", "2018-11-04").count() == 3
    assert wh.table("songplays", "2018-11-05", "2018-11-30").count() == 0
    assert set(wh.table("songplays").columns) == {
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"
    }


SQL_CASES = [
    ("coerce_to_schema", primitives.COERCE_TO_SCHEMA_SQL),
    ("filter_plays", primitives.FILTER_PLAYS_SQL),
    ("project_rename", primitives.PROJECT_RENAME_SQL),
    ("reuse_derived_column", primitives.REUSE_DERIVED_COLUMN_SQL),
    ("distinct_rows", primitives.DISTINCT_ROWS_SQL),
    ("distinct_keys", primitives.DISTINCT_KEYS_SQL),
    ("new_keys_only", primitives.NEW_KEYS_ONLY_SQL),
    ("parse_epoch_ms", primitives.PARSE_EPOCH_MS_SQL),
    ("ms_to_seconds", primitives.MS_TO_SECONDS_SQL),
    ("epoch_to_timestamp", primitives.EPOCH_TO_TIMESTAMP_SQL),
    ("extract_week", primitives.EXTRACT_WEEK_SQL),
    ("extract_weekday", primitives.EXTRACT_WEEKDAY_SQL),
    ("assignment_cast", primitives.ASSIGNMENT_CAST_SQL),
    ("append_rows", builders.APPEND_USERS_SQL),
    ("scan_songplays_by_date", builders.SCAN_SONGPLAYS_BY_DATE_SQL),
    ("load_warehouse", warehouse.LOAD_WAREHOUSE_SQL),
    ("run_etl", warehouse.RUN_ETL_SQL),
    ("rerun_load", warehouse.RERUN_LOAD_SQL),
    ("resume_after_failure", warehouse.RESUME_AFTER_FAILURE_SQL),
    ("event_null_profile", audits.EVENT_NULL_PROFILE_SQL),
    ("text_length_check", audits.TEXT_LENGTH_CHECK_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_step_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sql, sf001)
