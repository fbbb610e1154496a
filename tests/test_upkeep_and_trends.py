"""Trends, upkeep jobs, repeated deliveries and song suggestions, against SQL, brute force and small inputs."""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, normalized
from tunestar import jobs
from tunestar.plans import suggestions, trends, upkeep
from tunestar.plans.warehouse import Warehouse

SQL_CASES = {
    "artist_daily_trend": trends.ARTIST_DAILY_TREND_SQL,
    "plays_by_session_length": trends.PLAYS_BY_SESSION_LENGTH_SQL,
    "remove_repeated_songplays": upkeep.REMOVE_REPEATED_SONGPLAYS_SQL,
    "erase_listeners": upkeep.ERASE_LISTENERS_SQL,
}


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), SQL_CASES[name], sf001)


def test_peak_concurrent_plays(spark, sf001):
    plays = duck(sf001).execute(
        "SELECT ts, length FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' AND length IS NOT NULL"
    ).fetchall()
    changes, hours = defaultdict(int), set()
    for ts, length in plays:
        end = ts + 1000 * int(length + 0.5)
        if end > ts:
            changes[ts] += 1
            changes[end] -= 1
            hours |= set(range(ts // 3_600_000, (end - 1) // 3_600_000 + 1))
    for hour in hours:
        changes[hour * 3_600_000] += 0
    best, running = {}, 0
    for at in sorted(changes):
        running += changes[at]
        hour = at // 3_600_000
        if hour in hours and running > best.get(hour, (0, 0))[0]:
            best[hour] = (running, at)
    got = jobs.peak_concurrent_plays(spark, sf001).collect()
    assert sorted((r.peak_plays, r.peak_ts) for r in got) == sorted(best.values())
    assert len({r.hour_start for r in got}) == len(best)


def test_peak_carried_into_the_next_hour(spark):
    hour = 3_600_000
    rows = [("NextSong", hour - 10_000, 20.5, "a"), ("NextSong", hour - 10_000, 20.5, "b"), ("NextSong", hour + 20_000, 1.0, "c"), ("Home", 5, 9.0, "d")]
    events = spark.createDataFrame([*rows, ("NextSong", 7, 0.2, "e"), ("NextSong", 7, None, "e")], "page string, ts long, length double, userId string")
    got = sorted(tuple(r)[1:] for r in trends.peak_concurrent_plays(events).collect())
    assert got == [(2, hour - 10_000), (2, hour)]


def test_reconcile_dimensions(spark, sf001):
    """Every key against sets of whole rows built in Python."""
    got = {(r.table_name, r.key_value): tuple(r)[2:] for r in jobs.reconcile_dimensions(spark, sf001).collect()}
    con, want = duck(sf001), {}
    sources = {
        "users": "SELECT CAST(NULLIF(userId, '') AS INTEGER), firstName, lastName, gender, level FROM listen_events WHERE page = 'NextSong'",
        "songs": "SELECT song_id, title, artist_id, year, CAST(round(duration) AS INTEGER) FROM song_catalog",
    }
    loaded = {
        "users": "SELECT user_id, first_name, last_name, gender, level FROM known_users",
        "songs": "SELECT song_id, title, artist_id, year, duration FROM known_songs",
    }
    for table in sources:
        sides = []
        for sql in (loaded[table], sources[table]):
            sides.append(defaultdict(set))
            for row in con.execute(sql).fetchall():
                if row[0] is not None:
                    sides[-1][row[0]].add(row)
        for key in set(sides[0]) | set(sides[1]):
            a, b = sides[0].get(key, set()), sides[1].get(key, set())
            if a != b:
                want[table, str(key)] = ("missing" if not a else "gone" if not b else "changed", len(a), len(b))
    assert {k: v for k, v in got.items() if k[0] in sources} == want
    assert any(k[0] == "artists" for k in got)


def song(song_id: str, **other) -> str:
    record = {"num_songs": 1, "artist_id": "AR1", "artist_name": "Ada Vale", "song_id": song_id, "title": "North", "duration": 1.5, "year": 0}
    return json.dumps(record | other)


def test_weekly_loads_add_up(spark, sf0001):
    rows = jobs.load_weekly_deliveries(spark, sf0001).collect()
    weeks = sorted({r.week_start for r in rows})
    assert len(weeks) > 5 and all(w.weekday() == 0 for w in weeks)
    assert {r.status for r in rows} == {"loaded"}
    added = defaultdict(int)
    for r in rows:
        added[r.table_name] += r.rows_added
    assert added["songplays"] == jobs.build_songplays(spark, sf0001).count()
    assert added["time"] == jobs.build_time(spark, sf0001).count()


def test_suggestions_match_brute_force(spark, sf0001):
    def grams(text: str) -> set[str]:
        text = unicodedata.normalize("NFC", text).strip().lower()
        return {text[i : i + 3] for i in range(max(1, len(text) - 2))}

    def alike(a: str, b: str) -> float:
        return len(grams(a) & grams(b)) / len(grams(a) | grams(b))

    con = duck(sf0001)
    records = set(con.execute("SELECT song_id, title, artist_name FROM song_catalog").fetchall())
    exact = {r[1:] for r in records}
    texts = set(con.execute("SELECT song, artist FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL").fetchall())
    want = {}
    for s, a in texts - exact:
        for song_id, title, name in records:
            if (x := alike(a, name)) >= 0.5 and (y := alike(s, title)) >= 0.5:
                want[s, a, song_id] = max(min(x, y), want.get((s, a, song_id), 0))
    got = {(r.song, r.artist, r.song_id): r.similarity for r in jobs.suggest_song_matches(spark, sf0001).collect()}
    assert want and normalized([(*k, v) for k, v in got.items()]) == normalized([(*k, v) for k, v in want.items()])


def test_short_texts_are_their_own_trigram(spark):
    one = spark.createDataFrame([("",), ("ab",), ("AB ",)], "text string")
    pairs = {(r.a, r.b) for r in suggestions.similar_texts(one, one, 0.5).where(F.col("similarity") == 1).collect()}
    assert pairs == {("", ""), ("ab", "ab"), ("ab", "AB "), ("AB ", "ab"), ("AB ", "AB ")}


def test_similar_texts_are_found_without_sending_a_table_to_every_task(spark):
    texts = spark.createDataFrame([("Winter Harbor",), ("Winter Harbour",), ("Glass",)], "text string")
    pairs = suggestions.similar_texts(texts, texts, 0.5)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(r.a, r.b) for r in pairs.where("a < b").collect()} == {("Winter Harbor", "Winter Harbour")}


def test_withdrawn_facts_leave_all_others(spark):
    times = ["2024-12-16 10:00:00", "2024-12-16 10:00:00", "2024-12-16 10:00:01", "2024-12-16 12:00:00"]
    rows = [(i, time, place) for i, (time, place) in enumerate(zip(times, [None, "x", None, None]))]
    table = spark.createDataFrame(rows, "songplay_id int, start_time string, location string").withColumn("start_time", F.col("start_time").cast("timestamp_ntz"))
    kept = upkeep.without_facts(table, table.where("songplay_id = 0").drop("songplay_id"))
    assert sorted(r.songplay_id for r in kept.collect()) == [1, 2, 3]
