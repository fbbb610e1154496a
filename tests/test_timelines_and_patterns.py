"""Listener histories, overlaps, survival, subtotals, unusual hours and mined patterns."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, normalized
from tunestar import jobs
from tunestar.plans import builders, patterns, primitives, timelines, trends
from tunestar.plans.warehouse import Warehouse

SQL_CASES = {
    "songplays_with_user_history": timelines.SONGPLAYS_WITH_USER_HISTORY_SQL,
    "listening_together": timelines.LISTENING_TOGETHER_SQL,
    "time_until_cancellation": timelines.TIME_UNTIL_CANCELLATION_SQL,
    "play_subtotals": trends.PLAY_SUBTOTALS_SQL,
    "unusual_hours": trends.UNUSUAL_HOURS_SQL,
    "songs_on_the_rise": trends.SONGS_ON_THE_RISE_SQL,
}


@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), SQL_CASES[name], sf001)


def test_survival_with_ties_and_listeners_still_there(spark):
    day = timelines.DAY_MS
    # (listener, days seen, cancelled): at 1 day 1 of 6 leaves, at 3 days 2 of 4, and at 5 days the last one.
    stays = [("1", 1, True), ("2", 1, False), ("3", 3, True), ("4", 3, True), ("5", 3, False), ("6", 5, True)]
    rows = [(u, 7, "Home") for u, _, _ in stays]
    rows += [(u, 7 + d * day + 5, "Cancellation Confirmation" if gone else "Home") for u, d, gone in stays]
    rows += [("1", 7 + 9 * day, "Home"), ("", 0, "Home")]  # after the cancellation, and logged out
    events = spark.createDataFrame(rows, "userId string, ts long, page string")
    got = sorted(tuple(r) for r in timelines.time_until_cancellation(events).collect())
    assert [r[:3] for r in got] == [(1, 6, 1), (3, 4, 2), (5, 1, 1)]
    assert [r[3] for r in got] == pytest.approx([5 / 6, 5 / 12, 0])


def test_outage_and_burst_are_found(spark):
    hour = trends.HOUR_MS
    plays = {h: 20 for h in range(24 * 7 * 5)} | {400: 0, 500: 90, 501: 24}
    counts = spark.createDataFrame(list(plays.items()), "hour long, n int")
    events = counts.select(F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"), "hour", "n").where("i BETWEEN 1 AND n")
    events = events.select((F.col("hour") * hour + F.col("i")).alias("ts"), F.lit("NextSong").alias("page"))
    found = trends.unusual_hours(events).where("status <> 'usual'").collect()
    assert sorted((r.status, r.plays) for r in found) == [("burst", 90), ("outage", 0)]


def test_session_song_rules(spark, sf0001):
    support, confidence = 0.01, 0.3
    facts = """SELECT DISTINCT e.userId, e.sessionId, s.song_id FROM listen_events e
               JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong'"""
    sessions = defaultdict(set)
    for user, session, song in duck(sf0001).execute(facts).fetchall():
        sessions[user, session].add(song)
    holds = lambda songs: sum(songs <= s for s in sessions.values())
    frequent = Counter(s for songs in sessions.values() for s in songs)
    frequent = {frozenset([s]): n for s, n in frequent.items() if n >= support * len(sessions)}
    level = frequent
    while level:
        larger = {a | b for a, b in combinations(level, 2) if len(a | b) == len(a) + 1}
        level = {s: n for s in larger if (n := holds(s)) >= support * len(sessions)}
        frequent = frequent | level
    want = []
    for songs, n in frequent.items():
        for last in songs if len(songs) > 1 else ():
            before = songs - {last}
            if n / frequent[before] >= confidence:
                lift = n / frequent[before] / (frequent[frozenset([last])] / len(sessions))
                want.append((sorted(before), last, n, n / frequent[before], lift))
    got = jobs.session_song_rules(spark, sf0001, support, confidence).collect()
    assert want and normalized(got) == normalized(want)


def test_frequent_page_paths(spark):
    sessions = ["ABAC", "AABBC", "ACB", "CBA", "BB", "ABAB"]
    rows = [("7", n, t, 0, page) for n, pages in enumerate(sessions) for t, page in enumerate(pages)]
    events = spark.createDataFrame(rows + rows[:3] + [("", 9, 0, 0, "A")], "userId string, sessionId int, ts long, itemInSession int, page string")
    turns = ["ABAC", "ABC", "ACB", "CBA", "B", "ABAB"]
    takes = Counter(p for s in turns for p in {"".join(c) for k in range(1, 5) for c in combinations(s, k)})
    for share in (0.2, 0.5):
        got = {"".join(r.path): (r.sessions, r.share) for r in patterns.frequent_page_paths(events, share).collect()}
        assert got == {p: (n, n / 6) for p, n in takes.items() if n >= share * 6}
    assert patterns.frequent_page_paths(events.limit(0)).collect() == []


def test_matching_accounts(spark, sf001):
    facts = """SELECT DISTINCT CAST(e.userId AS INTEGER), s.song_id FROM listen_events e
               JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong' AND e.userId <> ''"""
    heard = defaultdict(set)
    for user, song in duck(sf001).execute(facts).fetchall():
        heard[user].add(song)
    for min_songs, least in ((5, 0.15), (5, 0.3), (2, 0.3)):
        listeners = sorted(u for u, songs in heard.items() if len(songs) >= min_songs)
        common = {(u, v): (len(heard[u] & heard[v]), len(heard[u] | heard[v])) for u, v in combinations(listeners, 2)}
        want = {pair: (n, n / total) for pair, (n, total) in common.items() if n / total >= least}
        got = {(r.user_id, r.other_user_id): (r.common_songs, r.similarity) for r in jobs.matching_accounts(spark, sf001, min_songs, least).collect()}
        assert got.items() <= want.items() and len(got) >= 0.9 * len(want)
    assert want


# Epoch milliseconds with hour, day, ISO week, month, year and weekday (Sunday = 0), worked out by hand.
DATES = [
    (1546214399_999, (23, 30, 52, 12, 2018, 0)),  # Sunday, the last second of 2018-12-30
    (1546214400_000, (0, 31, 1, 12, 2018, 1)),  # Monday 2018-12-31 is in week 1 of the next year
    (1582934400_000, (0, 29, 9, 2, 2020, 6)),  # Saturday, leap day
]


def test_calendar_parts_of_known_dates(spark):
    events = spark.createDataFrame([(ts,) for ts, _ in DATES], "ts long")
    for i, part in enumerate(("hour", "day", "week", "month", "year", "weekday")):
        got = [r[1] for r in primitives.calendar_part(events, part).orderBy("start_time").collect()]
        assert got == [parts[i] for _, parts in DATES]


def test_users_are_stored_in_order_and_artists_in_buckets(spark, sf0001):
    wh = Warehouse(spark, artist_buckets=4)
    wh.create()
    songs, events = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("song_catalog", "listen_events"))
    wh.append("users", builders.build_users(events, check=False))
    wh.append("artists", builders.build_artists(songs))
    place = ["_metadata.file_name", "_metadata.row_index"]
    files = defaultdict(list)
    for user_id, file, _ in sorted(spark.table(wh.name("users")).select("user_id", *place).collect(), key=lambda r: r[1:]):
        files[file].append(user_id)
    assert all(ids == sorted(ids) for ids in files.values())
    ranges = sorted((ids[0], ids[-1]) for ids in files.values())
    assert all(before[1] < after[0] for before, after in zip(ranges, ranges[1:], strict=False))
    # Spark ends a file's name with its bucket.
    bucket = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
    stored = spark.table(wh.name("artists")).select(bucket.alias("file"), F.expr("pmod(hash(artist_id), 4)").alias("due"))
    assert {tuple(r) for r in stored.distinct().collect()} == {(i, i) for i in range(4)}


def test_user_history_reads_written_plays_and_versions(spark, sf0001):
    files = jobs.songplays_with_user_history(spark, sf0001).inputFiles()
    assert files and not any("listen_events" in file for file in files)
