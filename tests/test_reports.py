"""Reports, audits and session queries compared with their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, normalized
from tunestar import jobs
from tunestar.plans import activity, audits, sessions, star

CASES = [
    ("audit_primary_keys", audits.AUDIT_PRIMARY_KEYS_SQL),
    ("audit_foreign_keys", audits.AUDIT_FOREIGN_KEYS_SQL),
    ("enforce_not_null_report", audits.ENFORCE_NOT_NULL_REPORT_SQL),
    ("user_id_check", audits.USER_ID_CHECK_SQL),
    ("catalog_duplicates", star.CATALOG_DUPLICATES_SQL),
    ("catalog_title_collisions", star.CATALOG_TITLE_COLLISIONS_SQL),
    ("artist_name_variants", star.ARTIST_NAME_VARIANTS_SQL),
    ("listener_variants", star.LISTENER_VARIANTS_SQL),
    ("unmatched_plays", star.UNMATCHED_PLAYS_SQL),
    ("match_rate_by_day", star.MATCH_RATE_BY_DAY_SQL),
    ("star_join", star.STAR_JOIN_SQL),
    ("play_counts", star.PLAY_COUNTS_SQL),
    ("top_songs", star.TOP_SONGS_SQL),
    ("top_artists", star.TOP_ARTISTS_SQL),
    ("plays_by_release_decade", star.PLAYS_BY_RELEASE_DECADE_SQL),
    ("plays_by_artist_location", star.PLAYS_BY_ARTIST_LOCATION_SQL),
    ("daily_active_users", activity.DAILY_ACTIVE_USERS_SQL),
    ("weekly_active_users", activity.WEEKLY_ACTIVE_USERS_SQL),
    ("paid_share_by_day", activity.PAID_SHARE_BY_DAY_SQL),
    ("listening_time_per_user", activity.LISTENING_TIME_PER_USER_SQL),
    ("plays_by_location", activity.PLAYS_BY_LOCATION_SQL),
    ("plays_by_hour_weekday", activity.PLAYS_BY_HOUR_WEEKDAY_SQL),
    ("client_platforms", activity.CLIENT_PLATFORMS_SQL),
    ("top_songs_per_location", activity.TOP_SONGS_PER_LOCATION_SQL),
    ("new_listeners_by_week", activity.NEW_LISTENERS_BY_WEEK_SQL),
    ("page_counts", activity.PAGE_COUNTS_SQL),
    ("repeat_listens", activity.REPEAT_LISTENS_SQL),
    ("churned_users", activity.CHURNED_USERS_SQL),
    ("upgrade_funnel", activity.UPGRADE_FUNNEL_SQL),
    ("retention_by_registration_week", activity.RETENTION_BY_REGISTRATION_WEEK_SQL),
    ("dedupe_events", activity.DEDUPE_EVENTS_SQL),
    ("log_file_summary", activity.LOG_FILE_SUMMARY_SQL),
    ("late_events_report", activity.LATE_EVENTS_REPORT_SQL),
    ("session_summary", sessions.SESSION_SUMMARY_SQL),
    ("gap_sessions", sessions.GAP_SESSIONS_SQL),
    ("song_transitions", sessions.SONG_TRANSITIONS_SQL),
    ("level_changes", sessions.LEVEL_CHANGES_SQL),
    ("users_level_history", sessions.USERS_LEVEL_HISTORY_SQL),
    ("upsert_users_latest", sessions.UPSERT_USERS_LATEST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sql, sf001)


def test_gap_sessions_small_chunks_agree(spark, sf001):
    """Cutting a listener's timeline into smaller chunks must not change the sessions."""
    events = spark.read.parquet(f"{sf001}/listen_events.parquet")
    hourly = sessions.gap_sessions(events)
    minutes = sessions.gap_sessions(events, chunk_ms=60_000)
    assert normalized(hourly.collect()) == normalized(minutes.collect())


def test_event_null_profile_counts(spark, sf001):
    got = {r.column_name: r for r in jobs.event_null_profile(spark, sf001).collect()}
    con = duck(sf001)
    total = con.execute("SELECT count(*) FROM listen_events").fetchone()[0]
    assert len(got) == 19
    for column, row in got.items():
        nulls = con.execute(f'SELECT count(*) FROM listen_events WHERE "{column}" IS NULL').fetchone()[0]
        assert (row.rows, row.null_rows) == (total, nulls)
    blanks = con.execute("SELECT count(*) FROM listen_events WHERE regexp_full_match(userId, '\\s*')").fetchone()[0]
    assert got["userId"].empty_rows == blanks
    assert got["ts"].empty_rows == 0


def test_text_length_check(spark, sf001):
    rows = {(r.table_name, r.column_name): r for r in jobs.text_length_check(spark, sf001).collect()}
    con = duck(sf001)
    want = con.execute("SELECT max(octet_length(encode(title))), count(*) FILTER (WHERE octet_length(encode(title)) > 256) "
                       "FROM song_catalog").fetchone()
    assert (rows[("song_catalog", "title")].max_bytes, rows[("song_catalog", "title")].over_limit) == want
    assert ("listen_events", "log_file") not in rows


def test_approx_estimates_within_bounds(spark, sf001):
    est = {(r.song, r.artist): r for r in jobs.approx_listeners_per_song(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT song, artist, count(*), count(DISTINCT NULLIF(userId, '')) FROM listen_events "
        "WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(est) == len(exact)
    for song, artist, plays, listeners in exact:
        r = est[(song, artist)]
        assert r.plays == plays
        assert abs(r.listeners_est - listeners) <= max(0.05 * listeners, 1 if listeners < 20 else 0)


def test_heavy_songs_guarantee(spark, sf001):
    got = {(r.song, r.artist): r.plays_est for r in jobs.approx_top_songs(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(
        "SELECT song, artist, count(*) FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL "
        "AND artist IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    n = sum(r[2] for r in rows)
    for song, artist, plays in rows:
        if plays >= 0.002 * n:
            assert (song, artist) in got
        if plays < 0.001 * n:
            assert (song, artist) not in got
        if (song, artist) in got:
            assert plays <= got[(song, artist)] <= plays + 0.001 * n


def test_session_quantiles_rank_error(spark, sf001):
    rows = {r.level: r for r in jobs.approx_session_quantiles(spark, sf001).collect()}
    lengths = [
        r[0]
        for r in duck(sf001)
        .execute("SELECT length FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' "
                 "AND level = 'free' AND length IS NOT NULL ORDER BY length")
        .fetchall()
    ]
    n = len(lengths)
    for q, got in ((0.5, rows["free"].len_p50), (0.9, rows["free"].len_p90), (0.99, rows["free"].len_p99)):
        positions = [i for i, v in enumerate(lengths) if abs(v - got) < 1e-9]
        assert positions, "estimate must be a value of the data"
        assert min(abs(p + 1 - q * n) for p in positions) <= 0.01 * n + 1


def test_sample_is_reproducible(spark, sf001):
    a = jobs.sample_plays_by_day(spark, sf001)
    b = jobs.sample_plays_by_day(spark, sf001)
    assert a.count() > 0
    assert normalized(a.collect()) == normalized(b.collect())
    assert a.where(F.col("page") != "NextSong").count() == 0
