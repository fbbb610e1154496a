"""Runnable jobs: each reads the delivered tables under an input folder and returns its result.

Every function here has the signature ``(spark, input_dir, ...)``; the work itself lives in
``tunestar.plans``, ``tunestar.sources`` and ``tunestar.streaming`` as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.plans import (
    activity,
    approx,
    audits,
    builders,
    deliveries,
    graph,
    layout,
    models,
    patterns,
    primitives,
    sessions,
    song_links,
    star,
    suggestions,
    timelines,
    trends,
    upkeep,
    warehouse,
)
from tunestar.session import fresh_path, materialize
from tunestar.sources import json_lines, landed_lines, read_input
from tunestar.streaming import events as stream_events
from tunestar.streaming import staging as stream_staging
from tunestar.streaming import state as stream_state


def _t(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return read_input(spark, input_dir, name)


def _build_into_empty(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    wh = _fresh_warehouse(spark)
    wh.append(table, rows)
    return wh.table(table)


def _append_new(spark: SparkSession, input_dir: str, table: str, current: str, build) -> DataFrame:
    """Seed ``table`` with the current rows, append what ``build`` keeps, return the kept rows."""
    wh = _fresh_warehouse(spark)
    wh.append(table, _t(spark, input_dir, current))
    # The kept rows are written first: re-evaluating NOT IN after the append would see them.
    kept = materialize(build(wh.table(table)), f"{table}-kept")
    wh.append(table, kept)
    return kept


# Star schema builders ---------------------------------------------------------------------


def build_songplays(spark: SparkSession, input_dir: str) -> DataFrame:
    """The song-play fact, written in time order and by date into a new warehouse, read back."""
    wh = _fresh_warehouse(spark)
    events, songs = _t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog")
    wh.append("songplays", builders.build_songplays(events, songs, id_start=wh.next_songplay_id()), time_ranged=True)
    return wh.table("songplays")


def build_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """The users dimension from the listeners of plays, written sorted by user_id, read back."""
    return _build_into_empty(spark, "users", builders.build_users(_t(spark, input_dir, "listen_events")))


def build_users_incremental(spark: SparkSession, input_dir: str) -> DataFrame:
    """Listener rows appended to the current users table (new ids only); returns the appended rows."""
    return _append_new(
        spark, input_dir, "users", "known_users",
        lambda existing: builders.build_users(_t(spark, input_dir, "listen_events"), existing=existing),
    )


def build_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """The songs dimension from the catalogue, written sorted by song_id, read back."""
    return _build_into_empty(spark, "songs", builders.build_songs(_t(spark, input_dir, "song_catalog")))


def build_songs_incremental(spark: SparkSession, input_dir: str) -> DataFrame:
    """Catalogue songs appended to the current songs table (new ids only); returns the appended rows."""
    return _append_new(
        spark, input_dir, "songs", "known_songs",
        lambda existing: builders.build_songs(_t(spark, input_dir, "song_catalog"), existing=existing),
    )


def build_artists(spark: SparkSession, input_dir: str) -> DataFrame:
    """The artists dimension from the catalogue, written bucketed by artist_id, read back."""
    return _build_into_empty(spark, "artists", builders.build_artists(_t(spark, input_dir, "song_catalog")))


def build_artists_incremental(spark: SparkSession, input_dir: str) -> DataFrame:
    """Artist rows appended to the current artists table (new ids only); returns the appended rows."""
    return _append_new(
        spark, input_dir, "artists", "known_artists",
        lambda existing: builders.build_artists(_t(spark, input_dir, "song_catalog"), existing=existing),
    )


def build_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """The time dimension, written in time order and by date into a new warehouse, read back."""
    return _build_into_empty(spark, "time", builders.build_time(_t(spark, input_dir, "listen_events")))


def match_plays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every play paired with each catalogue record of equal title and artist name."""
    return builders.match_pairs(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


# Staging of landed JSON lines ---------------------------------------------------------------


def stage_log_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """staging_events after staging every landed event batch, all or nothing per batch.

    Accepted batches are appended; the bad lines of rejected batches go to the
    warehouse's quarantine folder.
    """
    wh = _fresh_warehouse(spark)
    warehouse.stage_source(wh, _t(spark, input_dir, "raw_json_lines"), json_lines.EVENT_SOURCE)
    return wh.table("staging_events")


def stage_song_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """staging_songs after staging every landed song batch, all or nothing per batch."""
    wh = _fresh_warehouse(spark)
    warehouse.stage_source(wh, _t(spark, input_dir, "raw_json_lines"), json_lines.SONG_SOURCE)
    return wh.table("staging_songs")


def load_json_paths(spark: SparkSession, input_dir: str, paths: list[str] | None = None) -> DataFrame:
    """staging_events loaded from landed event lines by a list of JSON paths, column i from path i."""
    wh = _fresh_warehouse(spark)
    warehouse.stage_source(wh, _t(spark, input_dir, "raw_json_lines"), json_lines.EVENT_SOURCE, paths)
    return wh.table("staging_events")


def quarantine_bad_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every landed line that would make its batch fail to stage, written to a quarantine table."""
    return materialize(json_lines.bad_lines(_t(spark, input_dir, "raw_json_lines")), "quarantine")


def batch_load_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per landed batch: lines, blank lines, bad lines and whether staging accepts it."""
    return json_lines.batch_report(_t(spark, input_dir, "raw_json_lines"))


# Quality checks --------------------------------------------------------------------------


def _warehouse_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    names = ("known_users", "known_songs", "known_artists", "prior_songplays")
    return {n: _t(spark, input_dir, n) for n in names}


def audit_primary_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Key values held by more than one row of the fact and dimension tables."""
    return audits.audit_primary_keys(_warehouse_tables(spark, input_dir))


def audit_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """References from the fact and songs tables to keys no dimension holds."""
    return audits.audit_foreign_keys(_warehouse_tables(spark, input_dir))


def enforce_not_null_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """NULLs a load would put into NOT NULL columns, per table and column."""
    return audits.enforce_not_null_report(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


def event_null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """NULL and empty values per column of the event log."""
    return audits.event_null_profile(_t(spark, input_dir, "listen_events"))


def text_length_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Text values too wide for the warehouse's 256-byte columns."""
    return audits.text_length_check(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


def user_id_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classes of the text listener ids against the integer users key."""
    return audits.user_id_check(_t(spark, input_dir, "listen_events"))


def catalog_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Song ids held by more than one catalogue record."""
    return star.catalog_duplicates(_t(spark, input_dir, "song_catalog"))


def catalog_title_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Title and artist-name pairs shared by several song ids."""
    return star.catalog_title_collisions(_t(spark, input_dir, "song_catalog"))


def artist_name_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Artist ids credited under more than one name, location or coordinate."""
    return star.artist_name_variants(_t(spark, input_dir, "song_catalog"))


def listener_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Listeners whose plays carry several name, gender and level combinations."""
    return star.listener_variants(_t(spark, input_dir, "listen_events"))


def unmatched_plays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Song and artist texts of plays that match no catalogue record."""
    return star.unmatched_plays(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


def match_rate_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily share of plays that find their song in the catalogue."""
    return star.match_rate_by_day(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


# Star schema reports -----------------------------------------------------------------------


def star_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every fact row with its dimension and calendar attributes, one row per fact."""
    t = _warehouse_tables(spark, input_dir)
    return star.star_join(t["prior_songplays"], t["known_users"], t["known_songs"], t["known_artists"])


def play_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plays and distinct listeners of the fact table by day and level."""
    return star.play_counts(_t(spark, input_dir, "prior_songplays"))


def top_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twenty most played catalogue songs."""
    return star.top_songs(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


def top_artists(spark: SparkSession, input_dir: str) -> DataFrame:
    """The twenty most played artists."""
    return star.top_artists(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


def plays_by_release_decade(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plays of catalogue songs by release decade."""
    return star.plays_by_release_decade(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


def plays_by_artist_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plays per artist coordinate cell."""
    return star.plays_by_artist_location(
        _t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog")
    )


# Activity reports -------------------------------------------------------------------------


def _events_report(fn):
    def run(spark: SparkSession, input_dir: str) -> DataFrame:
        return fn(_t(spark, input_dir, "listen_events"))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


daily_active_users = _events_report(activity.daily_active_users)
weekly_active_users = _events_report(activity.weekly_active_users)
paid_share_by_day = _events_report(activity.paid_share_by_day)
listening_time_per_user = _events_report(activity.listening_time_per_user)
plays_by_location = _events_report(activity.plays_by_location)
plays_by_hour_weekday = _events_report(activity.plays_by_hour_weekday)
client_platforms = _events_report(activity.client_platforms)
top_songs_per_location = _events_report(activity.top_songs_per_location)
new_listeners_by_week = _events_report(activity.new_listeners_by_week)
page_counts = _events_report(activity.page_counts)
repeat_listens = _events_report(activity.repeat_listens)
churned_users = _events_report(activity.churned_users)
upgrade_funnel = _events_report(activity.upgrade_funnel)
retention_by_registration_week = _events_report(activity.retention_by_registration_week)
session_summary = _events_report(sessions.session_summary)
gap_sessions = _events_report(sessions.gap_sessions)
song_transitions = _events_report(sessions.song_transitions)
level_changes = _events_report(sessions.level_changes)
users_level_history = _events_report(sessions.users_level_history)
approx_listeners_per_song = _events_report(approx.approx_listeners_per_song)
approx_session_quantiles = _events_report(approx.approx_session_quantiles)
approx_top_songs = _events_report(approx.heavy_songs)
sample_plays_by_day = _events_report(approx.sample_plays_by_day)
plays_by_session_length = _events_report(trends.plays_by_session_length)
peak_concurrent_plays = _events_report(trends.peak_concurrent_plays)


def dedupe_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each distinct event row once, written out and read back."""
    return materialize(_t(spark, input_dir, "listen_events").distinct(), "deduplicated-events")


def log_file_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per delivered log file: rows, repeats, late rows and event time range."""
    return activity.log_file_summary(_t(spark, input_dir, "listen_events"))


def late_events_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows by event day and days between the event and the file that delivered it."""
    return activity.late_events_report(_t(spark, input_dir, "listen_events"))


def upsert_users_latest(spark: SparkSession, input_dir: str) -> DataFrame:
    """The users table replaced by its merge with the listeners of plays; returns the merged rows."""
    wh = _fresh_warehouse(spark)
    wh.append("users", _t(spark, input_dir, "known_users"))
    merged = materialize(sessions.upsert_users_latest(_t(spark, input_dir, "listen_events"), wh.table("users")), "users-merged")
    wh.replace("users", merged)
    return merged


# Warehouse jobs ---------------------------------------------------------------------------


def _fresh_warehouse(spark: SparkSession) -> warehouse.Warehouse:
    wh = warehouse.Warehouse(spark)
    wh.create()
    return wh


def _seeded_warehouse(spark: SparkSession, input_dir: str) -> warehouse.Warehouse:
    wh = _fresh_warehouse(spark)
    t = _warehouse_tables(spark, input_dir)
    warehouse.seed_warehouse(wh, t["known_users"], t["known_songs"], t["known_artists"], t["prior_songplays"])
    return wh


def _staged_inputs(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    events = _t(spark, input_dir, "listen_events").drop("log_file")
    return events, _t(spark, input_dir, "song_catalog")


def stage_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage all landed event batches, then all song batches, into a new warehouse."""
    wh = _fresh_warehouse(spark)
    rows = warehouse.stage_sources(wh, _t(spark, input_dir, "raw_json_lines"))
    return spark.createDataFrame(
        [(r["table_name"], r["rows_loaded"], r["batches_loaded"], r["batches_rejected"], r["lines_skipped"]) for r in rows],
        "table_name string, rows_loaded bigint, batches_loaded bigint, batches_rejected bigint, lines_skipped bigint",
    )


def load_warehouse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the five tables from staged rows into a warehouse holding an earlier load."""
    wh = _seeded_warehouse(spark, input_dir)
    events, songs = _staged_inputs(spark, input_dir)
    return warehouse.results_frame(spark, warehouse.load_warehouse(wh, events, songs))


def run_etl(spark: SparkSession, input_dir: str) -> DataFrame:
    """The whole job from landed JSON lines to the star schema, with each table's outcome."""
    wh = warehouse.Warehouse(spark)
    rows = warehouse.run_etl(wh, _t(spark, input_dir, "raw_json_lines"))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, status string")


def rerun_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Row counts after a first and a second run over the same inputs, in both modes."""
    events, songs = _staged_inputs(spark, input_dir)
    out = []
    for mode in warehouse.MODES:
        wh = _fresh_warehouse(spark)
        warehouse.load_warehouse(wh, events, songs, mode=mode)
        first = {n: wh.count(n) for n in schemas.LOAD_ORDER}
        warehouse.load_warehouse(wh, events, songs, mode=mode)
        out += [(mode, n, first[n], wh.count(n)) for n in schemas.LOAD_ORDER]
    return spark.createDataFrame(
        out, "mode string, table_name string, rows_after_run1 bigint, rows_after_run2 bigint"
    )


def resume_after_failure(spark: SparkSession, input_dir: str) -> DataFrame:
    """A load interrupted after artists and songs, restarted whole in new-only mode."""
    events, songs = _staged_inputs(spark, input_dir)
    wh = _fresh_warehouse(spark)
    warehouse.load_warehouse(wh, events, songs, mode="append", stop_after="songs")
    # The load log shows which steps the stopped run committed; the restart runs every step
    # in new-only mode, so those tables take nothing twice and the others load in full.
    committed = {r.table_name for r in wh.committed_steps().select("table_name").distinct().collect()}
    if committed - set(schemas.LOAD_ORDER):
        raise RuntimeError(f"unknown tables in the load log: {sorted(committed)}")
    warehouse.load_warehouse(wh, events, songs, mode="new_only")
    return spark.createDataFrame([(n, wh.count(n)) for n in schemas.LOAD_ORDER], "table_name string, row_count bigint")


def append_songplays_new_only(spark: SparkSession, input_dir: str) -> DataFrame:
    """This load's new song plays appended to the fact, ids above the largest existing id."""
    wh = _fresh_warehouse(spark)
    wh.append("songplays", _t(spark, input_dir, "prior_songplays"))
    events = _t(spark, input_dir, "listen_events")
    rows = builders.build_songplays(
        events,
        _t(spark, input_dir, "song_catalog"),
        id_start=wh.next_songplay_id(),
        existing=wh.table("songplays", *warehouse.days_of(events)),
    )
    added = materialize(rows, "songplays-added")
    wh.append("songplays", added)
    return added


def scan_songplays_by_date(
    spark: SparkSession, input_dir: str, from_date: str = "2024-10-14", to_date: str = "2024-10-20"
) -> DataFrame:
    """Song plays of an inclusive date range; the scan skips files and row groups of other dates."""
    first, after = F.lit(from_date).cast("timestamp_ntz"), F.lit(to_date).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    return _t(spark, input_dir, "prior_songplays").where((F.col("start_time") >= first) & (F.col("start_time") < after))


# Upkeep and repeated deliveries ---------------------------------------------------------------


def remove_repeated_songplays(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fact table cleaned of plays that a rerun appended again, written in place of the old one."""
    wh = _fresh_warehouse(spark)
    wh.append("songplays", _t(spark, input_dir, "prior_songplays"))
    wh.replace("songplays", materialize(upkeep.remove_repeated_songplays(wh.table("songplays")), "cleaned-songplays"))
    return wh.table("songplays")


def erase_listeners(spark: SparkSession, input_dir: str, user_ids: list[int] | None = None) -> DataFrame:
    """Write the event log, users table and fact without the given listeners (default: all who cancelled)."""
    events = _t(spark, input_dir, "listen_events")
    ids = activity.churned_users(events) if user_ids is None else spark.createDataFrame([(i,) for i in user_ids], "user_id int")
    ids = materialize(ids.select("user_id"), "erased-listeners")
    out = []
    for name, column in (("listen_events", "userId"), ("known_users", "user_id"), ("prior_songplays", "user_id")):
        rows = _t(spark, input_dir, name)
        before, after = rows.count(), materialize(upkeep.without_listeners(rows, column, ids), f"{name}-kept").count()
        out.append((name, before, before - after, after))
    return spark.createDataFrame(out, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def withdraw_delivery(spark: SparkSession, input_dir: str, log_date: str = "2024-12-16") -> DataFrame:
    """Write the event log, users, time and fact tables without what only the log files of one day brought."""
    events, catalogue = _t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog")
    loaded = {
        "listen_events": events,
        "users": materialize(builders.build_users(events, check=False), "users"),
        "time": materialize(builders.build_time(events), "time"),
        # Giving ids has written the fact.
        "songplays": builders.build_songplays(events, catalogue, check=False),
    }
    kept = upkeep.withdraw_delivery(*loaded.values(), catalogue, log_date)
    out = []
    for name, rows in kept.items():
        before, after = loaded[name].count(), materialize(rows, f"{name}-kept").count()
        out.append((name, before, before - after, after))
    return spark.createDataFrame(out, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def cluster_songplays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the fact so that filters on time, listener or song skip files, and return the range that each file covers."""
    facts = builders.build_songplays(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"), check=False)
    columns, path = ["start_time", "user_id", "song_id"], fresh_path(spark, "clustered-songplays")
    layout.write_tiled(facts, "songplay_id", columns, path)
    return layout.file_ranges(spark.read.parquet(path), columns).withColumnRenamed("rows", "facts")


def link_plays_to_one_song(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each play with the one catalogue song that was heard."""
    return song_links.link_plays_to_one_song(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


def song_feedback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plays, likes, dislikes and playlist additions per song."""
    return song_links.song_feedback(_t(spark, input_dir, "listen_events"))


def reconcile_dimensions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keys of the users, songs and artists tables that differ from what their sources hold now."""
    names = ("listen_events", "song_catalog", "known_users", "known_songs", "known_artists")
    return upkeep.reconcile_dimensions(*(_t(spark, input_dir, n) for n in names))


def stage_landing_folder(spark: SparkSession, input_dir: str, database: str | None = None) -> DataFrame:
    """Stage all files below ``input_dir`` (one folder per source and batch) and report on each file."""
    return deliveries.stage_folder(warehouse.Warehouse(spark, database), input_dir)


def stage_redelivered_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage files that were delivered several times once, and return the ledger of all deliveries."""
    return deliveries.stage_deliveries(_fresh_warehouse(spark), _t(spark, input_dir, "redelivered_json_lines"))


def load_weekly_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the event log week by week into one warehouse, with each run's outcome per table."""
    rows = deliveries.load_weeks(warehouse.Warehouse(spark), _t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))
    return spark.createDataFrame(rows, "week_start date, table_name string, rows_added bigint, status string")


def suggest_song_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Catalogue songs whose title and artist resemble the texts of plays that match none."""
    return suggestions.suggest_song_matches(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


def artist_daily_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plays and listeners per artist and day."""
    return trends.artist_daily_trend(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


# Streaming jobs, run until the available input is consumed --------------------------------


def _stream_folders(spark: SparkSession, label: str) -> tuple[str, str]:
    root = fresh_path(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def _events_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    return stream_events.table_stream(spark, input_dir, "listen_events", schemas.LISTEN_EVENTS)


def follow_landing_folder(spark: SparkSession, input_dir: str, state_dir: str | None = None) -> DataFrame:
    """Take in the lines landed below ``input_dir`` since the last run with the same ``state_dir``; returns all taken in so far."""
    return landed_lines.follow(spark, input_dir, state_dir or fresh_path(spark, "followed-folder"))


def stream_dedupe_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """The event stream with each distinct row passed on once."""
    stream_events.use_rocksdb_state(spark)
    out, ckpt = _stream_folders(spark, "stream-dedupe")
    stream_events.run_to_end(stream_events.dedupe_events(_events_stream(spark, input_dir), out, ckpt))
    return spark.read.schema(schemas.LISTEN_EVENTS).parquet(out)


def stream_late_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """The side table of rows delivered two or more days after their event day."""
    stream_events.use_rocksdb_state(spark)
    root = fresh_path(spark, "stream-late")
    for q in stream_events.route_late_rows(
        _events_stream(spark, input_dir), f"{root}/late", f"{root}/on_time", f"{root}/checkpoint"
    ):
        stream_events.run_to_end(q)
    return spark.read.parquet(f"{root}/late")


def stream_hourly_plays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plays, listeners and paid plays per event hour, maintained from the stream."""
    stream_events.use_rocksdb_state(spark)
    out, ckpt = _stream_folders(spark, "stream-hourly")
    stream_events.run_to_end(stream_events.hourly_plays(_events_stream(spark, input_dir), out, ckpt))
    return stream_events.pivot_counts(spark.read.parquet(out), "hour_start", ["plays", "listeners", "paid_plays"])


def stream_daily_active_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily active listeners, paid listeners and plays, maintained from the stream."""
    stream_events.use_rocksdb_state(spark)
    out, ckpt = _stream_folders(spark, "stream-daily")
    stream_events.run_to_end(stream_events.daily_active_users(_events_stream(spark, input_dir), out, ckpt))
    return stream_events.pivot_counts(spark.read.parquet(out), "day", ["active_users", "paid_users", "plays"])


def stream_songplays(spark: SparkSession, input_dir: str) -> DataFrame:
    """The song-play fact maintained from the event stream against the catalogue."""
    stream_events.use_rocksdb_state(spark)
    out, ckpt = _stream_folders(spark, "stream-songplays")
    query = stream_events.songplays(_events_stream(spark, input_dir), _t(spark, input_dir, "song_catalog"), out, ckpt)
    stream_events.run_to_end(query)
    return stream_events.read_songplays(spark, out)


def stream_stage_log_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """staging_events filled from the stream of landed event lines, whole batches only."""
    stream_events.use_rocksdb_state(spark)
    wh = _fresh_warehouse(spark)
    lines = stream_events.table_stream(spark, input_dir, "raw_json_lines", json_lines.RAW_LINES)
    holding = f"{wh.location}/_holding"
    stream_events.run_to_end(stream_staging.hold_lines(lines, holding, f"{wh.location}/_holding_checkpoint"))
    stream_staging.promote_complete_batches(wh, holding)
    return wh.table("staging_events")


# Graph jobs -------------------------------------------------------------------------------


def artist_transition_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """PageRank of artists over which artist's song follows which within sessions."""
    return graph.artist_transition_rank(_t(spark, input_dir, "listen_events"))


def listener_song_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Connected communities of listeners linked by songs they both played."""
    return graph.listener_song_components(_t(spark, input_dir, "listen_events"))


def similar_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten songs with the most similar listener sets, for each catalogue song."""
    return graph.similar_songs(builders.songplay_rows(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog")))


# Listeners over time, and what goes together --------------------------------------------------


def songplays_with_user_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every song play with the listener's names and gender as they were when it happened."""
    return timelines.songplays_with_user_history(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


def listening_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pairs of listeners in one location whose plays overlap."""
    return timelines.listening_together(_t(spark, input_dir, "listen_events"))


def time_until_cancellation(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many listeners stay for how many days before they cancel."""
    return timelines.time_until_cancellation(_t(spark, input_dir, "listen_events"))


def play_subtotals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plays and listeners by day, level and location with all subtotals."""
    return trends.play_subtotals(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


def unusual_hours(spark: SparkSession, input_dir: str, threshold: float = 5) -> DataFrame:
    """Hours with far more or far fewer plays than usual for that hour of the week."""
    return trends.unusual_hours(_t(spark, input_dir, "listen_events"), threshold)


def session_song_rules(spark: SparkSession, input_dir: str, min_support: float = 0.05, min_confidence: float = 0.5) -> DataFrame:
    """Songs that belong together in a session, as rules to a further song."""
    return patterns.session_song_rules(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"), min_support, min_confidence)


def frequent_page_paths(spark: SparkSession, input_dir: str, min_share: float = 0.2) -> DataFrame:
    """Paths that many sessions take through the pages of the service."""
    return patterns.frequent_page_paths(_t(spark, input_dir, "listen_events"), min_share)


def matching_accounts(spark: SparkSession, input_dir: str, min_songs: int = 5, min_similarity: float = 0.3) -> DataFrame:
    """Pairs of listeners who play much the same songs."""
    return patterns.matching_accounts(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"), min_songs, min_similarity)


def songs_on_the_rise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Songs whose plays grew most against the week before."""
    return trends.songs_on_the_rise(_t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"))


# Models -----------------------------------------------------------------------------------


def churn_prediction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Churn probability of every listener from a model trained on cancellation events."""
    return models.churn_prediction(_t(spark, input_dir, "listen_events"))


def song_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ten unplayed catalogue songs per listener by collaborative filtering on play counts."""
    songs = _t(spark, input_dir, "song_catalog")
    return models.song_recommendations(star.facts(_t(spark, input_dir, "listen_events"), songs), songs)


def listener_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Listener segments by listening hours, volume, level and platform."""
    return models.listener_segments(_t(spark, input_dir, "listen_events"))


def stream_user_level_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each listener's current level and number of level changes, from the event stream."""
    stream_events.use_rocksdb_state(spark)
    out, ckpt = _stream_folders(spark, "stream-levels")
    stream_events.run_to_end(stream_state.user_level_state(_events_stream(spark, input_dir), out, ckpt))
    return stream_state.current_levels(spark, out)


def stream_gap_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Listener sessions cut by 30 minutes of inactivity, maintained from the event stream."""
    stream_events.use_rocksdb_state(spark)
    out, ckpt = _stream_folders(spark, "stream-gaps")
    stream_events.run_to_end(stream_state.gap_sessions(_events_stream(spark, input_dir), out, ckpt))
    return stream_state.merged_sessions(spark, out)


def unknown_json_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """JSON keys in landed lines that no staging column takes."""
    return json_lines.unknown_json_keys(_t(spark, input_dir, "raw_json_lines"))


def json_type_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """How each known JSON key arrives: number, string, null, other or missing."""
    return json_lines.json_type_drift(_t(spark, input_dir, "raw_json_lines"))


# Single steps over whole tables --------------------------------------------------------------


def coerce_to_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Delivered events converted to the typed staging columns."""
    return primitives.coerce_to_schema(_t(spark, input_dir, "listen_events"))


def filter_plays(spark: SparkSession, input_dir: str) -> DataFrame:
    """The events that are song plays."""
    return primitives.filter_plays(_t(spark, input_dir, "listen_events"))


def project_rename(spark: SparkSession, input_dir: str) -> DataFrame:
    """Play columns under their warehouse names."""
    return primitives.project_rename(_t(spark, input_dir, "listen_events"))


def reuse_derived_column(spark: SparkSession, input_dir: str) -> DataFrame:
    """Event seconds reused for their hour and weekday, evening events only."""
    return primitives.reuse_derived_column(_t(spark, input_dir, "listen_events"))


def distinct_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct catalogue records."""
    return primitives.distinct_rows(_t(spark, input_dir, "song_catalog"))


def distinct_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """User ids already in the users table."""
    return primitives.distinct_keys(_t(spark, input_dir, "known_users"))


def new_keys_only(spark: SparkSession, input_dir: str) -> DataFrame:
    """Catalogue song ids not yet in the songs table, with SQL NOT IN semantics."""
    return primitives.new_keys_only(_t(spark, input_dir, "song_catalog"), _t(spark, input_dir, "known_songs"))


def parse_epoch_ms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Event time text as epoch milliseconds."""
    return primitives.parse_epoch_ms(_t(spark, input_dir, "listen_events"))


def ms_to_seconds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Event time as whole epoch seconds."""
    return primitives.ms_to_seconds(_t(spark, input_dir, "listen_events"))


def epoch_to_timestamp(spark: SparkSession, input_dir: str) -> DataFrame:
    """Event time as a UTC wall-clock second."""
    return primitives.epoch_to_timestamp(_t(spark, input_dir, "listen_events"))


def extract_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hour of every event second."""
    return primitives.calendar_part(_t(spark, input_dir, "listen_events"), "hour")


def extract_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Day of month of every event second."""
    return primitives.calendar_part(_t(spark, input_dir, "listen_events"), "day")


def extract_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """ISO week of every event second."""
    return primitives.calendar_part(_t(spark, input_dir, "listen_events"), "week")


def extract_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month of every event second."""
    return primitives.calendar_part(_t(spark, input_dir, "listen_events"), "month")


def extract_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calendar year of every event second."""
    return primitives.calendar_part(_t(spark, input_dir, "listen_events"), "year")


def extract_weekday(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekday (Sunday = 0) of every event second."""
    return primitives.calendar_part(_t(spark, input_dir, "listen_events"), "weekday")


def assignment_cast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Catalogue durations as the songs table stores them."""
    return primitives.assignment_cast(_t(spark, input_dir, "song_catalog"))


def load_json_auto(spark: SparkSession, input_dir: str) -> DataFrame:
    """Landed song lines bound to staging columns by key name."""
    return json_lines.stage_lines(_t(spark, input_dir, "raw_json_lines"), json_lines.SONG_SOURCE)


def write_sorted(spark: SparkSession, input_dir: str) -> DataFrame:
    """The users dimension written range-sorted by user_id, read back."""
    wh = _fresh_warehouse(spark)
    wh.append("users", builders.build_users(_t(spark, input_dir, "listen_events"), check=False))
    return wh.table("users")


def write_bucketed(spark: SparkSession, input_dir: str) -> DataFrame:
    """The artists dimension written bucketed by artist_id, read back."""
    wh = _fresh_warehouse(spark)
    wh.append("artists", builders.build_artists(_t(spark, input_dir, "song_catalog")))
    return wh.table("artists")


def append_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """The current users table with this load's new listeners appended, read back."""
    wh = _fresh_warehouse(spark)
    wh.append("users", _t(spark, input_dir, "known_users"))
    wh.append("users", builders.build_users(_t(spark, input_dir, "listen_events"), existing=wh.table("users")))
    return wh.table("users")


def scan_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """The whole fact table read back from the warehouse, without its storage-only column."""
    wh = _fresh_warehouse(spark)
    wh.append("songplays", _t(spark, input_dir, "prior_songplays"))
    return wh.table("songplays")


def assign_identity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Gap-free surrogate ids over the distinct matched plays, without the NOT NULL check."""
    return builders.build_songplays(
        _t(spark, input_dir, "listen_events"), _t(spark, input_dir, "song_catalog"), check=False
    )
