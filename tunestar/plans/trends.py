"""Trends over time: artists by day, sessions by length, and how many plays run at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions import epoch_ms_to_start_time, iso_week_start, round_half_away
from tunestar.operators import distinct_rows_with, plays_of
from tunestar.plans.star import facts

HOUR_MS = 3_600_000


def artist_daily_trend(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and listeners of each artist on each day with a play; the name is the artist's least one."""
    names = songs.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    daily = (
        facts(events, songs)
        .groupBy("artist_id", F.to_date("start_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    )
    return daily.join(names, "artist_id", "left").select("artist_id", "day", "artist_name", "plays", "listeners")


ARTIST_DAILY_TREND_SQL = """
WITH f AS (
  SELECT DISTINCT date_trunc('second', make_timestamp(e.ts * 1000)) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id, e.sessionId, e.location, e.userAgent
  FROM listen_events e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong'),
n AS (SELECT artist_id, min(artist_name) AS artist_name FROM song_catalog GROUP BY artist_id)
SELECT f.artist_id, CAST(f.start_time AS DATE) AS day, n.artist_name, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM f JOIN n ON n.artist_id = f.artist_id GROUP BY 1, 2, 3
"""


def plays_by_session_length(events: DataFrame, bucket_minutes: int = 30) -> DataFrame:
    """Sessions with a play, and their plays, in buckets of ``bucket_minutes`` of session length."""
    sessions = events.distinct().groupBy("userId", "sessionId").agg(
        (F.max("ts") - F.min("ts")).alias("ms"), F.count_if(F.col("page") == "NextSong").alias("plays")
    )
    bucket = F.floor(F.col("ms") / F.lit(60_000 * bucket_minutes)) * bucket_minutes
    return (
        sessions.where("plays > 0")
        .groupBy(bucket.cast("int").alias("minutes_from"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("plays").alias("plays"))
    )


PLAYS_BY_SESSION_LENGTH_SQL = """
WITH s AS (SELECT userId, sessionId, max(ts) - min(ts) AS ms, count(*) FILTER (WHERE page = 'NextSong') AS plays
           FROM (SELECT DISTINCT * FROM listen_events) GROUP BY userId, sessionId)
SELECT CAST(ms // 1800000 * 30 AS INTEGER) AS minutes_from, count(*) AS sessions, CAST(sum(plays) AS BIGINT) AS plays
FROM s WHERE plays > 0 GROUP BY 1
"""


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """For each hour in which a play runs, the most plays running at once and when that was first so.

    Each play counts from its start up to its end in every hour it touches. Starts and ends are
    first summed per instant, so an hour is one window over at most its 3.6 million milliseconds,
    however many plays it has.
    """
    plays = plays_of(events.distinct()).select("ts", (F.col("ts") + round_half_away("length").cast("bigint") * 1000).alias("end"))
    hours = F.sequence(F.floor(F.col("ts") / HOUR_MS), F.floor((F.col("end") - 1) / HOUR_MS))
    touched = plays.where("end > ts").select("ts", "end", F.explode(hours).alias("hour")).withColumn("hour", F.col("hour") * HOUR_MS)
    starts = F.struct(F.greatest("ts", "hour").alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    changes = touched.select("hour", F.explode(F.array(starts, ends)).alias("c")).where(F.col("c.at") < F.col("hour") + HOUR_MS)
    instants = changes.groupBy("hour", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = instants.select("hour", "at", F.sum("change").over(so_far).alias("plays"))
    peak = running.groupBy("hour").agg(F.max(F.struct(F.col("plays"), (-F.col("at")).alias("sooner"))).alias("p"))
    return peak.select(epoch_ms_to_start_time("hour").alias("hour_start"), F.col("p.plays").alias("peak_plays"), (-F.col("p.sooner")).alias("peak_ts"))


def play_subtotals(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and listeners for every combination of day, level and location, subtotals and grand total included.

    Plays are first summed per listener, so the eight groupings work on that smaller table.
    """
    by = ["day", "level", "location"]
    heard = facts(events, songs).groupBy(F.to_date("start_time").alias("day"), "level", "location", "user_id").agg(F.count("*").alias("plays"))
    flags = [(F.grouping(c) == 0).alias(f"by_{c}") for c in by]
    totals = heard.cube(*by).agg(*flags, F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("listeners"))
    return totals.select(*(f"by_{c}" for c in by), *by, F.coalesce("plays", F.lit(0)).alias("plays"), "listeners")


PLAY_SUBTOTALS_SQL = """
WITH f AS (
  SELECT DISTINCT date_trunc('second', make_timestamp(e.ts * 1000)) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id, e.sessionId, e.location, e.userAgent
  FROM listen_events e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong'),
d AS (SELECT CAST(start_time AS DATE) AS day, level, location, user_id FROM f)
SELECT grouping(day) = 0 AS by_day, grouping(level) = 0 AS by_level, grouping(location) = 0 AS by_location,
       day, level, location, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM d GROUP BY CUBE (day, level, location)
"""


def unusual_hours(events: DataFrame, threshold: float = 5) -> DataFrame:
    """Every hour between the first and the last play, with the plays usual for that hour of the week.

    What is usual is the median over all weeks, and how far plays stray from it is the median distance, so an
    outage or a burst hardly changes either. Hours without plays count as such.
    """
    hourly = distinct_rows_with(plays_of(events), "ts").groupBy(F.floor(F.col("ts") / HOUR_MS).alias("hour")).agg(F.count("*").alias("plays"))
    span = hourly.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a IS NOT NULL")
    hours = span.select(F.explode(F.sequence("a", "b")).alias("hour")).join(hourly, "hour", "left")
    hours = hours.select("hour", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"), F.pmod("hour", F.lit(168)).alias("slot"))
    usual = hours.join(hours.groupBy("slot").agg(F.median("plays").alias("expected")), "slot")
    spread = usual.groupBy("slot").agg(F.median(F.abs(F.col("plays") - F.col("expected"))).alias("deviation"))
    usual = usual.join(spread, "slot").withColumn("limit", F.greatest("deviation", F.lit(1.0)) * threshold)
    over = F.col("plays") - F.col("expected")
    status = F.when(over > F.col("limit"), "burst").when(-over > F.col("limit"), "outage").otherwise("usual")
    return usual.select(epoch_ms_to_start_time(F.col("hour") * HOUR_MS).alias("hour_start"), "plays", "expected", "deviation", status.alias("status"))


UNUSUAL_HOURS_SQL = """
WITH h AS (SELECT ts // 3600000 AS hour, count(*) AS n FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' GROUP BY 1),
a AS (SELECT unnest(range((SELECT min(hour) FROM h), (SELECT max(hour) + 1 FROM h))) AS hour),
p AS (SELECT a.hour, coalesce(n, 0) AS plays, a.hour % 168 AS slot FROM a LEFT JOIN h ON h.hour = a.hour),
e AS (SELECT *, median(plays) OVER (PARTITION BY slot) AS expected FROM p),
d AS (SELECT *, median(abs(plays - expected)) OVER (PARTITION BY slot) AS deviation FROM e)
SELECT make_timestamp(hour * 3600000000) AS hour_start, plays, expected, deviation,
       CASE WHEN plays - expected > 5 * greatest(deviation, 1) THEN 'burst'
            WHEN expected - plays > 5 * greatest(deviation, 1) THEN 'outage' ELSE 'usual' END AS status
FROM d
"""


def songs_on_the_rise(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Songs with more plays than in the ISO week before, ranked within each week by how many more.

    The first week has none before it and is left out.
    """
    weekly = facts(events, songs, "song_id", "start_time").groupBy("song_id", iso_week_start("start_time").alias("week_start")).agg(F.count("*").alias("plays"))
    first = weekly.agg(F.min("week_start").alias("first"))
    before = weekly.select("song_id", F.date_add("week_start", 7).alias("week_start"), F.col("plays").alias("plays_before"))
    grown = weekly.join(before, ["song_id", "week_start"], "left").withColumn("plays_before", F.coalesce("plays_before", F.lit(0).cast("bigint")))
    grown = grown.withColumn("growth", F.col("plays") - F.col("plays_before")).where("growth > 0")
    grown = grown.join(F.broadcast(first), F.col("week_start") > F.col("first"))  # one row
    in_week = Window.partitionBy("week_start").orderBy(F.desc("growth"), "song_id")
    names = songs.groupBy("song_id").agg(F.min(F.struct("title", "artist_name")).alias("name"))
    ranked = grown.withColumn("rank", F.row_number().over(in_week)).join(names, "song_id")
    return ranked.select("week_start", "rank", "song_id", "name.title", "name.artist_name", "plays", "plays_before", "growth")


SONGS_ON_THE_RISE_SQL = """
WITH f AS (
  SELECT DISTINCT date_trunc('second', make_timestamp(e.ts * 1000)) AS start_time,
         CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id, e.sessionId, e.location, e.userAgent
  FROM listen_events e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong'),
w AS (SELECT song_id, CAST(date_trunc('week', start_time) AS DATE) AS week_start, count(*) AS plays FROM f GROUP BY 1, 2),
g AS (SELECT w.*, coalesce(b.plays, 0) AS plays_before, w.plays - coalesce(b.plays, 0) AS growth
      FROM w LEFT JOIN w b ON b.song_id = w.song_id AND b.week_start + 7 = w.week_start)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, g.song_id) AS INTEGER) AS rank,
       g.song_id, c.title, c.artist_name, plays, plays_before, growth
FROM g JOIN (SELECT DISTINCT song_id, title, artist_name FROM song_catalog) c ON c.song_id = g.song_id
WHERE growth > 0 AND week_start > (SELECT min(week_start) FROM w)
"""
