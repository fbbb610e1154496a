"""Activity reports over the event log: who listens when, where and on what.

Unless a report says otherwise, exact repeated rows (a log file delivered twice) count
once, a play is a row whose page is exactly 'NextSong', and listeners are distinct
non-empty ``userId`` values. Days and weeks are UTC dates of the event time ``ts``, not
of the file that delivered it, so late rows count on their own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions import (
    client_platform,
    epoch_ms_to_date,
    epoch_ms_to_start_time,
    iso_week_start,
    log_file_day,
    user_id_int,
    weekday_sunday_zero,
)
from tunestar.operators import distinct_rows_with, plays_of


def listener() -> Column:
    """The listener id, NULL for logged-out rows, for ``count_distinct``."""
    return F.when(F.col("userId") != "", F.col("userId"))


def listeners() -> Column:
    return F.count_distinct(listener())


def distinct_plays(events: DataFrame, *columns: str) -> DataFrame:
    """Each distinct play, with the given ``columns`` or all."""
    return distinct_rows_with(plays_of(events), *(columns or events.columns))


def daily_active_users(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("userId") != "").distinct()
    return (
        rows.groupBy(epoch_ms_to_date("ts").alias("day"))
        .agg(
            F.count_distinct("userId").alias("active_users"),
            F.count_distinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"),
            F.count_if(F.col("page") == "NextSong").alias("plays"),
        )
    )


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM (SELECT DISTINCT * FROM listen_events WHERE userId <> '') GROUP BY 1
"""


def weekly_active_users(events: DataFrame) -> DataFrame:
    active = (
        events.where(F.col("userId") != "")
        .select("userId", iso_week_start(epoch_ms_to_start_time("ts")).alias("week_start"))
        .distinct()
    )
    prev = active.select("userId", F.date_add("week_start", 7).alias("week_start"), F.lit(1).alias("_was"))
    return (
        active.join(prev, ["userId", "week_start"], "left")
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("active_users"), F.count("_was").alias("returning_users"))
    )


WEEKLY_ACTIVE_USERS_SQL = """
WITH a AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start
           FROM listen_events WHERE userId <> '')
SELECT a.week_start, count(*) AS active_users, count(p.userId) AS returning_users
FROM a LEFT JOIN a p ON p.userId = a.userId AND p.week_start = a.week_start - INTERVAL 7 DAY
GROUP BY 1
"""


def paid_share_by_day(events: DataFrame) -> DataFrame:
    plays = distinct_plays(events, "ts", "level")
    return (
        plays.groupBy(epoch_ms_to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("level") == "paid").alias("paid_plays"))
        .withColumn("paid_share", F.col("paid_plays").cast("double") / F.col("plays"))
    )


PAID_SHARE_BY_DAY_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       CAST(count(*) FILTER (WHERE level = 'paid') AS DOUBLE) / count(*) AS paid_share
FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' GROUP BY 1
"""


def listening_time_per_user(events: DataFrame) -> DataFrame:
    plays = distinct_plays(events, "userId", "length", "ts").where(F.col("userId") != "")
    return plays.groupBy("userId").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.col("length").cast("double")).alias("seconds"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    ).select(
        user_id_int("userId").alias("user_id"),
        "plays",
        "seconds",
        epoch_ms_to_start_time("_first").alias("first_play"),
        epoch_ms_to_start_time("_last").alias("last_play"),
    )


LISTENING_TIME_PER_USER_SQL = """
SELECT CAST(userId AS INTEGER) AS user_id, count(*) AS plays, sum(CAST(length AS DOUBLE)) AS seconds,
       date_trunc('second', make_timestamp(min(ts) * 1000)) AS first_play,
       date_trunc('second', make_timestamp(max(ts) * 1000)) AS last_play
FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' AND userId <> '' GROUP BY userId
"""


def plays_by_location(events: DataFrame) -> DataFrame:
    return distinct_plays(events, "location", "userId").groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"), listeners().alias("listeners")
    )


PLAYS_BY_LOCATION_SQL = """
SELECT location, count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' GROUP BY location
"""


def plays_by_hour_weekday(events: DataFrame) -> DataFrame:
    start = epoch_ms_to_start_time("ts")
    return (
        distinct_plays(events, "ts", "userId")
        .groupBy(weekday_sunday_zero(start).alias("weekday"), F.hour(start).alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"), listeners().alias("listeners"))
    )


PLAYS_BY_HOUR_WEEKDAY_SQL = """
SELECT CAST(dayofweek(make_timestamp(ts * 1000)) AS INTEGER) AS weekday,
       CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' GROUP BY 1, 2
"""


def client_platforms(events: DataFrame) -> DataFrame:
    return (
        distinct_plays(events, "userAgent", "userId")
        .groupBy(client_platform("userAgent").alias("platform"))
        .agg(F.count(F.lit(1)).alias("plays"), listeners().alias("listeners"))
    )


CLIENT_PLATFORMS_SQL = """
SELECT CASE WHEN userAgent IS NULL THEN 'unknown' WHEN contains(userAgent, 'iPhone') THEN 'ios'
            WHEN contains(userAgent, 'Android') THEN 'android' WHEN contains(userAgent, 'Macintosh') THEN 'mac'
            WHEN contains(userAgent, 'Windows') THEN 'windows' WHEN contains(userAgent, 'Linux') THEN 'linux'
            ELSE 'other' END AS platform,
       count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' GROUP BY 1
"""


def top_songs_per_location(events: DataFrame, top: int = 3) -> DataFrame:
    plays = distinct_plays(events, "location", "song", "artist").where(
        F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("location").isNotNull()
    )
    counts = plays.groupBy("location", "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("location").orderBy(F.col("plays").desc(), F.col("song"), F.col("artist"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("location", F.col("rank").cast("int"), "song", "artist", "plays")


TOP_SONGS_PER_LOCATION_SQL = """
SELECT location, CAST(rank AS INTEGER) AS rank, song, artist, plays FROM (
  SELECT location, song, artist, count(*) AS plays,
         row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, song, artist) AS rank
  FROM (SELECT DISTINCT * FROM listen_events)
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND location IS NOT NULL
  GROUP BY location, song, artist
) WHERE rank <= 3
"""


def new_listeners_by_week(events: DataFrame) -> DataFrame:
    first = (
        plays_of(events)
        .where(F.col("userId") != "")
        .groupBy("userId")
        .agg(F.min("ts").alias("_first"))
        .groupBy(iso_week_start(epoch_ms_to_start_time("_first")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("new_listeners"))
    )
    # One row per week with new listeners: a tiny table, so one partition is fine.
    w = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return first.withColumn("cumulative_listeners", F.sum("new_listeners").over(w))


NEW_LISTENERS_BY_WEEK_SQL = """
SELECT week_start, new_listeners, CAST(sum(new_listeners) OVER (ORDER BY week_start) AS BIGINT) AS cumulative_listeners
FROM (
  SELECT CAST(date_trunc('week', make_timestamp(first_ts * 1000)) AS DATE) AS week_start, count(*) AS new_listeners
  FROM (SELECT userId, min(ts) AS first_ts FROM listen_events WHERE page = 'NextSong' AND userId <> '' GROUP BY userId)
  GROUP BY 1
)
"""


def page_counts(events: DataFrame) -> DataFrame:
    return (
        events.distinct()
        .groupBy("page", "level")
        .agg(
            F.count(F.lit(1)).alias("events"),
            listeners().alias("listeners"),
            F.count_distinct("userId", "sessionId").alias("sessions"),
        )
    )


PAGE_COUNTS_SQL = """
SELECT page, level, count(*) AS events, count(DISTINCT NULLIF(userId, '')) AS listeners,
       count(DISTINCT (userId, sessionId)) AS sessions
FROM (SELECT DISTINCT * FROM listen_events) GROUP BY page, level
"""


def repeat_listens(events: DataFrame, min_plays: int = 5) -> DataFrame:
    plays = distinct_plays(events, "userId", "song", "artist", "ts").where(
        (F.col("userId") != "") & F.col("song").isNotNull() & F.col("artist").isNotNull()
    )
    return (
        plays.groupBy("userId", "song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(epoch_ms_to_date("ts")).alias("days"))
        .where(F.col("plays") >= min_plays)
        .select(user_id_int("userId").alias("user_id"), "song", "artist", "plays", "days")
    )


REPEAT_LISTENS_SQL = """
SELECT CAST(userId AS INTEGER) AS user_id, song, artist, count(*) AS plays,
       count(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) AS days
FROM (SELECT DISTINCT * FROM listen_events)
WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL AND artist IS NOT NULL
GROUP BY userId, song, artist HAVING count(*) >= 5
"""


def churned_users(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("userId") != "").distinct()
    cancels = rows.where(F.col("page") == "Cancellation Confirmation")
    first = cancels.groupBy("userId").agg(F.min("ts").alias("churn_ts"))
    churn = (
        cancels.join(first, "userId")
        .where(F.col("ts") == F.col("churn_ts"))
        .groupBy("userId", "churn_ts")
        .agg(F.max("level").alias("level"))
    )
    # Only churned listeners' rows are joined; the churn table has one row per listener.
    history = rows.join(churn.select("userId", "churn_ts"), "userId").groupBy("userId").agg(
        F.count_if((F.col("page") == "NextSong") & (F.col("ts") < F.col("churn_ts"))).alias("plays_before"),
        F.count_distinct(F.when(F.col("ts") <= F.col("churn_ts"), epoch_ms_to_date("ts"))).alias("days_active"),
    )
    return churn.join(history, "userId").select(
        user_id_int("userId").alias("user_id"), "churn_ts", "level", "plays_before", "days_active"
    )


CHURNED_USERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_events WHERE userId <> ''),
c AS (SELECT userId, min(ts) AS churn_ts FROM r WHERE page = 'Cancellation Confirmation' GROUP BY userId),
l AS (SELECT c.userId, c.churn_ts, max(r.level) AS level FROM c JOIN r ON r.userId = c.userId AND r.ts = c.churn_ts
      AND r.page = 'Cancellation Confirmation' GROUP BY c.userId, c.churn_ts)
SELECT CAST(l.userId AS INTEGER) AS user_id, l.churn_ts, l.level,
       count(*) FILTER (WHERE r.page = 'NextSong' AND r.ts < l.churn_ts) AS plays_before,
       count(DISTINCT CASE WHEN r.ts <= l.churn_ts THEN CAST(make_timestamp(r.ts * 1000) AS DATE) END) AS days_active
FROM l JOIN r ON r.userId = l.userId GROUP BY l.userId, l.churn_ts, l.level
"""


def upgrade_funnel(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("userId") != "")
    step1 = rows.where(F.col("page") == "Upgrade").groupBy("userId").agg(F.min("ts").alias("t1"))
    step2 = (
        rows.where(F.col("page") == "Submit Upgrade")
        .join(step1, "userId")
        .where(F.col("ts") > F.col("t1"))
        .groupBy("userId")
        .agg(F.min("ts").alias("t2"))
    )
    step3 = rows.where(F.col("level") == "paid").join(step2, "userId").where(F.col("ts") > F.col("t2"))
    counts = (
        step1.select(F.lit(1).alias("step"), F.lit("Upgrade").alias("page"), "userId")
        .unionByName(step2.select(F.lit(2).alias("step"), F.lit("Submit Upgrade").alias("page"), "userId"))
        .unionByName(step3.select(F.lit(3).alias("step"), F.lit("paid").alias("page"), "userId"))
        .groupBy("step", "page")
        .agg(F.count_distinct("userId").alias("listeners"))
    )
    steps = counts.sparkSession.createDataFrame(
        [(1, "Upgrade"), (2, "Submit Upgrade"), (3, "paid")], "step int, page string"
    )
    full = steps.join(counts, ["step", "page"], "left").select(
        F.col("step").cast("int"), "page", F.coalesce("listeners", F.lit(0)).alias("listeners")
    )
    # Three rows: the step-1 count is spread to all of them by a window over the whole table.
    base = F.first(F.when(F.col("step") == 1, F.col("listeners")), ignorenulls=True).over(Window.partitionBy())
    return full.withColumn(
        "rate", F.when(base > 0, F.col("listeners").cast("double") / base)
    )


UPGRADE_FUNNEL_SQL = """
WITH r AS (SELECT * FROM listen_events WHERE userId <> ''),
s1 AS (SELECT userId, min(ts) AS t1 FROM r WHERE page = 'Upgrade' GROUP BY userId),
s2 AS (SELECT r.userId, min(r.ts) AS t2 FROM r JOIN s1 ON r.userId = s1.userId
       WHERE r.page = 'Submit Upgrade' AND r.ts > s1.t1 GROUP BY r.userId),
s3 AS (SELECT DISTINCT r.userId FROM r JOIN s2 ON r.userId = s2.userId WHERE r.level = 'paid' AND r.ts > s2.t2),
n AS (SELECT 1 AS step, 'Upgrade' AS page, (SELECT count(*) FROM s1) AS listeners
      UNION ALL SELECT 2, 'Submit Upgrade', (SELECT count(*) FROM s2)
      UNION ALL SELECT 3, 'paid', (SELECT count(*) FROM s3))
SELECT CAST(step AS INTEGER) AS step, page, CAST(listeners AS BIGINT) AS listeners,
       CASE WHEN (SELECT count(*) FROM s1) > 0 THEN CAST(listeners AS DOUBLE) / (SELECT count(*) FROM s1) END AS rate
FROM n
"""


def retention_by_registration_week(events: DataFrame) -> DataFrame:
    rows = events.where((F.col("userId") != "") & F.col("registration").isNotNull())
    cohorts = rows.groupBy("userId").agg(F.min("registration").alias("_reg")).select(
        "userId",
        iso_week_start(epoch_ms_to_start_time(F.floor(F.col("_reg")).cast("bigint"))).alias("cohort_week"),
    )
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks = rows.select("userId", iso_week_start(epoch_ms_to_start_time("ts")).alias("week_start")).distinct()
    active = (
        weeks.join(cohorts, "userId")
        .groupBy("cohort_week", "week_start")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select("cohort_week", "week_start", "cohort_size", "active_users")


RETENTION_BY_REGISTRATION_WEEK_SQL = """
WITH r AS (SELECT * FROM listen_events WHERE userId <> '' AND registration IS NOT NULL),
c AS (SELECT userId, CAST(date_trunc('week', make_timestamp(CAST(floor(min(registration)) AS BIGINT) * 1000)) AS DATE)
        AS cohort_week FROM r GROUP BY userId),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
w AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start FROM r)
SELECT c.cohort_week, w.week_start, s.cohort_size, count(*) AS active_users
FROM w JOIN c ON c.userId = w.userId JOIN s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2, 3
"""


def log_file_summary(events: DataFrame) -> DataFrame:
    """Per delivered log file: rows, distinct rows, late rows and the event time range."""
    per_row = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_n"))
    late = epoch_ms_to_date("ts") < log_file_day("log_file")
    return per_row.groupBy("log_file").agg(
        log_file_day(F.first("log_file")).alias("file_day"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("bigint").alias("late_rows"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


LOG_FILE_SUMMARY_SQL = """
SELECT log_file, CAST(strptime(regexp_extract(log_file, 'log_data/(\\d{4}/\\d{2}/\\d{2})/', 1), '%Y/%m/%d') AS DATE)
         AS file_day,
       count(*) AS rows, count(DISTINCT (artist, auth, firstName, gender, itemInSession, lastName, length, level,
         location, method, page, registration, sessionId, song, status, ts, userAgent, userId)) AS distinct_rows,
       count(*) FILTER (WHERE CAST(make_timestamp(ts * 1000) AS DATE) <
         CAST(strptime(regexp_extract(log_file, 'log_data/(\\d{4}/\\d{2}/\\d{2})/', 1), '%Y/%m/%d') AS DATE)) AS late_rows,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM listen_events GROUP BY log_file
"""


def late_events_report(events: DataFrame) -> DataFrame:
    """Distinct rows by event day and by days between the event and its delivery file."""
    rows = events.distinct()
    event_day = epoch_ms_to_date("ts")
    return rows.groupBy(
        event_day.alias("event_day"), F.datediff(log_file_day("log_file"), event_day).alias("days_late")
    ).agg(F.count(F.lit(1)).alias("rows"))


LATE_EVENTS_REPORT_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_day,
       CAST(CAST(strptime(regexp_extract(log_file, 'log_data/(\\d{4}/\\d{2}/\\d{2})/', 1), '%Y/%m/%d') AS DATE)
            - CAST(make_timestamp(ts * 1000) AS DATE) AS INTEGER) AS days_late,
       count(*) AS rows
FROM (SELECT DISTINCT * FROM listen_events) GROUP BY 1, 2
"""


DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM listen_events"
