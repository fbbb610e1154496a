"""Reports over time spans: attributes in force at a play, listeners who listen at once, and how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions import epoch_ms_to_start_time, round_half_away, user_id_int
from tunestar.operators import distinct_rows_with, plays_of
from tunestar.operators.sequence import with_latest
from tunestar.plans.sessions import VERSION_ORDER, user_versions
from tunestar.plans.star import facts
from tunestar.session import materialize

DAY_MS = 86_400_000
# Plays are compared within spans of this length, so two plays in one span are likely to overlap.
OVERLAP_SPAN_MS = 300_000


def songplays_with_user_history(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Each fact with its listener's names and gender as they were at that time.

    Facts hold whole seconds, so an attribute is in force from the second in which it was first seen.
    """
    attributes = ["valid_from", "first_name", "last_name", "gender"]
    versions = user_versions(events).select(
        user_id_int("userId").alias("user_id"), epoch_ms_to_start_time("ts").alias("start_time"),
        *VERSION_ORDER, "level", F.col("ts").alias("valid_from"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender",
    )
    order = [*VERSION_ORDER, "first_name", "last_name", "gender", "level"]
    # Both are read twice, for the hours and for what carries over between them.
    plays, versions = materialize(facts(events, songs), "plays"), materialize(versions, "listener-versions")
    return with_latest(plays, versions, "user_id", "start_time", order, attributes, F.date_trunc("hour", "start_time"))


SONGPLAYS_WITH_USER_HISTORY_SQL = """
WITH f AS (
  SELECT DISTINCT date_trunc('second', make_timestamp(e.ts * 1000)) AS start_time, CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id,
         e.level, s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM listen_events e JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name WHERE e.page = 'NextSong'),
v AS (SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, ts, sessionId, itemInSession, firstName, lastName, gender, level
      FROM listen_events WHERE page = 'NextSong' AND userId <> ''),
q AS (SELECT *, row_number() OVER w AS rn, lag((firstName, lastName, gender, level)) OVER w AS pv FROM v
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, firstName NULLS FIRST, lastName NULLS FIRST,
                   gender NULLS FIRST, level NULLS FIRST)),
s AS (SELECT user_id, ts // 1000 AS second, arg_max((ts, firstName, lastName, gender), rn) AS r FROM q
      WHERE rn = 1 OR pv IS DISTINCT FROM (firstName, lastName, gender, level) GROUP BY 1, 2)
SELECT f.*, r[1] AS valid_from, r[2] AS first_name, r[3] AS last_name, r[4] AS gender
FROM f ASOF LEFT JOIN s ON f.user_id = s.user_id AND epoch_ms(f.start_time) // 1000 >= s.second
"""


def listening_together(events: DataFrame, span_ms: int = OVERLAP_SPAN_MS) -> DataFrame:
    """Pairs of listeners in one location whose plays overlap: how often, how long and since when.

    A play is dealt to every span of time it touches and meets the others there. The span in which the later of two
    plays starts decides on them, so each pair of plays counts once.
    """
    end = F.col("ts") + round_half_away("length").cast("bigint") * 1000
    plays = plays_of(events).where("userId <> '' AND location IS NOT NULL")
    plays = distinct_rows_with(plays, "location", "userId", "ts", "length").select(
        "location", user_id_int("userId").alias("user_id"), "ts", end.alias("end")
    )
    spans = F.sequence(F.floor(F.col("ts") / span_ms), F.floor((F.col("end") - 1) / span_ms))
    plays = plays.where("end > ts").select("*", F.explode(spans).alias("span"))
    other = plays.select("location", "span", *(F.col(c).alias(f"other_{c}") for c in ("user_id", "ts", "end")))
    start, stop = F.greatest("ts", "other_ts"), F.least("end", "other_end")
    pairs = plays.join(other, ["location", "span"]).where((F.col("user_id") < F.col("other_user_id")) & (start < stop))
    return (
        pairs.where(F.floor(start / span_ms) == F.col("span"))
        .groupBy("location", "user_id", "other_user_id")
        .agg(F.count("*").alias("overlaps"), F.sum(stop - start).alias("overlap_ms"), F.min(start).alias("first_ts"))
    )


LISTENING_TOGETHER_SQL = """
WITH p AS (SELECT location, CAST(userId AS INTEGER) AS u, ts, ts + 1000 * CAST(round(CAST(length AS DECIMAL(30, 10))) AS BIGINT) AS stop
           FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' AND userId <> '' AND location IS NOT NULL)
SELECT a.location, a.u AS user_id, b.u AS other_user_id, count(*) AS overlaps,
       CAST(sum(least(a.stop, b.stop) - greatest(a.ts, b.ts)) AS BIGINT) AS overlap_ms, min(greatest(a.ts, b.ts)) AS first_ts
FROM p a JOIN p b ON a.location = b.location AND a.u < b.u AND a.ts < b.stop AND b.ts < a.stop AND a.stop > a.ts AND b.stop > b.ts
GROUP BY 1, 2, 3
"""


def time_until_cancellation(events: DataFrame) -> DataFrame:
    """The share of listeners who stay longer than each number of days at which somebody cancelled.

    This is the Kaplan-Meier estimate: listeners who haven't cancelled count for as long as they were seen.
    The running product goes over one row for each number of days.
    """
    left = F.min(F.when(F.col("page") == "Cancellation Confirmation", F.col("ts")))
    seen = events.where("userId <> ''").groupBy("userId").agg(F.min("ts").alias("first"), left.alias("left"), F.max("ts").alias("last"))
    days = F.floor((F.coalesce("left", "last") - F.col("first")) / DAY_MS).cast("int")
    daily = seen.groupBy(days.alias("days")).agg(F.count("*").alias("ended"), F.count("left").alias("cancelled"))
    at_risk = F.sum("ended").over(Window.orderBy(F.desc("days")))
    risk = daily.select("days", at_risk.alias("at_risk"), "cancelled").where("cancelled > 0")
    kept = F.collect_list(1 - F.col("cancelled") / F.col("at_risk")).over(Window.orderBy("days"))
    return risk.select("days", "at_risk", "cancelled", F.aggregate(kept, F.lit(1.0), lambda product, share: product * share).alias("survival"))


TIME_UNTIL_CANCELLATION_SQL = """
WITH u AS (SELECT min(ts) AS a, min(ts) FILTER (WHERE page = 'Cancellation Confirmation') AS c, max(ts) AS z
           FROM listen_events WHERE userId <> '' GROUP BY userId),
d AS (SELECT CAST((coalesce(c, z) - a) // 86400000 AS INTEGER) AS days, c IS NOT NULL AS gone FROM u),
r AS (SELECT days, (SELECT count(*) FROM d x WHERE x.days >= d.days) AS at_risk, count(*) AS cancelled FROM d WHERE gone GROUP BY days)
SELECT days, at_risk, cancelled, product(1 - cancelled / at_risk) OVER (ORDER BY days) AS survival FROM r
"""
