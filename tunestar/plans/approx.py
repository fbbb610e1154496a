"""Cheap estimates with stated error bounds, and reproducible sampling.

Spark's sketches are mergeable aggregates: each task builds a partial sketch and only
the sketches are shuffled, so one hot song or session never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions import epoch_ms_to_date
from tunestar.operators import distinct_rows_with, plays_of

# A sketch of 2^14 registers has a relative standard deviation under 1%, which keeps a 5%
# bound at five deviations. It starts as a short list, so songs with few listeners stay small.
SKETCH_SIZE = 14
# percentile_approx accuracy: rank error at most n / accuracy, far inside 1% of n.
QUANTILE_ACCURACY = 10_000


def _named_plays(events: DataFrame) -> DataFrame:
    return plays_of(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull())


def approx_listeners_per_song(events: DataFrame) -> DataFrame:
    """Exact plays and a HyperLogLog estimate of distinct listeners per song text."""
    return _named_plays(events).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("userId") != "", F.col("userId")), SKETCH_SIZE)), F.lit(0)
        ).alias("listeners_est"),
    )


APPROX_LISTENERS_PER_SONG_SQL = """
SELECT song, artist, count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners_est
FROM listen_events WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY song, artist
"""


def approx_session_quantiles(events: DataFrame) -> DataFrame:
    """Per level: sessions, and quantiles of plays per session and of play length."""
    plays = distinct_rows_with(plays_of(events), "userId", "sessionId", "ts", "itemInSession", "level", "length")
    sessions = plays.groupBy("userId", "sessionId").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.max_by("level", F.struct("ts", "itemInSession")).alias("level"),
    )
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    per_session = sessions.groupBy("level").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx(F.col("n_plays").cast("double"), probs, QUANTILE_ACCURACY).alias("_q"),
    )
    per_play = (
        plays.where(F.col("length").isNotNull())
        .groupBy("level")
        .agg(F.percentile_approx(F.col("length").cast("double"), probs, QUANTILE_ACCURACY).alias("_lq"))
    )
    return per_session.join(per_play, "level", "left").select(
        "level",
        "sessions",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        F.col("_lq")[0].alias("len_p50"),
        F.col("_lq")[1].alias("len_p90"),
        F.col("_lq")[2].alias("len_p99"),
    )


def heavy_songs(events: DataFrame, support: float = 0.002, error: float = 0.001) -> DataFrame:
    """Song texts played at least ``support`` of all plays, with counts within ``error`` of all plays.

    Counts come from one aggregation pass whose partial (map-side) step combines each
    task's rows before the shuffle; they are exact, so the stated error holds with room.
    Pairs below ``support - error / 2`` are left out, which excludes everything under
    ``support - error``.
    """
    plays = _named_plays(events)
    counts = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays_est"))
    total = plays.agg(F.count(F.lit(1)).alias("_n"))
    threshold = F.col("_n") * F.lit(support - error / 2)
    # The total is a single row.
    return counts.crossJoin(total).where(F.col("plays_est") >= threshold).select("song", "artist", "plays_est")


def sample_plays_by_day(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of each day's distinct plays.

    A row is kept when a seeded hash of its content falls under ``fraction``, so the
    same input gives the same sample regardless of partitioning or task retries, and
    every day keeps about the same share of its plays.
    """
    plays = plays_of(events.distinct())
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in events.columns]), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return plays.where(u < F.lit(fraction)).select(epoch_ms_to_date("ts").alias("play_date"), *events.columns)
