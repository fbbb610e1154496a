"""Streaming listener state: current subscription level and inactivity-gap sessions.

Rows may arrive in any order and none is discarded, so exact answers depend on every
row's neighbours. The stream keeps state per (listener, hour chunk), which stays bounded
however much one listener plays, and writes each updated chunk's summary; ``current_levels``
and ``merged_sessions`` combine the latest summaries across chunk boundaries with windows
over the small summary table. All of it runs as built-in expressions, without a call of
Python for each chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunestar.functions import row_hash, user_id_int
from tunestar.operators.sequence import DEFAULT_CHUNK_MS
from tunestar.plans.sessions import GAP_MS


def _chunked(stream: DataFrame) -> DataFrame:
    return stream.withColumn("chunk", F.floor(F.col("ts") / F.lit(DEFAULT_CHUNK_MS)).cast("bigint"))


def _write_versions(chunks: DataFrame, summary: list[Column], sink: str, checkpoint: str, once: bool) -> StreamingQuery:
    """Write the ``summary`` of each updated chunk, whose ``rows`` so far are an array."""

    def write(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.select("userId", "chunk", F.array_sort("rows").alias("rows"))
        summaries = ordered.select("userId", "chunk", *summary, F.lit(batch_id).alias("version"))
        summaries.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = chunks.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if once else writer).start()


def user_level_state(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep per listener-hour the levels and their order; write each updated hour's summary.

    That is its first and last row by (ts, sessionId, itemInSession, level) and the level changes between them.
    """
    rows = _chunked(stream.where((F.col("userId") != "") & F.col("level").isNotNull()))
    chunks = rows.groupBy("userId", "chunk").agg(F.collect_list(F.struct("ts", "sessionId", "itemInSession", "level")).alias("rows"))
    fields = {"ts": "ts", "sid": "sessionId", "item": "itemInSession", "level": "level"}
    ends = [F.element_at("rows", at)[field].alias(f"{end}_{name}") for end, at in (("first", 1), ("last", -1)) for name, field in fields.items()]
    levels = F.col("rows.level")
    changed = F.zip_with(levels, F.slice(levels, F.lit(2), F.size(levels)), lambda level, following: level != following)
    changes = F.size(F.filter(changed, lambda change: change)).cast("bigint").alias("changes")
    return _write_versions(chunks, [*ends, changes], sink, checkpoint, once)


def _latest(spark: SparkSession, sink: str) -> DataFrame:
    versions = spark.read.parquet(f"{sink}/batch=*")
    newest = Window.partitionBy("userId", "chunk").orderBy(F.col("version").desc())
    return versions.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n", "version")


def current_levels(spark: SparkSession, sink: str) -> DataFrame:
    """Per listener: latest level, its ts, and level changes over the whole ordered history."""
    chunks = _latest(spark, sink)
    order = Window.partitionBy("userId").orderBy("chunk")
    with_boundary = chunks.withColumn(
        "_cross", F.coalesce((F.lag("last_level").over(order) != F.col("first_level")).cast("bigint"), F.lit(0))
    )
    return with_boundary.groupBy("userId").agg(
        F.max_by(F.struct("last_level", "last_ts"), F.struct("last_ts", "last_sid", "last_item", "last_level")).alias(
            "_l"
        ),
        (F.sum("changes") + F.sum("_cross")).alias("changes"),
    ).select(
        user_id_int("userId").alias("user_id"),
        F.col("_l.last_level").alias("level"),
        F.col("_l.last_ts").alias("as_of_ts"),
        F.col("changes").cast("bigint"),
    )


def gap_sessions(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep per listener-hour the distinct rows' times; write each updated hour's gap runs.

    Rows are told apart by a 128-bit hash of all their columns.
    """
    marks = [row_hash(stream.columns, half).alias(half) for half in ("a", "b")]
    rows = _chunked(stream.where(F.col("userId") != ""))
    row = F.struct("ts", (F.col("page") == "NextSong").alias("play"), *marks)
    chunks = rows.groupBy("userId", "chunk").agg(F.collect_set(row).alias("rows"))

    times, size = F.col("rows.ts"), F.size("rows")
    starts = F.filter(F.sequence(F.lit(1), size), lambda i: (i == 1) | (F.get(times, i - 1) - F.get(times, i - 2) > GAP_MS))

    def run(start: Column, end: Column) -> Column:
        plays = F.size(F.filter(F.slice("rows", start, end - start), lambda r: r["play"]))
        return F.struct(
            F.get(times, start - 1).alias("first_ts"), F.get(times, end - 2).alias("last_ts"),
            (end - start).cast("bigint").alias("events"), plays.cast("bigint").alias("plays"),
        )

    runs = F.zip_with(starts, F.concat(F.slice(starts, F.lit(2), size), F.array(size + 1)), run)
    return _write_versions(chunks, [runs.alias("parts")], sink, checkpoint, once)


def merged_sessions(spark: SparkSession, sink: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions over all rows so far: per-hour runs joined wherever the gap is small."""
    parts = _latest(spark, sink).select("userId", F.explode("parts").alias("p")).select("userId", "p.*")
    order = Window.partitionBy("userId").orderBy("first_ts")
    starts = parts.withColumn(
        "_start",
        F.coalesce((F.col("first_ts") - F.lag("last_ts").over(order)) > F.lit(gap_ms), F.lit(True)).cast("int"),
    ).withColumn("_sno", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return starts.groupBy("userId", "_sno").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("plays").cast("bigint").alias("plays"),
    ).select(user_id_int("userId").alias("user_id"), "first_ts", "last_ts", "events", "plays")


STREAM_USER_LEVEL_STATE_SQL = """
WITH r AS (SELECT * FROM listen_events WHERE userId <> '' AND level IS NOT NULL),
o AS (SELECT userId, ts, level,
             lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev,
             row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC) AS rn
      FROM r)
SELECT CAST(userId AS INTEGER) AS user_id, max(CASE WHEN rn = 1 THEN level END) AS level,
       max(CASE WHEN rn = 1 THEN ts END) AS as_of_ts,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> level) AS changes
FROM o GROUP BY userId
"""

STREAM_GAP_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_events WHERE userId <> ''),
s AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                      OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS st FROM r),
n AS (SELECT *, sum(st) OVER (PARTITION BY userId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM s)
SELECT CAST(userId AS INTEGER) AS user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM n GROUP BY userId, sno
"""
