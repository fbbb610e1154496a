"""Streaming jobs over the listening log: deduplication, late rows, counts and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tunestar import schemas
from tunestar.functions import epoch_ms_to_date, epoch_ms_to_start_time, log_file_day, row_hash
from tunestar.operators import distinct_with_ids, enforce_not_null
from tunestar.plans import builders
from tunestar.session import path_exists

# Rows whose delivery day is this many days after their event day leave the on-time flow.
TOO_LATE_DAYS = 2


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of the table ``<folder>/<name>.parquet``, with a fixed schema.

    The table may be one file or a folder of part files; files that land in the folder
    later are picked up as they come.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a single file too.
    return reader.parquet(f"{folder.rstrip('/')}/{name}[.]parquet")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large deduplication state on local disk rather than the JVM heap, unless set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger and re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedupe_events(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Pass each distinct row on once, whenever its repeats arrive; seen rows live in state."""
    writer = (
        stream.dropDuplicates()
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if once else writer).start()


def days_late() -> F.Column:
    return F.datediff(log_file_day("log_file"), epoch_ms_to_date("ts"))


def route_late_rows(stream: DataFrame, side_sink: str, main_sink: str, checkpoint: str,
                    once: bool = True) -> list[StreamingQuery]:
    """Too-late rows, each distinct row once, go to a side table; the rest flow on."""
    late = F.coalesce(days_late() >= TOO_LATE_DAYS, F.lit(False))
    side = stream.where(late).dropDuplicates().withColumn("days_late", days_late().cast("int"))
    main = stream.where(~late)
    queries = []
    for df, path, name in ((side, side_sink, "side"), (main, main_sink, "main")):
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .outputMode("append")
        )
        queries.append((writer.trigger(availableNow=True) if once else writer).start())
    return queries


def _row_id(columns: list[str]) -> F.Column:
    """A 128-bit content hash of the row (two differently seeded 64-bit hashes) as text.

    The deduplication state keeps this instead of the row itself, about a tenth of the
    size; two distinct rows share it with probability around 2^-128 per pair.
    """
    return F.concat_ws(":", *(row_hash(columns, seed).cast("string") for seed in ("row-a", "row-b")))


def _keyed_counts(keys: DataFrame, sink: str, checkpoint: str, once: bool) -> StreamingQuery:
    """Count distinct ``id`` per (period, kind): dedup state, then a complete-mode count.

    Each micro-batch rewrites the whole (small) result table, one row per period and kind.
    """
    counts = keys.dropDuplicates(["period", "kind", "id"]).groupBy("period", "kind").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if once else writer).start()


def hourly_play_keys(stream: DataFrame) -> DataFrame:
    """(hour, kind, id) keys whose distinct counts are plays, listeners and paid plays."""
    plays = stream.where(F.col("page") == "NextSong")
    # Whole hours of epoch time, so the result does not depend on the session time zone.
    hour = epoch_ms_to_start_time(F.col("ts") - F.pmod(F.col("ts"), F.lit(3_600_000)))
    row = _row_id(stream.columns)
    kinds = F.array(
        F.struct(F.lit("plays").alias("kind"), row.alias("id")),
        F.when(F.col("userId") != "", F.struct(F.lit("listeners").alias("kind"), F.col("userId").alias("id"))),
        F.when(F.col("level") == "paid", F.struct(F.lit("paid_plays").alias("kind"), row.alias("id"))),
    )
    return plays.select(hour.alias("period"), F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("k")).select(
        "period", "k.kind", "k.id"
    )


def daily_activity_keys(stream: DataFrame) -> DataFrame:
    """(day, kind, id) keys whose distinct counts are active users, paid users and plays."""
    rows = stream.where(F.col("userId") != "")
    row = _row_id(stream.columns)
    kinds = F.array(
        F.struct(F.lit("active_users").alias("kind"), F.col("userId").alias("id")),
        F.when(F.col("level") == "paid", F.struct(F.lit("paid_users").alias("kind"), F.col("userId").alias("id"))),
        F.when(F.col("page") == "NextSong", F.struct(F.lit("plays").alias("kind"), row.alias("id"))),
    )
    return rows.select(
        epoch_ms_to_date("ts").alias("period"), F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("k")
    ).select("period", "k.kind", "k.id")


def hourly_plays(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Plays, listeners and paid plays per event-time hour; late rows update their hour."""
    return _keyed_counts(hourly_play_keys(stream), sink, checkpoint, once)


def daily_active_users(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Active listeners, paid listeners and plays per event day, late rows included."""
    return _keyed_counts(daily_activity_keys(stream), sink, checkpoint, once)


def pivot_counts(counts: DataFrame, period: str, kinds: list[str]) -> DataFrame:
    """One row per period with one count column per kind (0 where absent)."""
    wide = counts.groupBy("period").pivot("kind", kinds).agg(F.first("n"))
    return wide.select(
        F.col("period").alias(period), *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in kinds]
    )


def songplays(stream: DataFrame, songs: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Maintain the fact from the event stream matched to a fixed catalogue.

    Facts are deduplicated in state, so equal facts arriving in different micro-batches
    or after a restart are appended once. Each micro-batch's new facts get ids above those of
    all other batches and are written to their own folder with overwrite, so a replayed batch
    rewrites the same rows.
    """
    rows = builders.songplay_rows(stream, songs).dropDuplicates()

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = enforce_not_null(batch, schemas.SONGPLAYS_SPEC.not_null, "songplays")
        written = read_songplays(batch.sparkSession, sink, other_than=batch_id).agg(F.max("songplay_id")).first()[0]
        with_ids = distinct_with_ids(checked, "songplay_id", start=0 if written is None else written + 1)
        with_ids.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if once else writer).start()


def read_songplays(spark: SparkSession, sink: str, other_than: int | None = None) -> DataFrame:
    """The fact a ``songplays`` stream has written, optionally without the rows of one micro-batch."""
    if not path_exists(spark, f"{sink}/batch=*"):
        return spark.createDataFrame([], schemas.SONGPLAYS)
    schema = T.StructType([*schemas.SONGPLAYS.fields, T.StructField("batch", T.LongType())])
    rows = spark.read.schema(schema).parquet(sink)
    if other_than is not None:
        rows = rows.where(F.col("batch") != other_than)
    return rows.drop("batch")


STREAM_HOURLY_PLAYS_SQL = """
SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, count(*) AS plays,
       count(DISTINCT NULLIF(userId, '')) AS listeners, count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM (SELECT DISTINCT * FROM listen_events) WHERE page = 'NextSong' GROUP BY 1
"""

STREAM_LATE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT DISTINCT *, CAST(CAST(strptime(regexp_extract(log_file, 'log_data/(\\d{4}/\\d{2}/\\d{2})/', 1), '%Y/%m/%d') AS DATE)
         - CAST(make_timestamp(ts * 1000) AS DATE) AS INTEGER) AS days_late
  FROM listen_events
) WHERE days_late >= 2
"""
