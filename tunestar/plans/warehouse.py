"""The warehouse: seven catalog tables stored as Parquet, and the jobs that fill them.

Tables are created from ``tunestar.schemas`` before any load. The fact ``songplays`` and
the ``time`` dimension are partitioned by a storage-only date column, so a date range
reads only its own folders; ``artists`` is bucketed by ``artist_id`` so joins on it can
skip their shuffle; ``users`` and ``songs`` are stored range-sorted by their keys.

Loads append. Dimensions are insert-only (new keys pass SQL ``NOT IN``); ``time`` and
``songplays`` append everything in ``append`` mode (a plain rerun loads them twice), while
``new_only`` mode also leaves out rows already present, which makes a rerun or a restart
after a failure add nothing twice. Every write carries its NOT NULL checks in the
written projection, so a failing step writes nothing and later steps are skipped.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from tunestar import schemas
from tunestar.functions import epoch_ms_to_date
from tunestar.plans import builders
from tunestar.session import fresh_path, materialize, path_exists, require_ansi, small_methods
from tunestar.sources import json_lines

MODES = ("append", "new_only")

_SQL_TYPES = {
    T.StringType: "STRING",
    T.IntegerType: "INT",
    T.LongType: "BIGINT",
    T.DoubleType: "DOUBLE",
    T.TimestampNTZType: "TIMESTAMP_NTZ",
}


def _sql_type(dt: T.DataType) -> str:
    if isinstance(dt, T.DecimalType):
        return f"DECIMAL({dt.precision},{dt.scale})"
    return _SQL_TYPES[type(dt)]


@dataclass
class StepResult:
    table_name: str
    rows_added: int
    status: str
    # What a failed step's check or cast reported.
    message: str | None = None


class Warehouse:
    """A database of the seven tables under one folder on shared storage."""

    def __init__(self, spark: SparkSession, database: str | None = None, location: str | None = None,
                 artist_buckets: int = 16):
        self.spark = spark
        self.database = database or f"tunestar_{uuid.uuid4().hex[:10]}"
        self.location = location or self._known_location() or fresh_path(spark, self.database)
        self.artist_buckets = artist_buckets
        self._known_counts: dict[str, int] = {}

    # Catalog --------------------------------------------------------------------------------

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _known_location(self) -> str | None:
        """Where an earlier session put the database, so that its load log is found again."""
        if not self.spark.catalog.databaseExists(self.database):
            return None
        return self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")

    def create_if_absent(self) -> None:
        """Create what a first run needs; later runs find their tables in place."""
        if not self.spark.catalog.databaseExists(self.database) or self.tables().isEmpty():
            self.create()

    def create(self) -> None:
        """Create the database and the seven tables, staging first and the fact last."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        for spec in schemas.CREATE_ORDER:
            self.spark.sql(self._ddl(spec))

    def _ddl(self, spec: schemas.TableSpec) -> str:
        cols = [f"`{f.name}` {_sql_type(f.dataType)}" for f in spec.schema.fields]
        clauses = []
        if spec.partition_by_date:
            cols.append(f"`{schemas.DATE_PARTITION}` DATE")
            clauses.append(f"PARTITIONED BY (`{schemas.DATE_PARTITION}`)")
        if spec.bucket_by:
            clauses.append(f"CLUSTERED BY (`{spec.bucket_by}`) INTO {self.artist_buckets} BUCKETS")
        guard = "IF NOT EXISTS " if spec.guarded else ""
        return f"CREATE TABLE {guard}{self.name(spec.name)} ({', '.join(cols)}) USING parquet {' '.join(clauses)}"

    def drop(self) -> None:
        """Drop the seven tables if present, the fact before the dimensions."""
        for spec in schemas.DROP_ORDER:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec.name)}")

    def tables(self) -> DataFrame:
        """The catalog listing of this warehouse's tables."""
        return self.spark.sql(f"SHOW TABLES IN `{self.database}`").select("tableName")

    # Reads and writes --------------------------------------------------------------------

    def table(self, name: str, from_date: str | None = None, to_date: str | None = None) -> DataFrame:
        """A table with its declared columns; for date-partitioned tables an optional
        inclusive date range prunes partitions before any file is opened."""
        spec = schemas.SPECS[name]
        df = self.spark.table(self.name(name))
        if spec.partition_by_date:
            part = F.col(schemas.DATE_PARTITION)
            if from_date is not None:
                df = df.where(part >= F.lit(from_date).cast("date"))
            if to_date is not None:
                df = df.where(part <= F.lit(to_date).cast("date"))
        return df.select(*spec.columns)

    def count(self, name: str) -> int:
        return self.spark.table(self.name(name)).count()

    def append(self, name: str, df: DataFrame, time_ranged: bool = False) -> int:
        """Append rows through the table's column list and layout; returns rows added.

        ``time_ranged`` says the rows are already range-partitioned by time (as
        ``distinct_with_ids`` leaves them), so the date-partitioned write needs only a
        local sort, not a second range shuffle and its sampling pass.
        """
        rows = self._laid_out(name, df, time_ranged)
        before = self._known_counts.get(name)
        if before is None:
            before = self.count(name)
        rows.write.insertInto(self.name(name))
        # One writer per warehouse: the count after this append is the count before the next.
        after = self.count(name)
        self._known_counts[name] = after
        return after - before

    def _laid_out(self, name: str, df: DataFrame, time_ranged: bool = False) -> DataFrame:
        """Rows with the table's columns, partitioned and sorted as it stores them."""
        spec = schemas.SPECS[name]
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        if spec.partition_by_date:
            rows = rows.withColumn(schemas.DATE_PARTITION, F.to_date(spec.sort_by))
            if not time_ranged:
                # Whole date ranges per task, so each task writes few date folders.
                rows = rows.repartitionByRange(F.col(spec.sort_by).asc_nulls_first())
            rows = rows.sortWithinPartitions(schemas.DATE_PARTITION, spec.sort_by)
        elif spec.bucket_by:
            # Same hash as the table's buckets, so each task writes one bucket file.
            rows = rows.repartition(self.artist_buckets, spec.bucket_by)
        elif spec.sort_by:
            rows = rows.repartitionByRange(F.col(spec.sort_by).asc_nulls_first()).sortWithinPartitions(spec.sort_by)
        return rows

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table's rows with ``df`` (which must not be read from that table)."""
        self._laid_out(name, df).write.insertInto(self.name(name), overwrite=True)
        self._known_counts.pop(name, None)

    def log_step(self, run_id: str, mode: str, table_name: str, rows_added: int) -> None:
        """Record a committed load step; each record is its own small file, written after the table."""
        self.spark.createDataFrame(
            [(run_id, mode, table_name, rows_added)], "run_id string, mode string, table_name string, rows_added bigint"
        ).withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(f"{self.location}/_load_log")

    def committed_steps(self) -> DataFrame:
        """The load log: one row per step whose rows were committed, per run."""
        path = f"{self.location}/_load_log"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame(
                [], "run_id string, mode string, table_name string, rows_added bigint, logged_at timestamp"
            )
        return self.spark.read.parquet(path)

    def next_songplay_id(self) -> int:
        top = self.spark.table(self.name("songplays")).agg(F.max("songplay_id")).first()[0]
        return 0 if top is None else int(top) + 1


# Staging ----------------------------------------------------------------------------------


def classify_source(wh: Warehouse, lines: DataFrame, source: str, paths: list[str] | None = None) -> DataFrame:
    """The lines of one source with their typed values or the reason why they are bad, written to shared storage."""
    require_ansi(wh.spark)
    with small_methods(wh.spark):
        return materialize(json_lines.classify_lines(lines, source, paths), f"{wh.database}-classified-{source}")


def stage_source(wh: Warehouse, lines: DataFrame, source: str, paths: list[str] | None = None) -> dict:
    """Append the accepted batches of one source to its staging table.

    The staged rows, the quarantine of bad lines and the counts are all read from the classified lines.
    """
    return stage_classified(wh, classify_source(wh, lines, source, paths), source)


def stage_classified(wh: Warehouse, classified: DataFrame, source: str) -> dict:
    """As ``stage_source``, from lines that ``classify_source`` has written."""
    target = "staging_events" if source == json_lines.EVENT_SOURCE else "staging_songs"
    rejected = json_lines.rejected_batches(classified)
    good = classified.where(~F.col("blank")).join(rejected, "batch_id", "left_anti")
    added = wh.append(target, good)
    bad = classified.where(F.col("reason").isNotNull())
    quarantine = json_lines.explain_unparsed(bad).select(*json_lines.LINE_KEYS, "reason")
    quarantine.write.mode("append").parquet(f"{wh.location}/_quarantine/{source}")
    stats = (
        classified.groupBy("batch_id")
        .agg(F.max(F.col("reason").isNotNull().cast("int")).alias("bad"), F.count_if(F.col("blank")).alias("blank"))
        .agg(
            F.count_if(F.col("bad") == 0).alias("loaded"),
            F.count_if(F.col("bad") == 1).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("bad") == 0, F.col("blank"))), F.lit(0)).alias("skipped"),
        )
        .first()
    )
    return {
        "table_name": target,
        "rows_loaded": added,
        "batches_loaded": stats["loaded"],
        "batches_rejected": stats["rejected"],
        "lines_skipped": stats["skipped"],
    }


def stage_sources(wh: Warehouse, lines: DataFrame) -> list[dict]:
    """Stage every event batch, then every song batch."""
    return [stage_source(wh, lines, json_lines.EVENT_SOURCE), stage_source(wh, lines, json_lines.SONG_SOURCE)]


# Loading ----------------------------------------------------------------------------------


# What a NOT NULL check or a cast of a bad value says; any other error is not the data's fault.
_CHECK_ERRORS = re.compile(
    r"NOT NULL constraint violated: [\w.]+|\[(?:CAST_INVALID_INPUT|CAST_OVERFLOW|NUMERIC_VALUE_OUT_OF_RANGE)[\w.]*\][^\n]*"
)


def check_failure(err: Exception) -> str | None:
    """The message of the failed check or cast behind a Spark error, or None for any other error."""
    cause = getattr(err, "_origin", None) or getattr(err, "java_exception", None)
    messages = [str(err)]
    while cause is not None:
        messages.append(str(cause.getMessage()))
        cause = cause.getCause()
    found = next(filter(None, map(_CHECK_ERRORS.search, messages)), None)
    return found[0] if found else None


def days_of(events: DataFrame) -> tuple[str | None, str | None]:
    """First and last day of the events, from one pass over their time column."""
    day = epoch_ms_to_date("ts").cast("string")
    return tuple(events.agg(F.min(day), F.max(day)).first())


def load_warehouse(
    wh: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    mode: str = "append",
    stop_after: str | None = None,
    fresh: dict[str, DataFrame] | None = None,
) -> list[StepResult]:
    """Append artists, songs, time, users and songplays, in that order.

    ``events`` and ``songs`` are staged rows (or the delivered log and catalogue). A
    step whose checks or casts fail leaves its table unchanged and is reported
    'failed' with the message; the steps after it are 'skipped'. Any other error is raised.
    ``stop_after`` ends the run after the named table, as an interrupted run would. In
    ``new_only`` mode only the stored days that the events cover are compared. ``fresh`` names, by
    table, the staged rows that the table may not have taken yet, where these are not all of them.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    require_ansi(wh.spark)
    new_only = mode == "new_only"
    source = {"artists": songs, "songs": songs, "time": events, "users": events, "songplays": events} | (fresh or {})
    days: dict[DataFrame, tuple[str | None, str | None]] = {}

    def present(name: str) -> DataFrame | None:
        if not new_only:
            return None
        rows = source[name]
        if rows not in days:
            days[rows] = days_of(rows)
        return wh.table(name, *days[rows])

    steps = {
        "artists": lambda: builders.build_artists(source["artists"], existing=wh.table("artists")),
        "songs": lambda: builders.build_songs(source["songs"], existing=wh.table("songs")),
        "time": lambda: builders.build_time(source["time"], existing=present("time")),
        "users": lambda: builders.build_users(source["users"], existing=wh.table("users")),
        "songplays": lambda: builders.build_songplays(
            source["songplays"], songs, id_start=wh.next_songplay_id(), existing=present("songplays")
        ),
    }
    results: list[StepResult] = []
    failed = False
    run_id = uuid.uuid4().hex[:12]
    for name in schemas.LOAD_ORDER:
        if failed:
            results.append(StepResult(name, 0, "skipped"))
            continue
        try:
            added = wh.append(name, steps[name](), time_ranged=name == "songplays")
        except (PySparkException, Py4JJavaError) as err:
            message = check_failure(err)
            if message is None:
                raise
            failed = True
            results.append(StepResult(name, 0, "failed", message))
        else:
            results.append(StepResult(name, added, "loaded"))
            wh.log_step(run_id, mode, name, added)
        if stop_after == name:
            break
    return results


def results_frame(spark: SparkSession, results: list[StepResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.rows_added, r.status) for r in results], "table_name string, rows_added bigint, status string"
    )


def run_etl(wh: Warehouse, lines: DataFrame) -> list[tuple[str, int, str]]:
    """The whole job: create absent tables, stage events then songs, then load the five tables.

    The same warehouse can take any number of runs; each adds to what is staged and loaded.
    """
    wh.create_if_absent()
    stage_sources(wh, lines)
    results = load_warehouse(wh, wh.table("staging_events"), wh.table("staging_songs"))
    status = {r.table_name: r.status for r in results}
    out = []
    for spec in schemas.CREATE_ORDER:
        out.append((spec.name, wh.count(spec.name), status.get(spec.name, "loaded")))
    return out


def seed_warehouse(wh: Warehouse, users: DataFrame, songs: DataFrame, artists: DataFrame, fact: DataFrame) -> None:
    """Fill an empty warehouse with tables an earlier load left, unchecked, as they are."""
    wh.append("users", users)
    wh.append("songs", songs)
    wh.append("artists", artists)
    wh.append("songplays", fact)


# Reference SQL (DuckDB dialect) for the load outcomes, composed from the builders' SQL.
# A step fails when a row it would write has NULL in a NOT NULL column; it and every later
# step then add nothing.


def _outcome_ctes(artists_sql: str, songs_sql: str, users_sql: str) -> str:
    return f"""
a AS ({artists_sql}), s AS ({songs_sql}), t AS ({builders.BUILD_TIME_SQL}), u AS ({users_sql}),
p AS ({builders.BUILD_SONGPLAYS_SQL}),
n AS (SELECT (SELECT count(*) FROM a) AS na, (SELECT count(*) FROM s) AS ns, (SELECT count(*) FROM t) AS nt,
             (SELECT count(*) FROM u) AS nu, (SELECT count(*) FROM p) AS np),
f AS (SELECT
  CASE WHEN EXISTS (SELECT 1 FROM a WHERE artist_id IS NULL OR name IS NULL) THEN 1
       WHEN EXISTS (SELECT 1 FROM s WHERE song_id IS NULL OR title IS NULL OR artist_id IS NULL OR year IS NULL
                    OR duration IS NULL) THEN 2
       WHEN EXISTS (SELECT 1 FROM t WHERE start_time IS NULL) THEN 3
       WHEN EXISTS (SELECT 1 FROM u WHERE user_id IS NULL OR first_name IS NULL OR last_name IS NULL OR level IS NULL)
         THEN 4
       WHEN EXISTS (SELECT 1 FROM p WHERE start_time IS NULL OR user_id IS NULL OR song_id IS NULL
                    OR artist_id IS NULL OR session_id IS NULL) THEN 5
       ELSE 6 END AS k),
steps AS (SELECT * FROM (VALUES (1, 'artists'), (2, 'songs'), (3, 'time'), (4, 'users'), (5, 'songplays')) v(i, table_name)),
counts AS (SELECT steps.i, steps.table_name,
                  CASE steps.i WHEN 1 THEN na WHEN 2 THEN ns WHEN 3 THEN nt WHEN 4 THEN nu ELSE np END AS rows_built,
                  CASE WHEN steps.i < f.k THEN 'loaded' WHEN steps.i = f.k THEN 'failed' ELSE 'skipped' END AS status
           FROM steps, n, f)"""


LOAD_WAREHOUSE_SQL = f"""
WITH {_outcome_ctes(builders.BUILD_ARTISTS_INCREMENTAL_SQL, builders.BUILD_SONGS_INCREMENTAL_SQL,
                    builders.BUILD_USERS_INCREMENTAL_SQL)}
SELECT table_name, CAST(CASE WHEN status = 'loaded' THEN rows_built ELSE 0 END AS BIGINT) AS rows_added, status
FROM counts
"""

RESUME_AFTER_FAILURE_SQL = f"""
WITH {_outcome_ctes(builders.BUILD_ARTISTS_SQL, builders.BUILD_SONGS_SQL, builders.BUILD_USERS_SQL)}
SELECT table_name, CAST(CASE WHEN status = 'loaded' THEN rows_built ELSE 0 END AS BIGINT) AS row_count FROM counts
"""

RERUN_LOAD_SQL = f"""
WITH {_outcome_ctes(builders.BUILD_ARTISTS_SQL, builders.BUILD_SONGS_SQL, builders.BUILD_USERS_SQL)},
first_run AS (SELECT table_name, CASE WHEN status = 'loaded' THEN rows_built ELSE 0 END AS r1 FROM counts)
SELECT m.mode, table_name, CAST(r1 AS BIGINT) AS rows_after_run1,
       CAST(CASE WHEN m.mode = 'append' AND table_name IN ('time', 'songplays') THEN 2 * r1 ELSE r1 END AS BIGINT)
         AS rows_after_run2
FROM first_run, (VALUES ('append'), ('new_only')) m(mode)
"""


RUN_ETL_SQL = f"""
WITH se AS ({json_lines.STAGE_LOG_EVENTS_SQL}), ss AS ({json_lines.STAGE_SONG_RECORDS_SQL}),
a AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
             artist_longitude AS longitude FROM ss),
s AS (SELECT DISTINCT song_id, title, artist_id, year, CAST(duration AS INTEGER) AS duration FROM ss),
t AS (SELECT DISTINCT date_trunc('second', make_timestamp(TRY_CAST(ts AS BIGINT) * 1000)) AS start_time FROM se),
u AS (SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
      FROM se WHERE page = 'NextSong'),
p AS (SELECT DISTINCT date_trunc('second', make_timestamp(TRY_CAST(e.ts AS BIGINT) * 1000)) AS start_time,
             e.userId AS user_id, e.level, x.song_id, x.artist_id, e.sessionId AS session_id, e.location,
             e.userAgent AS user_agent
      FROM se e JOIN ss x ON e.song = x.title AND e.artist = x.artist_name WHERE e.page = 'NextSong'),
f AS (SELECT
  CASE WHEN EXISTS (SELECT 1 FROM a WHERE artist_id IS NULL OR name IS NULL) THEN 1
       WHEN EXISTS (SELECT 1 FROM s WHERE song_id IS NULL OR title IS NULL OR artist_id IS NULL OR year IS NULL
                    OR duration IS NULL) THEN 2
       WHEN EXISTS (SELECT 1 FROM t WHERE start_time IS NULL) THEN 3
       WHEN EXISTS (SELECT 1 FROM u WHERE user_id IS NULL OR first_name IS NULL OR last_name IS NULL OR level IS NULL)
         THEN 4
       WHEN EXISTS (SELECT 1 FROM p WHERE start_time IS NULL OR user_id IS NULL OR song_id IS NULL
                    OR artist_id IS NULL OR session_id IS NULL) THEN 5
       ELSE 6 END AS k),
steps AS (SELECT * FROM (VALUES (1, 'artists'), (2, 'songs'), (3, 'time'), (4, 'users'), (5, 'songplays')) v(i, table_name)),
built AS (SELECT steps.table_name, steps.i,
                 CASE steps.i WHEN 1 THEN (SELECT count(*) FROM a) WHEN 2 THEN (SELECT count(*) FROM s)
                      WHEN 3 THEN (SELECT count(*) FROM t) WHEN 4 THEN (SELECT count(*) FROM u)
                      ELSE (SELECT count(*) FROM p) END AS n,
                 CASE WHEN steps.i < f.k THEN 'loaded' WHEN steps.i = f.k THEN 'failed' ELSE 'skipped' END AS status
          FROM steps, f)
SELECT 'staging_events' AS table_name, CAST((SELECT count(*) FROM se) AS BIGINT) AS row_count, 'loaded' AS status
UNION ALL SELECT 'staging_songs', CAST((SELECT count(*) FROM ss) AS BIGINT), 'loaded'
UNION ALL SELECT table_name, CAST(CASE WHEN status = 'loaded' THEN n ELSE 0 END AS BIGINT), status FROM built
"""
