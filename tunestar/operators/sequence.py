"""Ordered neighbours per key, without one task per key.

A window partitioned by listener alone sends all of a listener's rows to one task, and
one listener may hold a large share of the log. Here each key's timeline is cut into
chunks (by default one hour of event time): windows run per (key, chunk), and the only
per-key window runs over a small table with one row per non-empty chunk, which carries
the last row of the previous chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_MS = 3_600_000


def _order_struct(order_cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    time_col: str = "ts",
    chunk_ms: int = DEFAULT_CHUNK_MS,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each value column: its value on the previous row of the key.

    Rows are ordered by ``order_cols`` (whose first column must be the epoch-millisecond
    ``time_col``, so chunks are in the same order), with the remaining columns of
    ``df`` breaking ties so the result is deterministic. All columns of ``df`` are shuffled,
    so pass only those that are needed. The first row of a key gets
    NULLs, and ``prefix + "exists"`` tells it apart from a previous row holding NULLs.
    """
    if order_cols[0] != time_col:
        raise ValueError("the first ordering column must be the time column")
    tiebreak = [c for c in df.columns if c not in set(keys) | set(order_cols)]
    full_order = list(order_cols) + tiebreak
    chunked = df.withColumn("_chunk", F.floor(F.col(time_col) / F.lit(chunk_ms)).cast("bigint"))

    # Last row of every (key, chunk): a partial aggregation, so a hot key is combined map-side.
    last = chunked.groupBy(*keys, "_chunk").agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), _order_struct(full_order)).alias("_last")
    )
    per_key = Window.partitionBy(*keys).orderBy("_chunk")
    carried = last.select(*keys, "_chunk", F.lag("_last").over(per_key).alias("_carry"))

    within = Window.partitionBy(*keys, "_chunk").orderBy(*[F.col(c).asc_nulls_first() for c in full_order])
    local = chunked.select(
        *df.columns,
        "_chunk",
        F.lag(F.struct(*[F.col(c) for c in value_cols])).over(within).alias("_local"),
        (F.row_number().over(within) == 1).alias("_first_in_chunk"),
    )
    joined = local.join(carried, [*keys, "_chunk"], "left")
    prev = F.when(F.col("_first_in_chunk"), F.col("_carry")).otherwise(F.col("_local"))
    return joined.select(
        *df.columns,
        prev.isNotNull().alias(prefix + "exists"),
        *[prev.getField(c).alias(prefix + c) for c in value_cols],
    )


def with_latest(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    chunk: Column,
) -> DataFrame:
    """Each of ``rows`` with the ``value_cols`` of its key's last version at or before its time.

    Both tables have ``key`` and ``time_col``; of versions with equal times the last by ``order_cols`` counts. A
    row without an earlier version gets NULLs. The two timelines are merged by a sort within each (key, ``chunk``),
    where ``chunk`` grows with the time; what was in force before a chunk comes from a table with one row per chunk.
    """
    value = F.struct(*[F.col(c) for c in value_cols])
    latest = versions.groupBy(key, time_col).agg(F.max_by(value, _order_struct(order_cols)).alias("_value"))
    timeline = rows.select(key, time_col, F.struct(*[F.col(c) for c in rows.columns]).alias("_row")).unionByName(latest, allowMissingColumns=True)
    timeline = timeline.withColumn("_chunk", chunk)

    within = Window.partitionBy(key, "_chunk").orderBy(time_col, F.col("_row").isNotNull())
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = timeline.select(key, "_chunk", "_row", F.last("_value", ignorenulls=True).over(so_far).alias("_local")).where("_row IS NOT NULL")

    last = timeline.groupBy(key, "_chunk").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(time_col))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(key, "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    found = merged.join(carried, [key, "_chunk"], "left").select("_row", F.coalesce("_local", "_carry").alias("_value"))
    return found.select("_row.*", *[F.col(f"_value.{c}").alias(c) for c in value_cols])
