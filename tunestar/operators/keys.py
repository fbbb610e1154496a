"""Key handling: SQL ``NOT IN`` semantics, surrogate ids and set difference."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions import row_hash
from tunestar.session import materialize


def not_in(df: DataFrame, existing: DataFrame, key: str, existing_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` passes ``key NOT IN (SELECT existing_key FROM existing)``.

    SQL's ``NOT IN`` is null-aware: an empty target admits every row, NULL keys
    included; a target holding a NULL key admits nothing; otherwise rows with a NULL
    key are dropped along with those whose key is present. The target's row and
    non-NULL key counts (one scalar aggregate) pick the case, and a plain left anti
    join on the distinct target keys does the rest, so no broadcast is forced.
    """
    existing_key = existing_key or key
    stats = existing.agg(F.count(F.lit(1)).alias("n"), F.count(F.col(existing_key)).alias("k")).first()
    if stats["n"] == 0:
        return df
    if stats["n"] != stats["k"]:
        return df.where(F.lit(False))
    keys = existing.select(F.col(existing_key).alias("_known_key")).distinct()
    kept = df.join(keys, df[key] == keys["_known_key"], "left_anti")
    return kept.where(F.col(key).isNotNull()).select(*df.columns)


def subtract_rows(df: DataFrame, existing: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows of ``df`` equal to no row of ``existing`` on ``columns``, NULLs equal."""
    return df.select(*columns).subtract(existing.select(*columns))


def rows_not_in(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``df`` equal to no row of ``existing`` in the columns of ``existing``, NULLs equal; repeated rows stay.

    Rows are told apart by a 128-bit hash, so only that is shuffled of ``existing``, however wide its rows are.
    """
    marks = ["_row_a", "_row_b"]
    # Equal numbers of different types have different hashes.
    known = existing.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in existing.columns])
    known = known.select(*[row_hash(existing.columns, m).alias(m) for m in marks])
    return df.select("*", *[row_hash(existing.columns, m).alias(m) for m in marks]).join(known, marks, "left_anti").select(*df.columns)


def distinct_rows_with(df: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each distinct row of ``df``; rows that differ only in other columns all count.

    Rows are told apart by a 128-bit hash of all their columns, so only that and ``columns`` are
    shuffled and held in memory, however wide the rows are.
    """
    marks = [row_hash(df.columns, half).alias(f"_row_{half}") for half in ("a", "b")]
    return df.select(*marks, *columns).distinct().select(*columns)


def distinct_with_ids(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Distinct rows of ``df`` with gap-free 64-bit ids ``start, start + 1, ...`` as ``with_ids`` gives them."""
    return with_ids(df.distinct(), id_col, start)


def with_ids(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Rows of ``df`` with gap-free 64-bit ids ``start, start + 1, ...``.

    The ids number the rows in the order of all columns, NULLs first, yet no step runs in a
    single task over the data. Rows are range-partitioned and sorted by every column, so that
    even rows of one instant spread over many tasks, and written with their place in their
    partition. The ids follow from the partitions' sizes, one row each. They depend only on the
    set of rows, so a task that runs again after an executor loss gives the same ids.
    """
    in_order = [F.col(c).asc_nulls_first() for c in df.columns]
    rows = df.repartitionByRange(*in_order).sortWithinPartitions(*in_order)
    placed = materialize(rows.withColumn("_place", F.monotonically_increasing_id()), "numbered-rows")
    # The upper bits of a place are its partition, the lower ones the row within it.
    part, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition that wrote rows, so its size is bounded by the shuffle partitions.
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select((F.lit(start).cast("bigint") + F.col("_offset") + row).alias(id_col), *df.columns)
