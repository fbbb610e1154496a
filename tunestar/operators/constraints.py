"""NOT NULL checks that Parquet tables do not enforce by themselves."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enforce_not_null(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Make the query fail if a required column holds NULL.

    The check sits in the projection that is written, so the optimizer cannot prune it
    and a failing load writes nothing.
    """
    required = set(columns)
    return df.select(
        *[
            F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NOT NULL constraint violated: {table}.{c}")))
            .otherwise(F.col(c))
            .alias(c)
            if c in required
            else F.col(c)
            for c in df.columns
        ]
    )


def null_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per column with the number of NULL values, in a single aggregation pass."""
    columns = list(columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, null_rows)")
