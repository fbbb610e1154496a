"""Reading the delivered Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """One delivered table, ``<input_dir>/<name>.parquet``.

    Parquet keeps the scan columnar: only the columns a plan uses are read and its
    filters are pushed into the scan.
    """
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")
