"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_local_fallback: dict[int, str] = {}


def require_ansi(spark: SparkSession) -> None:
    """Refuse to load with ANSI mode off: casts would turn bad values into NULLs silently."""
    if spark.conf.get("spark.sql.ansi.enabled", "true").lower() != "true":
        raise RuntimeError("spark.sql.ansi.enabled must be true for loads; bad values would load as NULL")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Have ``key`` of the session's configuration at ``value`` for a while."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def small_methods(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark split generated code into methods that the JVM compiles, for plans with very many expressions.

    By default Spark fuses a stage into one method of up to 64 KB, but the JVM leaves any method
    above 8000 bytes to its interpreter.
    """
    return setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode session
    without it (a test or a laptop run) gets a fresh temporary folder of its own.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    key = id(spark.sparkContext)
    if key in _local_fallback:
        return _local_fallback[key]
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    _local_fallback[key] = tempfile.mkdtemp(prefix="tunestar-")
    spark.sparkContext.setCheckpointDir(_local_fallback[key] + "/checkpoints")
    return _local_fallback[key]


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's own checkpointing (used by iterative model training) at the shared folder if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


# Folders that ``materialize`` wrote in this process, by the table read back from them.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, label: str, instead_of: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the table read back.

    This cuts the lineage like ``DataFrame.checkpoint()``: later steps, and any task
    retried after an executor loss, read the written files instead of recomputing the
    plan. Writing through the DataFrame writer avoids the checkpoint's second pass over
    the plan. ``instead_of`` names an earlier result of this function that nothing else
    will read, such as the last round of a loop; its files are deleted afterwards.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path)
    if instead_of is not None:
        old = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(instead_of))
        old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
    table = spark.read.parquet(path)
    _written[table] = path
    return table


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (any file system Spark reads, glob patterns allowed) matches anything."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(hpath)
    return matches is not None and len(matches) > 0


# Settings these jobs are designed around, applied by the command line only where unset:
# adaptive execution re-plans joins and partition counts from runtime sizes and splits
# skewed join partitions; large state for streaming deduplication lives in RocksDB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended(builder: SparkSession.Builder, already_set: dict[str, str]) -> SparkSession.Builder:
    """Add each recommended setting the caller has not set."""
    for key, value in RECOMMENDED_CONF.items():
        if key not in already_set:
            builder = builder.config(key, value)
    return builder
