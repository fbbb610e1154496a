"""Streaming staging of landed JSON lines, all or nothing per landing batch.

A landing batch may arrive split over several micro-batches, stops and restarts, so lines are
classified as they arrive and held, one folder per micro-batch. Promotion fills the staging table
from all held lines anew. A run that was interrupted, or lines that come after a promotion, are
thus made good by promoting again, and no line is ever staged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunestar.plans.warehouse import Warehouse
from tunestar.session import path_exists
from tunestar.sources import json_lines


def hold_lines(lines: DataFrame, holding: str, checkpoint: str, source: str = json_lines.EVENT_SOURCE,
               once: bool = True) -> StreamingQuery:
    """Classify arriving lines of one source and hold them until their batch is complete.

    A line (path, line_no) delivered again is dropped by the deduplication state, and a
    micro-batch that runs again rewrites its own folder.
    """
    arriving = lines.where(F.col("source") == source).dropDuplicates(["path", "line_no"])

    def write(batch: DataFrame, batch_id: int) -> None:
        json_lines.classify_lines(batch, source).write.mode("overwrite").parquet(f"{holding}/trigger={batch_id}")

    writer = arriving.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if once else writer).start()


def promote_complete_batches(wh: Warehouse, holding: str, source: str = json_lines.EVENT_SOURCE,
                             complete_batches: DataFrame | None = None) -> DataFrame:
    """Make the staging table hold the lines of all complete, clean batches; return the batch verdicts.

    ``complete_batches`` (one ``batch_id`` column) names the batches known to be complete; by
    default every held batch is, as when the stream has ended. The staging table belongs to
    the stream: rows from elsewhere are replaced.
    """
    spark = wh.spark
    target = "staging_events" if source == json_lines.EVENT_SOURCE else "staging_songs"
    if not path_exists(spark, f"{holding}/trigger=*"):
        return spark.createDataFrame([], "batch_id bigint, accepted boolean")
    held = spark.read.parquet(holding)
    if complete_batches is not None:
        held = held.join(complete_batches.select("batch_id").distinct(), "batch_id", "left_semi")
    good = held.where(~F.col("blank")).join(json_lines.rejected_batches(held), "batch_id", "left_anti")
    wh.replace(target, good)
    return held.groupBy("batch_id").agg((F.count_if(F.col("reason").isNotNull()) == 0).alias("accepted"))
