"""Physical plan checks: JVM-only hot paths, no cartesian products, pushed filters, pruned scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tunestar import jobs
from tunestar.operators import distinct_rows_with, distinct_with_ids
from tunestar.plans import builders
from tunestar.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


def _inputs(spark, folder):
    return spark.read.parquet(f"{folder}/listen_events.parquet"), spark.read.parquet(f"{folder}/song_catalog.parquet")


def test_fact_build_is_jvm_only_and_shuffles_rows_once(spark, sf001):
    events, songs = _inputs(spark, sf001)
    plan = _final_plan(builders.build_songplays(events, songs))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SortMergeJoin" not in plan


def test_ids_of_one_busy_instant_come_from_several_tasks(spark):
    rows = spark.range(4000).select(F.timestamp_seconds(F.col("id") * 0 + 1_733_000_000).cast("timestamp_ntz").alias("start_time"), (F.col("id") % 2000).alias("user_id"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = distinct_with_ids(rows, "id", start=5)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(numbered.inputFiles()) > 1
    assert sorted((r.id, r.user_id) for r in numbered.collect()) == [(i + 5, i) for i in range(2000)]


def test_sequence_reports_shuffle_only_needed_columns(spark, sf001):
    plan = _final_plan(jobs.song_transitions(spark, sf001))
    windows = [line for line in plan.split("== Initial Plan ==")[0].splitlines() if "Window" in line]
    assert windows and not any("userAgent" in line for line in windows)


def test_scans_push_filters_and_prune_columns(spark, sf001):
    plan = jobs.daily_active_users(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(userId), Not(EqualTo(userId,))]" in plan
    plays = builders.build_users(_inputs(spark, sf001)[0])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(page,NextSong)" in plays
    assert "ReadSchema: struct<firstName:string,gender:string,lastName:string,level:string,page:string,userId:string>" in plays


def test_date_range_reads_only_its_partitions(spark, sf001):
    wh = Warehouse(spark)
    wh.create()
    wh.append("songplays", spark.read.parquet(f"{sf001}/prior_songplays.parquet"))
    one_week = wh.table("songplays", "2024-10-14", "2024-10-20")
    plan = _final_plan(one_week)
    assert "PartitionFilters" in plan
    days = {re.search(r"start_date=(\d{4}-\d{2}-\d{2})", f).group(1) for f in one_week.inputFiles()}
    assert days and days <= {f"2024-10-{d}" for d in range(14, 21)}


def test_repeated_rows_are_dropped_without_shuffling_whole_rows(spark):
    rows = [(1, "a", None), (1, "a", None), (1, None, "a"), (1, "b", "c"), (2, "a", None)]
    wide = spark.createDataFrame(rows, "ts long, song string, artist string")
    kept = distinct_rows_with(wide, "ts")
    assert sorted(r.ts for r in kept.collect()) == [1, 1, 1, 2]
    for line in _final_plan(kept).splitlines():
        assert "Exchange" not in line or "song" not in line and "artist" not in line


@pytest.mark.parametrize("report", ["unusual_hours", "paid_share_by_day", "listening_time_per_user", "plays_by_location", "plays_by_hour_weekday", "match_rate_by_day", "song_transitions", "songs_on_the_rise", "listening_together", "approx_session_quantiles"])
def test_reports_drop_repeated_plays_by_narrow_rows(spark, sf001, report):
    plan = _final_plan(getattr(jobs, report)(spark, sf001))
    aggregates = [line for line in plan.splitlines() if "HashAggregate(keys=" in line]
    assert aggregates and not any(re.search("user_?agent", line.partition("functions=")[0], re.I) for line in aggregates)
