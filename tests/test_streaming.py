"""Streaming jobs fed shuffled files one per trigger, stopped and restarted midway.

After the whole stream each result must equal its batch counterpart, with nothing
counted or appended twice across the restart.
"""

from __future__ import annotations

import os
import uuid

import duckdb
import pytest

from tests.conftest import assert_same_rows, duck, normalized
from tunestar import schemas
from tunestar.plans import activity, builders
from tunestar.plans.warehouse import Warehouse
from tunestar.streaming import events as se
from tunestar.streaming import state as st

PARTS = 3


def _split(src: str, table: str, folder: str) -> None:
    """Write ``table`` as PARTS files of shuffled rows; repeats may land in different files."""
    con = duckdb.connect()
    for i in range(PARTS):
        con.execute(
            f"COPY (SELECT t.* FROM '{src}/{table}.parquet' t WHERE hash(t) % {PARTS} = {i} ORDER BY random()) "
            f"TO '{folder}/{table}-{i}.parquet' (FORMAT parquet)"
        )


@pytest.fixture(scope="module")
def parts(tmp_path_factory, sf001):
    landing = tmp_path_factory.mktemp("landing")
    staged = tmp_path_factory.mktemp("staged")
    for table in ("listen_events", "raw_json_lines"):
        _split(sf001, table, str(staged))
    return str(landing), str(staged)


def _run_in_two_rounds(spark, parts, table, schema, start):
    """Run a job over the first files, stop, add the last file, restart from the checkpoint."""
    landing, staged = parts
    landed = os.path.join(landing, uuid.uuid4().hex[:8])
    folder = os.path.join(landed, f"{table}.parquet")
    os.makedirs(folder)
    for i in range(PARTS - 1):
        os.link(f"{staged}/{table}-{i}.parquet", f"{folder}/{table}-{i}.parquet")
    for round_no in range(2):
        if round_no == 1:
            os.link(f"{staged}/{table}-{PARTS - 1}.parquet", f"{folder}/{table}-{PARTS - 1}.parquet")
        stream = se.table_stream(spark, landed, table, schema, max_files_per_trigger=1)
        queries = start(stream)
        for q in queries if isinstance(queries, list) else [queries]:
            se.run_to_end(q)
    return folder


def test_dedupe_across_restart(spark, parts, sf001, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run_in_two_rounds(spark, parts, "listen_events", schemas.LISTEN_EVENTS, lambda s: se.dedupe_events(s, out, ckpt))
    assert_same_rows(spark.read.parquet(out), activity.DEDUPE_EVENTS_SQL, sf001)


def test_daily_counts_across_restart(spark, parts, sf001, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run_in_two_rounds(
        spark, parts, "listen_events", schemas.LISTEN_EVENTS, lambda s: se.daily_active_users(s, out, ckpt)
    )
    result = se.pivot_counts(spark.read.parquet(out), "day", ["active_users", "paid_users", "plays"])
    assert_same_rows(result, activity.DAILY_ACTIVE_USERS_SQL, sf001)


def test_songplays_once_across_restart(spark, parts, sf001, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    songs = spark.read.parquet(f"{sf001}/song_catalog.parquet")
    _run_in_two_rounds(
        spark, parts, "listen_events", schemas.LISTEN_EVENTS, lambda s: se.songplays(s, songs, out, ckpt)
    )
    facts = se.read_songplays(spark, out)
    ids = [r.songplay_id for r in facts.select("songplay_id").collect()]
    assert len(ids) == len(set(ids))
    without_ids = facts.drop("songplay_id")
    want = normalized(r[1:] for r in duck(sf001).execute(builders.BUILD_SONGPLAYS_SQL).fetchall())
    assert normalized(without_ids.collect()) == want


def test_state_jobs_across_restart(spark, parts, sf001, tmp_path):
    lv_out, lv_ckpt = str(tmp_path / "lv"), str(tmp_path / "lvc")
    _run_in_two_rounds(
        spark, parts, "listen_events", schemas.LISTEN_EVENTS, lambda s: st.user_level_state(s, lv_out, lv_ckpt)
    )
    assert_same_rows(st.current_levels(spark, lv_out), st.STREAM_USER_LEVEL_STATE_SQL, sf001)
    gp_out, gp_ckpt = str(tmp_path / "gp"), str(tmp_path / "gpc")
    _run_in_two_rounds(
        spark, parts, "listen_events", schemas.LISTEN_EVENTS, lambda s: st.gap_sessions(s, gp_out, gp_ckpt)
    )
    assert_same_rows(st.merged_sessions(spark, gp_out), st.STREAM_GAP_SESSIONS_SQL, sf001)


def test_gap_sessions_keep_one_state_without_python(spark, sf0001, tmp_path):
    stream = se.table_stream(spark, sf0001, "listen_events", schemas.LISTEN_EVENTS)
    query = st.gap_sessions(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    se.run_to_end(query)
    assert [op["operatorName"] for op in query.lastProgress["stateOperators"]] == ["stateStoreSave"]


def test_level_state_is_kept_without_python(spark, sf0001, tmp_path):
    stream = se.table_stream(spark, sf0001, "listen_events", schemas.LISTEN_EVENTS)
    query = st.user_level_state(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    se.run_to_end(query)
    assert [op["operatorName"] for op in query.lastProgress["stateOperators"]] == ["stateStoreSave"]


def test_rows_that_differ_in_which_column_is_null(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", None), (None, None)], "song string, artist string")
    assert rows.select(se._row_id(rows.columns)).distinct().count() == 3
