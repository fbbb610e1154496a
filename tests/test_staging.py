"""Staging landed JSON lines: binding, conversion, bad lines and all-or-nothing batches."""

from __future__ import annotations

import gzip
import json

import pytest

from tunestar import jobs

LINE_SCHEMA = "batch_id bigint, source string, path string, line_no int, body string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _event(**kv):
    base = {"artist": "A", "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 1,
            "lastName": "Lee", "length": 218.5, "level": "free", "location": "Harbor", "method": "PUT",
            "page": "NextSong", "registration": 1.5e12, "sessionId": 7, "song": "North", "status": 200,
            "ts": 1541289600100, "userAgent": "UA", "userId": "42"}
    base.update(kv)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def test_landing_folder_with_names_that_spark_passes_over(spark, tmp_path):
    root = tmp_path / "landed"
    batch = root / "song_data" / "7"
    for name in ("a.json", "_b.json", ".c.json", "_sub/d.json", "_sub/.e/_f.json", "vine/g.json"):
        (batch / name).parent.mkdir(parents=True, exist_ok=True)
        (batch / name).write_text(f'{{"song_id": "{name}"}}\n')
    (root / "log_data" / "8").mkdir(parents=True)
    (root / "log_data" / "8" / "_bad.json").write_text("{")
    names = {"a.json", "_b.json", ".c.json", "_sub/d.json", "_sub/.e/_f.json", "vine/g.json"}
    staged = {("song_data", 7, name, 1, 1) for name in names}
    assert {tuple(r) for r in jobs.stage_landing_folder(spark, str(root), "hidden_names").collect()} == staged | {("log_data", 8, "_bad.json", 1, 0)}
    # Once repaired, the batch counts as staged.
    (root / "log_data" / "8" / "_bad.json").write_text(_event())
    report = {tuple(r) for r in jobs.stage_landing_folder(spark, str(root), "hidden_names").collect()}
    assert report == staged | {("log_data", 8, "_bad.json", 1, 1)}
