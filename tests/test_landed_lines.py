"""Landed files as a table and as a stream: odd names, packed files, stops and repeated runs. All files are made up."""

from __future__ import annotations

import gzip

from tunestar import jobs
from tunestar.sources import landed_lines

FIRST = {
    "log_data/0/a.json": b'{"a": 1}\n\n  {"b": 2} \r\nno end',
    "log_data/0/_deep/.er/b c%20+.json": b"x\n",
    "song_data/1/.hidden": "é same line\n".encode(),
    "song_data/1/empty.json": b"",
}
LATER = {"log_data/2/c.json.gz": gzip.compress(b"packed\n") + gzip.compress(b"second part\n"), "log_data/0/late.json": b"\xff\n"}


def put(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def want(*parts):
    rows = set()
    for files in parts:
        for name, content in files.items():
            source, batch, path = name.split("/", 2)
            lines = (gzip.decompress(content) if name.endswith(".gz") else content).split(b"\n")
            rows |= {(source, int(batch), path, i, line.decode(errors="replace")) for i, line in enumerate(lines, 1) if line or i < len(lines)}
    return sorted(rows)


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_goes_on_after_a_stop(spark, tmp_path):
    root, state = tmp_path / "landing", str(tmp_path / "state")
    put(root, FIRST)
    assert found(jobs.follow_landing_folder(spark, str(root), state)) == want(FIRST)
    put(root, LATER)
    for _ in range(2):  # the second run finds nothing new
        assert found(jobs.follow_landing_folder(spark, str(root), state)) == want(FIRST, LATER)
    assert found(landed_lines.read_folder(spark, str(root))) == want(FIRST, LATER)


def test_files_listed_before_a_crash_are_read_after_it(tmp_path):
    put(tmp_path / "landing", FIRST)
    places = [str(tmp_path / "landing"), str(tmp_path / "progress")]
    stopped = landed_lines.FolderStreamReader(*places)
    end = stopped.latestOffset()
    put(tmp_path / "landing", LATER)
    again = landed_lines.FolderStreamReader(*places)
    assert again.partitions(again.initialOffset(), end) == stopped.partitions(stopped.initialOffset(), end)
    names = [name for task in again.partitions(end, again.latestOffset()) for name in task.names]
    assert sorted(names) == sorted(LATER)


def test_long_files_leave_in_pieces(tmp_path, monkeypatch):
    monkeypatch.setattr(landed_lines, "BATCH_CHARS", 50)
    put(tmp_path, {"log_data/0/a": b"".join(b"%d\n" % i for i in range(100))})
    pieces = list(landed_lines.lines_of(str(tmp_path), landed_lines.Files(["log_data/0/a"])))
    assert len(pieces) > 5
    rows = [row for piece in pieces for row in piece.to_pylist()]
    assert [(r["line_no"], r["body"]) for r in rows] == [(i + 1, str(i)) for i in range(100)]


def test_small_files_share_tasks(monkeypatch):
    monkeypatch.setattr(landed_lines, "TASK_BYTES", 10)
    assert [t.names for t in landed_lines.tasks_for({"a": 4, "b": 5, "c": 30, "d": 1})] == [["a", "b"], ["c"], ["d"]]


def test_empty_folder(spark, tmp_path):
    assert landed_lines.read_folder(spark, str(tmp_path)).count() == 0


def test_many_short_files_are_dealt_to_several_tasks():
    tasks = landed_lines.tasks_for({f"log_data/{i % 7}/{i}.json": 400 for i in range(4000)})
    assert len(tasks) > 4
    assert sorted(name for t in tasks for name in t.names) == sorted(f"log_data/{i % 7}/{i}.json" for i in range(4000))
