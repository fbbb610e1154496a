"""Landed files as a Spark data source: one table, or a stream that goes on where it stopped.

After ``spark.dataSource.register(LandedLines)``, ``spark.read.format("landed_lines").load(root)`` gives every
line below ``<root>/<source>/<batch_id>/``, and ``spark.readStream`` the same with the option ``progress``,
a folder in shared storage. Files are read by their full name, so names that Spark keeps for itself (those starting
with an underscore or a dot) are no exception, and compressed ones are unpacked by their ending.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "source string, batch_id bigint, path string, line_no int, body string"
ARROW_SCHEMA = pa.schema(
    [("source", pa.string()), ("batch_id", pa.int64()), ("path", pa.string()), ("line_no", pa.int32()), ("body", pa.string())]
)
# Small files share a task up to this many bytes or files, as each takes time to open. Rows leave a task in pieces of
# about this many characters.
TASK_BYTES = 128 << 20
TASK_FILES = 500
BATCH_CHARS = 8 << 20


@dataclass
class Files(InputPartition):
    """The files of one task, by their names below the root."""

    names: list[str]


def landed_files(root: str) -> dict[str, int]:
    """Size of each file at least two folders below ``root``, without the checksums that Hadoop keeps beside local files."""
    store, top = fs.FileSystem.from_uri(root)
    below = top.rstrip("/") + "/"
    found = {i.path.removeprefix(below): i.size for i in store.get_file_info(fs.FileSelector(top, recursive=True)) if i.is_file}

    def is_checksum(name: str) -> bool:
        folder, _, last = name.rpartition("/")
        return last.startswith(".") and last.endswith(".crc") and f"{folder}/{last[1:-4]}" in found

    return {name: size for name, size in found.items() if name.count("/") >= 2 and not is_checksum(name)}


def tasks_for(files: dict[str, int]) -> list[Files]:
    """Files dealt to tasks in order of their names, a large file to a task of its own."""
    tasks, room = [], 0
    for name, size in sorted(files.items()):
        if not tasks or size > room or len(tasks[-1].names) == TASK_FILES:
            tasks.append(Files([]))
            room = TASK_BYTES
        tasks[-1].names.append(name)
        room -= size
    return tasks


def lines_of(root: str, files: Files) -> Iterator[pa.RecordBatch]:
    """Every line of the files with its origin. Only a line feed ends a line; bytes that aren't UTF-8 are replaced."""
    store, top = fs.FileSystem.from_uri(root)
    for name in files.names:
        source, batch, path = name.split("/", 2)
        bodies, chars, done = [], 0, 0

        def batch_of(bodies: list[str], done: int) -> pa.RecordBatch:
            n = len(bodies)
            columns = [[source] * n, [int(batch)] * n, [path] * n, range(done + 1, done + n + 1), bodies]
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)

        with io.BufferedReader(store.open_input_stream(f"{top.rstrip('/')}/{name}", compression="detect")) as lines:
            for line in lines:
                bodies.append(line.removesuffix(b"\n").decode(errors="replace"))
                chars += len(line) + len(path)
                if chars > BATCH_CHARS:
                    yield batch_of(bodies, done)
                    bodies, chars, done = [], 0, done + len(bodies)
        if bodies:
            yield batch_of(bodies, done)


class FolderReader(DataSourceReader):
    """Reads all files that lie in the folder now."""

    def __init__(self, root: str) -> None:
        self.root = root

    def partitions(self) -> list[Files]:
        return tasks_for(landed_files(self.root)) or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        return lines_of(self.root, partition)


class FolderStreamReader(DataSourceStreamReader):
    """Reads each file once, in the order in which files are found.

    The place in the stream is the number of lists of new files. Each list is written to the progress folder before
    the stream learns of it, so a run that starts again after a stop reads the same files for the same place.
    """

    def __init__(self, root: str, progress: str) -> None:
        self.root, self.progress = root, progress
        self.seen: set[str] = set()
        self.lists = 0

    def _list_path(self, number: int) -> tuple[fs.FileSystem, str]:
        store, folder = fs.FileSystem.from_uri(self.progress)
        return store, f"{folder.rstrip('/')}/{number}.json"

    def _read_list(self, number: int) -> dict[str, int] | None:
        store, path = self._list_path(number)
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with store.open_input_stream(path) as file:
            return json.loads(file.read())

    def initialOffset(self) -> dict:
        return {"lists": 0}

    def latestOffset(self) -> dict:
        while (files := self._read_list(self.lists + 1)) is not None:
            self.seen |= files.keys()
            self.lists += 1
        new = {name: size for name, size in landed_files(self.root).items() if name not in self.seen}
        if new:
            store, path = self._list_path(self.lists + 1)
            store.create_dir(path.rpartition("/")[0])
            with store.open_output_stream(path + ".part") as file:
                file.write(json.dumps(new).encode())
            store.move(path + ".part", path)
            self.seen |= new.keys()
            self.lists += 1
        return {"lists": self.lists}

    def partitions(self, start: dict, end: dict) -> list[Files]:
        return [task for n in range(start["lists"], end["lists"]) for task in tasks_for(self._read_list(n + 1))]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        return lines_of(self.root, partition)


class LandedLines(DataSource):
    """The data source ``landed_lines``. Files must land whole, as by a move, and aren't changed afterwards."""

    @classmethod
    def name(cls) -> str:
        return "landed_lines"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"])

    def streamReader(self, schema) -> FolderStreamReader:
        return FolderStreamReader(self.options["path"], self.options["progress"])


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line below ``root``, once."""
    spark.dataSource.register(LandedLines)
    return spark.read.format("landed_lines").load(root)


def follow(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Add the lines of files that are new since the last run to ``<state>/lines`` and return all lines there."""
    spark.dataSource.register(LandedLines)
    lines = spark.readStream.format("landed_lines").option("progress", f"{state}/progress").load(root)
    query = (
        lines.writeStream.format("parquet").option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True).start(f"{state}/lines")
    )
    query.awaitTermination()
    return spark.read.schema(SCHEMA).parquet(f"{state}/lines")
