"""A Spark data source that lists every file of a drop folder, once or as a stream.

Spark's own file sources leave out empty files and names that start with ``_`` or ``.``;
a ledger of what arrived has to know them all. This source lists names, write times and
sizes only. The bytes are read where they are needed, by ``with_content``.

The stream keeps its own journal of listings, in a folder next to its checkpoint. Each new
or rewritten file is entered once, and an offset is the number of the latest entry, so a
restarted stream goes on after the last listing that was taken in, and files that vanished
in between leave no gap. The folder has to be mounted under the same path on all machines.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import BinaryType

from revtrail.functions.columns import utf8_text

FORMAT = "drop_folder"
# Files are dealt to tasks in groups of about this many bytes; a larger file is one group.
TASK_BYTES = 64 << 20

Entry = tuple[str, int, int]  # name, write time in microseconds since 1970, size


def list_folder(folder: str) -> list[Entry]:
    """All plain files of a folder, by name."""
    with os.scandir(folder) as found:
        stats = [(f.name, f.stat()) for f in found if f.is_file()]
    return sorted((name, s.st_mtime_ns // 1000, s.st_size) for name, s in stats)


class FileGroup(InputPartition):
    def __init__(self, folder: str, files: list[Entry]):
        self.folder, self.files = folder, files


def in_groups(folder: str, files: list[Entry]) -> list[FileGroup]:
    groups, size = [], 0
    for entry in files:
        if not groups or size + entry[2] > TASK_BYTES:
            groups.append(FileGroup(folder, []))
            size = 0
        groups[-1].files.append(entry)
        size += entry[2]
    return groups


def listed_rows(group: FileGroup) -> Iterator[tuple]:
    for name, written, size in group.files:
        yield os.path.join(group.folder, name), dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=written), size


class FolderReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[FileGroup]:
        return in_groups(self.folder, list_folder(self.folder))

    def read(self, partition: FileGroup) -> Iterator[tuple]:
        return listed_rows(partition) if isinstance(partition, FileGroup) else iter(())


class FolderStreamReader(DataSourceStreamReader):
    def __init__(self, folder: str, journal: str):
        self.folder, self.journal = folder, journal
        os.makedirs(journal, exist_ok=True)

    def _entries(self, after: int, last: int) -> dict[str, Entry]:
        """The latest entry of each file in the listings after one number up to another."""
        found = {}
        for number in range(after + 1, last + 1):
            with open(os.path.join(self.journal, f"{number}.json"), encoding="utf-8") as lines:
                found.update((name, (name, written, size)) for name, written, size in json.load(lines))
        return found

    def _last(self) -> int:
        return max((int(n[:-5]) for n in os.listdir(self.journal) if n.endswith(".json")), default=0)

    def initialOffset(self) -> dict:
        return {"listing": 0}

    def latestOffset(self) -> dict:
        """List the folder; what is new or rewritten since the last listing becomes an entry."""
        last = self._last()
        known = self._entries(0, last)
        new = [entry for entry in list_folder(self.folder) if known.get(entry[0]) != entry]
        if new:
            last += 1
            draft = os.path.join(self.journal, f"{last}.draft")
            with open(draft, "w", encoding="utf-8") as out:
                json.dump(new, out)
            os.replace(draft, os.path.join(self.journal, f"{last}.json"))
        return {"listing": last}

    def partitions(self, start: dict, end: dict) -> list[FileGroup]:
        return in_groups(self.folder, sorted(self._entries(start["listing"], end["listing"]).values()))

    def read(self, partition: FileGroup) -> Iterator[tuple]:
        return listed_rows(partition)


class DropFolderSource(DataSource):
    """``spark.read`` or ``spark.readStream`` ``.format("drop_folder").load(folder)``; a
    stream also needs the option ``journal``, a folder of its own."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "file_name string, last_write_time timestamp_ntz, size_bytes bigint"

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"])

    def streamReader(self, schema) -> FolderStreamReader:
        return FolderStreamReader(self.options["path"], self.options["journal"])


def read_file(path: str) -> pa.Array:
    """A file's bytes as the only value, without another copy; null for a file that is gone."""
    try:
        with open(path, "rb") as file:
            data = file.read()
    except FileNotFoundError:
        return pa.nulls(1, pa.binary())
    ends = pa.array([0, len(data)], pa.int32())
    return pa.Array.from_buffers(pa.binary(), 1, [None, ends.buffers()[1], pa.py_buffer(data)])


@F.arrow_udf(BinaryType())
def file_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The files' bytes, which leave file by file, so that a task holds only one."""
    for paths in batches:
        for path in paths:
            yield read_file(path.as_py())


def with_content(listed: DataFrame) -> DataFrame:
    """Listed files as landing rows. Bytes are read only where ``content`` is used; a file
    that is gone by then has null content, which fails its load."""
    read = listed.withColumn("content", file_bytes("file_name"))
    return read.select("file_name", F.lit(None).cast("timestamp_ntz").alias("creation_time"), "last_write_time", "size_bytes", utf8_text("content").alias("content"))


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files of a mounted folder: file_name (full path), last_write_time, size_bytes."""
    spark.dataSource.register(DropFolderSource)
    return spark.read.format(FORMAT).load(folder)


def listed_files_stream(spark: SparkSession, folder: str, journal: str) -> DataFrame:
    """The files of a mounted folder as they arrive or are rewritten, as a stream of
    listings. ``journal`` has to stay with the stream's checkpoint."""
    spark.dataSource.register(DropFolderSource)
    return spark.readStream.format(FORMAT).option("journal", journal).load(folder)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
