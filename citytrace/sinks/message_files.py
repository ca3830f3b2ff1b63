"""Messages as plain text files in plain folders, committed batch by batch.

    <path>/<folder>/<batch>-<task>-<number>.txt    one message a line, unchanged
    <path>/_batches/<batch>                        the batch's files

Tasks write under hidden names. The batch's list of files is written next, and then the
files get their names. A batch that is written again, after a crash or a restart, only
finishes what its list says, so no message is there twice. The list also tells which
lines belong together, so messages with line breaks are read back byte for byte.

Tasks write by way of `pyarrow.fs`, so the path must be one that it reaches from every
executor: HDFS, an object store or a shared mount.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

FORMAT = "message_files"
RECORDS_PER_FILE = 200_000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.rstrip("/"))


def _exists(files: fs.FileSystem, path: str) -> bool:
    return files.get_file_info(path).type != fs.FileType.NotFound


@dataclass
class MessageFile:
    """A written file: where it is, where it goes, and its messages of several lines as (first line, lines)."""

    folder: str
    name: str
    records: int = 0
    lines: int = 0
    joined: list[tuple[int, int]] = field(default_factory=list)

    @property
    def target(self) -> str:
        return f"{self.folder}/{self.name}.txt"

    @property
    def hidden(self) -> str:
        return f"{self.folder}/.{self.name}"

    def add(self, message: bytes) -> bytes:
        """Counts a message and gives its line or lines."""
        breaks = message.count(b"\n")
        if breaks:
            self.joined.append((self.lines, breaks + 1))
        self.records += 1
        self.lines += breaks + 1
        return message + b"\n"

    def messages(self, content: bytes) -> list[bytes]:
        """The messages of the file's content."""
        lines, found, at = content.split(b"\n")[:-1], [], 0
        for start, count in self.joined:
            found += [*lines[at:start], b"\n".join(lines[start : start + count])]
            at = start + count
        return found + lines[at:]


@dataclass
class WrittenFiles(WriterCommitMessage):
    files: list[MessageFile]


class MessageWriter(DataSourceArrowWriter):
    """Writes `folder, value` rows; rows of one folder should follow each other."""

    def __init__(self, path: str, batch: str, records_per_file: int) -> None:
        self.path, self.batch, self.records_per_file = path, batch, records_per_file

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        files, root = _open(self.path)
        task = uuid.uuid4().hex[:12]  # a repeated attempt must not touch the first one's files
        written: list[MessageFile] = []
        out = None
        for rows in iterator:
            pairs = zip(rows.column("folder").to_pylist(), rows.column("value").to_pylist(), strict=True)
            for folder, group in groupby(pairs, key=lambda pair: pair[0]):
                for _, value in group:
                    if out is None or written[-1].folder != folder or written[-1].records == self.records_per_file:
                        if out is not None:
                            out.close()
                        if not folder or ".." in folder.split("/"):
                            raise ValueError(f"not a folder for messages: {folder!r}")
                        written.append(MessageFile(folder, f"{self.batch}-{task}-{len(written)}"))
                        files.create_dir(f"{root}/{folder}")
                        out = files.open_output_stream(f"{root}/{written[-1].hidden}", buffer_size=1 << 20)
                    out.write(written[-1].add(value or b""))
        if out is not None:
            out.close()
        return WrittenFiles(written)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        files, root = _open(self.path)
        files.create_dir(f"{root}/_batches")
        listed = f"{root}/_batches/{self.batch}"
        written = [f for m in messages if m for f in m.files]
        if _exists(files, listed) or _exists(files, f"{listed}.open"):
            self._delete(files, root, written)
        else:
            draft = f"{root}/_batches/.{uuid.uuid4().hex}"
            with files.open_output_stream(draft) as out:
                out.write(json.dumps([vars(f) for f in written]).encode())
            files.move(draft, f"{listed}.open")
        self._name_files(files, root)

    def _name_files(self, files: fs.FileSystem, root: str) -> None:
        """Gives files their names, also those of a batch whose job died before that."""
        for info in files.get_file_info(fs.FileSelector(f"{root}/_batches")):
            if info.base_name.endswith(".open"):
                for f in _listed(files, info.path):
                    if _exists(files, f"{root}/{f.hidden}"):
                        files.move(f"{root}/{f.hidden}", f"{root}/{f.target}")
                files.move(info.path, info.path.removesuffix(".open"))

    def _delete(self, files: fs.FileSystem, root: str, written: Iterable[MessageFile]) -> None:
        for f in written:
            files.delete_file(f"{root}/{f.hidden}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        self._delete(*_open(self.path), [f for m in messages if m for f in m.files])


def _listed(files: fs.FileSystem, path: str) -> list[MessageFile]:
    with files.open_input_stream(path) as source:
        return [MessageFile(**f) for f in json.loads(source.read())]


@dataclass
class OneFile(InputPartition):
    file: MessageFile


class MessageReader(DataSourceReader):
    """Reads the files of all complete batches."""

    def __init__(self, path: str) -> None:
        self.path = path

    def partitions(self) -> Sequence[OneFile]:
        files, root = _open(self.path)
        batches = files.get_file_info(fs.FileSelector(f"{root}/_batches", allow_not_found=True))
        return [OneFile(f) for b in batches if not b.base_name.startswith(".") for f in _listed(files, b.path)]

    def read(self, partition: OneFile) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        files, root = _open(self.path)
        file = partition.file
        with files.open_input_stream(f"{root}/{file.target}") as source:
            messages = file.messages(source.read())
        yield pa.RecordBatch.from_arrays([pa.array([file.folder] * len(messages)), pa.array(messages, pa.binary())], ["folder", "value"])


class MessageFiles(DataSource):
    """The `message_files` format. Options: `path`, `batch` (its name) and `records_per_file`."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "folder string, value binary"

    def reader(self, schema) -> MessageReader:
        return MessageReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> MessageWriter:
        records = int(self.options.get("records_per_file", RECORDS_PER_FILE))
        return MessageWriter(self.options["path"], self.options.get("batch", uuid.uuid4().hex), records)


def write_messages(
    rows: DataFrame, path: str, batch: str | None = None, order: Sequence[str] = (), records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Writes `folder, value` rows, sorted by `order` in each file. A named batch is written once only.

    Null values become empty messages.
    """
    spark = rows.sparkSession
    spark.dataSource.register(MessageFiles)
    out = rows.hint("rebalance", "folder").sortWithinPartitions("folder", *order).select("folder", F.col("value").cast("binary").alias("value"))
    w = out.write.format(FORMAT).mode("append").option("path", path).option("records_per_file", records_per_file)
    (w.option("batch", batch) if batch else w).save()


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """All messages at `path`: `folder, value` (binary)."""
    spark.dataSource.register(MessageFiles)
    return spark.read.format(FORMAT).option("path", path).load()
