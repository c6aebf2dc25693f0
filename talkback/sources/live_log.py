"""Following log files as they grow and rotate.

A log is a folder's live file, such as ``access.log``, with the files it was
renamed to.  The stream's offset holds how far each file was read, up to its
last line feed, so a half-written line waits until it is finished.  A file is
known by its inode and its first bytes, so it is read on, not anew, after it
was renamed.  Driver and executors must see the logs under the same path.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from fnmatch import fnmatch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "log STRING, position BIGINT, message STRING"
#: Bytes by which a file is known, read at a time, and read by one task.
HEAD, BLOCK, TASK = 4096, 1 << 20, 64 << 20


def _identity(path: str, finished: bool) -> str | None:
    """What a file is known by: its inode and its first line, or as much of it as HEAD holds.

    None for a live file whose first line is yet unfinished.
    """
    with open(path, "rb") as f:
        head = f.read(HEAD)
        end = head.find(b"\n")
        if end < 0 and len(head) < HEAD and not finished:
            return None
        return f"{os.fstat(f.fileno()).st_ino}-{zlib.crc32(head[: end + 1] if end >= 0 else head)}"


def _lines_end(path: str, size: int) -> int:
    """Bytes up to and with the last line feed among the first ``size``."""
    with open(path, "rb") as f:
        while size:
            start = max(0, size - BLOCK)
            f.seek(start)
            last = f.read(size - start).rfind(b"\n")
            if last >= 0:
                return start + last + 1
            size = start
    return 0


class LogReader(DataSourceStreamReader):
    """Offsets are ``{log: {file: [its first byte's position in the log, bytes read]}}``."""

    def __init__(self, root: str, name: str, pattern: str, ledger: str) -> None:
        self.root, self.name, self.pattern, self.ledger = root, name, pattern, ledger

    def initialOffset(self) -> dict:
        return {}

    def _files(self, folder: str) -> list[str]:
        """The log's files from the oldest to the live one."""
        names = [n for n in os.listdir(folder) if fnmatch(n, self.pattern) and not n.endswith((".gz", ".bz2", ".xz", ".zst"))]
        age = {}
        for n in names:
            try:
                age[n] = (n == self.name, os.stat(os.path.join(folder, n)).st_mtime_ns, n)
            except FileNotFoundError:  # renamed since; the next look finds it
                return self._files(folder)
        return sorted(age, key=age.get)

    def _log(self, folder: str, known: dict) -> dict:
        """``{file: [first position, bytes of whole lines, size]}`` of one log, the files in order."""
        found, at = {}, None
        for name in self._files(folder):
            path = os.path.join(folder, name)
            file = _identity(path, finished=name != self.name)
            if file is None:
                continue
            size = os.stat(path).st_size
            if file in known:
                at = known[file][0]
            elif at is None:  # follows the files that are gone
                at = max((first + old for first, _, old in known.values()), default=0)
            found[file] = [at, _lines_end(path, size), size]
            at += size
        return found

    def latestOffset(self) -> dict:
        """How far every log can be read now.

        Where a file begins in its log is written to the ledger when the file
        is first seen, and so outlasts both the files before it and restarts.
        """
        known = {}
        if os.path.exists(self.ledger):
            with open(self.ledger, encoding="utf-8") as f:
                known = json.load(f)
        found = {}
        for folder, _, names in os.walk(self.root):
            if any(fnmatch(n, self.pattern) for n in names):
                log = "/" + os.path.relpath(os.path.join(folder, self.name), self.root)
                while True:
                    try:
                        before = self._files(folder)
                        found[log] = self._log(folder, known.get(log, {}))
                    except FileNotFoundError:
                        continue
                    if before == self._files(folder):  # else it rotated meanwhile
                        break
        known |= {log: files for log, files in found.items() if files}
        os.makedirs(os.path.dirname(self.ledger), exist_ok=True)
        with open(f"{self.ledger}.new", "w", encoding="utf-8") as f:
            json.dump(known, f)
        os.replace(f"{self.ledger}.new", self.ledger)
        return {log: {file: [first, end] for file, (first, end, _) in files.items()} for log, files in found.items()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Parts of about TASK bytes: several small stretches of files, or a piece of a long one."""
        parts, room = [], 0
        for log, files in sorted(end.items()):
            for file, (first, stop) in files.items():
                at = start.get(log, {}).get(file, [0, 0])[1]
                while at < stop:
                    if room <= 0:
                        parts.append([])
                        room = TASK
                    upto = min(stop, at + room)
                    parts[-1].append((log, file, first, at, upto))
                    room -= upto - at
                    at = upto
        return [InputPartition(p) for p in parts] or [InputPartition([])]

    def _open(self, folder: str, file: str):
        """The file known as ``file``, whatever its name is now."""
        for _ in range(100):
            for name in self._files(folder):
                try:
                    f = open(os.path.join(folder, name), "rb")
                except FileNotFoundError:
                    continue
                if os.fstat(f.fileno()).st_ino == int(file.partition("-")[0]):
                    return f
                f.close()
        raise FileNotFoundError(f"file {file} of {folder} is gone before it was read")

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """The lines that begin within each stretch."""
        for log, file, first, at, stop in partition.value:
            with self._open(os.path.dirname(os.path.join(self.root, log[1:])), file) as f:
                if at:
                    f.seek(at - 1)
                    at += len(f.readline()) - 1  # to the end of a line that began before
                while at < stop:
                    lines = f.readlines(min(BLOCK, stop - at))
                    places = []
                    for line in lines:
                        if at >= stop or line[-1:] != b"\n":
                            break
                        places.append(first + at)
                        at += len(line)
                    if not places:
                        break
                    f.seek(at)
                    texts = [line[:-1].decode("utf-8", "replace") for line in lines[: len(places)]]
                    yield pa.RecordBatch.from_arrays([pa.array([log] * len(texts)), pa.array(places, pa.int64()), pa.array(texts, pa.string())], ["log", "position", "message"])


class LiveLogSource(DataSource):
    """Streaming source ``live_log``: one row per finished line of the logs under ``root``."""

    @classmethod
    def name(cls) -> str:
        return "live_log"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> LogReader:
        name = self.options.get("name", "access.log")
        return LogReader(self.options["root"], name, self.options.get("pattern", f"{name}*"), self.options["ledger"])


def read_live_logs(spark: SparkSession, root: str, ledger: str, name: str = "access.log", pattern: str | None = None) -> DataFrame:
    """Stream ``(log, position, message)`` of every line of the logs under the folder ``root``.

    ``position`` counts the bytes written to the log before the line, those
    of earlier files included.  Files that match ``pattern``, by default all
    whose name begins with the live file's, belong to their folder's log, in
    the order in which they were last written.  ``ledger`` is a small file of
    the stream's own; keep it as long as its checkpoint.
    """
    spark.dataSource.register(LiveLogSource)
    reader = spark.readStream.format("live_log").option("root", root).option("ledger", ledger).option("name", name)
    return reader.option("pattern", pattern or f"{name}*").load()
