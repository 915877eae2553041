"""Hadoop FileSystem utilities for operations that Spark's readers and writers do not provide."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# Folders created by this process. Only these are eligible for deletion.
_own_folders: set[str] = set()


class FileStore:
    """Wrapper around the Hadoop FileSystem for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of `path`, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the total size of `path` in bytes, recursively, or 0 if it does not exist."""
        if not self.exists(path):
            return 0
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, path: str, new_path: str) -> None:
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"Could not create {new_path}; is another job writing there?")

    def make_folder(self, parent: str, until_exit: bool = False) -> str:
        """Create a uniquely named folder, deleted on application exit if `until_exit` is set."""
        folder = f"{parent.rstrip('/')}/snaptrail-{uuid4().hex}"
        self._system.mkdirs(self._path(folder))
        if until_exit:
            self._system.deleteOnExit(self._path(folder))
        self.note_own(folder)
        return folder

    def note_own(self, folder: str) -> None:
        """Register `folder` and all its contents as created by this process."""
        _own_folders.add(self.qualify(folder))

    def remove_if_own(self, folder: str) -> bool:
        """Delete `folder` if this process created it, and return whether it was deleted."""
        folder = self.qualify(folder)
        if folder not in _own_folders:
            return False
        _own_folders.discard(folder)
        return self._system.delete(self._path(folder), True)


class CommitLog:
    """Append-only log of sequentially numbered JSON files. Adding an entry commits a change."""

    def __init__(self, file_store: FileStore, folder: str):
        self._files = file_store
        self._folder = folder
        self._count = 0

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the log is empty."""
        version = self._catch_up()
        return json.loads(self._files.read_text(self._file(version))) if version else {}

    def add(self, entry: dict[str, Any]) -> None:
        self._files.create_text(self._file(self._catch_up() + 1), json.dumps(entry))

    def _catch_up(self) -> int:
        """Refresh and return the entry count, using exponential search to avoid a file listing."""
        step = 1
        while step:
            if self._files.exists(self._file(self._count + step)):
                self._count, step = self._count + step, step * 2
            else:
                step //= 2
        return self._count

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:08}.json"
