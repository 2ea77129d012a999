"""File access through the Hadoop FileSystem API, and atomic commits of versioned outputs."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"
METADATA_FILE = "_version.json"


class NotFittedError(ValueError):
    """Raised when a model is requested before one has been fitted and saved."""


class Location:
    """A file or folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._file_system.makeQualified(self._handle).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._handle)

    def names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._handle) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def n_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._file_system.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._handle)
        try:
            return bytes(
                self.spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            )
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def read_json(self) -> Any:
        stream = self._file_system.open(self._handle)
        try:
            return json.loads(
                self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            )
        finally:
            stream.close()


@contextmanager
def new_version(folder: Location, **facts: Any) -> Iterator[Location]:
    """Yield a new version folder to write to, and commit it with ``facts`` as metadata if the block succeeds.

    Readers only see committed versions, so an interrupted write leaves the last committed version intact. Nothing
    is overwritten or deleted. Concurrent writers to the same folder are not supported.
    """
    version = folder / f"v{max(_list_version_numbers(folder), default=0) + 1:08d}"
    yield version
    (version / METADATA_FILE).write_json(facts)
    (version / COMMIT_MARKER).write_json(True)


def committed_versions(folder: Location) -> Iterator[tuple[Location, dict]]:
    """Yield a folder's committed versions with their metadata, newest first."""
    for version_number in sorted(_list_version_numbers(folder), reverse=True):
        version = folder / f"v{version_number:08d}"
        if (version / COMMIT_MARKER).exists():
            yield version, (version / METADATA_FILE).read_json()


def save_metadata(folder: Location, **facts: Any) -> None:
    """Commit a metadata-only version, such as a report or a small model."""
    with new_version(folder, **facts):
        pass


def find_latest_model(folder: Location) -> tuple[Location, dict]:
    """Return the location and metadata of the latest model saved in a folder."""
    for latest in committed_versions(folder):
        return latest
    raise NotFittedError(f"no fitted model in {folder.path}: fit and save one first")


def _list_version_numbers(folder: Location) -> list[int]:
    return [
        int(name[1:])
        for name in folder.names()
        if name.startswith("v") and name[1:].isdecimal()
    ]
