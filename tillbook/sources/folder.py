"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A thin wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI of the folder."""
        return self._file_system.makeQualified(self._location).toString()

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self.path_of(name)))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden. Empty if the folder is missing."""
        if not self._file_system.exists(self._location):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def create_temporary(self) -> Callable[[], object]:
        """Create the folder, which must not exist. It is deleted on application exit or by the returned callback."""
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)
        self.create()
        self._file_system.deleteOnExit(self._location)

        def cleanup() -> None:
            self._file_system.delete(self._location, True)
            self._file_system.cancelDeleteOnExit(self._location)

        return cleanup

    def move(self, name: str, destination: str) -> None:
        """Move an entry to ``destination``, a full path that must not already exist."""
        target = self._hadoop_path(destination)
        if self._file_system.exists(target):
            raise FileExistsError(destination)
        if not self._file_system.rename(self._hadoop_path(self.path_of(name)), target):
            raise OSError(f"Could not move {self.path_of(name)} to {destination}.")

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._hadoop_path(self.path_of(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(
            self._hadoop_path(self.path_of(temp_name)), False
        )
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self.path_of(name))

    @cached_property
    def _hadoop_path(self) -> JavaClass:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _location(self) -> JavaObject:
        return self._hadoop_path(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
