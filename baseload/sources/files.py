"""File system operations missing from the DataFrame API, for any URI that Spark can read."""

from __future__ import annotations

import fnmatch
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from baseload.parameters import ParameterError


class Folder:
    """A directory on a Hadoop-compatible file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(location)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order, excluding hidden entries."""
        if not self._fs.isDirectory(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others."""
        matches = self._fs.globStatus(self._hadoop_path(self._path, pattern))
        return matches[-1].getPath().getName() if matches else None

    def move_to(self, location: str) -> None:
        """Move the directory, if it exists, to a new location on the same file system."""
        if self._fs.exists(self._path):
            self._rename(self._path, self._hadoop_path(location))

    def move_files(self, pattern: str, location: str) -> None:
        """Move the entries that match a glob pattern into a directory on the same file system."""
        for name in fnmatch.filter(self.names(), pattern):
            self._rename(
                self._hadoop_path(self._path, name), self._hadoop_path(location, name)
            )

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Encode text as UTF-8 and write it with `publish_bytes`."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file, raising `FileExistsError` if it already exists."""
        temp_path = self._hadoop_path(self._path, f"_draft-{uuid4().hex}")
        target = self._hadoop_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was written by another run")

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise OSError(f"cannot move {source.toString()} to {target.toString()}")


def pin_parameters(spark: SparkSession, location: str, *parameters: object) -> None:
    """Record the parameters used to build a job's state and raise `ParameterError` if they change."""
    folder = Folder(spark, location)
    filename = "parameters.txt"
    current_params = repr(parameters)
    if filename not in folder.names():
        folder.publish_text(filename, current_params)
    elif (pinned_params := folder.read_text(filename)) != current_params:
        raise ParameterError(
            f"{location} was built with {pinned_params}; use a new location for {current_params}"
        )
