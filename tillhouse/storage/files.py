"""File utilities that use the same Hadoop file system as Spark for a given location."""

from __future__ import annotations

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        """Return the full path of ``name`` for use with Spark readers and writers."""
        return posixpath.join(self.location, name)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self.exists(name) and self._files.getFileStatus(self._at(name)).isFile()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, self._at(name))

    def _rename(self, source, target) -> None:
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(target.toString())

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))


class OwnedFolder(Folder):
    """A new folder with a random name inside ``parent``.

    No other writer can have used it, so this is the only kind of path that the library
    ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, posixpath.join(str(parent), self.name))

    def take_over(self, source: OwnedFolder, name: str) -> None:
        """Move subfolder ``name`` of ``source`` to this path. Both must be on the same file system."""
        self._files.mkdirs(self._at("").getParent())
        self._rename(source._at(name), self._at(""))

    def remove(self) -> None:
        self._files.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the Spark application exits."""
        self._files.mkdirs(self._at(""))
        self._files.deleteOnExit(self._at(""))
