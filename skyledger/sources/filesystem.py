"""Folder listings and marker files on any file system in the cluster's Hadoop configuration."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._hadoop_path(self / name)

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._fs.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """List a subfolder's direct children, or ``[]`` if it is missing. Use on small folders."""
        if not self._fs.isDirectory(self._path(name)):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(name))
        )

    def make(self, name: str = "") -> None:
        """Create a subfolder and its parents."""
        self._fs.mkdirs(self._path(name))

    def touch(self, name: str) -> None:
        """Create an empty file unless the path already exists."""
        self._fs.createNewFile(self._path(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder."""
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        """Read a small text file, or return an empty string if it does not exist."""
        if not self.has(name):
            return ""
        with closing(self._fs.open(self._path(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small file."""
        with closing(self._fs.create(self._path(name), True)) as stream:
            stream.write(text.encode())


class WorkFolder(Folder):
    """A new, uniquely named working folder. These are the only folders this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}_{uuid.uuid4().hex[:16]}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make()

    def discard(self, name: str = "") -> None:
        """Recursively delete the folder, or only the named entry."""
        self._fs.delete(self._path(name), True)
