"""Basic file operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are addressed by relative path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._root)

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths under this directory that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._entry(pattern)) or []
        ]

    def numbers(self, column: str) -> list[int]:
        """Return the sorted integer partition values of the entries named `<column>=N`."""
        return sorted(int(name.partition("=")[2]) for name in self.names(f"{column}=*"))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if new_name in self or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"cannot rename {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass entries they created in the current run."""
        self._files.delete(self._entry(name), True)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique hidden staging name to write to, and delete anything left under it on exit.

        The caller commits its output by renaming it into place, so readers never see a partial write.
        """
        name = f".draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.remove(name)

    def _entry(self, name: str):
        return self._hadoop_path(self / name)
