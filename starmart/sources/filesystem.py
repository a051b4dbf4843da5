"""File operations not covered by the DataFrame API, for any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified path, which resolves to the same location in any application."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob, without fetching the others from the JVM."""
        matches = self._fs.globStatus(
            Location(self._spark, f"{escape_glob(self.path)}/{pattern}")._path
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def has_files(self) -> bool:
        """Return whether this is a file, or a directory with an entry that Spark would read."""
        entries = self._fs.listStatus(self._path) if self.exists() else ()
        return any(
            not entry.getPath().getName().startswith(("_", ".")) for entry in entries
        )

    def move_to(self, destination: str) -> None:
        """Move this path with a single rename. Fails if the destination exists."""
        target = Location(self._spark, destination)
        if target.exists():
            raise FileExistsError(destination)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {destination}")

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create a UTF-8 text file using :meth:`create_bytes`."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically. Fails if it already exists."""
        temp_file = Location(
            self._spark, f"{self.path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(content)
        temp_file.move_to(self.path)


class TemporaryFolder(Location):
    """A temporary directory under ``parent``, deleted by :meth:`remove` or when the application exits.

    These are the only paths that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/starmart-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
