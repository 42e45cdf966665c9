"""File and folder operations that Spark's readers and writers lack, for any Hadoop file system."""

import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a folder. HDFS rejects even existence checks for paths under a file."""
        return (
            self.exists(path) and self._fs.getFileStatus(self._path(path)).isDirectory()
        )

    def make_folder(self, path: str) -> None:
        """Create the folder and its parents, if they are missing."""
        self._fs.mkdirs(self._path(path))

    def partition_values(self, folder: str, column: str) -> list[int]:
        """Return the sorted values of the ``<column>=<n>`` partitions, or an empty list if the folder is missing."""
        if not self.exists(folder):
            return []
        # Fetch the listing as a single string, because one JVM call per entry is slow for large folders.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path(folder))
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(map(int, re.findall(rf"/{column}=(-?\d+)(?=,|}}$)", listing)))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def date_files(self, folder: str, epoch_millis: int) -> None:
        """Set the modification time of a folder's files, which determines the order in which a stream reads them."""
        for status in self._fs.listStatus(self._path(folder)):
            self._fs.setTimes(status.getPath(), epoch_millis, -1)

    def read_bytes(self, path: str) -> bytes:
        """Return the contents of a small file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, which must not already exist."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder to a path that does not exist yet."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def create_once(self, folder: str, write_fn: Callable[[str], None]) -> bool:
        """Create ``folder`` atomically. Return False if it already exists.

        ``write_fn`` writes to a sibling staging folder, which is then renamed. Spark skips names that start with an
        underscore, so readers never see an incomplete or failed attempt.
        """
        if self.exists(folder):
            return False
        attempt_name = f"_attempt-{uuid.uuid4().hex}"
        staging_path = f"{folder.rpartition('/')[0]}/{attempt_name}"
        write_fn(staging_path)
        self.move(staging_path, folder)
        # If a concurrent writer created the folder first, the rename nested this attempt inside it, still hidden.
        return not self.exists(f"{folder}/{attempt_name}")

    def create_own(
        self, folder: str, write_fn: Callable[[str], None]
    ) -> "OwnFolder | None":
        """Like ``create_once``, but return a handle for deleting the folder, or None if this call did not create it."""
        return OwnFolder(self, folder) if self.create_once(folder, write_fn) else None

    def temporary_folder(self, parent: str) -> "TemporaryFolder":
        """Create a uniquely named temporary folder under ``parent``."""
        return TemporaryFolder(self, f"{parent}/{uuid.uuid4().hex}")


class OwnFolder:
    """A handle to a folder created by this run. Only such folders are ever deleted."""

    def __init__(self, filesystem: FileSystem, path: str):
        self.path, self._filesystem = path, filesystem
        self._fs = filesystem._fs
        self._folder = filesystem._path(path)

    def parts_among(self, paths: Iterable[str]) -> "list[OwnFolder]":
        """Return handles for the paths that are subfolders of this folder, and so were created with it."""
        return [
            OwnFolder(self._filesystem, path)
            for path in paths
            if path.startswith(f"{self.path}/")
        ]

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._folder, True)


class TemporaryFolder(OwnFolder):
    """A new folder that is deleted by ``discard`` or when the application exits."""

    def __init__(self, filesystem: FileSystem, path: str):
        super().__init__(filesystem, path)
        self._fs.mkdirs(self._folder)
        self._fs.deleteOnExit(self._folder)

    def discard(self) -> None:
        super().discard()
        self._fs.cancelDeleteOnExit(self._folder)
