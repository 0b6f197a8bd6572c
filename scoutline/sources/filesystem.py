"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so every URI and credential that works for Spark
works here.
"""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import SparkSession

PARALLEL_MOVES = 32


def escape_glob(text: str) -> str:
    """Escape Hadoop glob metacharacters so that a name or path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, with the scheme that Spark would use for it."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self.exists(path) and self._fs.getFileStatus(self._path(path)).isFile()

    def parent(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).getParent().toString()

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match ``pattern``, relative to that folder."""
        depth = pattern.count("/") + 1
        matches = (
            self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}")) or []
        )
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def move_all(self, names: Sequence[str], source: str, target: str) -> None:
        """Move files between folders in parallel, since each move is a copy on an object store."""
        with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    lambda name: self.move(f"{source}/{name}", f"{target}/{name}"),
                    names,
                )
            )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        stream = self._fs.create(self._path(f"{path}.partial"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{path}.partial", path)


class ManagedFolder(FileSystem):
    """A folder with a unique random name. The library only ever deletes folders created this way."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{label}-{uuid4().hex}"

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.make_folder(self.path)
        self._fs.deleteOnExit(self._path(self.path))
