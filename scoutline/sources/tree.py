"""Executor-side file access.

Tasks access storage through PyArrow, which supports local and mounted paths, ``s3://``, ``gs://`` and ``hdfs://``.
"""

import gzip
import hashlib
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

import pandas as pd
from pyarrow import fs
from pyspark.sql import SparkSession

from scoutline.errors import UnreadableFileError
from scoutline.sources.filesystem import FileSystem

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Tree:
    """A directory tree rooted at ``uri``. All paths are relative to the root."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Tree":
        return cls(FileSystem(spark, root).uri(root).replace("s3a://", "s3://", 1))

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def has(self, paths: pd.Series) -> pd.Series:
        filesystem, root = self._location
        file_infos = filesystem.get_file_info([f"{root}/{path}" for path in paths])
        return pd.Series(
            [info.is_file for info in file_infos], index=paths.index, dtype=bool
        )

    def list(self, folder: str) -> Iterator[tuple[str, int]]:
        """Yield each file's name and size. Local and mounted folders are listed lazily, remote ones eagerly."""
        filesystem, root = self._location
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(f"{root}/{folder}") as entries:
                yield from (
                    (entry.name, entry.stat().st_size)
                    for entry in entries
                    if entry.is_file()
                )
        else:
            file_infos = filesystem.get_file_info(fs.FileSelector(f"{root}/{folder}"))
            yield from (
                (info.base_name, info.size) for info in file_infos if info.is_file
            )

    def chunks(self, path: str) -> Iterator[bytes]:
        """Yield a file's content in chunks, decompressing it if the name ends in ``.gz``.

        A corrupt archive raises ``UnreadableFileError``. Storage errors propagate unchanged and
        should fail the task so that Spark retries it.
        """
        filesystem, root = self._location
        with filesystem.open_input_stream(
            f"{root}/{path}", compression=None, buffer_size=_CHUNK_BYTES
        ) as raw_stream:
            stream = (
                gzip.GzipFile(fileobj=raw_stream, mode="rb")
                if path.endswith(".gz")
                else raw_stream
            )
            try:
                while chunk := stream.read(_CHUNK_BYTES):
                    yield chunk
            except (gzip.BadGzipFile, EOFError, zlib.error) as error:
                raise UnreadableFileError(f"{root}/{path}: {error}") from error

    def write(self, path: str, chunks: Iterator[bytes]) -> None:
        """Write to a hidden temporary file and rename it, so that ``path`` never holds a partial file."""
        filesystem, root = self._location
        parent_dir = f"{root}/{path.rpartition('/')[0]}"
        temp_path = f"{parent_dir}/.partial-{uuid4().hex}"
        filesystem.create_dir(parent_dir)
        stream = filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                for chunk in chunks:
                    stream.write(chunk)
        except OSError:
            filesystem.delete_file(temp_path)
            raise
        filesystem.move(temp_path, f"{root}/{path}")

    def fingerprint(self, path: str) -> tuple[int, str]:
        size = 0
        digest = hashlib.md5(usedforsecurity=False)
        for chunk in self.chunks(path):
            size += len(chunk)
            digest.update(chunk)
        return size, digest.hexdigest()
