"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import datetime, timedelta
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

# Writer options that stop Hadoop from creating hidden checksum files on a mounted share.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_EPOCH = datetime(1970, 1, 1)
_COPY_BUFFER_BYTES = 1 << 18


class FileEntry(NamedTuple):
    folder: str
    file_name: str
    modified_at: datetime


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or folder, addressed by a path or URI that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the percent-encoded URI, as reported by a Spark file scan."""
        return Location(self._spark, str(self))._path.toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def files(self, pattern: str = "*") -> Iterator[FileEntry]:
        """Recursively yield matching files, including empty ones, with UTC modification times.

        Spark lists large directory trees in parallel and skips hidden and in-progress files.
        """
        options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
        listing = self._spark.read.load(escape_glob(str(self)), "binaryFile", **options)
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path
        for path in map(unquote, listing.inputFiles()):
            mtime_ms = self._fs.getFileStatus(hadoop_path(path)).getModificationTime()
            yield FileEntry(
                *path.rsplit("/", 1), _EPOCH + timedelta(milliseconds=mtime_ms)
            )

    def head(self, size: int) -> bytes:
        """Read up to ``size`` bytes from the start of the file."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readNBytes(size))

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, content: str | bytes = b"") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self}.{uuid4().hex}.draft")
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        temp_file.move_to(self)

    def concatenate(self, parts: Iterable[Location]) -> None:
        """Concatenate ``parts`` into a new file, streaming them through a small buffer."""
        hadoop = self._spark._jvm.org.apache.hadoop
        conf = hadoop.conf.Configuration(self._spark._jsc.hadoopConfiguration())
        for name, value in NO_CHECKSUM_FILES.items():
            conf.set(name, value)
        copy_bytes = hadoop.io.IOUtils.copyBytes
        with closing(
            self._path.getFileSystem(conf).create(self._path, False)
        ) as output_stream:
            for part in parts:
                with closing(part._fs.open(part._path)) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES, False)

    def move_to(self, target: Location) -> None:
        """Move a newly written file to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = Location(self._spark, f"{self}/{prefix}{uuid4().hex}")
        self._fs.mkdirs(folder._path)
        self._fs.deleteOnExit(folder._path)
        return str(folder)
