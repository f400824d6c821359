"""Write files of independent gzip members from tasks, and read them back by byte range.

Spark's built-in data sources support neither, so tasks use PyArrow filesystems: local or mounted directories, HDFS
and the common object stores. Each task attempt writes to a unique file name, and files are located only through
the rows their task returned. Orphaned files from failed or speculative tasks are therefore never read.
"""

import uuid
import zlib
from types import TracebackType
from typing import Self

from pyarrow import fs
from pyspark.sql import SparkSession

from surgewatch.plans.workspace import resolve_hadoop_path

_GZIP_WBITS = 31


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with Spark's default scheme and working directory, so tasks resolve the same location."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


class _Folder:
    """Context manager for a directory, as returned by `qualify_path`, with at most one file open at a time."""

    def __init__(self, folder: str) -> None:
        if folder.startswith("file:"):
            self.files = fs.LocalFileSystem()
            self.folder = folder.removeprefix("file:")
        else:
            self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.name = self.stream = None

    def close(self) -> None:
        """Close the open file, if there is one."""
        if self.stream is not None:
            self.stream.close()
        self.name = self.stream = None

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self.close()


class MemberWriter(_Folder):
    """Appends gzip members to the most recently started file."""

    size = 0

    def start(self, suffix: str) -> None:
        """Close the current file and open a new one with a unique name."""
        self.close()
        self.files.create_dir(self.folder)
        self.name, self.size = uuid.uuid4().hex + suffix, 0
        self.stream = self.files.open_output_stream(
            f"{self.folder}/{self.name}", None, buffer_size=1 << 20
        )

    def append(
        self, content: bytes, level: int = zlib.Z_DEFAULT_COMPRESSION
    ) -> tuple[str, int, int]:
        """Write one gzip member and return its file name, offset and compressed length."""
        member = zlib.compress(content, level, _GZIP_WBITS)
        self.stream.write(member)
        self.size += len(member)
        return self.name, self.size - len(member), len(member)


class MemberReader(_Folder):
    """Reads each gzip member with a single range request, and caches the most recent one."""

    last = (None, b"")

    def read(self, file_name: str, offset: int, length: int) -> bytes:
        """Return the decompressed content of one member, validated against its CRC."""
        if self.last[0] != (file_name, offset):
            if file_name != self.name:
                self.close()
                self.name, self.stream = file_name, self.files.open_input_file(
                    f"{self.folder}/{file_name}"
                )
            self.last = (file_name, offset), zlib.decompress(
                self.stream.read_at(length, offset), _GZIP_WBITS
            )
        return self.last[1]
