"""Path utilities for any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

# By default, a file stream silently skips files more than a week older than the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_READ_BYTES = 2048


class DirectoryEntry(NamedTuple):
    name: str
    is_folder: bool
    size: int


class ReadSpec(NamedTuple):
    """The path pattern and options to pass to a Spark reader, and the ``uri`` it will report."""

    pattern: str
    options: dict[str, str]
    uri: str


class Location:
    """A file or directory accessed through Hadoop, for listings and small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path}/{child}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, as Spark reports it in ``_metadata.file_path``."""
        qualified = Location(
            self.spark, self._fs.makeQualified(self._hadoop_path).toString()
        )
        return qualified._hadoop_path.toUri().toString()

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark's readers match it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def readable(self) -> ReadSpec:
        """Return a read spec for this file, even if Spark would skip it for a leading underscore.

        Such a file is mounted under an alias in Hadoop's ViewFs; no data is copied.
        """
        if not self.name.startswith("_"):
            return ReadSpec(self.pattern, {}, self.uri)
        mount_table = f"view{uuid.uuid5(uuid.NAMESPACE_URL, self.uri).hex}"
        alias = f"viewfs://{mount_table}/file"
        return ReadSpec(
            alias, {f"fs.viewfs.mounttable.{mount_table}.link./file": self.uri}, alias
        )

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._hadoop_path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def entries(self) -> list[DirectoryEntry]:
        """List the directory's entries, sorted by name."""
        statuses = self._fs.listStatus(self._hadoop_path)
        return sorted(
            DirectoryEntry(s.getPath().getName(), s.isDirectory(), s.getLen())
            for s in statuses
        )

    def last_match(self, glob_pattern: str) -> Location | None:
        """Return the last entry in sort order that matches ``glob_pattern``, or ``None``."""
        glob_location = Location(self.spark, f"{self.pattern}/{glob_pattern}")
        matches = self._fs.globStatus(glob_location._hadoop_path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def lines(self) -> Iterator[str]:
        """Lazily yield the lines of a UTF-8 file, including their trailing newlines."""
        with closing(self._fs.open(self._hadoop_path)) as stream:
            remainder = b""
            while chunk := stream.readNBytes(_READ_BYTES):
                *complete_lines, remainder = (remainder + bytes(chunk)).split(b"\n")
                yield from (line.decode() + "\n" for line in complete_lines)
            if remainder:
                yield remainder.decode()

    def read_text(self) -> str:
        return "".join(self.lines())

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._hadoop_path, True)) as stream:
            stream.write(text.encode())

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, raising ``FileExistsError`` if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._hadoop_path.getParent())
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def fresh_child(self, prefix: str) -> OwnedLocation:
        """Return a new, uniquely named path under this directory."""
        return OwnedLocation(self, prefix)


class OwnedLocation(Location):
    """A uniquely named path created by this run, and therefore the only kind safe to delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
