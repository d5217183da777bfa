"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession


class ContentSummary(NamedTuple):
    """Recursive file count and total size in bytes for a path."""

    files: int
    size: int


@dataclass(frozen=True)
class Folder:
    """A Hadoop path wrapper with the file system operations that Spark's readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0] or ".")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def contents(self) -> ContentSummary:
        summary = self._files.getContentSummary(self._location)
        return ContentSummary(summary.getFileCount(), summary.getLength())

    def find(self, pattern: str) -> list["Folder"]:
        """Return the sorted paths under this folder that match a glob pattern."""
        statuses = self._files.globStatus((self / pattern)._location) or []
        return [
            Folder(self.spark, path)
            for path in sorted(status.getPath().toString() for status in statuses)
        ]

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this folder."""
        staging_file = self.draft()
        with closing(self._files.create(staging_file._location, False)) as stream:
            stream.write(bytearray(text.encode()))
        staging_file.publish_as(self / name)

    def draft(self) -> "Folder":
        """Return a unique staging path under this folder. The leading underscore hides it from Spark's readers."""
        return self / "_drafts" / uuid.uuid4().hex

    def publish_as(self, target: "Folder") -> None:
        """Commit this staging path with a single rename to ``target``, which must not already exist."""
        target.parent.create()
        if target.exists() or not self._files.rename(self._location, target._location):
            raise FileExistsError(f"cannot publish {self.path} as {target.path}")

    @contextmanager
    def creating(self) -> Iterator["Folder"]:
        """Yield a staging path that is renamed to this folder only if the block succeeds."""
        staging_dir = self.parent.draft()
        yield staging_dir
        staging_dir.publish_as(self)
