"""Parquet tables with atomic commits.

Every change is written to a hidden staging directory and then renamed to ``commit=<number>-<tag>``. Readers
never see a partial commit, and nothing is ever overwritten. The tag identifies the change, so a restarted job
can tell which of its steps are done. Each table supports only one writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from giftloom.runtime import can_broadcast, create_local_df
from giftloom.sources.folders import Folder


class CommitLog:
    """A log of sequentially numbered commits stored in a folder."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    def commits(self) -> list[Folder]:
        """Return all commits, oldest first."""
        return self.folder.find("commit=*")

    def tags(self) -> list[str]:
        """Return the tags of all commits, oldest first."""
        return [commit.name.partition("-")[2] for commit in self.commits()]

    def latest(self, tag: str | None = None) -> Folder | None:
        """Return the latest commit, optionally filtered by ``tag``, or None if there is no match."""
        commits = self.folder.find(f"commit={'?' * 9}-{tag or '*'}")
        return commits[-1] if commits else None

    def has(self, tag: str) -> bool:
        return self.latest(tag) is not None

    def commit(self, staging_dir: Folder, tag: str) -> None:
        """Publish ``staging_dir`` as the next commit. If no files were staged, the commit is empty."""
        if not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(
                f"a tag holds only letters, digits, dots and dashes: {tag!r}"
            )
        latest = self.latest()
        commit_number = _parse_commit_number(latest) + 1 if latest else 1
        staging_dir.create()
        staging_dir.publish_as(self.folder / f"commit={commit_number:09d}-{tag}")

    @contextmanager
    def committing(self, tag: str) -> Iterator[Folder]:
        """Yield a staging directory to write to, and commit it if the block succeeds."""
        staging_dir = self.folder.draft()
        yield staging_dir
        self.commit(staging_dir, tag)


class _ParquetTable(CommitLog):
    def __init__(
        self,
        folder: Folder,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        super().__init__(folder)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.columns = StructType.fromDDL(schema).names

    @property
    def empty(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)

    def _write(self, df: DataFrame, staging_dir: Folder) -> None:
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by).sortWithinPartitions(
                self.partition_by + self.sort_by
            )
        df.write.partitionBy(self.partition_by).parquet(staging_dir.path)

    def _read(self, folders: Sequence[Folder], schema: str) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*[folder.path for folder in folders])

    def _rows(self, folders: Sequence[Folder]) -> DataFrame:
        return (
            self._read(folders, self.schema).select(self.columns)
            if folders
            else self.empty
        )


class SnapshotTable(_ParquetTable):
    """A table in which each commit is a full snapshot that supersedes the previous one."""

    def read(self, tag: str | None = None) -> DataFrame:
        """Read the latest snapshot, optionally filtered by ``tag``. The result is empty if there is none."""
        latest = self.latest(tag)
        return self._rows([latest] if latest else [])

    def replace(self, df: DataFrame, tag: str = "snapshot") -> DataFrame:
        """Commit ``df`` as a new snapshot and read it back. ``df`` may be derived from this table."""
        with self.committing(tag) as staging_dir:
            self._write(df.select(self.columns), staging_dir)
        return self.read()


class AppendTable(_ParquetTable):
    """An append-only table."""

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read all rows, or only those whose first partition column is in ``partitions`` (dates or numbers)."""
        if partitions is None:
            return self._rows(self.commits())
        partition_values = ",".join(map(str, partitions))
        return self._rows(
            self.folder.find(f"commit=*/{self.partition_by[0]}={{{partition_values}}}")
        )

    def append(self, df: DataFrame, tag: str) -> None:
        """Append ``df``, unless ``tag`` is already committed."""
        if not self.has(tag):
            with self.committing(tag) as staging_dir:
                self._write(df.select(self.columns), staging_dir)


class UpsertTable(_ParquetTable):
    """A keyed merge-on-read table. Commits store deltas, so an upsert writes only the changed rows.

    On read, each key's changes are merged using the aggregate function that ``merge`` specifies for a column,
    defaulting to the latest value. Once ``compact_after`` commits have accumulated, the next commit compacts
    them into a full snapshot, which bounds the cost of a read.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]] | None = None,
        compact_after: int = 16,
    ):
        super().__init__(folder, schema)
        self.key = list(key)
        self.merge = merge or {}
        self.compact_after = compact_after

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only those whose key is in ``keys``."""
        commits = self._live_commits()
        if not commits:
            return self.empty
        changes = self._changes(commits)
        if keys is not None:
            changes = changes.join(
                F.broadcast(keys) if can_broadcast(keys) else keys,
                self.key,
                "left_semi",
            )
        return self._merged(changes)

    def upsert(self, changes: DataFrame, tag: str) -> bool:
        """Upsert one row per changed key. A true ``deleted`` column soft-deletes the key until its next change.

        Return False without writing if ``tag`` is already committed.
        """
        if self.has(tag):
            return False
        is_deleted = F.col("deleted") if "deleted" in changes.columns else F.lit(False)
        updates = changes.select(*self.columns, is_deleted.alias("deleted"))
        commits = self._live_commits()
        with self.committing(tag) as staging_dir:
            if len(commits) < self.compact_after:
                self._write(updates, staging_dir)
            else:
                versioned_updates = updates.withColumn(
                    "commit", F.lit(_parse_commit_number(commits[-1]) + 1)
                )
                self._write(
                    self._merged(self._changes(commits).unionByName(versioned_updates)),
                    staging_dir,
                )
                (staging_dir / "_complete").create()
        return True

    def _live_commits(self) -> list[Folder]:
        compaction_markers = self.folder.find("commit=*/_complete")
        min_commit_number = (
            _parse_commit_number(compaction_markers[-1].parent)
            if compaction_markers
            else 0
        )
        return [
            commit
            for commit in self.commits()
            if _parse_commit_number(commit) >= min_commit_number
        ]

    def _changes(self, commits: Sequence[Folder]) -> DataFrame:
        df = self._read(commits, f"{self.schema}, deleted boolean, commit string")
        return df.withColumn("commit", F.substring_index("commit", "-", 1).cast("int"))

    def _merged(self, changes: DataFrame) -> DataFrame:
        def build_merge_expr(name: str) -> Column:
            return (
                self.merge[name](name)
                if name in self.merge
                else F.max_by(name, "commit")
            ).alias(name)

        merge_exprs = [
            build_merge_expr(name)
            for name in [*self.columns, "deleted"]
            if name not in self.key
        ]
        return (
            changes.groupBy(self.key)
            .agg(*merge_exprs)
            .filter("deleted IS NOT TRUE")
            .select(self.columns)
        )


def _parse_commit_number(commit: Folder) -> int:
    return int(commit.name.removeprefix("commit=").partition("-")[0])
