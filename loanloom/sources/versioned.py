"""A Parquet table with versioned commits, for merges and streaming sinks.

Each commit is a separate folder holding either a full snapshot or only the changed rows. It becomes
visible once Spark marks the write complete, so a failed merge leaves the table unchanged and
readers are isolated from later commits. Large snapshots are bucketed by key, so neither merges nor
reads shuffle them.

Only one writer at a time is supported. Old commits are left for a retention policy: readers need
only the latest snapshot and the commits after it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from loanloom.grouping import get_last_per_key
from loanloom.sources.buckets import (
    estimate_bucket_count,
    read_bucketed,
    write_bucketed,
)
from loanloom.sources.folders import Folder

SNAPSHOT = "snapshot"
CHANGES = "changes"

# Compact after this many change commits to limit how many readers have to merge.
COMPACT_AFTER = 16


class Commit(NamedTuple):
    """Commit metadata, encoded in the commit's folder name."""

    version: int
    kind: str
    buckets: int = 1


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table in ``folder``. Upserts require a unique, non-null ``key`` column."""

    folder: Folder
    schema: StructType
    key: str

    @classmethod
    def at(
        cls, folder: Folder, schema: StructType | str, key: str = "id"
    ) -> VersionedTable:
        """Return a handle to the table in ``folder``, which may not have any commits yet."""
        return cls(
            folder,
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
            key,
        )

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return next((commit.version for commit in self._commits()), -1)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        snapshot, change_commits = self._current()
        snapshot_df = self._read_snapshot(snapshot)
        if not change_commits:
            return snapshot_df
        unchanged_df = snapshot_df.join(
            self._read_changes(change_commits), self.key, "left_anti"
        )
        return unchanged_df.unionByName(self._latest_changes(change_commits))

    def look_up(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Look up ``columns`` by key and add them as a ``stored`` struct; null if unmatched."""
        snapshot, change_commits = self._current()
        struct_expr = f"struct({', '.join(columns)})"
        if change_commits:
            changes_df = self._latest_changes(change_commits).selectExpr(
                self.key, f"{struct_expr} AS _changed"
            )
            rows = rows.join(changes_df, self.key, "left")
        else:
            rows = rows.selectExpr("*", "NULL AS _changed")
        if snapshot and snapshot.buckets > 1:
            rows = rows.repartition(snapshot.buckets, self.key)
        snapshot_df = self._read_snapshot(snapshot).selectExpr(
            self.key, f"{struct_expr} AS _original"
        )
        return rows.join(snapshot_df, self.key, "left").selectExpr(
            "* EXCEPT (_changed, _original)", "coalesce(_changed, _original) AS stored"
        )

    def changes_since(self, version: int) -> DataFrame | None:
        """Return rows upserted after ``version`` with their ``_version``, or None if no upserts."""
        change_commits = [
            commit for commit in self._commits(after=version) if commit.kind == CHANGES
        ]
        return self._read_changes(change_commits) if change_commits else None

    def replaced_since(self, version: int) -> bool:
        """Return whether the table was fully overwritten after ``version``, ignoring compaction."""
        newer_commits = set(self._commits(after=version))
        return any(
            Commit(commit.version, CHANGES) not in newer_commits
            for commit in newer_commits
        )

    def replace(
        self, rows: DataFrame, version: int | None = None, buckets: int = 1
    ) -> None:
        """Commit ``rows`` as a full snapshot. ``version`` defaults to the next version."""
        version = self.version() + 1 if version is None else version
        folder = self._folder(Commit(version, SNAPSHOT, buckets))
        rows = rows.selectExpr(*self.schema.names)
        if buckets > 1:
            write_bucketed(rows, folder, self.key, buckets)
        else:
            folder.write(rows)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows`` by key in a commit holding only those rows, then compact if needed."""
        version = self.version() + 1 if version is None else version
        changes_df = rows.selectExpr(*self.schema.names, f"{version}L AS _version")
        self._folder(Commit(version, CHANGES)).write(changes_df)
        if len(self._current()[1]) >= COMPACT_AFTER:
            self.compact()

    def compact(self) -> None:
        """Compact change commits into a new snapshot, bucketed for the table's current size."""
        snapshot, change_commits = self._current()
        if change_commits:
            commit_folders = (
                self._folder(commit) for commit in (snapshot, *change_commits) if commit
            )
            self.replace(
                self.read(),
                change_commits[0].version,
                estimate_bucket_count(*commit_folders),
            )

    def set_aside(self, batch_name: str) -> Folder:
        """Return the quarantine folder for a batch's rows that could not be merged."""
        return self.folder / "set_aside" / f"batch={quote(batch_name, safe='')}"

    def _folder(self, commit: Commit) -> Folder:
        return self.folder / f"{commit.version:010d}.{commit.kind}.{commit.buckets}"

    def _commits(self, after: int = -1) -> Iterator[Commit]:
        """Yield completed commits newest first, so callers need not scan the full history."""
        for name in self.folder.names_descending("[0-9]*.*.*"):
            version, kind, buckets = name.split(".")
            if int(version) <= after:
                return
            if (self.folder / name).is_committed():
                yield Commit(int(version), kind, int(buckets))

    def _current(self) -> tuple[Commit | None, list[Commit]]:
        """Return the latest snapshot and the change commits after it, newest first."""
        change_commits = []
        for commit in self._commits():
            if commit.kind == SNAPSHOT:
                return commit, change_commits
            change_commits.append(commit)
        return None, change_commits

    def _read_snapshot(self, commit: Commit | None) -> DataFrame:
        if commit is None:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
            return self.folder.spark.range(0).selectExpr(*null_exprs)
        if commit.buckets > 1:
            return read_bucketed(
                self._folder(commit), self.schema, self.key, commit.buckets
            )
        return self._folder(commit).read(self.schema)

    def _read_changes(self, commits: list[Commit]) -> DataFrame:
        changes_schema = StructType([*self.schema, StructField("_version", LongType())])
        paths = (self._folder(commit).pattern for commit in commits)
        return self.folder.spark.read.schema(changes_schema).parquet(*paths)

    def _latest_changes(self, commits: list[Commit]) -> DataFrame:
        changes_df = self._read_changes(commits)
        latest_df = (
            get_last_per_key(changes_df, [self.key], ["_version"])
            if len(commits) > 1
            else changes_df
        )
        return latest_df.drop("_version")
