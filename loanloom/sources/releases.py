"""Publish changes to multiple Parquet tables atomically.

New files are written to a separate folder, and published files are never modified. A release is
committed once its manifest exists: a small JSON file that lists the folders of each table.
Unchanged tables and partitions stay in place. Old releases are left for a retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanloom.sources.folders import Folder

# The partition value that Spark writes for nulls.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Release:
    """A snapshot of the tables under ``root``: each one's ``schema`` and relative ``folders``."""

    root: Folder
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)

    @classmethod
    def latest(cls, root: Folder) -> Release:
        """Return the latest published release, or an empty release if there is none."""
        manifest_name = next((root / "releases").names_descending("[0-9]*.json"), None)
        if manifest_name is None:
            return cls(root)
        tables = json.loads((root / "releases" / manifest_name).read_text())
        return cls(root, int(manifest_name.removesuffix(".json")), tables)

    def folders(
        self, name: str, partitions: Collection[int | None] | None = None
    ) -> list[Folder]:
        """Return a table's folders, optionally filtered to the given partition values."""
        paths = self.tables[name]["folders"]
        return [
            self.root / p
            for p in paths
            if partitions is None or _in_partitions(p, partitions)
        ]

    def schema(self, name: str) -> StructType:
        """Return a table's schema, excluding its partition column."""
        return StructType.fromJson(self.tables[name]["schema"])

    def read(
        self, name: str, partitions: Collection[int | None] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to ``partitions`` before any files are listed."""
        reader = self.root.spark.read.schema(self.schema(name))
        return reader.parquet(
            *(folder.pattern for folder in self.folders(name, partitions))
        )

    def is_intact(self, name: str) -> bool:
        """Return whether the table is published and all its writes still have commit markers."""
        write_paths = {
            "/".join(p.split("/")[:2])
            for p in self.tables.get(name, {}).get("folders", ())
        }
        return name in self.tables and all(
            (self.root / path).is_committed() for path in write_paths
        )

    @contextmanager
    def revised(self) -> Iterator[DraftRelease]:
        """Yield a draft of the next release and publish it if the block succeeds.

        Publishing fails if another writer published first.
        """
        next_number = self.number + 1
        draft = DraftRelease(
            self.root,
            next_number,
            dict(self.tables),
            f"{next_number:06d}-{uuid.uuid4().hex[:8]}",
        )
        yield draft
        manifest = draft.written("manifest.json")
        manifest.write_text(json.dumps(draft.tables))
        (self.root / "releases").create()
        manifest.move_to(self.root / "releases" / f"{next_number:06d}.json")


@dataclass(frozen=True)
class DraftRelease(Release):
    """An unpublished release, visible only to its writer."""

    home: str = ""

    def written(self, name: str) -> Folder:
        """Return this draft's output path for the table or file ``name``."""
        return self.root / self.home / name

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        overwrite_partitions: Collection[int | None] | None = None,
    ) -> DataFrame:
        """Overwrite a table, or only ``overwrite_partitions``, and read the full table back."""
        path = f"{self.home}/{name}"
        folder = self.written(name)
        partition_columns = [partition_by] if partition_by else []
        folder.writer(df).partitionBy(*partition_columns).save()
        paths = (
            [f"{path}/{partition}" for partition in folder.names_descending("*=*")]
            if partition_columns
            else [path]
        )
        if overwrite_partitions is not None:
            paths += (
                p
                for p in self.tables[name]["folders"]
                if not _in_partitions(p, overwrite_partitions)
            )
        self.tables[name] = {
            "schema": df.drop(*partition_columns).schema.jsonValue(),
            "folders": paths,
        }
        return self.read(name)


def _in_partitions(path: str, partitions: Collection[int | None]) -> bool:
    value = path.rpartition("=")[2]
    return (None if value == NULL_PARTITION else int(value)) in partitions
