"""Folder and table I/O on any file system that the Spark session can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from loanloom.functions.text import literal

# Spark writes this file last, once every task's output is committed.
COMMIT_MARKER = "_SUCCESS"
ALWAYS_MARK = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

# Maximum on-disk size of a table that is broadcast or processed by a single task.
SMALL_TABLE_BYTES = 8 * 2**20

# Spark's default minimum split size, and the minimum input per task for expensive per-row work.
MIN_SPLIT_BYTES = 4 * 2**20
COSTLY_TASK_BYTES = 2**18
# Maximum number of parallel scans of the same small table.
MAX_SHARES = 4


def escape_wildcards(path: str) -> str:
    """Escape the characters in ``path`` that Spark's readers would treat as glob wildcards."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Folder:
    """A path that holds one Parquet table or subfolders; ``folder / "name"`` gives a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The path with its wildcards escaped."""
        return escape_wildcards(self.path)

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme, as the catalog requires."""
        return self._files.makeQualified(self._path).toString()

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table. Passing ``schema`` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.pattern)

    def read_spread(
        self, schema: StructType | str | None, unique_key: str
    ) -> DataFrame:
        """Read the table with enough parallelism for expensive per-row work.

        Repartition by ``unique_key`` if the default file splits would yield far too few tasks.
        """
        df, size_bytes = self.read(schema), self.size()
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism, size_bytes // COSTLY_TASK_BYTES
        )
        num_splits = size_bytes // MIN_SPLIT_BYTES + 1
        return (
            df.repartition(num_tasks, unique_key) if num_tasks >= 2 * num_splits else df
        )

    def read_in_shares(self, schema: StructType | str) -> DataFrame:
        """Read the table in parallel for expensive per-row work, without a shuffle.

        A table that would get only one or two tasks is scanned several times, and each scan keeps
        one shard of the rows.
        """
        df = self.read(schema)
        num_shards = min(self.spark.sparkContext.defaultParallelism, MAX_SHARES)
        if not num_shards * COSTLY_TASK_BYTES <= self.size() <= 2 * MIN_SPLIT_BYTES:
            return df
        shards = (
            df.filter(f"_metadata.row_index % {num_shards} = {i}")
            for i in range(num_shards)
        )
        return reduce(DataFrame.union, shards)

    def read_for_join(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table for a join, adding a broadcast hint if it is small on disk."""
        df = self.read(schema)
        return broadcast(df) if self.is_small() else df

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return an append-mode Parquet writer for this folder, which should be new or empty."""
        return (
            rows.write.format("parquet")
            .mode("append")
            .options(path=self.path, **ALWAYS_MARK)
        )

    def replace(self, write_fn: Callable[[Folder], object]) -> None:
        """Replace this folder's contents with what ``write_fn`` writes to the folder passed to it.

        Existing data stays in place until the write completes, so a failed write loses nothing. It
        is then moved to a sibling ``_replaced`` folder and left for a retention policy, or restored
        if the new data cannot be moved into place.
        """
        if not any(self.names_descending()):
            write_fn(self)
            return
        parent, _, name = self.qualified.rpartition("/")
        swap_folder = (
            Folder(self.spark, parent) / "_replaced" / f"{name}-{uuid.uuid4().hex}"
        )
        write_fn(swap_folder / "new")
        self.move_to(swap_folder / "old")
        try:
            (swap_folder / "new").move_to(self)
        finally:
            if not self.exists():
                (swap_folder / "old").move_to(self)

    def write(self, rows: DataFrame, **options) -> DataFrame:
        """Overwrite the table using ``replace`` and read it back."""
        self.replace(lambda target: target.writer(rows).save(**options))
        return self.read(rows.schema)

    def name_in_catalog(
        self, table_name: str, schema: StructType, partitioned_by: str = ""
    ) -> None:
        """Create or replace the external catalog table ``table_name`` over this folder."""
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {literal(self.qualified)}"
        )
        if partitioned_by:
            self.spark.catalog.recoverPartitions(table_name)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_committed(self) -> bool:
        """Return whether this folder has the commit marker of a completed write."""
        return (self / COMMIT_MARKER).exists()

    def size(self) -> int:
        """Return the total size in bytes of the files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def is_small(self) -> bool:
        """Return whether the data is small enough to broadcast or process in a single task."""
        return self.size() <= SMALL_TABLE_BYTES

    def fingerprint(self) -> int | None:
        """Hash the path, length and modification time of every file at or below this path."""
        files_df = self.spark.read.load(
            self.pattern, "binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    def names_descending(self, glob_pattern: str = "*") -> Iterator[str]:
        """List the names of direct children that match ``glob_pattern``, in descending order."""
        statuses = self._files.globStatus(
            Folder(self.spark, f"{self.pattern}/{glob_pattern}")._path
        )
        return (status.getPath().getName() for status in reversed(statuses or []))

    def create(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def move_to(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read the small text file at this path."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file at this path."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )
