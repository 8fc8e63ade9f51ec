"""A Parquet table sorted by an integer key, so lookups can skip irrelevant files."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from loanloom.grouping import aggregate
from loanloom.sources.folders import Folder

ROWS_PER_FILE = 250_000


@dataclass(frozen=True)
class SortedTable:
    """A table sorted by a unique, non-null ``key``, with an index of each file's minimum key."""

    folder: Folder
    schema: StructType
    key: str

    def exists(self) -> bool:
        """Return whether the table and its index were fully written."""
        return (self.folder / "index").is_committed()

    def write(self, rows: DataFrame) -> None:
        """Write ``rows`` sorted by key and build the file index."""
        written_df = (self.folder / "rows").write(
            rows.orderBy(self.key), maxRecordsPerFile=ROWS_PER_FILE
        )
        file_keys_df = written_df.selectExpr("_metadata.file_name AS file", self.key)
        (self.folder / "index").write(
            aggregate(file_keys_df, ["file"], f"min({self.key}) AS first_key")
        )

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the files that could contain a key in ``keys_df``.

        Collects one row per file to the driver.
        """
        index = (self.folder / "index").read("file string, first_key bigint").toArrow()
        index = index.sort_by("first_key")
        min_keys = index["first_key"].to_numpy()
        file_names = index["file"].to_pylist()

        def find_file_indices(keys: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(min_keys[1:], keys.to_numpy(), side="right")
            )

        file_indices = (
            keys_df.select(arrow_udf(find_file_indices, "long")(self.key))
            .distinct()
            .collect()
        )
        paths = (
            (self.folder / "rows" / file_names[i]).pattern
            for (i,) in file_indices
            if file_names
        )
        return self.folder.spark.read.schema(self.schema).parquet(*paths)
