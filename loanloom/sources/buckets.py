"""Bucketed Parquet tables that can be joined on the bucket key without being shuffled.

Spark stores bucketing metadata only in its catalog, so the files are temporarily registered as an
external table while writing them or planning a read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.functions.text import literal
from loanloom.grouping import compute_num_partitions
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import to_ddl

# Minimum and maximum target bytes on disk per bucket, subject to Spark's bucket count limit.
BUCKET_BYTES_RANGE = (2**20, 2**27)
MAX_BUCKETS = 100_000


def estimate_bucket_count(*sources: Folder) -> int:
    """Estimate a table's bucket count from the combined size of ``sources``."""
    total_bytes = sum(source.size() for source in sources)
    return min(
        compute_num_partitions(sources[0].spark, total_bytes, *BUCKET_BYTES_RANGE),
        MAX_BUCKETS,
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"loanloom_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, folder: Folder, key: str, num_buckets: int) -> None:
    """Overwrite the table in ``folder`` with one file per bucket, sorted by ``key``."""

    def write_buckets(target: Folder) -> None:
        writer = (
            target.writer(df.repartition(num_buckets, key))
            .bucketBy(num_buckets, key)
            .sortBy(key)
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, path=target.qualified)

    folder.replace(write_buckets)


def read_bucketed(
    folder: Folder, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed table. ``key`` and ``num_buckets`` must match the values used to write it."""
    columns_ddl = to_ddl(
        {field.name: field.dataType.simpleString() for field in schema}
    )
    with _temp_table_name(folder.spark) as table_name:
        folder.spark.sql(f"""CREATE TABLE {table_name} ({columns_ddl}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS
            LOCATION {literal(folder.qualified)}""")
        return folder.spark.table(table_name)
