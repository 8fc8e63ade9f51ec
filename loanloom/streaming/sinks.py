"""Restartable jobs that write a stream to a table with exactly-once semantics.

Each job's folder contains its output ``table`` and the ``checkpoint`` used to resume it.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanloom.sources.folders import Folder
from loanloom.sources.scratch import staging_scope
from loanloom.sources.versioned import VersionedTable

BatchTransform = Callable[[DataFrame], DataFrame]

# State with a row per loan or message outgrows the heap, so it is kept in RocksDB.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Per-period totals are partially aggregated in each task, so a few state partitions are enough.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job, with a ``read`` callable that loads its output table."""

    folder: Folder
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job. The query retains ``settings``; the session config is restored."""
        writer = self.writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        with _override_conf(self.folder.spark, self.settings):
            return writer.trigger(
                **(trigger or {"processingTime": "0 seconds"})
            ).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()


def append_job(
    stream_df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends to a Parquet table. The sink's metadata log excludes failed batches."""
    table = folder / "table"
    writer = stream_df.writeStream.format("parquet").option("path", table.path)
    return StreamJob(
        folder, writer.partitionBy(*partition_by), lambda: table.read(stream_df.schema)
    )


def _commit_batches(
    stream_df: DataFrame,
    output_mode: str,
    table: VersionedTable,
    transform: BatchTransform | None,
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch with its batch ID as the table version.

    Replayed batches go to the noop sink, as they must still be consumed for Spark to save their state.
    """
    commit = table.replace if output_mode == "complete" else table.upsert

    @staging_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            commit(transform(batch_df) if transform else batch_df, batch_id)
        else:
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def report_job(
    agg_df: DataFrame,
    folder: Folder,
    transform: BatchTransform | None = None,
    schema: str | None = None,
) -> StreamJob:
    """Build a job that overwrites a report with a small streaming aggregate after each micro-batch.

    ``transform`` can apply operations that streaming does not support; ``schema`` describes its output.
    """
    table = VersionedTable.at(folder / "table", schema or agg_df.schema)
    writer = _commit_batches(agg_df, "complete", table, transform)
    return StreamJob(folder, writer, table.read, SMALL_STATE_CONF)


def upsert_job(
    agg_df: DataFrame,
    folder: Folder,
    transform: BatchTransform | None = None,
    schema: str | None = None,
) -> StreamJob:
    """Build a job that upserts a streaming aggregate's changed rows by ``id`` after each micro-batch."""
    table = VersionedTable.at(folder / "table", schema or agg_df.schema)
    writer = _commit_batches(agg_df, "update", table, transform)
    return StreamJob(folder, writer, table.read, LARGE_STATE_CONF)
