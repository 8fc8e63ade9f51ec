"""Backfill a streaming job's output from an existing table, reading its files in place."""

from collections.abc import Callable
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanloom.functions.text import literal
from loanloom.grouping import compute_num_partitions
from loanloom.sources.folders import COMMIT_MARKER, Folder, escape_wildcards
from loanloom.streaming.sinks import StreamJob

JobFactory = Callable[[DataFrame, Folder], StreamJob]

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# Minimum and maximum bytes of Parquet input per state partition.
STATE_PARTITION_BYTES_RANGE = (2**18, 2**28)


def read_parquet_stream(
    folder: Folder,
    schema: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    glob_pattern: str = "*",
    condition: str = "true",
) -> DataFrame:
    """Read existing and newly arriving Parquet files under ``folder`` as a stream.

    Partition columns are discovered from subfolders such as ``grade=A``. Only files whose names
    match ``glob_pattern`` are read, regardless of their age.
    """
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "pathGlobFilter": glob_pattern,
        "recursiveFileLookup": not any(folder.names_descending("*=*")),
    }
    stream_df = (
        folder.spark.readStream.schema(schema)
        .options(**options)
        .parquet(folder.pattern)
    )
    return stream_df.filter(condition).select(*StructType.fromDDL(schema).names)


def backfill(
    source: Folder, schema: str, job_factory: JobFactory, job_folder: Folder
) -> DataFrame:
    """Stream ``source`` with ``schema`` through a job in ``job_folder`` and return its output.

    A trial run first processes half of one file, so a broken job fails fast. The job then resumes
    from its checkpoint and reads the remaining rows from a second streaming source, which sees no
    files during the trial.
    """
    files = source.read(schema).inputFiles()
    trial_marker = job_folder / "passed_trial.txt"
    first_file = min(files, default=COMMIT_MARKER).rpartition("/")[2]
    trial_file = trial_marker.read_text() if trial_marker.exists() else first_file
    trial_condition = (
        f"_metadata.file_name = {literal(trial_file)} AND _metadata.row_index % 2 = 0"
    )
    files_per_batch = min(max(len(files) // MIN_BATCHES, 1), MAX_FILES_PER_BATCH)
    num_partitions = compute_num_partitions(
        source.spark, source.size(), *STATE_PARTITION_BYTES_RANGE
    )

    def run_job(remaining_glob: str) -> StreamJob:
        trial_glob = escape_wildcards(unquote(trial_file))
        trial_df = read_parquet_stream(
            source, schema, files_per_batch, trial_glob, trial_condition
        )
        remaining_df = read_parquet_stream(
            source, schema, files_per_batch, remaining_glob, f"NOT ({trial_condition})"
        )
        job = job_factory(trial_df.union(remaining_df), job_folder)
        settings = {"spark.sql.shuffle.partitions": str(num_partitions), **job.settings}
        replace(job, settings=settings).catch_up()
        return job

    if not trial_marker.exists():
        # Spark ignores commit marker files, so this glob keeps the second source empty.
        run_job(remaining_glob=COMMIT_MARKER)
        trial_marker.write_text(trial_file)
    return run_job(remaining_glob="*").read()
