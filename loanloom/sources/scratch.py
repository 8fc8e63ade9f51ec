"""Scratch storage in the cluster's shared checkpoint folder.

Intermediate results are written there instead of being cached on executors, so an executor failure
cannot lose or change them.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.folders import Folder


class _StagingFolder(Folder):
    """A temporary folder created by this module. The library never deletes any other folder."""

    def delete_with_scope(self) -> None:
        if (staged_folders := _staged_in_scope.get()) is not None:
            staged_folders.append(self)

    def delete(self) -> None:
        self._files.delete(self._path, True)


_staged_in_scope: ContextVar[list[_StagingFolder] | None] = ContextVar(
    "staged_in_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="loanloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a uniquely named scratch folder on shared storage."""
    return (
        Folder(spark, get_checkpoint_root(spark))
        / "loanloom"
        / f"{purpose}-{uuid.uuid4().hex}"
    )


def staged(rows: DataFrame, purpose: str) -> Folder:
    """Write ``rows`` to a new staging folder, making the data stable and its size measurable."""
    folder = _StagingFolder(
        rows.sparkSession, new_scratch_folder(rows.sparkSession, purpose).path
    )
    rows.write.mode("errorifexists").parquet(folder.path)
    folder.delete_with_scope()
    return folder


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete all data staged or checkpointed within the block.

    Intended for jobs that write their results to storage.
    """
    staged_folders: list[_StagingFolder] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            folder.delete()


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Stage ``rows`` and read them back, so downstream steps do not recompute them."""
    return staged(rows, purpose).read(rows.schema)


def materialize_result(build_fn: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete any intermediate data it staged."""
    outer_context = copy_context()
    with staging_scope():
        return outer_context.run(stored, build_fn(), purpose)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for reuse by downstream steps, preserving row order."""
    get_checkpoint_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    _StagingFolder(rows.sparkSession, path).delete_with_scope()
    return checkpointed_df
