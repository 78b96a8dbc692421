"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_tracked_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder accessible to all executors and return its path. It is deleted at application exit."""
    folder = TemporaryFolder(spark, _shared_folder(spark))
    _tracked_folders.get([]).append(folder)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so that they don't accumulate in long-running jobs."""
    with _track_folders() as created_folders:
        try:
            yield
        finally:
            for folder in created_folders:
                folder.remove()


class ScratchLoop:
    """Scratch storage for a loop in which each iteration depends only on the previous iteration's output."""

    def __init__(self):
        self._before: list[TemporaryFolder] = []

    @contextmanager
    def next_pass(self) -> Iterator[None]:
        """Delete the previous iteration's scratch folders once the block succeeds."""
        with _track_folders() as created_folders:
            yield
        for folder in self._before:
            folder.remove()
        self._before = created_folders
        _tracked_folders.get([]).extend(created_folders)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch folder if it is None."""
    return (
        create_scratch_folder(spark)
        if output_dir is None
        else str(output_dir).rstrip("/")
    )


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage, lets several consumers share one computation, and gives the optimizer
    accurate size statistics. ``compression`` overrides the session's Parquet codec.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _track_folders() -> Iterator[list[TemporaryFolder]]:
    token = _tracked_folders.set(created_folders := [])
    try:
        yield created_folders
    finally:
        _tracked_folders.reset(token)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors of the cluster share."
    )
