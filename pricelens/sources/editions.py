"""Versioned outputs that a rerun replaces atomically.

Each run writes a new snapshot alongside the earlier ones and commits it when complete; readers use the
latest committed snapshot. A failed rerun therefore leaves the last good output in place, readers never see
partial output, and no job ever deletes anything in a caller-supplied folder.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.formats import PARQUET, FileFormat
from pricelens.sources.ledger import Ledger


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new snapshot folder, which becomes the current snapshot at ``path`` if the block succeeds."""
    with Ledger(spark, path).commit() as commit:
        yield f"{path}/{commit}"


def get_current_snapshot(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest committed snapshot at ``path``, or None if there is none."""
    commits = Ledger(spark, path).commits()
    return f"{path}/{commits[-1]}" if commits else None


def publish(
    df: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    folders: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Commit ``df`` as the new snapshot at ``path`` and return it as read back from storage."""
    with new_edition(df.sparkSession, path) as snapshot_path:
        file_format.write(df, snapshot_path, folders, order)
    return file_format.read(
        df.sparkSession,
        snapshot_path,
        ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes),
    )
