"""Read and write the visited cache: the product URLs that each target does not need to fetch again.

All jobs store it in ``cache/`` as text files with one URL per line, partitioned into ``target_id=<id>`` directories.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.schema import TABLE_SCHEMAS
from pricelens.session import run_concurrently
from pricelens.sources.editions import get_current_snapshot, new_edition
from pricelens.sources.filesystem import StoragePath
from pricelens.sources.formats import PARQUET
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import InputError, empty_table, has_table, load_table

LINES, TABLE = "lines", "table"

# URLs with a line break or a leading byte order mark don't round-trip as text, so they are always written to Parquet.
_UNSAFE_LINE_PATTERN = "[\r\n]|\\A\N{BYTE ORDER MARK}"
_TARGET_ID_PATH_PATTERN = (
    r"(?:/target_id=(?=-?[0-9]+/[^/]*\z)|[/_](?=-?[0-9]+\.txt\z))(-?[0-9]+)"
)


def load_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``visited_urls`` table, falling back to the cache in ``data_dir``. A missing cache reads as empty."""
    if has_table(spark, data_dir, "visited_urls"):
        return load_table(spark, data_dir, "visited_urls")
    return read_cache(spark, data_dir)


def write_cache(cache: DataFrame, folder: str, layout: str = LINES) -> None:
    """Overwrite the cache in ``folder``. Very large targets are split across multiple files.

    The ``table`` layout writes all targets to shared Parquet files instead, which avoids the small files
    problem when there are millions of targets.
    """
    with new_cache(cache.sparkSession, folder, layout) as write:
        write(cache)


@contextmanager
def new_cache(
    spark: SparkSession, folder: str, layout: str = LINES
) -> Iterator[Callable[[DataFrame], None]]:
    """Yield a function that writes a new cache snapshot, which replaces the current one if the block succeeds."""
    writers = {LINES: _write_lines, TABLE: _write_table}
    if layout not in writers:
        raise InputError(f"The cache layout must be {LINES} or {TABLE}.")
    with new_edition(spark, f"{folder}/cache") as snapshot_dir:
        yield partial(writers[layout], snapshot_dir)


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``target_id`` and ``url`` from the cache in ``folder``. A missing cache reads as empty."""
    snapshot_dir = get_current_snapshot(spark, f"{folder}/cache")
    if snapshot_dir is None:
        return empty_table(spark, TABLE_SCHEMAS["visited_urls"])
    parquet_df = PARQUET.read(
        spark, f"{snapshot_dir}/{TABLE}", TABLE_SCHEMAS["visited_urls"]
    )
    return read_url_text_files(spark, f"{snapshot_dir}/{LINES}").unionByName(parquet_df)


def read_url_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a ``target_id`` and ``url`` per line from the UTF-8 ``*.txt`` files under ``folder``, if it exists.

    Files must be named ``<id>.txt`` or ``<anything>_<id>.txt``, or be in a ``target_id=<id>`` directory. Lines end
    with LF, CRLF or CR, and only the line terminator is stripped.
    """
    if not StoragePath(spark, str(folder)).exists():
        return empty_table(spark, TABLE_SCHEMAS["visited_urls"])
    path = F.col("_metadata.file_path")
    target_id = F.regexp_extract(path, _TARGET_ID_PATH_PATTERN, 1).try_cast("bigint")
    missing_target_error = F.raise_error(
        F.concat(F.lit("The path of a cache file must name its target: "), path)
    )
    lines = spark.read.text(
        str(folder), pathGlobFilter="*.txt", recursiveFileLookup=True
    )
    return lines.select(
        F.coalesce(target_id, missing_target_error).alias("target_id"),
        F.col("value").alias("url"),
    )


def _write_lines(edition: str, cache: DataFrame) -> None:
    spark, cache, is_unsafe_line = (
        cache.sparkSession,
        materialize(cache),
        F.col("url").rlike(_UNSAFE_LINE_PATTERN),
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_columns = ["target_id", "url"]
    lines = (
        cache.filter(~is_unsafe_line)
        .repartitionByRange(num_partitions, *sort_columns)
        .sortWithinPartitions(sort_columns)
    )
    run_concurrently(
        spark,
        lambda: lines.write.partitionBy("target_id").text(f"{edition}/{LINES}"),
        lambda: _write_table(edition, cache.filter(is_unsafe_line)),
    )


def _write_table(edition: str, cache: DataFrame) -> None:
    PARQUET.write(cache, f"{edition}/{TABLE}")
