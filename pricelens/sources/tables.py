"""Load the Parquet input tables and validate them before processing starts."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from pricelens.schema import TABLE_SCHEMAS, column_names
from pricelens.sources.filesystem import StoragePath

# Maximum on-disk and in-memory sizes of a broadcast table.
BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024
BROADCAST_LIMIT_ROW_BYTES = 64 * 1024 * 1024

# Skip the size estimation scan for files that would fit the in-memory limit even at this compression ratio.
ASSUMED_MAX_COMPRESSION_RATIO = 1000

# Below this size per core, Spark creates too few input splits to keep half of the cores busy.
SPLIT_BYTES = 2 * 1024 * 1024


class InputError(Exception):
    """Raised when an input is missing, lacks a required column, or is otherwise invalid."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table: a Parquet file or directory named ``<name>.parquet``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return StoragePath(spark, table_path(data_dir, name)).exists()


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising ``InputError`` if it or one of its columns is missing."""
    return load_columns(spark, data_dir, name, TABLE_SCHEMAS[name])


def load_columns(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read the columns in ``schema`` from any table in ``data_dir``, with the same validation as ``load_table``."""
    path = table_path(data_dir, name)
    if not has_table(spark, data_dir, name):
        raise InputError(f"Input table {name} was not found at {path}.")
    df = spark.read.parquet(path)
    required_columns = column_names(schema)
    if missing := [column for column in required_columns if column not in df.columns]:
        raise InputError(
            f"Input table {name} at {path} lacks the columns: {', '.join(missing)}."
        )
    return df if df.columns == required_columns else df.select(*required_columns)


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it if needed to use all cores."""
    return repartition_if_small(load_table(spark, data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small for Spark to split across the cores. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if stored_bytes(df) < parallelism * SPLIT_BYTES
        else df
    )


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether a stored table fits both the on-disk and in-memory broadcast limits."""
    file_bytes = stored_bytes(stored)
    if file_bytes > BROADCAST_LIMIT_BYTES:
        return False
    can_skip_estimate = (
        file_bytes * ASSUMED_MAX_COMPRESSION_RATIO <= BROADCAST_LIMIT_ROW_BYTES
    )
    return (
        can_skip_estimate or estimate_memory_bytes(stored) <= BROADCAST_LIMIT_ROW_BYTES
    )


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it is small enough; otherwise fall back to a shuffle join."""
    if is_broadcastable(stored):
        return F.broadcast(stored)
    # Spark only considers file size and would auto-broadcast small files, so force a sort-merge join for them.
    return (
        stored.hint("merge")
        if stored_bytes(stored) <= BROADCAST_LIMIT_BYTES
        else stored
    )


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size by scanning all its rows."""
    return (
        df.agg(F.sum(_estimate_value_bytes(F.struct("*"), df.schema))).first()[0] or 0
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size as one 8-byte word plus any variable-length or nested payload."""
    payload_bytes = zero = F.lit(0).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            zero,
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            zero,
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
    return F.coalesce(payload_bytes, zero) + 8


def stored_bytes(stored: DataFrame) -> int:
    """Return the size of a DataFrame's files from Spark's file listing, or a very large value if unknown."""
    return int(str(stored._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def get_scan_bytes(df: DataFrame) -> int:
    """Return the size of the first table that a DataFrame scans, ignoring any tables joined to it."""
    return int(
        str(
            df._jdf.queryExecution()
            .analyzed()
            .collectLeaves()
            .head()
            .stats()
            .sizeInBytes()
        )
    )


def decode_file_uri(address: Column) -> Column:
    """Decode a percent-encoded file URI reported by Spark into a path."""
    return F.url_decode(
        F.replace(
            F.regexp_replace(address, r"\A([^:/]+):///", "$1:/"),
            F.lit("+"),
            F.lit("%2B"),
        )
    )


def enumerate_files(spark: SparkSession, addresses: Sequence[str]) -> DataFrame:
    """Return a zero-based ``file_no`` and the decoded ``file_path`` for each input file URI."""
    files = pa.table(
        {"file_no": range(len(addresses)), "address": pa.array(addresses, pa.string())}
    )
    files_df = spark.createDataFrame(files, "file_no bigint, address string")
    return files_df.select(
        "file_no", decode_file_uri(F.col("address")).alias("file_path")
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def get_date_bounds(
    df: DataFrame, column: str = "scraping_date"
) -> tuple[Column, Column]:
    """Return the min and max dates as literals to allow predicate pushdown. Both are null for empty input."""
    min_date, max_date = df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return F.lit(min_date).cast("date"), F.lit(max_date).cast("date")
