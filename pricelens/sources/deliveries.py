"""Readers for raw CSV files from the scrapers, stored either in a folder or as rows of a table."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pricelens.operators.csv_chunks import parse_records_from_lines
from pricelens.operators.listing_files import records_of_texts
from pricelens.sources.filesystem import StoragePath
from pricelens.sources.tables import (
    InputError,
    has_table,
    load_repartitioned,
    enumerate_files,
)


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV records, not yet split into fields. Every file, even an empty one, yields at least a blank record.

    Reads the ``listing_files`` table in ``data_dir`` if it exists, and otherwise all ``*.csv``
    files under ``data_dir``, recursively.
    """
    if has_table(spark, data_dir, "listing_files"):
        return records_of_texts(load_repartitioned(spark, data_dir, "listing_files"))
    lines = read_csv_lines(spark, spark.read, data_dir)
    if not (file_uris := lines.inputFiles()):
        raise InputError(
            f"{data_dir} holds neither a listing_files table nor CSV files."
        )
    # Spark lists zero-byte files but never reads them, so add a blank placeholder for every file.
    placeholders = enumerate_files(spark, file_uris).selectExpr(
        "*", "xxhash64(file_path) AS file_id", "'' AS csv_text"
    )
    return parse_records_from_lines(lines).unionByName(records_of_texts(placeholders))


def read_csv_lines(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read or stream a folder of UTF-8 CSV files as lines, in byte-range splits. A file's id is a hash of its path."""
    if not StoragePath(spark, str(folder)).exists():
        raise InputError(f"The folder of CSV files {folder} was not found.")
    lines = reader.text(
        str(folder), lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return lines.select(
        F.col("_metadata.file_path").alias("address"),
        F.col("_metadata.file_size"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.col("value").cast("binary").alias("line"),
    )
