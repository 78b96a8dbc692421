"""Raw CSV file ingestion and CSV storage for raw listings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.text import null_if_empty
from pricelens.operators import listing_files
from pricelens.operators.sequences import split_by_id_range
from pricelens.schema import RECORD_COLUMNS, RECORD_SCHEMA
from pricelens.session import run_concurrently
from pricelens.sources.deliveries import load_records
from pricelens.sources.editions import publish
from pricelens.sources.formats import CSV
from pricelens.sources.ledger import AppendTable, Ledger
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.stages import load_listings

__all__ = ["read_listing_files", "listing_file_audit", "append_raw_listings"]


def read_listing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the input CSV files into one table of string columns, with each record's source file id.

    ``data_dir`` contains either CSV files or the ``listing_files`` table. Malformed records are
    written to ``quarantine/records/``, tagged with their source file.
    """
    parsed_records = materialize(
        listing_files.parse_csv_records(load_records(spark, data_dir))
    )
    malformed = listing_files.select_malformed_records(parsed_records).hint("rebalance")
    publish(malformed, f"{resolve_output_folder(spark, output_dir)}/quarantine/records")
    return listing_files.select_valid_records(parsed_records).select(
        "file_id", *RECORD_COLUMNS
    )


def listing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each input CSV file's header and check for malformed records, invalid dates and truncation."""
    return listing_files.audit_files(load_records(spark, data_dir))


def append_raw_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Append the raw listings to a CSV table partitioned by website and category, and return the full table.

    The listings are split into ``deliveries`` batches, each committed atomically. The same commit records each
    listing's id and content hash in ``receipts/``, so a rerun appends only the listings not yet stored.
    """
    raw_table = get_raw_table(spark, resolve_output_folder(spark, output_dir))
    receipts = AppendTable(
        raw_table.ledger, "receipts", "listing_id bigint, content bigint"
    )
    listings = load_listings(spark, data_dir).withColumn(
        "content", F.xxhash64(*RECORD_COLUMNS)
    )
    for batch in split_by_id_range(
        receipts.absent(listings, ["listing_id", "content"]), "listing_id", deliveries
    ):
        with raw_table.ledger.commit() as commit:
            run_concurrently(
                spark,
                partial(raw_table.append, commit, _to_storage_format(batch)),
                partial(receipts.append, commit, batch),
            )
    return raw_table.read()


def get_raw_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the ``raw/`` CSV table in ``folder``. Every file has one header and the ten record columns."""
    return AppendTable(
        Ledger(spark, folder), "raw", RECORD_SCHEMA, ("website", "category"), CSV
    )


def append_records(table: AppendTable, records: DataFrame) -> None:
    """Append records without modifying existing ones. Empty strings become null; other values are unchanged."""
    with table.ledger.commit() as commit:
        table.append(commit, _to_storage_format(records))


def _to_storage_format(records: DataFrame) -> DataFrame:
    return records.select(
        *[null_if_empty(F.col(name)).alias(name) for name in RECORD_COLUMNS]
    )
