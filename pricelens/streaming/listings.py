"""Streaming jobs that ingest raw listings from CSV files and product pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.page_readers import LAYOUT_LABELLED, LAYOUT_SPEC_TABLE
from pricelens.operators import csv_chunks, extraction, listing_files
from pricelens.schema import RECORD_SCHEMA
from pricelens.session import run_concurrently
from pricelens.sites import has_layout
from pricelens.sources.deliveries import read_csv_lines
from pricelens.sources.ledger import AppendTable, Ledger
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import has_table, load_table, repartition_if_small
from pricelens.streaming.runner import (
    StreamJob,
    build_stream_reader,
    deduplicate_stream,
    read_table_stream,
)

__all__ = ["stream_listing_files", "stream_page_extraction"]

RAW_PARTITION_COLUMNS = ("website", "category")
MALFORMED_SCHEMA = (
    "file_id bigint, file_path string, line_no bigint, reason string, line string"
)
UNUSABLE_PAGE_SCHEMA = "page_id bigint, website string, url string, fetched_at timestamp, status int, reason string"


def stream_listing_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each CSV file exactly once, appending valid records to ``raw/`` and malformed ones to ``quarantine/``.

    ``data_dir`` is either the watched CSV directory or contains the ``listing_files`` table. A file must be
    complete when it appears there, so write it with a different extension and then rename it.
    """
    job = StreamJob(spark, "listing_files", output_dir, every)
    raw_table = get_file_listing_table(job.ledger)
    quarantine = AppendTable(job.ledger, "quarantine", MALFORMED_SCHEMA)
    is_table_source = has_table(spark, data_dir, "listing_files")

    def ingest_batch(commit: str, batch: DataFrame) -> None:
        records = (
            listing_files.records_of_texts(repartition_if_small(batch))
            if is_table_source
            else csv_chunks.parse_records_from_lines(batch)
        )
        parsed_records = materialize(listing_files.parse_csv_records(records))
        run_concurrently(
            spark,
            lambda: raw_table.append(
                commit, listing_files.select_valid_records(parsed_records)
            ),
            lambda: quarantine.append(
                commit, listing_files.select_malformed_records(parsed_records)
            ),
        )

    if is_table_source:
        source_stream = read_table_stream(spark, data_dir, "listing_files")
    else:
        source_stream = read_csv_lines(spark, build_stream_reader(spark), data_dir)
    job.run(source_stream, ingest_batch)
    return raw_table.read()


def stream_page_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append one raw listing per stored product page to ``raw/``, and unusable pages to ``quarantine/``.

    Pages are deduplicated by ``page_id``. The IDs stay in the streaming state, so duplicates are dropped
    no matter how late they arrive.
    """
    job = StreamJob(spark, "page_extraction", output_dir, every)
    raw_table = get_page_listing_table(job.ledger)
    quarantine = AppendTable(job.ledger, "quarantine", UNUSABLE_PAGE_SCHEMA)
    labels = load_table(spark, data_dir, "attribute_labels")
    rejection_reason = (
        F.when(~F.col("status").eqNullSafe(extraction.HTTP_OK), "not_200")
        .when(F.col("html").isNull(), "no_html")
        .when(~has_layout(LAYOUT_LABELLED, LAYOUT_SPEC_TABLE), "unknown_layout")
    )

    def extract_listings(commit: str, new_pages: DataFrame) -> None:
        new_pages = materialize(new_pages)
        valid_pages = extraction.with_scraping_date(new_pages.filter("reason IS NULL"))
        valid_pages = valid_pages.drop("url", "fetched_at", "status", "reason")
        labelled_listings = extraction.extract_labelled_fields(
            valid_pages.filter(has_layout(LAYOUT_LABELLED)), labels
        )
        spec_listings = extraction.extract_spec_fields(
            valid_pages.filter(has_layout(LAYOUT_SPEC_TABLE))
        )
        run_concurrently(
            spark,
            lambda: raw_table.append(
                commit, labelled_listings.unionByName(spec_listings)
            ),
            lambda: quarantine.append(commit, new_pages.dropna(subset="reason")),
        )

    pages = read_table_stream(spark, data_dir, "product_pages").drop(
        "run_id", "target_id"
    )
    pages = pages.withColumns(
        {
            "reason": rejection_reason,
            "html": F.when(rejection_reason.isNull(), F.col("html")),
        }
    )
    job.run(
        deduplicate_stream(extraction.with_product_content(pages), ["page_id"]),
        extract_listings,
        large_state=True,
    )
    return raw_table.read()


def get_file_listing_table(ledger: Ledger) -> AppendTable:
    """Return the output table of ``stream_listing_files``. It is safe to read while the stream runs."""
    return AppendTable(
        ledger, "raw", f"file_id bigint, {RECORD_SCHEMA}", RAW_PARTITION_COLUMNS
    )


def get_page_listing_table(ledger: Ledger) -> AppendTable:
    """Return the output table of ``stream_page_extraction``. It is safe to read while the stream runs."""
    return AppendTable(
        ledger, "raw", f"page_id bigint, {RECORD_SCHEMA}", RAW_PARTITION_COLUMNS
    )
