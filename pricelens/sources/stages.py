"""Load listings and offers from an input table, falling back to the output of the upstream stage."""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import strict_date
from pricelens.operators.joins import join_summary
from pricelens.schema import CLEANED_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA
from pricelens.sites import SITES
from pricelens.sources.editions import get_current_snapshot
from pricelens.sources.filesystem import StoragePath
from pricelens.sources.formats import CSV, RECORDS_PER_CSV_FILE
from pricelens.sources.ledger import AppendTable, Ledger
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import (
    InputError,
    has_table,
    load_table,
    enumerate_files,
    decode_file_uri,
    table_path,
)

ORIGIN_SCHEMA = "page_id bigint, card_no int, run_id bigint, target_id bigint"
SCRAPE_ORDER = ("fetched_at", "page_id", "card_no")


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``raw_listings`` table, falling back to the scraping stage's output in ``data_dir``."""
    if has_table(spark, data_dir, "raw_listings"):
        return load_table(spark, data_dir, "raw_listings")
    return read_scraped_listings(spark, data_dir)


def load_offers(
    spark: SparkSession, data_dir: str, need_date: bool = True
) -> DataFrame:
    """Load the ``price_history`` table, falling back to the cleaning stage's output in ``data_dir``.

    Cleaning keeps offers with unparseable dates. They are dropped if ``need_date`` is set, or else get a null date.
    """
    if has_table(spark, data_dir, "price_history"):
        return load_table(spark, data_dir, "price_history")
    offers = read_cleaned_offers(spark, data_dir)
    return offers.dropna(subset="scraping_date") if need_date else offers


def get_listing_table(ledger: Ledger, website: str) -> AppendTable:
    """Return the append-only table of a website's scraped listings, each with its source page metadata."""
    return AppendTable(
        ledger,
        f"scraped/{website}",
        f"{ORIGIN_SCHEMA}, {RECORD_SCHEMA}, fetched_at timestamp",
    )


def read_stored_listings(
    spark: SparkSession, data_dir: str, websites: Iterable[str] = SITES
) -> DataFrame:
    """Read and union the scraped listing tables of the given websites."""
    site_dfs = [
        get_listing_table(Ledger(spark, data_dir), website).read()
        for website in websites
    ]
    return reduce(DataFrame.unionByName, site_dfs).drop("fetched_at")


def write_raw_files(ledger: Ledger, website: str) -> None:
    """Export each of the website's commits not yet in ``data/`` as ten-column CSV files in scrape order.

    A commit's files are published atomically and exactly once, so consumers can safely read or watch the directory.
    """
    table = get_listing_table(ledger, website)
    export_dir = f"{ledger.root}/data/{website}"
    exported_commits = set(StoragePath(ledger.spark, export_dir).names())
    for commit in ledger.partitions(table.name):
        if commit not in exported_commits:
            records = table.read_delivery(commit).select(*RECORD_COLUMNS, *SCRAPE_ORDER)
            records = records.repartitionByRange("category", *SCRAPE_ORDER)
            with StoragePath(
                ledger.spark, f"{export_dir}/{commit}"
            ).drafted() as staging_dir:
                CSV.write(
                    records,
                    staging_dir,
                    ["category"],
                    order=SCRAPE_ORDER,
                    omit=SCRAPE_ORDER,
                )


def read_scraped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files in ``data/`` with the ``raw_listings`` schema. IDs increase in file and row order."""
    if not any(
        StoragePath(spark, f"{data_dir}/data/{website}").exists() for website in SITES
    ):
        raise InputError(
            f"{table_path(data_dir, 'raw_listings')} was not found, nor scraped listings beside it."
        )
    reader = spark.read.schema(RECORD_SCHEMA).options(**CSV.read_options)
    csv_df = reader.csv(
        f"{data_dir}/data", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    path = decode_file_uri(F.col("_metadata.file_path")).alias("file_path")
    records = csv_df.select(
        *RECORD_COLUMNS, path, F.monotonically_increasing_id().alias("read_at")
    )
    records = records.withColumn(
        "row_no",
        F.row_number().over(Window.partitionBy("file_path").orderBy("read_at")),
    )
    numbered_records = join_summary(
        records,
        enumerate_files(spark, sorted(csv_df.inputFiles(), key=_append_order_key)),
        ["file_path"],
    )
    listing_id = (F.col("file_no") * RECORDS_PER_CSV_FILE + F.col("row_no")).alias(
        "listing_id"
    )
    return materialize(numbered_records.select(listing_id, *RECORD_COLUMNS))


def read_cleaned_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaning stage's output with the ``price_history`` schema. Unparseable dates become null."""
    snapshot_dir = get_current_snapshot(spark, f"{data_dir}/cleaned")
    if snapshot_dir is None:
        raise InputError(
            f"{table_path(data_dir, 'price_history')} was not found, nor cleaned offers beside it."
        )
    offers = CSV.read(spark, snapshot_dir, f"listing_id bigint, {CLEANED_SCHEMA}").toDF(
        "offer_id", *RECORD_COLUMNS
    )
    return offers.withColumn("scraping_date", strict_date(F.col("scraping_date")))


def _append_order_key(address: str) -> tuple[list[int], str]:
    """Return a key that sorts files by commit, writer task and file number. Non-matching paths sort first."""
    match = re.search(
        r"/commit=(\d+)-[^/]*/[^/]*/part-(\d+)-[^/]*\.c(\d+)\.csv$", address
    )
    return [int(number) for number in match.groups()] if match else [], address
