"""The cleaning stage. It writes ``cleaned/`` and ``quarantine/listings/``, and a rerun overwrites both."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import cleaning, listing_files, repair
from pricelens.operators.report import cast_decimals_to_double
from pricelens.schema import OFFER_KEY, RECORD_COLUMNS
from pricelens.session import run_concurrently
from pricelens.sources.deliveries import load_records
from pricelens.sources.editions import publish
from pricelens.sources.formats import CSV
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.stages import load_listings
from pricelens.sources.tables import broadcast_if_small

__all__ = [
    "clean_listings",
    "clean_listing_files",
    "listing_quarantine",
    "quarantine_replay",
    "cleaning_reconciliation",
]

FILE_OFFER_KEY = (
    "file_id",
    "brand",
    "model",
    "processor",
    "ram",
    "storage",
    "scraping_date",
)


def clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw listings and keep the cheapest offer, in US dollars, per product, website and day.

    Offers are written as CSV partitioned by category, and rejected listings are quarantined.
    """
    listings = load_listings(spark, data_dir)
    return cast_decimals_to_double(
        clean_and_write(listings, resolve_output_folder(spark, output_dir))
    )


def clean_listing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each input CSV file independently, and write the offers as CSV partitioned by category.

    ``data_dir`` contains either CSV files or the ``listing_files`` table. Size modes and cheapest offers are
    computed per file. Malformed and rejected records are quarantined with their source file and reason.
    """
    records = materialize(
        listing_files.parse_csv_records(load_records(spark, data_dir))
    )
    base_dir = resolve_output_folder(spark, output_dir)
    validated = cleaning.validate_listings(
        listing_files.select_valid_records(records), ["file_id"]
    ).withColumn(
        "reason",
        F.coalesce("reason", F.when(F.col("scraping_date").isNull(), "no_date")),
    )
    offers = cleaning.select_cheapest_offers(
        cleaning.clean_valid_listings(validated, "file_id", "line_no"),
        "line_no",
        FILE_OFFER_KEY,
    )
    quarantined = cleaning.rejected(
        validated, *listing_files.SOURCE_LOCATION_COLUMNS
    ).unionByName(
        listing_files.select_malformed_records(records), allowMissingColumns=True
    )
    return cast_decimals_to_double(
        _publish_outputs(
            offers.select("file_id", *RECORD_COLUMNS),
            FILE_OFFER_KEY,
            quarantined,
            base_dir,
        )
    )


def listing_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected raw listing, unchanged and with its rejection reason, for inspection and replay."""
    validated = cleaning.validate_listings(load_listings(spark, data_dir))
    return _write_quarantine(
        cleaning.rejected(validated, "listing_id"),
        resolve_output_folder(spark, output_dir),
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw listings, imputing a missing brand or processor by majority vote of the model's other offers.

    Returns each listing that standard cleaning rejects, with its ``outcome``: ``added`` to the cleaned table,
    ``replaced`` a more expensive offer there, ``beaten`` by another offer, or still ``rejected`` and quarantined.
    """
    validated = cleaning.validate_listings(load_listings(spark, data_dir))
    cleaned = cleaning.impute_sizes(cleaning.normalize(validated, F.lit(True))).select(
        "listing_id", "reason", *RECORD_COLUMNS
    )
    offers, cleaned_rejects = run_concurrently(
        spark,
        lambda: materialize(
            cleaning.select_cheapest_offers(
                cleaned.filter("reason IS NULL").drop("reason"), "listing_id"
            )
        ),
        lambda: materialize(cleaned.filter("reason IS NOT NULL")),
    )
    repaired = materialize(repair.repair_rejects(cleaned_rejects, offers))
    merged = repair.merge_repaired(offers, repaired)
    raw_rejects = cleaning.rejected(validated, "listing_id")
    quarantined = raw_rejects.join(
        broadcast_if_small(repaired), "listing_id", "left_anti"
    )
    _publish_outputs(
        merged.drop("outcome"),
        OFFER_KEY,
        quarantined,
        resolve_output_folder(spark, output_dir),
    )

    accepted_repairs = merged.select("listing_id", "outcome").dropna()
    outcomes = repaired.join(accepted_repairs, "listing_id", "left").fillna(
        {"outcome": "beaten"}
    )
    outcomes = outcomes.select("listing_id", "brand", "processor", "price", "outcome")
    report = cleaned_rejects.select("listing_id", "reason").join(
        outcomes, "listing_id", "left"
    )
    return cast_decimals_to_double(report.fillna({"outcome": "rejected"}))


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw listing counts per category and website: rejected, exact duplicate, superseded or kept."""
    return cleaning.reconcile_row_counts(
        cleaning.validate_listings(load_listings(spark, data_dir))
    )


def clean_and_write(listings: DataFrame, base_dir: str) -> DataFrame:
    """Run the cleaning stage on the given raw listings and return the offers as written."""
    validated = cleaning.validate_listings(listings)
    offers = cleaning.select_cheapest_offers(
        cleaning.clean_valid_listings(validated, "listing_id"), "listing_id"
    )
    return _publish_outputs(
        offers, OFFER_KEY, cleaning.rejected(validated, "listing_id"), base_dir
    )


def _publish_outputs(
    offers: DataFrame, order_by: Sequence[str], quarantined: DataFrame, base_dir: str
) -> DataFrame:
    published_offers, _ = run_concurrently(
        offers.sparkSession,
        lambda: publish(
            offers, f"{base_dir}/cleaned", CSV, folders=["category"], order=order_by
        ),
        lambda: _write_quarantine(quarantined, base_dir),
    )
    return published_offers


def _write_quarantine(quarantined: DataFrame, base_dir: str) -> DataFrame:
    return publish(
        quarantined, f"{base_dir}/quarantine/listings", folders=("website", "category")
    )
