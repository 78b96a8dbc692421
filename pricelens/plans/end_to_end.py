"""End-to-end pipelines. Each stage reads the files written by the previous stage."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import report
from pricelens.operators.tallies import count_values
from pricelens.plans.cleaning import clean_and_write
from pricelens.plans.report import write_report_table
from pricelens.plans.scraping import ScrapeRun
from pricelens.schema import CATEGORY_SITE_KEY
from pricelens.sites import SITES
from pricelens.sources.scratch import resolve_output_folder
from pricelens.sources.stages import (
    read_cleaned_offers,
    load_listings,
    read_scraped_listings,
)
from pricelens.sources.tables import InputError

__all__ = ["scrape_to_cleaned_files", "raw_to_price_report", "pages_to_price_trend"]

STAGES = ("scrape", "clean", "trend")


def scrape_to_cleaned_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scrape the stored pages to ten-column CSV files and clean them. On a price tie, keep the offer scraped first."""
    folder = resolve_output_folder(spark, output_dir)
    ScrapeRun(spark, data_dir, folder, list(SITES)).append_listings()
    return report.cast_decimals_to_double(
        clean_and_write(read_scraped_listings(spark, folder), folder).drop("listing_id")
    )


def raw_to_price_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw listings and summarise their prices in US dollars per category and website."""
    listings = load_listings(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    offers = clean_and_write(listings, folder)
    return write_report_table(
        report.summary(count_values(offers, CATEGORY_SITE_KEY)),
        folder,
        "summary",
        ["website"],
    )


def pages_to_price_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_at: str = "scrape",
) -> DataFrame:
    """Scrape the stored pages, clean the listings and report each website's daily mean price.

    With ``start_at`` set to ``clean`` or ``trend``, the earlier stages' output in ``output_dir`` is reused.
    """
    if start_at not in STAGES:
        raise InputError(f"start_at must be one of {', '.join(STAGES)}.")
    folder = resolve_output_folder(spark, output_dir)
    if start_at == "scrape":
        ScrapeRun(spark, data_dir, folder, list(SITES)).append_listings()
    if start_at != "trend":
        clean_and_write(read_scraped_listings(spark, folder), folder)
    daily_stats = report.compute_daily_price_stats(
        read_cleaned_offers(spark, folder).dropna(subset="scraping_date")
    )
    trend = daily_stats.select(
        *report.CATEGORY_SITE_DAY_KEY, "n", "mean_price", "min_price", "max_price"
    )
    return write_report_table(trend, folder, "trend", ["scraping_date", "website"])
