"""Jobs that apply each cleaning rule to the raw listings in isolation for inspection, plus data quality checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import prices, specs
from pricelens.functions.text import null_if_missing
from pricelens.operators import cleaning, exchange, quality, sketches
from pricelens.operators.report import cast_decimals_to_double
from pricelens.schema import ATTRIBUTES, SCRAPED_FIELDS, SIZE_FIELDS
from pricelens.sources.stages import load_listings
from pricelens.sources.tables import load_table, repartition_if_small

__all__ = [
    "mark_missing_values",
    "price_to_usd",
    "price_to_usd_dated",
    "model_clean",
    "processor_clean",
    "memory_size_fill",
    "distinct_listings",
    "field_loss_alerts",
    "price_parse_warnings",
    "size_fill_conflicts",
    "approx_frequent_values",
]

# Midpoint between the frequency at which a value must be reported (0.2 %) and at which it must not be (0.1 %).
FREQUENT_VALUE_MIN_SHARE = 0.0015


def mark_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholders such as N/A with nulls in the scraped fields."""
    listings = load_listings(spark, data_dir)
    return listings.select(
        "listing_id", *[_col_or_null(name).alias(name) for name in SCRAPED_FIELDS]
    )


def price_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each listing's currency and convert its price to US dollars at fixed exchange rates."""
    price = F.col("price")
    return repartition_if_small(load_listings(spark, data_dir)).select(
        "listing_id",
        prices.currency(price).alias("currency"),
        prices.usd_price(price).cast("double").alias("price_usd"),
    )


def price_to_usd_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert prices to US dollars using the exchange rate in ``fx_rates`` as of the scraping date."""
    parseable_listings = repartition_if_small(load_listings(spark, data_dir)).filter(
        prices.has_amount(F.col("price"))
    )
    converted = exchange.convert_prices_as_of(
        cleaning.filter_valid_dates(parseable_listings),
        load_table(spark, data_dir, "fx_rates"),
    )
    return cast_decimals_to_double(
        converted.select("listing_id", "token", "rate_date", "rate", "price_usd")
    )


def model_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the trailing details, marketing phrase and brand prefix from each listing's model."""
    model = specs.standard_model(_col_or_null("brand"), _col_or_null("model"))
    return repartition_if_small(load_listings(spark, data_dir)).select(
        "listing_id", model.alias("model")
    )


def processor_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip clock speeds, bracketed notes and filler words from each listing's processor."""
    processor = specs.standard_processor(_col_or_null("processor"))
    return repartition_if_small(load_listings(spark, data_dir)).select(
        "listing_id", processor.alias("processor")
    )


def memory_size_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse RAM and storage as whole gigabytes; flag unparseable values and impute the mode per category and website."""
    parsed_sizes = {field: specs.gigabytes(F.col(field)) for field in SIZE_FIELDS}
    return (
        cleaning.with_size_modes(load_listings(spark, data_dir))
        .withColumns(parsed_sizes)
        .select(
            "listing_id",
            *[
                specs.format_size(F.coalesce(field, f"{field}_mode"), "GB").alias(field)
                for field in SIZE_FIELDS
            ],
            *[F.col(field).isNull().alias(f"{field}_filled") for field in SIZE_FIELDS],
        )
    )


def distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw listings and count the copies of each. Restarted scrapes append exact duplicates."""
    return quality.count_duplicates(load_listings(spark, data_dir))


def field_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's missing rate per category, website and day, flagging spikes that suggest changed markup."""
    return quality.compute_missing_rates(load_listings(spark, data_dir))


def price_parse_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that pass cleaning but are probably misparsed, e.g. due to a decimal comma or unknown currency."""
    price = F.col("price")
    checked_prices = repartition_if_small(load_listings(spark, data_dir)).select(
        *("listing_id", "website", "price"),
        prices.usd_price(price).cast("double").alias("price_usd"),
        prices.misreading(price).alias("warning"),
    )
    return checked_prices.dropna(subset="warning")


def size_fill_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sizes such as 1 TB that mode imputation overwrites with a different value, and count affected listings."""
    return quality.find_overwritten_sizes(load_listings(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's most frequent raw values, showing what cleaning must handle and any hot keys."""
    return sketches.find_frequent_values(
        load_listings(spark, data_dir), ATTRIBUTES, FREQUENT_VALUE_MIN_SHARE
    )


def _col_or_null(name: str) -> Column:
    return null_if_missing(F.col(name))
