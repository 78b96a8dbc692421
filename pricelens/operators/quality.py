"""Data quality checks for raw listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.exact import wide
from pricelens.functions.specs import stated_gigabytes
from pricelens.functions.text import is_missing
from pricelens.operators.cleaning import (
    size_counts,
    compute_size_modes,
    count_size_spellings,
    filter_valid_dates,
)
from pricelens.operators.grouping import repartition_and_aggregate
from pricelens.operators.joins import join_summary
from pricelens.schema import RECORD_COLUMNS, SCRAPED_FIELDS, CATEGORY_SITE_KEY
from pricelens.sources.scratch import materialize

BASELINE_DAYS = 7


def count_duplicates(listings: DataFrame) -> DataFrame:
    """Return one row per distinct record, compared exactly as stored, with its lowest id and ``n_copies``."""
    first_id = F.min("listing_id").alias("listing_id")
    n_copies = F.count("*").alias("n_copies")
    return repartition_and_aggregate(
        listings, RECORD_COLUMNS, first_id, n_copies
    ).select("listing_id", *RECORD_COLUMNS, "n_copies")


def compute_missing_rates(listings: DataFrame) -> DataFrame:
    """Count missing values per website, category, day and scraped field.

    ``is_alert`` flags a missing rate more than 50 percentage points above that of the previous seven days,
    which usually means that the website changed its markup.
    """
    group_keys = ("website", "category", "scraping_date")
    counts = listings.groupBy(*group_keys).agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(is_missing(F.col(name))).alias(name) for name in SCRAPED_FIELDS],
    )
    baseline_window = (
        Window.partitionBy(*CATEGORY_SITE_KEY, "field_name")
        .orderBy(F.unix_date("scraping_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    prior_rows = F.sum("n_rows").over(baseline_window)
    prior_missing = F.sum("n_missing").over(baseline_window)
    n_rows = wide(F.col("n_rows"))
    n_missing = wide(F.col("n_missing"))
    exceeds_threshold = (
        2 * (n_missing * prior_rows - n_rows * prior_missing) > n_rows * prior_rows
    )
    return (
        filter_valid_dates(counts)
        .unpivot(
            [*group_keys, "n_rows"], list(SCRAPED_FIELDS), "field_name", "n_missing"
        )
        .select(*group_keys, "field_name", "n_rows", "n_missing")
        .withColumns(
            {
                "prior_share": prior_missing / prior_rows,
                "is_alert": F.coalesce(exceeds_threshold, F.lit(False)),
            }
        )
    )


def find_overwritten_sizes(listings: DataFrame) -> DataFrame:
    """Find raw size strings that cleaning can't parse and imputes with a mode that differs from the stated size.

    A string that contains numbers but no single size, such as a list, is included with a null ``stated_gb``.
    """
    spelling_counts = materialize(count_size_spellings(listings))
    mode = F.when(F.col("field_name") == "ram", F.col("ram_mode")).otherwise(
        F.col("storage_mode")
    )
    return (
        join_summary(
            spelling_counts.filter(F.col("gb").isNull()),
            compute_size_modes(size_counts(spelling_counts)),
            CATEGORY_SITE_KEY,
        )
        .select(
            *("website", "category", "field_name", "spelling"),
            stated_gigabytes(F.col("spelling")).alias("stated_gb"),
            mode.cast("int").alias("filled_gb"),
            F.col("n").alias("n_listings"),
        )
        .filter(
            "filled_gb IS NOT NULL AND spelling RLIKE '[0-9]' AND NOT stated_gb <=> filled_gb"
        )
        .filter(~is_missing(F.col("spelling")))
    )
