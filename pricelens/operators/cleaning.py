"""Clean raw listings into normalized offers, keeping the cheapest per product, website and day.

Cleaning scans the two size columns once to compute their modes, then makes a single pass with one
shuffle. Exact duplicates need no separate step: selecting the cheapest offer per key also removes them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import strict_date
from pricelens.functions.prices import has_amount, usd_price
from pricelens.functions.specs import (
    gigabytes,
    format_size,
    standard_model,
    standard_processor,
)
from pricelens.functions.text import is_missing, null_if_missing
from pricelens.operators.joins import join_summary, map_columns
from pricelens.operators.sequences import first_per_group
from pricelens.schema import (
    MISSING_MODEL,
    OFFER_KEY,
    RECORD_COLUMNS,
    CATEGORY_SITE_KEY,
    SIZE_FIELDS,
)
from pricelens.sources.tables import repartition_if_small

NO_SIZE = "no_size"
MODE_COLUMNS = tuple(f"{size}_mode" for size in SIZE_FIELDS)


def count_size_spellings(
    listings: DataFrame, keys: Sequence[str] = CATEGORY_SITE_KEY
) -> DataFrame:
    """Return each raw ``spelling`` with its count ``n`` and parsed value ``gb``, per group and size field.

    Spellings are aggregated before parsing, so each is parsed once rather than once per row.
    """
    return (
        listings.unpivot(list(keys), list(SIZE_FIELDS), "field_name", "spelling")
        .groupBy(*keys, "field_name", "spelling")
        .agg(F.count("*").alias("n"))
        .withColumn("gb", gigabytes(F.col("spelling")))
    )


def size_counts(
    spellings: DataFrame, keys: Sequence[str] = CATEGORY_SITE_KEY
) -> DataFrame:
    """Sum the spelling counts by parsed size. Unparseable values are grouped under a null ``gb``."""
    return spellings.groupBy(*keys, "field_name", "gb").agg(F.sum("n").alias("n"))


def compute_size_modes(
    counts: DataFrame, keys: Sequence[str] = CATEGORY_SITE_KEY
) -> DataFrame:
    """Compute ``ram_mode`` and ``storage_mode`` per group, breaking ties by the smallest size."""
    sort_key = F.when(F.col("gb").isNotNull(), F.struct(-F.col("n"), "gb"))
    return counts.groupBy(*keys).agg(
        *[
            F.min_by("gb", F.when(F.col("field_name") == size, sort_key)).alias(mode)
            for size, mode in zip(SIZE_FIELDS, MODE_COLUMNS)
        ]
    )


def with_size_modes(
    listings: DataFrame, keys: Sequence[str] = CATEGORY_SITE_KEY
) -> DataFrame:
    """Add each group's size modes, computed over all rows, including those that cleaning will reject."""
    counts = size_counts(count_size_spellings(listings, keys), keys)
    return join_summary(
        repartition_if_small(listings), compute_size_modes(counts, keys), keys, "left"
    )


def rejection_reason() -> Column:
    """Return a raw listing's rejection reason, or null if it is valid. Requires the size mode columns."""
    price = F.col("price")
    return (
        F.when(is_missing(F.col("brand")), "no_brand")
        .when(is_missing(price), "no_price")
        .when(~has_amount(price), "bad_price")
        .when(is_missing(F.col("processor")), "no_processor")
        .when(lacks_size_modes(), NO_SIZE)
    )


def lacks_size_modes() -> Column:
    """Check whether the RAM or storage mode is null, meaning no row in the group has a parseable value for it."""
    return F.col("ram_mode").isNull() | F.col("storage_mode").isNull()


def validate_listings(
    listings: DataFrame, keys: Sequence[str] = CATEGORY_SITE_KEY
) -> DataFrame:
    """Add the size modes and a rejection ``reason`` (null for valid rows) to the raw listings."""
    return with_size_modes(listings, keys).withColumn("reason", rejection_reason())


def rejected(validated: DataFrame, *id_columns: str) -> DataFrame:
    """Return the rejected listings with their rejection reason and raw values."""
    return validated.filter(F.col("reason").isNotNull()).select(
        *id_columns, "reason", *RECORD_COLUMNS
    )


def with_standard_values(listings: DataFrame) -> DataFrame:
    """Add lowercase ``standard_processor`` and ``usd_price``.

    These rules use ``map_columns`` because they are the most expensive and their input values repeat.
    """
    rules = {
        "standard_processor": (
            "processor",
            lambda text: F.lower(standard_processor(null_if_missing(text))),
        ),
        "usd_price": ("price", usd_price),
    }
    return map_columns(listings, rules)


def normalize(listings: DataFrame, condition: Column) -> DataFrame:
    """Normalize each row matching ``condition``: standardized lowercase text, USD prices and numeric or null sizes."""
    brand = null_if_missing(F.col("brand"))
    model = null_if_missing(F.col("model"))
    records = with_standard_values(listings).filter(condition)
    return records.withColumns(
        {
            "brand": F.lower(brand),
            "model": F.coalesce(
                F.lower(standard_model(brand, model)), F.lit(MISSING_MODEL)
            ),
            "processor": F.col("standard_processor"),
            "price": F.col("usd_price"),
            **{size: gigabytes(F.col(size)) for size in SIZE_FIELDS},
            **{
                name: F.lower(name)
                for name in ("website", "category", "scraping_date", "promotion")
            },
        }
    )


def impute_sizes(normalized: DataFrame) -> DataFrame:
    """Fill null sizes with the group's mode and format the sizes as strings."""
    return normalized.withColumns(
        {
            size: format_size(F.coalesce(size, mode))
            for size, mode in zip(SIZE_FIELDS, MODE_COLUMNS)
        }
    )


def clean_valid_listings(validated: DataFrame, *id_columns: str) -> DataFrame:
    """Normalize the listings that passed validation and impute their missing sizes."""
    return impute_sizes(normalize(validated, F.col("reason").isNull())).select(
        *id_columns, *RECORD_COLUMNS
    )


def select_cheapest_offers(
    offers: DataFrame, id_column: str, keys: Sequence[str] = OFFER_KEY
) -> DataFrame:
    """Return the cheapest row per key, breaking ties by the lowest id."""
    return first_per_group(offers, keys, ("price", id_column)).select(*offers.columns)


def clean(listings: DataFrame, id_column: str = "listing_id") -> DataFrame:
    """Validate, normalize and deduplicate listings, returning each offer's id and ten cleaned columns."""
    return select_cheapest_offers(
        clean_valid_listings(validate_listings(listings), id_column), id_column
    )


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Parse ``scraping_date`` as a date and drop the rows where it is invalid."""
    return df.withColumn("scraping_date", strict_date(F.col("scraping_date"))).dropna(
        subset="scraping_date"
    )


def reconcile_row_counts(validated: DataFrame) -> DataFrame:
    """Count the rejected, exact duplicate, superseded and retained input rows per website and category."""
    valid_counts = (
        clean_valid_listings(validated)
        .groupBy(*RECORD_COLUMNS)
        .agg(F.count("*").alias("n_rows"))
        .groupBy(*OFFER_KEY)
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_distinct"))
        .select(
            *CATEGORY_SITE_KEY,
            F.col("n_rows").alias("n_input"),
            (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
            (F.col("n_distinct") - 1).alias("n_beaten"),
            F.lit(1).alias("n_kept"),
        )
    )
    rejected_counts = rejected(validated).select(
        *[F.lower(name).alias(name) for name in CATEGORY_SITE_KEY],
        F.lit(1).alias("n_input"),
        F.lit(1).alias("n_rejected"),
    )
    count_columns = ("n_input", "n_rejected", "n_repeats", "n_beaten", "n_kept")
    return (
        valid_counts.unionByName(rejected_counts, allowMissingColumns=True)
        .groupBy("website", "category")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in count_columns])
    )
