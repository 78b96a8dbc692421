"""Normalized listing features that are independent of the seller's wording."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.prices import usd_price
from pricelens.functions.specs import (
    standard_model,
    standard_processor,
    stated_gigabytes,
)
from pricelens.functions.text import null_if_empty, null_if_missing
from pricelens.operators.joins import map_distinct_values
from pricelens.schema import SIZE_FIELDS

# Placeholder that sellers enter for a missing brand.
NO_BRAND = "unbranded"

# Prices within about 25% of each other share a band.
PRICE_BANDS_PER_DOUBLING = 3


def extract_listing_features(
    listings: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Return ``passthrough_columns`` and each listing's normalized features, with null for missing values.

    ``brand`` and ``model`` keep only lowercase letters, digits and ``+``. ``chip`` is the processor's model
    number and ``chip_family`` the words before it. Sizes are parsed more leniently than during cleaning.
    """
    brand = null_if_missing(F.col("brand"))
    model = null_if_missing(F.col("model"))
    parsed = map_distinct_values(listings, "processor", _parse_chip, "processor_parts")
    for size_field in SIZE_FIELDS:
        parsed = map_distinct_values(
            parsed, size_field, stated_gigabytes, f"{size_field}_gb"
        )
    return parsed.select(
        *passthrough_columns,
        F.nullif(_normalize_alphanumeric(brand), F.lit(NO_BRAND)).alias("brand"),
        _normalize_alphanumeric(
            standard_model(F.coalesce(brand, F.lit("")), model)
        ).alias("model"),
        "processor_parts.*",
        "ram_gb",
        "storage_gb",
        F.floor(F.log2(usd_price(F.col("price"))) * PRICE_BANDS_PER_DOUBLING).alias(
            "price_band"
        ),
    )


def _parse_chip(processor: Column) -> Column:
    name = F.lower(standard_processor(null_if_missing(processor)))
    return F.struct(
        null_if_empty(
            F.regexp_extract(name, r"(?:\A| )([^ 0-9]*+[0-9][^ ]*)", 1)
        ).alias("chip"),
        null_if_empty(F.regexp_replace(name, r"(?:\A| )[^ 0-9]*+[0-9].*", "")).alias(
            "chip_family"
        ),
    )


def _normalize_alphanumeric(text: Column) -> Column:
    return null_if_empty(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}+]+", ""))
