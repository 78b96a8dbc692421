"""Column groups shared by all jobs, and the input table schemas."""

from collections.abc import Sequence

ATTRIBUTES = ("brand", "model", "processor", "ram", "storage")
SCRAPED_FIELDS = (*ATTRIBUTES, "price")
SIZE_FIELDS = ("ram", "storage")

# The ten columns of a listing, in CSV column order.
RECORD_COLUMNS = (*SCRAPED_FIELDS, "website", "category", "scraping_date", "promotion")
RECORD_SCHEMA = ", ".join(f"{name} string" for name in RECORD_COLUMNS)

# Grouping and join keys. A series is one product on one website.
CATEGORY_SITE_KEY = ("category", "website")
MODEL_KEY = ("category", "brand", "model")
PRODUCT_KEY = (*MODEL_KEY, "processor", "ram", "storage")
SERIES_KEY = ("website", *PRODUCT_KEY)
SERIES_SCHEMA = ", ".join(f"{name} string" for name in SERIES_KEY)
OFFER_KEY = (*SERIES_KEY, "scraping_date")

# Prices are exact decimals internally and are cast to double only in results.
MONEY_TYPE = "decimal(15,2)"
CLEANED_SCHEMA = ", ".join(
    f"{name} {MONEY_TYPE if name == 'price' else 'string'}" for name in RECORD_COLUMNS
)

HTTP_OK = 200
MIN_HTTP_ERROR_STATUS = 400

DISCOUNT = "discount"
NO_DISCOUNT = "no discount"

# Placeholder that the cleaning stage uses when no model was scraped.
MISSING_MODEL = "nan"

TABLE_SCHEMAS = {
    "raw_listings": f"listing_id bigint, {RECORD_SCHEMA}",
    "listing_files": "file_id bigint, file_path string, delivered_at timestamp, csv_text string",
    "price_history": (
        "offer_id bigint, brand string, model string, processor string, ram string, storage string, "
        "price decimal(14,2), website string, category string, scraping_date date, promotion string"
    ),
    "crawl_targets": (
        "target_id bigint, website string, category string, url string, page_param string, "
        "first_page int, max_pages int"
    ),
    "search_pages": (
        "page_id bigint, run_id bigint, target_id bigint, website string, category string, page_no int, "
        "url string, fetched_at timestamp, status int, html string"
    ),
    "product_pages": (
        "page_id bigint, run_id bigint, target_id bigint, website string, category string, "
        "url string, fetched_at timestamp, status int, html string"
    ),
    "fetch_log": (
        "fetch_id bigint, run_id bigint, target_id bigint, website string, category string, page_no int, "
        "kind string, url string, attempt int, fetched_at timestamp, status int, error string"
    ),
    "visited_urls": "target_id bigint, url string",
    "attribute_labels": "label string, attribute string, priority int",
    "fx_rates": "token string, priority int, valid_from date, rate decimal(9,4)",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema of the form ``name type, name type``."""
    return [column.split()[0] for column in schema.split(", ")]


def order_keys_model_first(keys: Sequence[str]) -> list[str]:
    """Return the keys with ``model`` first. Spark sorts fastest when the leading key has high cardinality."""
    return sorted(keys, key=lambda name: name != "model")
