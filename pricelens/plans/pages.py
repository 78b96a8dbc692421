"""Individual extraction steps for stored pages: links, cards, labelled attributes and specification tables."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.functions.page_readers import (
    LAYOUT_CARDS,
    LAYOUT_LABELLED,
    LAYOUT_SPEC_TABLE,
)
from pricelens.operators import extraction
from pricelens.schema import SCRAPED_FIELDS
from pricelens.sites import has_layout
from pricelens.sources.tables import load_repartitioned, load_table

__all__ = [
    "product_links",
    "product_cards",
    "card_title_parse",
    "card_spec_parse",
    "labelled_page_fields",
    "unmapped_labels",
    "spec_table_entries",
    "spec_page_fields",
    "page_offer_changes",
]

PAGE_FIELDS = ("page_id", *SCRAPED_FIELDS, "promotion")


def product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product links from each search page's result list, as absolute URLs in document order."""
    links = extraction.extract_page_links(
        load_repartitioned(spark, data_dir, "search_pages")
    )
    return links.select("page_id", "link_no", "run_id", "target_id", "website", "url")


def product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product cards from search pages, each with its title, bullets, price and promotion."""
    pages = load_repartitioned(spark, data_dir, "search_pages").filter(
        has_layout(LAYOUT_CARDS) & extraction.has_content()
    )
    cards = extraction.cards(extraction.parse_search_pages(pages))
    return cards.select(
        "page_id", "card_no", "category", "title", "bullets", "price", "promotion"
    )


def card_title_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the brand and model from each card's title."""
    return extraction.with_card_fields(product_cards(spark, data_dir)).select(
        "page_id", "card_no", "brand", "model"
    )


def card_spec_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse processor, RAM and storage from each card's bullets, with separate rules for phones, laptops and tablets."""
    cards = extraction.with_card_fields(product_cards(spark, data_dir))
    return cards.select("page_id", "card_no", "category", "processor", "ram", "storage")


def labelled_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listing fields from each marketplace product page, using the multilingual label table."""
    labels = load_table(spark, data_dir, "attribute_labels")
    pages = _load_parsed_product_pages(spark, data_dir, LAYOUT_LABELLED).select(
        "page_id", "entries", "price", "promotion"
    )
    return extraction.extract_labelled_fields(pages, labels).select(*PAGE_FIELDS)


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find marketplace page labels missing from the label table, which may indicate new languages or wordings."""
    labels = load_table(spark, data_dir, "attribute_labels")
    return extraction.find_unknown_labels(
        _load_parsed_product_pages(spark, data_dir, LAYOUT_LABELLED), labels
    )


def spec_table_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the specification tables from product pages as label-value rows."""
    return extraction.extract_spec_entries(
        _load_parsed_product_pages(spark, data_dir, LAYOUT_SPEC_TABLE)
    )


def spec_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listing fields from each product page that has a specification table and price lines."""
    return (
        extraction.extract_spec_fields(
            _load_parsed_product_pages(spark, data_dir, LAYOUT_SPEC_TABLE)
        )
        .select(*PAGE_FIELDS)
        .distinct()
    )


def page_offer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches where a product URL's price text or promotion changed, with the previous values."""
    return extraction.detect_offer_changes(
        _load_parsed_product_pages(spark, data_dir, LAYOUT_LABELLED, LAYOUT_SPEC_TABLE)
    )


def _load_parsed_product_pages(
    spark: SparkSession, data_dir: str, *layouts: str
) -> DataFrame:
    return extraction.parse_product_pages(
        load_repartitioned(spark, data_dir, "product_pages"), *layouts
    )
