"""Extract links, product cards and listing fields from stored pages.

Pages are parsed in the scan stage and the HTML is dropped immediately, so it is never shuffled.
Pages are therefore deduplicated after parsing, when the rows are small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.cards import bullet_fields, title_fields
from pricelens.functions.dates import epoch_period_index, utc_date
from pricelens.functions.page_readers import (
    LAYOUT_LABELLED,
    LAYOUT_SPEC_TABLE,
    extract_product_content,
    extract_search_content,
)
from pricelens.functions.prices import promotion_label
from pricelens.functions.text import null_if_empty, strip
from pricelens.operators.sequences import with_lag
from pricelens.schema import ATTRIBUTES, HTTP_OK
from pricelens.sites import has_layout, site_setting
from pricelens.sources.tables import broadcast_if_small

# Fetches are compared in time buckets of this length to limit skew from frequently fetched URLs.
FETCH_BUCKET_SECONDS = 600


def has_content() -> Column:
    """Return whether a stored page has status 200 and a body. The result is never null."""
    return F.col("status").eqNullSafe(HTTP_OK) & F.col("html").isNotNull()


def with_scraping_date(df: DataFrame) -> DataFrame:
    """Add ``scraping_date`` as the UTC date of the fetch, so that reruns produce the same records."""
    return df.withColumn("scraping_date", utc_date(F.col("fetched_at")).cast("string"))


def parse_search_pages(
    pages: DataFrame, with_items: bool = True, with_problem: bool = False
) -> DataFrame:
    """Replace ``html`` with ``has_content``, ``has_results`` and, optionally, ``hrefs``, ``cards`` and ``problem``."""
    layout = (
        site_setting(lambda site: site.layout)
        if with_items
        else F.lit(None).cast("string")
    )
    content = extract_search_content(
        layout, F.when(has_content(), F.col("html")), with_problem
    )
    parsed_pages = pages.withColumns({"has_content": has_content(), "content": content})
    return parsed_pages.select("*", "content.*").drop("html", "content")


def explode_links(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per non-empty product link, with a 1-based ``link_no`` and its absolute ``url``."""
    hrefs = F.filter(
        F.transform("hrefs", lambda href: strip(href)), lambda href: href != ""
    )
    url = F.concat(site_setting(lambda site: site.link_prefix), "href")
    return (
        parsed_pages.select("*", F.posexplode(hrefs).alias("link_no", "href"))
        .withColumns({"link_no": F.col("link_no") + 1, "url": url})
        .drop("href", "hrefs", "cards")
    )


def extract_page_links(search_pages: DataFrame) -> DataFrame:
    """Extract product links from the successfully fetched search pages of websites that have product pages."""
    return explode_links(
        parse_search_pages(
            search_pages.filter(
                has_layout(LAYOUT_LABELLED, LAYOUT_SPEC_TABLE) & has_content()
            )
        )
    )


def cards(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per product card: 1-based ``card_no``, ``title``, ``bullets``, ``price`` and ``promotion``."""
    # An outer explode keeps Spark from inferring a filter that would parse every page a second time.
    exploded = parsed_pages.select(
        "*", F.posexplode_outer("cards").alias("card_no", "card")
    )
    return (
        exploded.filter(F.col("card_no").isNotNull())
        .select("*", "card.*")
        .withColumns(
            {
                "card_no": F.col("card_no") + 1,
                "promotion": promotion_label(F.col("is_discounted")),
            }
        )
        .drop("hrefs", "cards", "card", "is_discounted")
    )


def with_card_fields(product_cards: DataFrame) -> DataFrame:
    """Add the five attributes parsed from a card's title and bullets."""
    return product_cards.withColumns(
        title_fields(F.col("title"))
        | bullet_fields(F.col("category"), F.col("bullets"))
    )


def parse_product_pages(pages: DataFrame, *layouts: str) -> DataFrame:
    """Parse successfully fetched pages of the given layouts into ``entries``, ``price`` and ``promotion``."""
    return with_product_content(pages.filter(has_layout(*layouts) & has_content()))


def with_product_content(pages: DataFrame, with_problem: bool = False) -> DataFrame:
    """Replace ``html`` with ``entries``, ``price``, ``promotion`` and, optionally, ``problem``."""
    content = extract_product_content(
        site_setting(lambda site: site.layout), F.col("html"), with_problem
    )
    return (
        pages.withColumn("content", content)
        .select("*", "content.*")
        .withColumn("promotion", promotion_label(F.col("is_discounted")))
        .drop("html", "content", "is_discounted")
    )


def entries(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per label-value entry, with its ``position``. A page without entries gets one row of nulls."""
    exploded = parsed_pages.select(
        "*", F.posexplode_outer("entries").alias("position", "entry")
    )
    return exploded.select("*", "entry.*").drop("entries", "entry")


def extract_labelled_fields(parsed_pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per page with the five attributes, resolved through the multilingual label table.

    If several entries map to one attribute, use the one with the lowest ``priority``, then the first on the page.
    """
    page_columns = [name for name in parsed_pages.columns if name != "entries"]
    sort_key = F.struct("priority", "position")
    return (
        entries(parsed_pages)
        .join(broadcast_if_small(labels), "label", "left")
        .groupBy(*page_columns)
        .agg(
            *[
                F.min_by("value", F.when(F.col("attribute") == name, sort_key)).alias(
                    name
                )
                for name in ATTRIBUTES
            ]
        )
    )


def find_unknown_labels(parsed_pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labels missing from the label table, per category, with page and URL counts and first/last seen times."""
    return (
        entries(parsed_pages)
        .filter(F.col("label").isNotNull())
        .join(broadcast_if_small(labels), "label", "left_anti")
        .groupBy("category", "label")
        .agg(
            F.count_distinct("page_id").alias("n_pages"),
            F.count_distinct("url").alias("n_urls"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )


def extract_spec_entries(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per page and specification label, keeping the last value of a duplicated label."""
    labelled_entries = entries(parsed_pages).filter(F.col("label").isNotNull())
    return labelled_entries.groupBy("page_id", "label").agg(
        F.max_by("value", "position").alias("spec_value")
    )


def extract_spec_fields(parsed_pages: DataFrame) -> DataFrame:
    """Replace ``entries`` with the five attributes extracted from the specification table."""

    def get_value(label: str) -> Column:
        return F.try_element_at(
            F.filter("entries", lambda entry: entry["label"] == label), F.lit(-1)
        )["value"]

    series = get_value("Series")
    model = null_if_empty(get_value("Model"))
    return parsed_pages.withColumns(
        {
            "brand": get_value("Brand"),
            "model": F.coalesce(
                F.concat(null_if_empty(series), F.lit(" "), model), model, series
            ),
            "processor": get_value("Processor"),
            "ram": get_value("Memory (RAM)"),
            "storage": F.coalesce(
                null_if_empty(get_value("Hard Drive")), get_value("Internal Storage")
            ),
        }
    ).drop("entries")


def detect_offer_changes(parsed_pages: DataFrame) -> DataFrame:
    """Return the fetches whose price text or promotion differs from the previous fetch of the same URL."""
    offer_columns = ("page_id", "price", "promotion")
    # Aggregating first also keeps the price filter from parsing every page a second time.
    fetches = (
        parsed_pages.groupBy("page_id", "website", "url", "fetched_at")
        .agg(F.min("price").alias("price"), F.min("promotion").alias("promotion"))
        .filter(F.col("price") != "")
    )
    lagged = with_lag(
        fetches,
        "previous",
        F.struct(*offer_columns),
        keys=("website", "url"),
        order=("fetched_at", "page_id"),
        stretch=epoch_period_index(F.col("fetched_at"), FETCH_BUCKET_SECONDS),
    )
    return lagged.filter(
        "price != previous.price OR promotion != previous.promotion"
    ).select(
        *fetches.columns,
        *[
            F.col(f"previous.{name}").alias(f"previous_{name}")
            for name in offer_columns
        ],
    )
