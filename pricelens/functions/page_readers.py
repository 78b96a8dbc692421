"""Arrow UDFs that extract raw text fields from stored HTML.

Python only locates elements. The extracted text is interpreted downstream with column expressions
and joins, after the HTML has been dropped.
"""

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pricelens.functions import markup
from pricelens.functions.markup import Page

# Website layouts: listings appear in labelled attributes on product pages, in cards on
# search pages, or in specification tables on product pages.
LAYOUT_LABELLED = "labelled"
LAYOUT_CARDS = "cards"
LAYOUT_SPEC_TABLE = "spec_table"

SEARCH_CONTENT_SCHEMA = (
    "has_results boolean, hrefs array<string>, "
    "cards array<struct<title:string, bullets:array<string>, price:string, is_discounted:boolean>>"
)
PRODUCT_CONTENT_SCHEMA = "entries array<struct<label:string, value:string>>, price string, is_discounted boolean"

# Pickle the parsers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_search_content(
    layout: Column, html: Column, capture_errors: bool = False
) -> Column:
    """Extract a search page's links or cards, depending on layout, and flag whether it has a result list."""
    return _apply_page_parser(
        _parse_search_page, SEARCH_CONTENT_SCHEMA, layout, html, capture_errors
    )


def extract_product_content(
    layout: Column, html: Column, capture_errors: bool = False
) -> Column:
    """Extract a product page's label-value pairs (in document order), price text and discount flag."""
    return _apply_page_parser(
        _parse_product_page, PRODUCT_CONTENT_SCHEMA, layout, html, capture_errors
    )


def _apply_page_parser(
    parser: Callable[[str, Page], tuple],
    schema: str,
    layout: Column,
    html: Column,
    capture_errors: bool,
) -> Column:
    """Run ``parser`` as a UDF. With ``capture_errors``, treat bad pages as empty and put the error in ``problem``."""
    content_type = StructType.fromDDL(
        f"{schema}, problem string" if capture_errors else schema
    )
    arrow_type = to_arrow_type(content_type)

    def parse(page_layout: str, body: str | None) -> tuple:
        return parser(page_layout, Page(body or ""))

    def try_parse(page_layout: str, body: str | None) -> tuple:
        try:
            return *parse(page_layout, body), None
        except ValueError as error:
            return *parse(page_layout, None), str(error)

    @F.arrow_udf(content_type)
    def read_pages(layouts: pa.Array, bodies: pa.Array) -> pa.Array:
        texts = (body.as_py() for body in bodies)
        return pa.array(
            list(
                map(try_parse if capture_errors else parse, layouts.to_pylist(), texts)
            ),
            arrow_type,
        )

    return read_pages(layout, html)


def _parse_search_page(layout: str | None, page: Page) -> tuple:
    results = page.first("results")
    if results is None or layout is None:
        return results is not None, [], []
    if layout == LAYOUT_CARDS:
        return (
            True,
            [],
            [_parse_card(page, card) for card in page.of_class("card", results)],
        )
    links = page.of_class("item-link", results)
    return (
        True,
        [page.attribute(link, "href") for link in links if page.name(link) == "a"],
        [],
    )


def _parse_card(page: Page, card: int) -> tuple:
    features = page.first("features", card)
    bullets = [] if features is None else page.named("li", features)
    return (
        page.text(page.first("card-title", card), trim=False),
        [page.text(bullet, trim=False) for bullet in bullets],
        page.text(page.first("price", card)),
        page.first("old-price", card) is not None,
    )


def _parse_product_page(layout: str, page: Page) -> tuple:
    return (
        _parse_labelled_page(page)
        if layout == LAYOUT_LABELLED
        else _parse_spec_table_page(page)
    )


def _parse_labelled_page(page: Page) -> tuple:
    cells = (
        (page.named("dt", entry), page.named("dd", entry))
        for entry in page.of_class("attr")
    )
    entries = [
        (page.text(labels[0]), page.text(values[0]))
        for labels, values in cells
        if labels and values
    ]
    return entries, page.text(page.first("price")), page.first("promo") is not None


def _parse_spec_table_page(page: Page) -> tuple:
    rows = sorted(
        {
            row
            for table in page.of_class("specs")
            for row in page.of_class("spec-row", table)
        }
    )
    entries = [
        tuple(map(page.text, cells))
        for cells in map(page.children, rows)
        if len(cells) == 2
    ]
    prices = page.first("prices")
    amounts = (
        []
        if prices is None
        else [page.first("amount", line) for line in page.children(prices)]
    )
    # The first line is the selling price; the next two show the list price and the discount, if any.
    return (
        entries,
        page.text(amounts[0] if amounts else None),
        any(amount is not None for amount in amounts[1:3]),
    )
