"""Per-website scraping configuration."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.page_readers import (
    LAYOUT_CARDS,
    LAYOUT_LABELLED,
    LAYOUT_SPEC_TABLE,
)


@dataclass(frozen=True)
class SiteConfig:
    """One website's page layout and crawl rules. The defaults apply to websites not listed below."""

    layout: str | None = None
    link_prefix: str = ""
    stops_at_empty_page: bool = True
    needs_every_product: bool = False

    @property
    def has_product_pages(self) -> bool:
        """Whether listings come from linked product pages rather than from the search pages."""
        return self.layout in (LAYOUT_LABELLED, LAYOUT_SPEC_TABLE)


SITES = {
    "site_a": SiteConfig(LAYOUT_LABELLED, needs_every_product=True),
    "site_b": SiteConfig(LAYOUT_CARDS),
    "site_c": SiteConfig(
        LAYOUT_SPEC_TABLE,
        link_prefix="https://www.site-c.example",
        stops_at_empty_page=False,
    ),
}


def websites_with_layout(*layouts: str) -> list[str]:
    """Return the names of the websites that use one of the given layouts."""
    return [name for name, site in SITES.items() if site.layout in layouts]


def has_layout(*layouts: str) -> Column:
    """Return a filter for rows whose website uses one of the given layouts. Supports predicate pushdown."""
    return F.col("website").isin(websites_with_layout(*layouts))


def site_setting(getter: Callable[[SiteConfig], str | bool | None]) -> Column:
    """Return a column with the config value that ``getter`` selects for each row's website."""
    setting = F.lit(getter(SiteConfig()))
    for name, site in SITES.items():
        setting = F.when(F.col("website") == name, getter(site)).otherwise(setting)
    return setting
