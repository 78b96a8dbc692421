"""The scraping stage: extract raw listings from stored pages.

Appends listings to ``data/<website>/`` as ten-column CSV files and to ``scraped/<website>/`` with page lineage,
malformed cards to ``quarantine/cards/<website>/`` and abandoned targets to ``logs/``, and rewrites ``cache/`` in the
``cache_layout`` of ``visited_cache_update``. The HTML of all websites is parsed in one pass. Each website then commits
independently and appends only new records, so the stage can be safely restarted at any point. Set ``first_run``
to the earliest run to process to avoid rescanning old pages.
"""

import logging
from collections.abc import Callable
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.cards import card_rejection_reason
from pricelens.functions.page_readers import (
    LAYOUT_CARDS,
    LAYOUT_LABELLED,
    LAYOUT_SPEC_TABLE,
)
from pricelens.operators import crawl, extraction, fetch_log
from pricelens.plans.crawl import append_new_errors, materialize_target_runs
from pricelens.session import run_concurrently
from pricelens.sites import SITES, websites_with_layout
from pricelens.sources.filesystem import StoragePath
from pricelens.sources.ledger import AppendTable, Ledger
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.stages import (
    ORIGIN_SCHEMA,
    get_listing_table,
    read_stored_listings,
    write_raw_files,
)
from pricelens.sources.tables import load_table, repartition_if_small
from pricelens.sources.visited_cache import LINES, load_visited, new_cache

__all__ = [
    "scrape_all_sites",
    "scrape_labelled_site",
    "scrape_card_site",
    "scrape_spec_site",
]

RECORD_KEY = ("page_id", "card_no")
MALFORMED_CARD_SCHEMA = f"{ORIGIN_SCHEMA}, reason string, category string, title string, bullets array<string>, price string"

logger = logging.getLogger(__name__)


class ScrapeError(Exception):
    """One or more websites failed; ``failures`` maps each to its exception. The others were stored in full."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(
            "; ".join(f"{website} failed: {exc}" for website, exc in failures.items())
        )
        self.failures = failures


def scrape_all_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: int | None = None,
    cache_layout: str = LINES,
) -> DataFrame:
    """Scrape all websites concurrently from their stored pages and append their raw listings."""
    return ScrapeRun(spark, data_dir, output_dir, list(SITES), first_run).run(
        cache_layout
    )


def scrape_labelled_site(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: int | None = None,
    cache_layout: str = LINES,
) -> DataFrame:
    """Scrape the marketplace: one raw listing per unvisited product page, regardless of language."""
    scrape_run = ScrapeRun(
        spark, data_dir, output_dir, websites_with_layout(LAYOUT_LABELLED), first_run
    )
    return scrape_run.run(cache_layout).drop("card_no")


def scrape_card_site(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: int | None = None,
) -> DataFrame:
    """Scrape the card-layout website: one raw listing per valid product card on its search pages."""
    return ScrapeRun(
        spark, data_dir, output_dir, websites_with_layout(LAYOUT_CARDS), first_run
    ).run()


def scrape_spec_site(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: int | None = None,
    cache_layout: str = LINES,
) -> DataFrame:
    """Scrape the website with specification tables: one raw listing per unvisited product page."""
    scrape_run = ScrapeRun(
        spark, data_dir, output_dir, websites_with_layout(LAYOUT_SPEC_TABLE), first_run
    )
    return scrape_run.run(cache_layout).drop("card_no")


class ScrapeRun:
    """A single execution of the stage. With ``first_run``, pages from earlier runs are filtered out at the scan."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        websites: list[str],
        first_run: int | None = None,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._websites = websites
        self._first_run = first_run
        self._folder = resolve_output_folder(spark, output_dir)
        self._ledger = Ledger(spark, self._folder)
        self._failures: dict[str, Exception] = {}
        self._walked, self._products = _compute_once(self._walk), _compute_once(
            self._read_product_pages
        )
        self._clearings = _compute_once(self._review_runs)

    def run(self, cache_layout: str = LINES) -> DataFrame:
        """Write the listings, error log and cache, and return all stored listings for the websites.

        If a website fails, the others still finish, and ``ScrapeError`` is raised at the end.
        """
        for subfolder in ("data", "cache", "logs"):
            StoragePath(self._spark, f"{self._folder}/{subfolder}").make_folder()
        try:
            self._renew_cache(self._websites, cache_layout, self.append_listings)
        except ScrapeError:
            self._renew_cache(self._finished(), cache_layout)
            raise
        return read_stored_listings(self._spark, self._folder, self._websites)

    def append_listings(self) -> None:
        """Write only the listings. Does not require the fetch log."""
        self._for_each(self._append_site)
        self._for_each(partial(write_raw_files, self._ledger))
        self._raise_failures()

    def _finished(self) -> list[str]:
        return [website for website in self._websites if website not in self._failures]

    def _for_each(self, action: Callable[[str], None]) -> None:
        def run_for_website(website: str) -> None:
            try:
                action(website)
            except Exception as exc:
                logger.exception("Scraping %s failed", website)
                self._failures[website] = exc

        run_concurrently(
            self._spark,
            *[partial(run_for_website, website) for website in self._finished()],
        )

    def _raise_failures(self) -> None:
        if self._failures:
            raise ScrapeError(self._failures)

    def _walk(self) -> DataFrame:
        pages = crawl.select_relevant_search_pages(
            self._pages("search_pages"), self._websites
        ).drop("url")
        return crawl.with_pagination_outcome(
            extraction.parse_search_pages(pages, with_problem=True),
            self._table("crawl_targets"),
        )

    def _read_product_pages(self) -> DataFrame:
        websites = [
            website for website in self._websites if SITES[website].has_product_pages
        ]
        pages = self._pages("product_pages").filter(
            F.col("website").isin(websites) & extraction.has_content()
        )
        return materialize(
            extraction.with_product_content(
                repartition_if_small(pages), with_problem=True
            )
        )

    def _append_site(self, website: str) -> None:
        append = (
            self._append_product_pages
            if SITES[website].has_product_pages
            else self._append_cards
        )
        with self._ledger.commit() as commit:
            append(commit, website)

    def _append_product_pages(self, commit: str, website: str) -> None:
        product_pages, search_pages = (
            _select_website_pages(pages, website)
            for pages in run_concurrently(self._spark, self._products, self._walked)
        )
        followed_pages = crawl.select_followed_pages(
            product_pages, search_pages, load_visited(self._spark, self._data_dir)
        )
        if SITES[website].layout == LAYOUT_LABELLED:
            listings = extraction.extract_labelled_fields(
                followed_pages, self._table("attribute_labels")
            )
        else:
            listings = extraction.extract_spec_fields(followed_pages)
        listings = extraction.with_scraping_date(listings).withColumn(
            "card_no", F.lit(0)
        )
        get_listing_table(self._ledger, website).append_new(
            commit, listings, RECORD_KEY
        )

    def _append_cards(self, commit: str, website: str) -> None:
        cards = extraction.with_scraping_date(
            extraction.cards(
                crawl.pages_read(_select_website_pages(self._walked(), website))
            )
        )
        cards = cards.withColumn(
            "reason",
            card_rejection_reason(F.col("category"), F.col("title"), F.col("bullets")),
        )
        listings = extraction.with_card_fields(cards.filter(F.col("reason").isNull()))
        quarantine = AppendTable(
            self._ledger, f"quarantine/cards/{website}", MALFORMED_CARD_SCHEMA
        )
        run_concurrently(
            self._spark,
            lambda: get_listing_table(self._ledger, website).append_new(
                commit, listings, RECORD_KEY
            ),
            lambda: quarantine.append_new(
                commit, cards.dropna(subset="reason"), RECORD_KEY
            ),
        )

    def _review_runs(self) -> DataFrame:
        """Log the websites' abandoned targets and return the runs that trigger a cache reset."""
        target_runs = materialize_target_runs(self._spark, self._data_dir)
        append_new_errors(
            fetch_log.build_error_log(target_runs).filter(
                F.col("website").isin(self._websites)
            ),
            self._folder,
        )
        return fetch_log.get_cache_resets(target_runs)

    def _renew_cache(
        self, websites: list[str], layout: str, *write_actions: Callable[[], None]
    ) -> None:
        """Write the log and cache concurrently with ``write_actions``. URLs are marked visited only if those succeed.

        Pages and runs of the other configured websites are ignored, so their cache entries are preserved.
        """
        if not any(SITES[website].has_product_pages for website in websites):
            run_concurrently(self._spark, *write_actions, self._clearings)
            return
        is_in_scope = ~F.col("website").isin(
            [website for website in SITES if website not in websites]
        )

        def build_next_cache() -> DataFrame:
            visited_urls = load_visited(self._spark, self._data_dir)
            pages = self._table("product_pages")
            return crawl.compute_next_cache(
                visited_urls,
                pages.filter(is_in_scope),
                self._clearings().filter(is_in_scope),
            )

        with new_cache(self._spark, self._folder, layout) as write_cache:
            run_concurrently(
                self._spark, *write_actions, lambda: write_cache(build_next_cache())
            )

    def _pages(self, table_name: str) -> DataFrame:
        pages = self._table(table_name)
        return (
            pages
            if self._first_run is None
            else pages.filter(F.col("run_id") >= self._first_run)
        )

    def _table(self, table_name: str) -> DataFrame:
        return load_table(self._spark, self._data_dir, table_name)


def _compute_once(compute: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Memoize ``compute`` under a lock: the first caller computes the result while concurrent callers block."""
    lock, cached_compute = Lock(), cache(compute)

    def get_result() -> DataFrame:
        with lock:
            return cached_compute()

    return get_result


def _select_website_pages(pages: DataFrame, website: str) -> DataFrame:
    """Filter to one website's pages. An unparseable page raises an error for its own website only."""
    parse_error = F.raise_error(
        F.format_string("Page %d can't be read: %s", "page_id", "problem")
    )
    is_valid = (
        F.when(F.col("website") != website, False)
        .when(F.col("problem").isNull(), True)
        .otherwise(parse_error)
    )
    return pages.filter(is_valid).drop("problem")
