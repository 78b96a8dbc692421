"""The only job that needs network access: it populates the page tables upstream of all other jobs."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import crawl, extraction, fetch_log
from pricelens.schema import TABLE_SCHEMAS, column_names
from pricelens.sites import SITES
from pricelens.sources.http import HttpClient
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.tables import load_table, table_path
from pricelens.sources.visited_cache import load_visited

__all__ = ["fetch_live_pages"]

PAGE_REQUEST_COLUMNS = ("run_id", "target_id", "website", "category", "page_no", "url")


def fetch_live_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    connections_per_website: int = 3,
) -> DataFrame:
    """Fetch the targets' search pages and unvisited product pages from the websites, and return the fetch log.

    Appends to the tables ``search_pages``, ``product_pages`` and ``fetch_log`` in ``output_dir``, which may
    be the input folder. Each request gets up to five attempts, with a ten-second timeout and a delay between retries.
    """
    targets = load_table(spark, data_dir, "crawl_targets")
    visited = load_visited(spark, data_dir)
    client = HttpClient(connections_per_website=connections_per_website)
    return fetch_targets(
        targets, visited, client, resolve_output_folder(spark, output_dir)
    )


def fetch_targets(
    targets: DataFrame, visited: DataFrame, client: HttpClient, folder: str
) -> DataFrame:
    """Crawl all targets of supported websites in parallel, one page number at a time, until none is active.

    Each website gets a timestamp-based run id, so later runs have higher ids.
    """
    spark = targets.sparkSession
    base_run_id = time.time_ns() // 1000
    site_position = F.array_position(F.lit(list(SITES)), F.col("website"))
    active_targets = targets.filter(
        (F.col("max_pages") > 0) & (site_position > 0)
    ).withColumns(
        {"run_id": base_run_id + site_position, "page_no": F.col("first_page")}
    )
    seen_urls = visited
    while True:
        search_attempts = client.fetch(
            active_targets.withColumn("url", crawl.page_url(F.col("page_no"))).select(
                *PAGE_REQUEST_COLUMNS
            )
        )
        pages = materialize(
            extraction.parse_search_pages(
                _store_attempts(search_attempts, "search", folder).filter("is_last")
            )
        )
        product_attempts = _store_attempts(
            client.fetch(
                crawl.filter_unvisited(_extract_same_host_links(pages), seen_urls)
            ),
            "product",
            folder,
        )
        seen_urls = seen_urls.union(product_attempts.select(crawl.CACHE_KEY))
        stopped_targets = pages.filter(crawl.page_outcome() != "read").select(
            "target_id"
        )
        failed_targets = (
            fetch_log.summarize_target_runs(product_attempts)
            .filter("has_failed")
            .select("target_id")
        )
        active_targets = materialize(
            active_targets.join(
                stopped_targets.union(failed_targets), "target_id", "left_anti"
            )
            .withColumn("page_no", F.col("page_no") + 1)
            .filter("page_no - first_page < max_pages")
        )
        if active_targets.isEmpty():
            return load_table(spark, folder, "fetch_log").filter(
                F.col("run_id") > base_run_id
            )


def _extract_same_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct same-host product links, so that a page cannot make the cluster request other hosts."""
    host = F.try_parse_url("url", F.lit("HOST"))
    links = extraction.explode_links(pages.withColumn("page_host", host))
    return (
        links.filter(host == F.col("page_host"))
        .select(*PAGE_REQUEST_COLUMNS)
        .distinct()
    )


def _store_attempts(attempts: DataFrame, kind: str, folder: str) -> DataFrame:
    """Append all attempts to the fetch log and final attempts to the page table. Return all attempts with ids."""
    attempts_with_ids = attempts.withColumn("kind", F.lit(kind)).withColumns(
        {
            "page_id": F.xxhash64(*PAGE_REQUEST_COLUMNS),
            "fetch_id": F.xxhash64(*PAGE_REQUEST_COLUMNS, "kind", "attempt"),
        }
    )
    for table_name, df in (
        (f"{kind}_pages", attempts_with_ids.filter("is_last")),
        ("fetch_log", attempts_with_ids),
    ):
        df.select(column_names(TABLE_SCHEMAS[table_name])).write.mode("append").parquet(
            table_path(folder, table_name)
        )
    return attempts_with_ids
