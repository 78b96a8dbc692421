"""Crawl planning and state tracking: page URLs, progress, failures and the visited cache."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import crawl, extraction, fetch_log, membership
from pricelens.operators.joins import join_summary, skew_aware_join
from pricelens.schema import TABLE_SCHEMAS, column_names
from pricelens.session import run_concurrently
from pricelens.sources.editions import publish
from pricelens.sources.formats import CSV
from pricelens.sources.ledger import AppendTable, KeyedTable, Ledger
from pricelens.sources.scratch import materialize, resolve_output_folder
from pricelens.sources.tables import load_repartitioned, load_table
from pricelens.sources.visited_cache import (
    LINES,
    load_visited,
    read_cache,
    read_url_text_files,
    write_cache,
)

__all__ = [
    "target_page_urls",
    "search_page_walk",
    "crawl_frontier",
    "approx_crawl_frontier",
    "crawl_coverage",
    "fetch_outcomes",
    "run_status",
    "scrape_error_log",
    "visited_cache_update",
    "load_visited_files",
    "visited_cache_audit",
    "scrape_resume_runs",
]

TARGET_KEY = ["target_id"]
RUN_SCHEMA = "run_id bigint, target_id bigint"
PAGE_SCHEMA = (
    f"page_id bigint, {RUN_SCHEMA}, url string, fetched_at timestamp, status int"
)


def target_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the URL of every search page configured in the crawl targets."""
    return crawl.generate_page_urls(load_table(spark, data_dir, "crawl_targets"))


def search_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored search page as read, failed, empty, past a pagination stop, or out of its target's range."""
    pages = load_repartitioned(spark, data_dir, "search_pages").drop(
        "url", "category", "fetched_at"
    )
    targets = load_table(spark, data_dir, "crawl_targets")
    classified_pages = crawl.with_pagination_outcome(
        extraction.parse_search_pages(pages, with_items=False), targets
    )
    return classified_pages.select(
        "page_id", "run_id", "target_id", "page_no", "outcome"
    )


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's discovered product URLs that are not in its visited cache."""
    links = extraction.extract_page_links(
        load_repartitioned(spark, data_dir, "search_pages")
    )
    return crawl.build_frontier(links, load_visited(spark, data_dir))


def approx_crawl_frontier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the frontier using a Bloom filter of the cache; false positives may drop a few unvisited URLs.

    The filter uses four bytes per cache entry and is written to ``visited_filter/`` for reuse.
    """
    bloom_filter = publish(
        membership.build_bloom_filter(load_visited(spark, data_dir), crawl.CACHE_KEY),
        f"{resolve_output_folder(spark, output_dir)}/visited_filter",
    )
    links = extraction.extract_page_links(
        load_repartitioned(spark, data_dir, "search_pages")
    )
    return membership.filter_definitely_absent(
        links.select(crawl.CACHE_KEY).distinct(), bloom_filter, crawl.CACHE_KEY
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each target's planned crawl completed, from search pages to stored product pages."""
    targets = load_table(spark, data_dir, "crawl_targets")
    pages = extraction.parse_search_pages(
        load_repartitioned(spark, data_dir, "search_pages")
    ).drop("cards", "url")
    return crawl.compute_crawl_coverage(
        targets,
        crawl.with_pagination_outcome(pages, targets),
        load_table(spark, data_dir, "product_pages"),
    )


def fetch_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one outcome per HTTP request to ``requests/``, and copy failures to ``quarantine/requests/``."""
    attempts = load_table(spark, data_dir, "fetch_log")
    folder = resolve_output_folder(spark, output_dir)
    outcomes = publish(fetch_log.get_request_outcomes(attempts), f"{folder}/requests")
    publish(outcomes.filter(F.col("outcome") != "ok"), f"{folder}/quarantine/requests")
    return outcomes


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed targets of each scraper run and determine whether its caches can be cleared."""
    return fetch_log.runs(
        fetch_log.summarize_target_runs(load_table(spark, data_dir, "fetch_log"))
    )


def scrape_error_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log when, where and why a run aborted a target to ``logs/``, partitioned by website, and return the log."""
    errors = fetch_log.build_error_log(
        fetch_log.summarize_target_runs(load_table(spark, data_dir, "fetch_log"))
    )
    return append_new_errors(errors, resolve_output_folder(spark, output_dir))


def visited_cache_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_layout: str = LINES,
) -> DataFrame:
    """Write ``cache/`` for the next run: add the visited URLs, and reset the targets of runs without failures.

    The cache is stored as text files per target, or as one Parquet table when ``cache_layout`` is ``table``.
    """
    cache_resets = fetch_log.get_cache_resets(materialize_target_runs(spark, data_dir))
    cache = crawl.compute_next_cache(
        load_visited(spark, data_dir),
        load_table(spark, data_dir, "product_pages"),
        cache_resets,
    )
    folder = resolve_output_folder(spark, output_dir)
    write_cache(cache, folder, cache_layout)
    return read_cache(spark, folder)


def load_visited_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_layout: str = LINES,
) -> DataFrame:
    """Load text files written by other scrapers, one URL per line, and merge their URLs into ``cache/``.

    The files in ``data_dir`` are named ``<target_id>.txt`` or end in ``_<target_id>.txt``. Jobs that read
    ``output_dir`` then resume from these URLs. Returns each target's distinct lines with their counts.
    """
    url_counts = materialize(
        read_url_text_files(spark, data_dir)
        .groupBy(crawl.CACHE_KEY)
        .agg(F.count("*").alias("n_lines"))
    )
    folder = resolve_output_folder(spark, output_dir)
    write_cache(
        url_counts.select(crawl.CACHE_KEY).union(read_cache(spark, folder)).distinct(),
        folder,
        cache_layout,
    )
    return url_counts


def visited_cache_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target's visited cache size, duplicate entries and entries that can never match a link."""
    return crawl.compute_cache_health(load_visited(spark, data_dir))


def scrape_resume_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each target's cache across runs, and classify each run's product URLs as read or skipped.

    Each invocation incrementally processes new pages and run results, including late-arriving data. The
    affected targets are recomputed and committed together with their updated cache.
    """
    commit_log = Ledger(spark, resolve_output_folder(spark, output_dir))
    starting_cache = AppendTable(
        commit_log, "starting_cache", TABLE_SCHEMAS["visited_urls"], lookup=TARGET_KEY
    )
    pages = AppendTable(commit_log, "pages", PAGE_SCHEMA, lookup=TARGET_KEY)
    runs = KeyedTable(
        commit_log, "runs", f"{RUN_SCHEMA}, clears boolean", key=crawl.TARGET_RUN_KEY
    )
    visits = KeyedTable(
        commit_log,
        "visits",
        f"{RUN_SCHEMA}, url string, page_id bigint, outcome string",
        key=TARGET_KEY,
    )
    cache = KeyedTable(
        commit_log, "carried_cache", TABLE_SCHEMAS["visited_urls"], key=TARGET_KEY
    )

    with commit_log.commit() as commit:
        fetched_pages = load_table(spark, data_dir, "product_pages").select(
            column_names(PAGE_SCHEMA)
        )
        initial_urls = (
            starting_cache.read().limit(0)
            if starting_cache.exists()
            else load_visited(spark, data_dir)
        )
        *_, target_runs = run_concurrently(
            spark,
            lambda: pages.append_new(commit, fetched_pages, ["page_id"]),
            lambda: starting_cache.append(commit, initial_urls),
            lambda: materialize_target_runs(spark, data_dir),
        )
        run_results = materialize(
            _merge_run_results(runs.read(), pages.read_delivery(commit), target_runs)
        )
        changed_runs = run_results.filter("has_changed")
        affected_targets = materialize(
            pages.read_delivery(commit)
            .select(TARGET_KEY)
            .union(changed_runs.select(TARGET_KEY))
            .distinct()
        )

        def read_affected_rows(table: AppendTable) -> DataFrame:
            candidates = table.read(near=affected_targets).union(
                table.read_delivery(commit)
            )
            return skew_aware_join(
                candidates, affected_targets, TARGET_KEY, "left_semi"
            )

        history = (
            read_affected_rows(starting_cache),
            read_affected_rows(pages),
            run_results.filter("clears").select(crawl.TARGET_RUN_KEY),
        )
        tombstones = affected_targets.withColumn("is_removed", F.lit(True))
        run_concurrently(
            spark,
            lambda: visits.upsert(commit, crawl.classify_resumed_visits(*history)),
            lambda: cache.upsert(
                commit,
                crawl.compute_next_cache(*history).unionByName(
                    tombstones, allowMissingColumns=True
                ),
            ),
            lambda: runs.upsert(commit, changed_runs),
        )
    return visits.read()


def materialize_target_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each target's outcome per run, materialized so that the fetch log is scanned only once."""
    return materialize(
        fetch_log.summarize_target_runs(load_table(spark, data_dir, "fetch_log"))
    )


def append_new_errors(errors: DataFrame, folder: str) -> DataFrame:
    """Append the errors that are not yet in the folder's log, and return the full log."""
    error_log = AppendTable(
        Ledger(errors.sparkSession, folder),
        "logs",
        fetch_log.ERROR_LOG_SCHEMA,
        ["website"],
        CSV,
    )
    with error_log.ledger.commit() as commit:
        error_log.append_new(commit, errors, crawl.TARGET_RUN_KEY)
    return error_log.read()


def _merge_run_results(
    stored_runs: DataFrame, new_pages: DataFrame, target_runs: DataFrame
) -> DataFrame:
    """Return every known (run, target) pair, flagging whether it ``clears`` the cache and whether that ``has_changed``.

    Runs that are no longer in the fetch log keep their stored result.
    """
    incoming_keys = new_pages.select(crawl.TARGET_RUN_KEY).union(
        target_runs.select(crawl.TARGET_RUN_KEY)
    )
    all_runs = stored_runs.unionByName(incoming_keys, allowMissingColumns=True)
    previous_flags = all_runs.groupBy(crawl.TARGET_RUN_KEY).agg(
        F.max("clears").alias("was")
    )
    logged_runs = fetch_log.runs(target_runs).select("run_id", "clear_cache")
    clears_cache = F.coalesce(
        F.max("clear_cache"), F.max("clears"), F.lit(False)
    ).alias("clears")
    current_flags = (
        stored_runs.unionByName(logged_runs, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(clears_cache)
    )
    return join_summary(previous_flags, current_flags, ["run_id"]).withColumn(
        "has_changed", ~F.col("clears").eqNullSafe(F.col("was"))
    )
