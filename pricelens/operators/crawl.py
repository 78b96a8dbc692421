"""Set-based crawl logic: pagination outcomes, the frontier of new links, and the visited URL cache."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import strip
from pricelens.operators.extraction import explode_links
from pricelens.operators.joins import join_summary, skew_aware_join
from pricelens.operators.sequences import first_per_group, with_last_non_null, with_lag
from pricelens.schema import HTTP_OK
from pricelens.sites import site_setting
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import repartition_if_small

CACHE_KEY = ["target_id", "url"]
TARGET_RUN_KEY = ["run_id", "target_id"]
VISIT_KEY = ["run_id", "target_id", "url"]

# A target's runs are processed in buckets of this many run ids.
RUNS_PER_BUCKET = 4096


def page_url(page_no: Column) -> Column:
    """Build a page's URL by replacing the first page number in the target's ``url`` with ``page_no``."""

    def format_page_param(number: Column) -> Column:
        return F.concat("page_param", number.cast("string"))

    return F.replace(
        F.col("url"), format_page_param(F.col("first_page")), format_page_param(page_no)
    )


def generate_page_urls(targets: DataFrame) -> DataFrame:
    """Generate one row per target and search page in its page range."""
    page_numbers = F.sequence(
        "first_page", F.col("first_page") + (F.col("max_pages") - 1)
    )
    return (
        targets.filter(F.col("max_pages") > 0)
        .withColumn("page_no", F.explode(page_numbers))
        .select(
            "target_id",
            "page_no",
            "website",
            "category",
            page_url(F.col("page_no")).alias("page_url"),
        )
    )


def page_outcome() -> Column:
    """Classify a parsed search page as ``failed``, ``empty`` or ``read``, independently of other pages."""
    is_empty = ~F.col("has_results") & site_setting(
        lambda site: site.stops_at_empty_page
    )
    return (
        F.when(~F.col("has_content"), "failed")
        .when(is_empty, "empty")
        .otherwise("read")
    )


def with_pagination_outcome(parsed_pages: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each search page's ``outcome``, as if its target's pages were crawled in order.

    Pagination stops at the first failed or empty page, and later pages are ``after_stop``. The stop page is
    a minimum per run and target, so no loop or sort is needed.
    """
    pages = materialize(
        parsed_pages.withColumn("outcome", page_outcome()).drop(
            "has_content", "has_results"
        )
    )
    offset = F.col("page_no").cast("bigint") - F.col("first_page")
    in_range = (offset >= 0) & (offset < F.col("max_pages"))
    labeled = (
        skew_aware_join(
            pages, targets, ["target_id"], "left", columns=("first_page", "max_pages")
        )
        .withColumn(
            "outcome", F.when(in_range, F.col("outcome")).otherwise("out_of_range")
        )
        .drop("first_page", "max_pages")
    )
    outcome = F.col("outcome")
    stops = (
        labeled.filter(outcome.isin("failed", "empty"))
        .groupBy(TARGET_RUN_KEY)
        .agg(F.min("page_no").alias("stop"))
    )
    is_after_stop = (outcome != "out_of_range") & (F.col("page_no") > F.col("stop"))
    return (
        join_summary(labeled, stops, TARGET_RUN_KEY, "left")
        .withColumn("outcome", F.when(is_after_stop, "after_stop").otherwise(outcome))
        .drop("stop")
    )


def select_relevant_search_pages(
    search_pages: DataFrame, websites: list[str]
) -> DataFrame:
    """Return the search pages of the given websites.

    If another website shares a run and target with them, return all pages, since it could stop their pagination.
    """
    is_selected = F.col("website").isin(websites)
    overlap = search_pages.groupBy(TARGET_RUN_KEY).agg(
        (F.bool_or(is_selected) & F.bool_or(~is_selected)).alias("is_shared")
    )
    are_disjoint = (
        search_pages.filter(~is_selected).isEmpty()
        or overlap.filter("is_shared").isEmpty()
    )
    return repartition_if_small(
        search_pages.filter(is_selected) if are_disjoint else search_pages
    )


def pages_read(page_outcomes: DataFrame) -> DataFrame:
    """Return the search pages with outcome ``read``, which listings are extracted from."""
    return page_outcomes.filter(F.col("outcome") == "read")


def filter_successful_pages(product_pages: DataFrame) -> DataFrame:
    """Return the product pages with HTTP status 200. Only these mark their URL as visited."""
    return product_pages.filter(F.col("status") == HTTP_OK)


def filter_unvisited(df: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the rows whose URL isn't in their target's cache. URLs are matched exactly."""
    return df.join(visited.select(CACHE_KEY).distinct(), CACHE_KEY, "left_anti")


def build_frontier(links: DataFrame, visited: DataFrame) -> DataFrame:
    """Return each target's distinct unvisited links with their occurrence count and first-seen timestamp."""
    link_stats = links.groupBy(CACHE_KEY).agg(
        F.count("*").alias("n_links"), F.min("fetched_at").alias("first_seen_at")
    )
    return filter_unvisited(link_stats, visited)


def select_followed_pages(
    product_pages: DataFrame, page_outcomes: DataFrame, visited: DataFrame
) -> DataFrame:
    """Return the earliest product page from the same run for each unvisited link on a ``read`` search page."""
    links = explode_links(pages_read(page_outcomes)).select(VISIT_KEY).distinct()
    earliest_pages = first_per_group(
        product_pages, VISIT_KEY, ("fetched_at", "page_id")
    )
    return earliest_pages.join(filter_unvisited(links, visited), VISIT_KEY, "left_semi")


def compute_crawl_coverage(
    targets: DataFrame, page_outcomes: DataFrame, product_pages: DataFrame
) -> DataFrame:
    """Count the runs, search pages planned and read, and product URLs linked and stored, per target."""
    search_stats = page_outcomes.groupBy("target_id").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct(
            F.when(F.col("outcome") == "read", F.col("run_id")), "page_no"
        ).alias("pages_read"),
    )
    linked_urls = explode_links(pages_read(page_outcomes)).select(
        *CACHE_KEY, F.lit(True).alias("is_link")
    )
    stored_urls = filter_successful_pages(product_pages).select(
        *CACHE_KEY, F.lit(False).alias("is_link")
    )
    url_stats = (
        linked_urls.union(stored_urls)
        .groupBy(CACHE_KEY)
        .agg(
            F.bool_or("is_link").alias("is_linked"),
            F.bool_or(~F.col("is_link")).alias("is_stored"),
        )
        .filter("is_linked")
        .groupBy("target_id")
        .agg(
            F.count("*").alias("urls_linked"),
            F.count_if("is_stored").alias("urls_stored"),
        )
    )
    planned = (F.col("n_runs") * F.greatest("max_pages", F.lit(0))).alias(
        "pages_planned"
    )
    return (
        targets.join(search_stats, "target_id", "left")
        .join(url_stats, "target_id", "left")
        .fillna(0)
        .select(
            "target_id",
            "website",
            "category",
            "n_runs",
            planned,
            "pages_read",
            "urls_linked",
            "urls_stored",
        )
    )


def compute_next_cache(
    visited: DataFrame, product_pages: DataFrame, cache_resets: DataFrame
) -> DataFrame:
    """Return the cache after a series of runs: the URLs each target has visited since its last cache reset."""
    last_resets = cache_resets.groupBy("target_id").agg(
        F.max("run_id").alias("cleared_after")
    )
    entries = (
        filter_successful_pages(product_pages)
        .select(VISIT_KEY)
        .unionByName(visited, allowMissingColumns=True)
    )
    last_visits = entries.groupBy(CACHE_KEY).agg(F.max("run_id").alias("run_id"))
    joined = join_summary(last_visits, last_resets, ["target_id"], "left")
    return joined.filter("cleared_after IS NULL OR run_id > cleared_after").select(
        CACHE_KEY
    )


def classify_resumed_visits(
    visited: DataFrame, product_pages: DataFrame, cache_resets: DataFrame
) -> DataFrame:
    """Label each run, target and URL as ``skipped`` if the URL was cached when the run began, else ``read``.

    Runs are not replayed sequentially. A URL is cached if and only if the target has visited it since its
    last cache reset, so all runs are classified at once from each URL's previous visit.
    """
    pages = filter_successful_pages(product_pages).select(
        *VISIT_KEY, "fetched_at", "page_id"
    )
    visits = materialize(
        first_per_group(pages, VISIT_KEY, ("fetched_at", "page_id")).drop("fetched_at")
    )
    run_id = F.col("run_id")
    run_bucket = F.floor(run_id / RUNS_PER_BUCKET)

    timeline = (
        visits.select(*TARGET_RUN_KEY, F.lit(False).alias("clears"))
        .unionByName(cache_resets.withColumn("clears", F.lit(True)))
        .groupBy(TARGET_RUN_KEY)
        .agg(F.bool_or("clears").alias("clears"))
    )
    reset_run_id = F.when(F.col("clears"), run_id)
    timeline = with_last_non_null(
        timeline, "cleared_after", reset_run_id, ["target_id"], ["run_id"], run_bucket
    )

    # Treat the initial cache entries as visits with a null run id, so they sort before all runs.
    history = visits.unionByName(
        visited.select(CACHE_KEY).distinct(), allowMissingColumns=True
    )
    history = with_lag(
        history, "previous", F.struct("run_id"), CACHE_KEY, ["run_id"], run_bucket
    )
    is_cached = F.expr(
        "previous IS NOT NULL AND (cleared_after IS NULL OR previous.run_id > cleared_after)"
    )
    return join_summary(history, timeline, TARGET_RUN_KEY).select(
        *VISIT_KEY,
        "page_id",
        F.when(is_cached, "skipped").otherwise("read").alias("outcome")
    )


def compute_cache_health(visited: DataFrame) -> DataFrame:
    """Count the total, distinct and unusable cache entries per target.

    Empty or untrimmed URLs are unusable because they can never match a trimmed, non-empty link.
    """
    url = F.col("url")
    url_counts = visited.groupBy(CACHE_KEY).agg(F.count("*").alias("n"))
    return url_counts.groupBy("target_id").agg(
        F.sum("n").alias("n_lines"),
        F.count("*").alias("n_distinct"),
        F.count_if((url == "") | (url != strip(url))).alias("n_unusable"),
    )
