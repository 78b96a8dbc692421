"""Streaming jobs that track a running crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import crawl, extraction
from pricelens.operators.joins import join_summary
from pricelens.operators.sequences import with_last_non_null
from pricelens.schema import MIN_HTTP_ERROR_STATUS, TABLE_SCHEMAS, column_names
from pricelens.sources.filesystem import StoragePath
from pricelens.sources.ledger import AppendTable, KeyedTable, Ledger
from pricelens.sources.visited_cache import load_visited
from pricelens.streaming.runner import StreamJob, deduplicate_stream, read_table_stream

__all__ = ["stream_first_visits", "stream_fetch_error_rates", "stream_link_page_match"]

HTTP_TOO_MANY_REQUESTS = 429

MINUTE_MICROS = 60_000_000
RESPONSE_TIMEOUT_MICROS = 60 * MINUTE_MICROS

VISIT_SCHEMA = "target_id bigint, url string, page_id bigint, fetched_at timestamp"
ERROR_RATE_SCHEMA = (
    "website string, period_start timestamp, n_attempts bigint, n_failed bigint, n_throttled bigint, "
    "failure_rate double"
)
# An event is a link, or a product page if link_no is null. The event time is in epoch microseconds.
EVENT_SCHEMA = "run_id bigint, target_id bigint, url string, at bigint, page_id bigint, link_no int"
LINK_PAGE_SCHEMA = "page_id bigint, link_no int, url string, product_page_id bigint, answered_at timestamp"


def stream_first_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append product URLs to ``first_visits/``, deduplicated per target and excluding those in the visited cache.

    The cache is snapshotted on the first run and seeds the streaming state in the first batch. Only that batch
    is also filtered against the snapshot, because a page in it may be processed before its cache entry.
    """
    job = StreamJob(spark, "first_visits", output_dir, every)
    table = get_first_visit_table(job.ledger)
    snapshot_dir = f"{job.ledger.root}/starting_cache"
    if not StoragePath(spark, snapshot_dir).exists():
        with StoragePath(spark, snapshot_dir).drafted() as staging_dir:
            load_visited(spark, data_dir).write.parquet(staging_dir)

    def append_first_visits(commit: str, visits: DataFrame) -> None:
        visits = visits.dropna(subset="page_id")
        table.append(
            commit,
            (
                visits
                if table.exists()
                else crawl.filter_unvisited(visits, spark.read.parquet(snapshot_dir))
            ),
        )

    pages = crawl.filter_successful_pages(
        read_table_stream(spark, data_dir, "product_pages")
    ).select(column_names(VISIT_SCHEMA))
    cached_urls = spark.readStream.schema(TABLE_SCHEMAS["visited_urls"]).parquet(
        snapshot_dir
    )
    all_visits = pages.unionByName(cached_urls, allowMissingColumns=True)
    job.run(
        deduplicate_stream(all_visits, crawl.CACHE_KEY),
        append_first_visits,
        large_state=True,
    )
    return table.read()


def stream_fetch_error_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``error_rates/`` to detect blocking: failures and throttling per website and sliding one-hour window."""
    job = StreamJob(spark, "fetch_error_rates", output_dir, every)
    table = get_error_rate_table(job.ledger)
    status = F.col("status")
    attempts = read_table_stream(spark, data_dir, "fetch_log").select(
        "fetch_id", "website", "fetched_at", status
    )
    rates = (
        deduplicate_stream(attempts, ["fetch_id"])
        .groupBy("website", F.window("fetched_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(status.isNull() | (status >= MIN_HTTP_ERROR_STATUS)).alias(
                "n_failed"
            ),
            F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("n_throttled"),
        )
        .selectExpr(
            "*", "window.start AS period_start", "n_failed / n_attempts AS failure_rate"
        )
    )
    job.run(rates, table.upsert, large_state=True)
    return table.read()


def stream_link_page_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``link_pages/``: each product link with the first matching page fetched in the next hour, if any.

    Either side may arrive first or late, so both are appended to an event log. Each batch rematches only the links
    that share a URL with it and fall within an hour of its time range.
    """
    job = StreamJob(spark, "link_page_match", output_dir, every)
    event_log = AppendTable(
        job.ledger, "events", EVENT_SCHEMA, lookup=crawl.TARGET_RUN_KEY
    )
    match_table = get_link_page_table(job.ledger)

    def upsert_matches(commit: str, batch: DataFrame) -> None:
        event_log.append(commit, batch)
        events = event_log.read_delivery(commit)
        event_time = F.col("at")
        min_time, max_time = events.agg(F.min(event_time), F.max(event_time)).first()
        if min_time is None:
            return
        if match_table.exists():
            events_in_range = event_log.read(near=events).filter(
                event_time.between(
                    min_time - RESPONSE_TIMEOUT_MICROS,
                    max_time + RESPONSE_TIMEOUT_MICROS,
                )
            )
            batch_keys = events.select(crawl.VISIT_KEY).distinct()
            events = events.unionByName(
                join_summary(events_in_range, batch_keys, crawl.VISIT_KEY, "left_semi")
            )
        match_table.upsert(
            commit, _match_links_to_pages(events).filter(event_time <= max_time)
        )

    event_columns = (
        *crawl.VISIT_KEY,
        F.unix_micros("fetched_at").alias("at"),
        "page_id",
    )
    links = extraction.extract_page_links(
        read_table_stream(spark, data_dir, "search_pages")
    ).select(*event_columns, "link_no")
    pages = crawl.filter_successful_pages(
        read_table_stream(spark, data_dir, "product_pages")
    ).select(*event_columns)
    job.run(links.unionByName(pages, allowMissingColumns=True), upsert_matches)
    return match_table.read()


def get_first_visit_table(ledger: Ledger) -> AppendTable:
    """Return the output table of ``stream_first_visits``. It is safe to read while the stream runs."""
    return AppendTable(ledger, "first_visits", VISIT_SCHEMA)


def get_error_rate_table(ledger: Ledger) -> KeyedTable:
    """Return the output table of ``stream_fetch_error_rates``. It is safe to read while the stream runs."""
    return KeyedTable(
        ledger, "error_rates", ERROR_RATE_SCHEMA, key=("website", "period_start")
    )


def get_link_page_table(ledger: Ledger) -> KeyedTable:
    """Return the output table of ``stream_link_page_match``. It is safe to read while the stream runs."""
    return KeyedTable(
        ledger, "link_pages", LINK_PAGE_SCHEMA, key=("page_id", "link_no")
    )


def _match_links_to_pages(events: DataFrame) -> DataFrame:
    """Match each link to its next product page, using a backward fill instead of joining links to pages."""
    event_time = F.col("at")
    is_link = F.col("link_no").isNotNull()
    events_with_next_page = with_last_non_null(
        events.distinct(),
        "answer",
        F.when(~is_link, F.struct(event_time, "page_id")),
        keys=crawl.VISIT_KEY,
        order=(event_time.desc(), is_link, F.desc("page_id")),
        stretch=F.floor(-event_time / MINUTE_MICROS),
    )
    matched_page = F.when(
        F.col("answer.at") - event_time <= RESPONSE_TIMEOUT_MICROS, F.col("answer")
    )
    return events_with_next_page.filter(is_link).withColumns(
        {
            "product_page_id": matched_page["page_id"],
            "answered_at": F.timestamp_micros(matched_page["at"]),
        }
    )
