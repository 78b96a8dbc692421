"""Aggregate the log of HTTP attempts by request, target and run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import join_summary
from pricelens.schema import MIN_HTTP_ERROR_STATUS, HTTP_OK
from pricelens.sites import site_setting

REQUEST_KEY = ("run_id", "target_id", "website", "category", "kind", "page_no", "url")
ERROR_LOG_SCHEMA = (
    "run_id bigint, target_id bigint, website string, category string, kind string, page_no int, "
    "url string, logged_at timestamp, status int, error string"
)


def aggregate_requests(fetch_log: DataFrame) -> DataFrame:
    """Return one row per request, with ``n_attempts``, ``outcome``, ``started_at`` and its ``last`` attempt."""
    status = F.col("status")
    outcome = (
        F.when(F.bool_or(status == HTTP_OK), "ok")
        .when(F.bool_or(status < MIN_HTTP_ERROR_STATUS), "not_200")
        .otherwise("gave_up")
    )
    return fetch_log.groupBy(*REQUEST_KEY).agg(
        F.count_distinct("fetch_id").alias("n_attempts"),
        outcome.alias("outcome"),
        F.min("fetched_at").alias("started_at"),
        F.max(F.struct("fetched_at", "fetch_id", "status", "error")).alias("last"),
    )


def get_request_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Return one row per request, with its outcome and the status, error and time of its last attempt."""
    return aggregate_requests(fetch_log).selectExpr(
        *REQUEST_KEY,
        "n_attempts",
        "outcome",
        "last.status AS last_status",
        "last.error AS last_error",
        "last.fetched_at AS ended_at",
    )


def summarize_target_runs(fetch_log: DataFrame) -> DataFrame:
    """Return one row per run and target, with ``has_failed`` and the first fatal request as ``failure``.

    A target fails when a search page never returns status 200, or when every attempt to fetch a
    product page fails on a website that requires every product.
    """
    kind, outcome = F.col("kind"), F.col("outcome")
    is_fatal = ((kind == "search") & (outcome != "ok")) | (
        (kind == "product")
        & (outcome == "gave_up")
        & site_setting(lambda site: site.needs_every_product)
    )
    return (
        aggregate_requests(fetch_log)
        .groupBy("run_id", "target_id")
        .agg(
            F.min("website").alias("website"),
            F.min("started_at").alias("started_at"),
            F.max("last.fetched_at").alias("ended_at"),
            F.bool_or(is_fatal).alias("has_failed"),
            F.min(F.when(is_fatal, F.struct("last", *REQUEST_KEY))).alias("failure"),
        )
    )


def runs(target_runs: DataFrame) -> DataFrame:
    """Aggregate ``summarize_target_runs`` output by run. A run's caches may be cleared only if no target failed."""
    return target_runs.groupBy("run_id").agg(
        F.min("website").alias("website"),
        F.count("*").alias("n_targets"),
        F.count_if("has_failed").alias("n_failed_targets"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        (~F.bool_or("has_failed")).alias("clear_cache"),
    )


def get_successful_runs(target_runs: DataFrame) -> DataFrame:
    """Return the ``run_id`` of each run in ``target_runs`` with no failed targets."""
    return runs(target_runs).filter("clear_cache").select("run_id")


def get_cache_resets(target_runs: DataFrame) -> DataFrame:
    """Return the ``target_id``, ``run_id`` and ``website`` of target runs after which the target's cache is cleared."""
    return join_summary(
        target_runs.select("target_id", "run_id", "website"),
        get_successful_runs(target_runs),
        ["run_id"],
        "left_semi",
    )


def build_error_log(target_runs: DataFrame) -> DataFrame:
    """Return the request that aborted the target for each failed row of ``target_runs``."""
    return target_runs.filter("has_failed").selectExpr(
        *[f"failure.{name}" for name in REQUEST_KEY],
        "failure.last.fetched_at AS logged_at",
        "failure.last.status",
        "failure.last.error",
    )
