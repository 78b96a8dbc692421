"""The analysis stage: price statistics per category and website, and the source tables for its charts."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import bootstrap, report, sketches
from pricelens.operators.tallies import count_values
from pricelens.schema import CATEGORY_SITE_KEY
from pricelens.session import run_concurrently
from pricelens.sources.editions import publish
from pricelens.sources.formats import CSV
from pricelens.sources.scratch import resolve_output_folder
from pricelens.sources.stages import load_offers

__all__ = [
    "price_report",
    "price_histogram",
    "price_density",
    "site_mean_prices",
    "price_trend",
    "bootstrap_trend_bands",
    "price_trend_moving",
    "price_cube",
    "approx_price_quartiles",
    "approx_distinct_products",
]


def price_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Write the full report for one or all categories, and return its price summary per website.

    Writes the tables ``summary``, ``histogram``, ``density``, ``means`` and ``trend`` to ``report/``; a
    rerun overwrites them. The offers are scanned twice: once for price counts and once for daily means.
    Offers without a valid date are included in every table except the trend.
    """
    offers = load_offers(spark, data_dir, need_date=False)
    if category is not None:
        offers = offers.filter(F.col("category") == category)
    folder = resolve_output_folder(spark, output_dir)
    price_counts = count_values(offers, CATEGORY_SITE_KEY)

    def build_and_write(
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        df: DataFrame,
        *sort_columns: str,
    ) -> DataFrame:
        return write_report_table(transform(df), folder, name, sort_columns)

    summary, *_ = run_concurrently(
        spark,
        partial(build_and_write, "summary", report.summary, price_counts, "website"),
        partial(
            build_and_write,
            "histogram",
            report.histogram,
            price_counts,
            "website",
            "bin_no",
        ),
        partial(
            build_and_write,
            "density",
            report.density,
            price_counts,
            "website",
            "point_no",
        ),
        partial(build_and_write, "means", report.site_means, price_counts, "website"),
        partial(
            build_and_write,
            "trend",
            report.trend,
            offers.dropna(subset="scraping_date"),
            "scraping_date",
            "website",
        ),
    )
    return summary


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each website's offers in 30 equal-width price bins per category, for the distribution chart."""
    return report.histogram(_count_prices_by_category_site(spark, data_dir))


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each website's smoothed price density, scaled to the distribution chart's histogram."""
    return report.density(_count_prices_by_category_site(spark, data_dir))


def site_mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each website's mean price and 95 % confidence interval for the bar chart, ranked cheapest first."""
    return report.site_means(_count_prices_by_category_site(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each website's daily mean price and 95 % confidence interval for the line chart."""
    return report.trend(load_offers(spark, data_dir))


def bootstrap_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend with bootstrap intervals, more robust than the normal approximation on days with few offers."""
    price_counts = count_values(
        load_offers(spark, data_dir), report.CATEGORY_SITE_DAY_KEY
    )
    return bootstrap.bootstrap_mean_intervals(
        price_counts, report.CATEGORY_SITE_DAY_KEY
    )


def price_trend_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day moving average price and compare it with the previous seven days."""
    return report.compute_moving_trend(load_offers(spark, data_dir))


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of price, range and discount metrics by category, brand and website, with all subtotals."""
    return report.build_offer_cube(load_offers(spark, data_dir, need_date=False))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the summary's quartiles with a quantile sketch, in a single pass regardless of data size."""
    return sketches.estimate_quartiles(load_offers(spark, data_dir, need_date=False))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each website's distinct product count, per week and over the whole archive."""
    return sketches.estimate_product_counts(load_offers(spark, data_dir))


def write_report_table(
    df: DataFrame, folder: str, name: str, sort_columns: Sequence[str]
) -> DataFrame:
    """Write an aggregated table as one sorted CSV file per category, and return the written data."""
    return publish(
        df.repartition("category"),
        f"{folder}/report/{name}",
        CSV,
        folders=["category"],
        order=sort_columns,
    )


def _count_prices_by_category_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_values(
        load_offers(spark, data_dir, need_date=False), CATEGORY_SITE_KEY
    )
