"""Deal analysis: price comparisons across websites and price changes over time."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import cleaning, comparison, history
from pricelens.operators.report import cast_decimals_to_double
from pricelens.sources.stages import load_listings, load_offers

__all__ = [
    "cross_site_best_price",
    "site_head_to_head",
    "cheapest_by_spec",
    "best_value_offers",
    "price_outliers",
    "promotion_effect",
    "doubtful_discounts",
    "price_changes",
    "top_price_drops",
    "daily_price_fill",
    "chained_price_index",
    "assortment_changes",
    "new_offers_vs_history",
]


def cross_site_best_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest website and the savings for each product offered by several websites on the same day."""
    return cast_decimals_to_double(
        comparison.find_best_prices(
            comparison.get_comparable_daily_prices(load_offers(spark, data_dir))
        )
    )


def site_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices between each pair of websites, using only identical products on the same days."""
    return comparison.compare_website_pairs(
        comparison.get_comparable_daily_prices(load_offers(spark, data_dir))
    )


def cheapest_by_spec(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the cheapest current offers for each category, RAM size and storage size."""
    return cast_decimals_to_double(
        comparison.find_cheapest_current_offers(
            _load_priced_offers(spark, data_dir), top
        )
    )


def best_value_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers that are Pareto-optimal on price, RAM and storage for each category and day."""
    return cast_decimals_to_double(
        comparison.find_pareto_optimal_offers(_load_priced_offers(spark, data_dir))
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each product model, such as misparsed amounts and bulk lots."""
    return cast_decimals_to_double(
        comparison.find_price_outliers(load_offers(spark, data_dir, need_date=False))
    )


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each website's discount frequency and the actual price reduction for the same product."""
    return comparison.compute_discount_effect(_load_priced_offers(spark, data_dir))


def doubtful_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discounts that start at or above the product's minimum price over the previous 30 days."""
    return cast_decimals_to_double(
        history.find_false_discounts(
            history.day_offers(_load_priced_offers(spark, data_dir))
        )
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes between consecutive observations of a product on a website."""
    return cast_decimals_to_double(
        history.detect_price_changes(_load_daily_prices(spark, data_dir))
    )


def top_price_drops(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the largest price drops per category and week."""
    return cast_decimals_to_double(
        history.find_top_price_drops(_load_daily_prices(spark, data_dir), top)
    )


def daily_price_fill(
    spark: SparkSession, data_dir: str, max_age_days: int = 7
) -> DataFrame:
    """Forward-fill daily prices between scrapes for up to ``max_age_days`` days."""
    return cast_decimals_to_double(
        history.forward_fill_prices(_load_daily_prices(spark, data_dir), max_age_days)
    )


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily like-for-like price index per category and website, unaffected by assortment changes."""
    return history.compute_chained_index(_load_daily_prices(spark, data_dir))


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each website's added, relisted and delisted products per week, which affect its mean price."""
    return history.compute_weekly_assortment(load_offers(spark, data_dir))


def new_offers_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each newly cleaned offer with its product's most recent prior price in the archive."""
    new_offers = cleaning.filter_valid_dates(
        cleaning.clean(load_listings(spark, data_dir))
    )
    return cast_decimals_to_double(
        history.compare_with_archive(new_offers, load_offers(spark, data_dir))
    )


def _load_priced_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.filter_positive_prices(load_offers(spark, data_dir))


def _load_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.get_daily_min_prices(_load_priced_offers(spark, data_dir))
