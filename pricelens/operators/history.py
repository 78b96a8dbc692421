"""Price history operators. A series is the prices of one product on one website over time.

Offers are always aggregated to one row per series and day first. This reduces products with very many
offers before the shuffle and limits every window partition to one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelens.functions.dates import week_start
from pricelens.functions.exact import cents, ratio_order
from pricelens.operators.sequences import first_per_group, top_k_per_group
from pricelens.schema import (
    DISCOUNT,
    OFFER_KEY,
    SERIES_KEY,
    CATEGORY_SITE_KEY,
    order_keys_model_first,
)

DISCOUNT_LOOKBACK_DAYS = 30


def filter_positive_prices(offers: DataFrame) -> DataFrame:
    """Keep offers with a positive price; the others are parsing errors."""
    return offers.filter(F.col("price") > 0)


def get_daily_min_prices(offers: DataFrame) -> DataFrame:
    """Return the minimum ``price`` per series and day."""
    return offers.groupBy(*OFFER_KEY).agg(F.min("price").alias("price"))


def day_offers(offers: DataFrame) -> DataFrame:
    """Return the cheapest offer per series and day (earliest on ties), with the group's row count as ``n_merged``."""
    projected = offers.select(*OFFER_KEY, "offer_id", "price", "promotion")
    cheapest = first_per_group(
        projected, OFFER_KEY, ("price", "offer_id"), F.count("*").alias("n_merged")
    )
    return cheapest.select(*projected.columns, "n_merged")


def with_previous_price(daily_prices: DataFrame) -> DataFrame:
    """Add ``previous_date``, ``previous_price`` and ``price_ratio`` from the series' previous observation."""
    lagged = daily_prices.withColumns(
        {
            "previous_date": F.lag("scraping_date").over(_series_window_by_date()),
            "previous_price": F.lag("price").over(_series_window_by_date()),
        }
    )
    return lagged.withColumn(
        "price_ratio",
        F.try_divide(cents(F.col("price")), cents(F.col("previous_price"))),
    )


def detect_price_changes(daily_prices: DataFrame) -> DataFrame:
    """Return the daily prices that differ from the series' previous observation, regardless of its age."""
    changes = with_previous_price(daily_prices).filter("price != previous_price")
    return changes.selectExpr(
        *OFFER_KEY,
        "price",
        "previous_date",
        "previous_price",
        "price - previous_price AS price_change",
        "price_ratio",
    )


def find_top_price_drops(daily_prices: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` price drops with the lowest ratio of new to previous price, per category and week."""
    drops = with_previous_price(daily_prices).filter("price < previous_price")
    weekly_drops = drops.withColumn("week_start", week_start(F.col("scraping_date")))
    id_columns = [name for name in SERIES_KEY if name != "category"]
    ratio_sort_key = ratio_order(cents(F.col("price")), cents(F.col("previous_price")))
    ranked = top_k_per_group(
        weekly_drops,
        ("category", "week_start"),
        (ratio_sort_key, "scraping_date", *id_columns),
        k,
        "drop_rank",
    )
    return ranked.select(
        "category",
        "week_start",
        "drop_rank",
        *id_columns,
        "scraping_date",
        "price",
        "previous_price",
        "price_ratio",
    )


def forward_fill_prices(daily_prices: DataFrame, max_age_days: int) -> DataFrame:
    """Forward-fill each daily price until the next observation, for at most ``max_age_days``.

    Prices are not filled past a series' last observation, as the product may have been delisted.
    """
    gap_days = F.zeroifnull(
        F.date_diff(
            F.lead("scraping_date").over(_series_window_by_date()), "scraping_date"
        )
        - 1
    )
    return (
        daily_prices.withColumn("oldest", F.least(gap_days, F.lit(max_age_days)))
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "oldest")))
        .select(
            *SERIES_KEY,
            F.date_add("scraping_date", "age_days").alias("price_date"),
            "price",
            "age_days",
        )
    )


def find_false_discounts(daily_offers: DataFrame) -> DataFrame:
    """Return the daily offers that start a discount but are not below the minimum price of the previous 30 days."""
    day_window = _series_window().orderBy("day_number")
    with_history = daily_offers.withColumn(
        "day_number", F.unix_date("scraping_date")
    ).withColumns(
        {
            "previous_promotion": F.lag("promotion").over(day_window),
            "prior_low": F.min("price").over(
                day_window.rangeBetween(-DISCOUNT_LOOKBACK_DAYS, -1)
            ),
        }
    )
    starts_discount = (F.col("promotion") == DISCOUNT) & (
        F.col("previous_promotion") != DISCOUNT
    )
    false_discounts = with_history.filter(
        starts_discount & (F.col("price") >= F.col("prior_low"))
    )
    return false_discounts.select("offer_id", *OFFER_KEY, "price", "prior_low")


def periods(daily_offers: DataFrame) -> DataFrame:
    """Collapse a series' consecutive observations with the same price and promotion into validity periods.

    Only the first row of each period is kept, and its end is derived from the next period's first row, so the
    whole table needs a single shuffle.
    """
    tracked_values = F.struct("price", "promotion")
    full_series_window = _series_window_by_date().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = daily_offers.withColumns(
        {
            "opens": ~tracked_values.eqNullSafe(
                F.lag(tracked_values).over(_series_window_by_date())
            ),
            "day_no": F.row_number().over(_series_window_by_date()),
            "previous_date": F.lag("scraping_date").over(_series_window_by_date()),
            "series_days": F.count("*").over(full_series_window),
            "series_end": F.max("scraping_date").over(full_series_window),
        }
    ).filter("opens")

    def get_next_value(name: str) -> Column:
        return F.lead(name).over(_series_window_by_date())

    return period_starts.select(
        *SERIES_KEY,
        F.col("scraping_date").alias("valid_from"),
        F.coalesce(get_next_value("previous_date"), "series_end").alias("last_seen"),
        get_next_value("scraping_date").alias("valid_to"),
        "price",
        "promotion",
        (
            F.coalesce(get_next_value("day_no"), F.col("series_days") + 1)
            - F.col("day_no")
        ).alias("n_days"),
    )


def compare_with_archive(new_offers: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare cleaned offers (one per series and day) with the latest earlier daily price in the archive.

    This as-of join uses a union and one window instead of a range join, so each offer matches at most one archived row.
    """
    is_archived = F.col("listing_id").isNull()
    archived_price = F.when(is_archived, F.struct("scraping_date", "price"))
    # The new offer sorts before an archived row of the same date, so its frame contains only earlier dates.
    preceding_window = (
        _series_window()
        .orderBy("scraping_date", is_archived)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    price = F.col("price")
    previous_price = F.col("previous.price")
    movement = (
        F.when(price < previous_price, "down")
        .when(price > previous_price, "up")
        .when(price == previous_price, "same")
        .otherwise("unknown")
    )
    return (
        new_offers.select(*OFFER_KEY, "price", "listing_id")
        .unionByName(get_daily_min_prices(archive), allowMissingColumns=True)
        .withColumn(
            "previous", F.last(archived_price, ignorenulls=True).over(preceding_window)
        )
        .filter(~is_archived)
        .select(
            *("listing_id", "website", "category", "scraping_date", "price"),
            F.col("previous.scraping_date").alias("previous_date"),
            previous_price.alias("previous_price"),
            movement.alias("movement"),
        )
    )


def compute_chained_index(daily_prices: DataFrame) -> DataFrame:
    """Compute a daily chained index (base 100) per category and website from products seen on successive dates."""
    # Only the latest previous_date among a day's products can match the previous date of the category and website.
    daily_steps = (
        with_previous_price(daily_prices)
        .groupBy(*CATEGORY_SITE_KEY, "scraping_date", "previous_date")
        .agg(F.count("*").alias("n"), F.avg(F.log("price_ratio")).alias("log_ratio"))
        .groupBy(*CATEGORY_SITE_KEY, "scraping_date")
        .agg(F.max(F.struct("previous_date", "n", "log_ratio")).alias("step"))
    )
    date_window = Window.partitionBy(*CATEGORY_SITE_KEY).orderBy("scraping_date")
    is_successive = F.col("step.previous_date") == F.lag("scraping_date").over(
        date_window
    )
    log_ratio = F.zeroifnull("step.log_ratio")
    return daily_steps.withColumn("step", F.when(is_successive, F.col("step"))).select(
        *CATEGORY_SITE_KEY,
        "scraping_date",
        F.zeroifnull("step.n").alias("n_matched"),
        F.exp(log_ratio).alias("day_ratio"),
        (100 * F.exp(F.sum(log_ratio).over(date_window))).alias("price_index"),
    )


def compute_weekly_assortment(offers: DataFrame) -> DataFrame:
    """Count listed, new, returning and newly delisted products per category, website and week."""
    weekly_products = offers.select(
        *SERIES_KEY, week_start(F.col("scraping_date")).alias("week_start")
    ).distinct()
    days_since_seen = F.col("days_away")
    weekly_counts = (
        weekly_products.withColumn(
            "days_away", _days_since_previous_week(_series_window())
        )
        .groupBy(*CATEGORY_SITE_KEY, "week_start")
        .agg(
            F.count("*").alias("n_products"),
            F.count_if(days_since_seen.isNull()).alias("n_new"),
            F.count_if(days_since_seen > 7).alias("n_returned"),
        )
    )
    category_site_window = Window.partitionBy(*CATEGORY_SITE_KEY)
    n_delisted = F.lag("n_products").over(
        category_site_window.orderBy("week_start")
    ) - F.expr("n_products - n_new - n_returned")
    return weekly_counts.withColumn(
        "n_gone",
        F.when(
            _days_since_previous_week(category_site_window) == 7, n_delisted
        ).otherwise(0),
    )


def _days_since_previous_week(window: WindowSpec) -> Column:
    return F.date_diff(
        "week_start", F.lag("week_start").over(window.orderBy("week_start"))
    )


def _series_window_by_date() -> WindowSpec:
    return _series_window().orderBy("scraping_date")


def _series_window() -> WindowSpec:
    return Window.partitionBy(order_keys_model_first(SERIES_KEY))
