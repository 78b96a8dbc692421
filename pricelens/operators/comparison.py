"""Compare offers across websites, within a model, and across specifications."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pricelens.functions.exact import cents, mean_price
from pricelens.functions.specs import parse_cleaned_size_gb, is_valid_model
from pricelens.operators.history import get_daily_min_prices, filter_positive_prices
from pricelens.operators.joins import join_summary
from pricelens.operators.sequences import first_per_group, top_k_per_group
from pricelens.operators.tallies import QUARTILES, compute_quantiles, count_values
from pricelens.schema import (
    DISCOUNT,
    MODEL_KEY,
    PRODUCT_KEY,
    SERIES_KEY,
    CATEGORY_SITE_KEY,
    order_keys_model_first,
)
from pricelens.sources.scratch import materialize
from pricelens.sources.tables import get_date_bounds

PRODUCT_DAY_KEY = (*PRODUCT_KEY, "scraping_date")

CURRENT_WINDOW_DAYS = 7
IQR_MULTIPLIER = 3

# Sizes are below 10^9 and so fit in this many bits.
SIZE_BITS = 30


def get_comparable_daily_prices(offers: DataFrame) -> DataFrame:
    """Return the daily minimum prices of offers that can be matched across websites."""
    return get_daily_min_prices(
        filter_positive_prices(offers).filter(is_valid_model(F.col("model")))
    )


def find_best_prices(daily_prices: DataFrame) -> DataFrame:
    """Return the cheapest website and the saving for each product and day with two or more websites."""
    first_cheapest = F.min_by("website", F.struct("price", "website"))
    last_cheapest = F.max_by("website", F.struct(-F.col("price"), "website"))
    compared = _group_by_product_day(daily_prices).agg(
        F.count("*").alias("n_websites"),
        first_cheapest.alias("best_website"),
        F.min("price").alias("best_price"),
        F.max("price").alias("worst_price"),
        (F.max("price") - F.min("price")).alias("saving"),
        (first_cheapest != last_cheapest).alias("is_tie"),
    )
    return compared.filter("n_websites > 1").select(
        *PRODUCT_DAY_KEY, *compared.columns[len(PRODUCT_DAY_KEY) :]
    )


def compare_website_pairs(daily_prices: DataFrame) -> DataFrame:
    """Compare prices per category and website pair, over the products and days that both websites have.

    A product has one daily price per website, so only websites are paired, never individual offers.
    """
    quotes = _group_by_product_day(daily_prices).agg(
        F.sort_array(
            F.collect_list(F.struct("website", cents(F.col("price")).alias("cents")))
        ).alias("quotes")
    )
    first_cents = F.col("first.cents")
    second_cents = F.col("second.cents")
    return (
        quotes.select(
            "category", "quotes", F.posexplode("quotes").alias("position", "first")
        )
        .withColumn(
            "second",
            F.explode(F.slice("quotes", F.col("position") + 2, F.size("quotes"))),
        )
        .groupBy(
            "category",
            F.col("first.website").alias("first_website"),
            F.col("second.website").alias("second_website"),
        )
        .agg(
            F.count("*").alias("n_matches"),
            F.count_if(first_cents < second_cents).alias("first_cheaper"),
            F.count_if(first_cents > second_cents).alias("second_cheaper"),
            F.count_if(first_cents == second_cents).alias("n_ties"),
            F.exp(F.avg(F.log(first_cents / second_cents))).alias("price_ratio"),
        )
    )


def find_cheapest_current_offers(offers: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` cheapest of the latest prices from the last seven days, per category, RAM and storage.

    The maximum date is looked up first, so the scan can skip older data.
    """
    _, max_date = get_date_bounds(offers)
    recent = offers.filter(
        F.col("scraping_date") >= F.date_sub(max_date, CURRENT_WINDOW_DAYS - 1)
    ).select(
        *SERIES_KEY,
        (-F.unix_date("scraping_date")).alias("age"),
        "price",
        "scraping_date",
    )
    spec_key = ("category", "ram", "storage")
    tiebreakers = ("website", "brand", "model", "processor")
    ranked = top_k_per_group(
        first_per_group(recent, SERIES_KEY, ("age", "price")),
        spec_key,
        ("price", *tiebreakers),
        k,
        "price_rank",
    )
    return ranked.select(
        *spec_key, "price_rank", *tiebreakers, "scraping_date", "price"
    )


def find_pareto_optimal_offers(offers: DataFrame) -> DataFrame:
    """Return the offers that are not dominated on price, RAM and storage, per category and day.

    Only the lowest price of each (RAM, storage) pair can be optimal, and dominance is checked without a
    pairwise join. One RAM size exceeds another if it has a 1 at the highest bit where they differ. So for
    each bit, rows are partitioned by the higher bits and ordered by descending storage, and rows with a 0
    are compared with the running minimum price of rows with a 1. An extra level compares equal RAM sizes.
    """
    parsed = offers.select(
        *("offer_id", "category", "scraping_date", "website", "brand", "model"),
        parse_cleaned_size_gb(F.col("ram")).alias("ram_gb"),
        parse_cleaned_size_gb(F.col("storage")).alias("storage_gb"),
        "price",
    ).dropna(subset=["ram_gb", "storage_gb"])
    spec_day_key = ("category", "scraping_date", "ram_gb", "storage_gb")
    is_equal_ram_level = F.col("level") < 0
    is_bit_set = F.expr("shiftright(ram_gb, greatest(level, 0)) & 1 = 1")
    dominance_window = (
        Window.partitionBy(
            "category",
            "scraping_date",
            "level",
            F.expr("shiftright(ram_gb, level + 1)"),
        )
        .orderBy(F.desc("storage_gb"), F.desc("ram_gb"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_min_price = F.min(
        F.when(is_equal_ram_level | is_bit_set, F.col("price"))
    ).over(dominance_window)
    pareto_front = (
        parsed.groupBy(*spec_day_key)
        .agg(F.min("price").alias("price"))
        .withColumn("level", F.explode(F.sequence(F.lit(-1), F.lit(SIZE_BITS - 1))))
        .withColumn(
            "is_beaten",
            (is_equal_ram_level | ~is_bit_set) & (running_min_price <= F.col("price")),
        )
        .groupBy(*spec_day_key, "price")
        .agg(F.count_if("is_beaten").alias("defeats"))
        .filter("defeats = 0")
    )
    return join_summary(
        parsed, pareto_front, (*spec_day_key, "price"), "left_semi"
    ).select(*parsed.columns)


def find_price_outliers(offers: DataFrame) -> DataFrame:
    """Return the offers priced more than three interquartile ranges outside their model's quartiles."""
    valid_offers = offers.filter(is_valid_model(F.col("model")))
    quartiles = compute_quantiles(
        count_values(valid_offers, MODEL_KEY),
        MODEL_KEY,
        "price",
        {name: QUARTILES[name] for name in ("p25", "p75")},
    )
    price = F.col("price")
    p25 = F.col("p25")
    p75 = F.col("p75")
    margin = (p75 - p25) * IQR_MULTIPLIER
    side = F.when(price < p25 - margin, "low").when(price > p75 + margin, "high")
    return (
        join_summary(valid_offers, quartiles, MODEL_KEY)
        .select("offer_id", *MODEL_KEY, "website", price, p25, p75, side.alias("side"))
        .dropna(subset="side")
    )


def compute_discount_effect(offers: DataFrame) -> DataFrame:
    """Summarize discounts per category and website.

    Returns the share of discounted offers and the median ratio of a product's discounted to regular price.
    """
    is_discounted = F.col("promotion") == DISCOUNT
    discounted = F.when(is_discounted, F.col("price"))
    regular = F.when(~is_discounted, F.col("price"))
    products = offers.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_offers"),
        F.count(discounted).alias("n_discounted"),
        F.when(
            (F.count(discounted) > 0) & (F.count(regular) > 0),
            mean_price(F.sum(discounted), F.count(discounted))
            / mean_price(F.sum(regular), F.count(regular)),
        ).alias("ratio"),
    )
    ratios = materialize(
        products.groupBy(*CATEGORY_SITE_KEY, "ratio").agg(
            F.count("ratio").alias("n"),
            *[F.sum(name).alias(name) for name in ("n_offers", "n_discounted")],
        )
    )
    category_site_stats = ratios.groupBy(*CATEGORY_SITE_KEY).agg(
        F.sum("n_offers").alias("n_offers"),
        (F.sum("n_discounted") / F.sum("n_offers")).alias("discount_share"),
        F.sum("n").alias("n_paired"),
    )
    medians = compute_quantiles(
        ratios.dropna(subset="ratio"),
        CATEGORY_SITE_KEY,
        "ratio",
        {"median_ratio": QUARTILES["p50"]},
    )
    return category_site_stats.join(medians, list(CATEGORY_SITE_KEY), "left")


def _group_by_product_day(daily_prices: DataFrame) -> GroupedData:
    """Repartition and group by product and day. One row per website is too few to benefit from map-side aggregation."""
    return daily_prices.repartition(*PRODUCT_DAY_KEY).groupBy(
        order_keys_model_first(PRODUCT_DAY_KEY)
    )
