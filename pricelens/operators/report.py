"""Price statistics per category and website, and the tables behind the distribution, bar and line charts.

Functions that take ``counts`` expect ``tallies.count_values(offers, CATEGORY_SITE_KEY)`` rather than the offers.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.exact import cents, mean_price, integer_divide, ratio_order
from pricelens.operators.joins import join_summary
from pricelens.operators.tallies import (
    QUARTILES,
    compute_price_moments,
    compute_quantiles,
)
from pricelens.schema import DISCOUNT, SERIES_KEY, CATEGORY_SITE_KEY

CATEGORY_SITE_DAY_KEY = (*CATEGORY_SITE_KEY, "scraping_date")

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
Z_95 = 1.96

# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final result to double."""
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def summary(counts: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per category and website."""
    stats = compute_price_moments(counts, CATEGORY_SITE_KEY).join(
        compute_quantiles(counts, CATEGORY_SITE_KEY, "price", QUARTILES),
        list(CATEGORY_SITE_KEY),
    )
    return cast_decimals_to_double(
        stats.select(
            *CATEGORY_SITE_KEY,
            "n",
            "mean_price",
            "std_price",
            "min_price",
            *QUARTILES,
            "max_price",
        )
    )


def site_means(counts: DataFrame) -> DataFrame:
    """Rank the websites in each category by ascending mean price, and include the mean's 95% confidence interval."""
    rank_window = Window.partitionBy("category").orderBy(
        ratio_order(F.col("total_cents"), F.col("n"))
    )
    return compute_price_moments(counts, CATEGORY_SITE_KEY).select(
        *CATEGORY_SITE_KEY,
        "n",
        "mean_price",
        *_confidence_interval(),
        F.rank().over(rank_window).alias("price_rank"),
    )


def histogram(counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count offers per category and website in equal-width price bins shared across the category.

    Bins are computed in integer cents, so a price on an edge always goes to the upper bin; the maximum price
    goes to the last bin. A category with a single distinct price gets a one-dollar range around it.
    """
    price_cents = cents(F.col("price"))
    low = F.col("low")
    span = F.col("span")
    bin_no = F.col("bin_no")
    padding = F.when(F.min(price_cents) == F.max(price_cents), 50).otherwise(0)
    price_ranges = counts.groupBy("category").agg(
        (F.min(price_cents) - padding).alias("low"),
        (F.max(price_cents) - F.min(price_cents) + 2 * padding).alias("span"),
    )
    bin_index = F.least(
        integer_divide((price_cents - low) * bins, span), F.lit(bins - 1)
    ).cast("int")
    binned = join_summary(counts, price_ranges, ["category"]).withColumn(
        "bin_no", bin_index
    )
    return _sum_per_bin(binned, "bin_no", bins, "n").select(
        *CATEGORY_SITE_KEY,
        bin_no,
        ((low * bins + bin_no * span) / (100 * bins)).alias("bin_low"),
        ((low * bins + (bin_no + 1) * span) / (100 * bins)).alias("bin_high"),
        "n",
    )


def density(
    counts: DataFrame, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per category and website, scaled to the histogram counts.

    Groups with fewer than two distinct prices are omitted. The bandwidth follows Scott's rule. The sum
    is exact: each distinct price is evaluated at the grid points within its kernel's cutoff.
    """
    category_window = Window.partitionBy("category")
    min_cents = cents(F.min("min_price").over(category_window))
    max_cents = cents(F.max("max_price").over(category_window))
    kde_params = (
        compute_price_moments(counts, CATEGORY_SITE_KEY)
        .withColumns({"low": min_cents, "span": max_cents - min_cents})
        .filter("min_price < max_price")
        .select(
            *CATEGORY_SITE_KEY,
            "low",
            "span",
            (F.col("std_price") * 100 * F.pow("n", -0.2)).alias("bandwidth"),
        )
    )
    low = F.col("low")
    span = F.col("span")
    bandwidth = F.col("bandwidth")
    point_no = F.col("point_no")
    offset = F.col("offset")
    step = span / (points - 1)
    radius = KERNEL_CUTOFF * bandwidth
    first_point = F.greatest(F.floor((offset - radius) / step), F.lit(0)).cast("int")
    last_point = F.least(F.ceil((offset + radius) / step), F.lit(points - 1)).cast(
        "int"
    )
    distance = (point_no * step - offset) / bandwidth
    kernel = F.exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
    contributions = (
        join_summary(counts, kde_params, CATEGORY_SITE_KEY)
        .withColumn("offset", cents(F.col("price")) - low)
        .withColumn("point_no", F.explode(F.sequence(first_point, last_point)))
        .withColumn("height", F.col("n") * kernel * span / bins)
    )
    grid_price = (low * (points - 1) + point_no * span) / (100 * (points - 1))
    return _sum_per_bin(contributions, "point_no", points, "height").select(
        *CATEGORY_SITE_KEY, point_no, grid_price.alias("grid_price"), "height"
    )


def compute_daily_price_stats(offers: DataFrame) -> DataFrame:
    """Compute daily price statistics and discount counts per category and website. Supports streaming input."""
    return offers.groupBy(*CATEGORY_SITE_DAY_KEY).agg(
        F.count("*").alias("n"),
        F.sum("price").alias("total"),
        mean_price(F.sum("price"), F.count("*")).alias("mean_price"),
        F.stddev_samp("price").alias("std_price"),
        F.min("price").cast("double").alias("min_price"),
        F.max("price").cast("double").alias("max_price"),
        F.count_if(F.col("promotion") == DISCOUNT).alias("n_discounted"),
    )


def trend(offers: DataFrame) -> DataFrame:
    """Compute the daily mean price and its 95% confidence interval per category and website."""
    return compute_daily_price_stats(offers).select(
        *CATEGORY_SITE_DAY_KEY, "n", "mean_price", *_confidence_interval()
    )


def compute_moving_trend(offers: DataFrame) -> DataFrame:
    """Compare the mean price of the last seven calendar days with the prior seven, per category, website and day."""
    date_window = Window.partitionBy(*CATEGORY_SITE_KEY).orderBy(
        F.unix_date("scraping_date")
    )
    week_window = date_window.rangeBetween(-6, 0)
    prior_week_window = date_window.rangeBetween(-13, -7)
    total, n = F.sum("total"), F.sum("n")
    moving_averages = compute_daily_price_stats(offers).select(
        *CATEGORY_SITE_DAY_KEY,
        n.over(week_window).alias("n_week"),
        mean_price(total.over(week_window), n.over(week_window)).alias("mean_week"),
        mean_price(total.over(prior_week_window), n.over(prior_week_window)).alias(
            "mean_prior_week"
        ),
    )
    return moving_averages.withColumn(
        "week_ratio", F.try_divide("mean_week", "mean_prior_week")
    )


def build_offer_cube(offers: DataFrame) -> DataFrame:
    """Build a cube of offer, product, price and discount metrics over category, brand and website.

    A product belongs to one category and one brand, so product counts are additive along those dimensions.
    Only the total across websites needs its own count. All eight groupings are built from small subtotals.
    """
    rollup_aggs = [
        *[F.sum(name).alias(name) for name in ("n_offers", "n_discounted", "total")],
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]
    return (
        offers.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_offers"),
            F.count_if(F.col("promotion") == DISCOUNT).alias("n_discounted"),
            F.sum("price").alias("total"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .withColumn("website", F.explode(F.array("website", F.lit(None))))
        .groupBy(*SERIES_KEY)
        .agg(*rollup_aggs)
        .groupBy("category", "brand", "website")
        .agg(F.count("*").alias("n_products"), *rollup_aggs)
        .groupingSets(
            [
                ("category", "brand", "website"),
                ("category", "website"),
                ("brand", "website"),
                ("website",),
            ],
            *("category", "brand", "website"),
        )
        .agg(
            F.sum("n_offers").alias("n_offers"),
            F.sum("n_products").alias("n_products"),
            mean_price(F.sum("total"), F.sum("n_offers")).alias("mean_price"),
            F.min("min_price").cast("double").alias("min_price"),
            F.max("max_price").cast("double").alias("max_price"),
            (F.sum("n_discounted") / F.sum("n_offers")).alias("discount_share"),
        )
    )


def _confidence_interval() -> tuple[Column, Column]:
    margin = Z_95 * F.col("std_price") / F.sqrt("n")
    return (F.col("mean_price") - margin).alias("ci_low"), (
        F.col("mean_price") + margin
    ).alias("ci_high")


def _sum_per_bin(
    df: DataFrame, bin_col: str, num_bins: int, value_col: str
) -> DataFrame:
    """Sum ``value_col`` per category, website and price bin, filling empty bins with 0."""
    group_cols = (*CATEGORY_SITE_KEY, "low", "span")
    return (
        df.groupBy(*group_cols, bin_col)
        .agg(F.sum(value_col).alias(value_col))
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_col, value_col))).alias(
                "sums"
            )
        )
        .withColumn(bin_col, F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))
        .withColumn(value_col, F.zeroifnull(F.try_element_at("sums", bin_col)))
    )
