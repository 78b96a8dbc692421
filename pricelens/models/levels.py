"""Weekly price levels per website, adjusted for product mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import week_start
from pricelens.functions.text import fingerprint
from pricelens.operators.joins import skew_aware_join
from pricelens.schema import PRODUCT_KEY, SERIES_KEY, CATEGORY_SITE_KEY
from pricelens.sources.scratch import ScratchLoop, materialize

SHELF_WEEK_KEY = (*CATEGORY_SITE_KEY, "week_start")
NUM_ITERATIONS = 10


def fit_price_levels(offers: DataFrame) -> DataFrame:
    """Decompose log prices into product and category-website-week fixed effects, returning the latter as a multiplier.

    The effects are fitted alternately, each as the mean residual of the other. Offers are aggregated and partitioned
    by product once; each iteration then shuffles only one partial sum per category-website-week and task.
    """
    n, log_price = F.col("n"), F.col("log_price")
    weekly_prices = (
        offers.groupBy(
            *SERIES_KEY, week_start(F.col("scraping_date")).alias("week_start")
        )
        .agg(F.count("*").alias("n"), F.avg(F.log("price")).alias("log_price"))
        .select(
            fingerprint(*PRODUCT_KEY).alias("product"), *SHELF_WEEK_KEY, n, log_price
        )
        .repartition("product")
        .sortWithinPartitions("product")
        .persist()
    )
    product_window = Window.partitionBy("product")
    product_effect = F.sum(n * (log_price - F.col("effect"))).over(
        product_window
    ) / F.sum(n).over(product_window)
    level_effect = F.sum(n * (log_price - F.col("product_effect"))) / F.sum(n)
    with_effects = weekly_prices.withColumn("effect", F.lit(0.0))
    loop = ScratchLoop()
    try:
        for _ in range(NUM_ITERATIONS):
            fitted = with_effects.withColumn("product_effect", product_effect)
            with loop.next_pass():
                levels = materialize(
                    fitted.groupBy(*SHELF_WEEK_KEY).agg(
                        F.sum(n).alias("n"), level_effect.alias("effect")
                    )
                )
            with_effects = skew_aware_join(
                weekly_prices, levels, SHELF_WEEK_KEY, columns=["effect"]
            )
        return levels.select(*SHELF_WEEK_KEY, n, F.exp("effect").alias("price_level"))
    finally:
        weekly_prices.unpersist()
