"""Approximate statistics from fixed-size mergeable sketches: one scan, with shuffle size independent of cardinality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import week_start
from pricelens.operators.tallies import QUARTILES
from pricelens.schema import PRODUCT_KEY, CATEGORY_SITE_KEY

# A KLL quantile sketch of this size has a rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
# A frequent-items sketch of this size has a count error of at most 0.025% of all rows.
SKETCH_ITEMS = 10_000
# HyperLogLog distinct counts use 2^15 registers, for a standard error of 0.6%.
HLL_PRECISION = 15

MERGE_GROUPS = 256


def estimate_quartiles(offers: DataFrame) -> DataFrame:
    """Estimate price quartiles per category and website, along with the exact count, min and max."""
    partial_sketches = offers.groupBy(*CATEGORY_SITE_KEY, _merge_group()).agg(
        F.count("*").alias("n"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.expr(
            f"kll_sketch_agg_double(double(price), {QUANTILE_SKETCH_SIZE}) AS sketch"
        ),
    )
    merge_sql = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    return partial_sketches.groupBy(*CATEGORY_SITE_KEY).agg(
        F.sum("n").alias("n"),
        F.min("min_price").cast("double").alias("min_price"),
        *[
            F.expr(
                f"kll_sketch_get_quantile_double({merge_sql}, {probability}D) AS {name}"
            )
            for name, probability in QUARTILES.items()
        ],
        F.max("max_price").cast("double").alias("max_price"),
    )


def estimate_product_counts(offers: DataFrame) -> DataFrame:
    """Estimate distinct products per category, website and week. A null week holds the total merged across weeks."""
    sketch = F.hll_union_agg("sketch")
    # Union the sketch with itself to make the estimate independent of row order.
    estimate = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
    return (
        offers.groupBy(
            *CATEGORY_SITE_KEY, week_start(F.col("scraping_date")).alias("week_start")
        )
        .agg(
            F.count("*").alias("n_offers"),
            F.hll_sketch_agg(F.xxhash64(*PRODUCT_KEY), HLL_PRECISION).alias("sketch"),
        )
        .withColumn("week_start", F.explode(F.array("week_start", F.lit(None))))
        .groupBy(*CATEGORY_SITE_KEY, "week_start")
        .agg(F.sum("n_offers").alias("n_offers"), estimate.alias("n_products"))
    )


def find_frequent_values(
    df: DataFrame, columns: tuple[str, ...], min_share: float
) -> DataFrame:
    """Find each string column's non-null values with an estimated frequency of at least ``min_share`` of all rows.

    A single scan builds fixed-size sketches, so the long tail of rare values is never shuffled.
    """
    top_k = min(SKETCH_ITEMS, int(2 / min_share))
    partial_sketches = df.groupBy(_merge_group()).agg(
        F.count("*").alias("total"),
        *[
            F.expr(f"approx_top_k_accumulate({name}, {SKETCH_ITEMS}) AS {name}")
            for name in columns
        ],
    )
    # Group by a constant: otherwise a task with no input would have to combine zero sketches, which Spark can't do.
    merged_sketches = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("total").alias("total"),
        *[
            F.expr(f"approx_top_k_combine({name}, {SKETCH_ITEMS}) AS {name}")
            for name in columns
        ],
    )
    return (
        merged_sketches.selectExpr(
            "total",
            *[f"approx_top_k_estimate({name}, {top_k}) AS {name}" for name in columns],
        )
        .unpivot("total", list(columns), "field_name", "leaders")
        .select(
            "field_name", "total", F.inline("leaders").alias("field_value", "n_rows")
        )
        .filter(
            F.col("field_value").isNotNull()
            & (F.col("n_rows") >= F.col("total") * min_share)
        )
        .drop("total")
    )


def _merge_group() -> Column:
    """Return a salt for two-stage aggregation, so no task receives a large sketch from every input split."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
