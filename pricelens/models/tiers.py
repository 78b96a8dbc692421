"""Budget, mid-range and premium price tiers: k-means on each category's prices, for all categories at once.

Iterations run over the counts of distinct prices. Each centroid is stored as a sum of cents and a count,
so distance comparisons are exact and the result doesn't depend on how the rows are partitioned.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.exact import cents, integer_divide, wide
from pricelens.operators.joins import skew_aware_join
from pricelens.operators.tallies import get_values_at_positions
from pricelens.sources.scratch import ScratchLoop, materialize

TIERS = (1, 2, 3)
MAX_ITERATIONS = 20
CONVERGENCE_CHECK_INTERVAL = 3


def price_tiers(counts: DataFrame, max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """Cluster price counts and return the centroid (``centre``) and offer stats per category, tier and website."""
    counts = counts.withColumn("cents", wide(cents(F.col("price"))))
    centroids = materialize(_initialize_centroids(counts))
    nearest_tier = _nearest_tier()
    centroid_updates = _update_centroids()
    loop = ScratchLoop()
    for iteration in range(1, max_iterations):
        assigned = skew_aware_join(counts, centroids, ["category"]).withColumn(
            "tier", nearest_tier
        )
        with loop.next_pass():
            centroids = materialize(assigned.groupBy("category").agg(*centroid_updates))
        if (
            iteration % CONVERGENCE_CHECK_INTERVAL == 0
            and centroids.filter("has_moved").isEmpty()
        ):
            break

    tier_window = Window.partitionBy("category", "tier")
    return (
        skew_aware_join(counts, centroids, ["category"])
        .groupBy("category", nearest_tier.alias("tier"), "website")
        .agg(
            F.sum(F.col("cents") * F.col("n")).alias("centre"),
            F.sum("n").alias("n"),
            F.min("price").cast("double").alias("min_price"),
            F.max("price").cast("double").alias("max_price"),
        )
        .withColumn(
            "centre",
            F.sum("centre").over(tier_window).cast("double")
            / (100 * F.sum("n").over(tier_window)),
        )
    )


def _initialize_centroids(counts: DataFrame) -> DataFrame:
    """Initialize each category's centroids at the 1/6, 1/2 and 5/6 price quantiles."""
    positions = {
        f"start_{tier}": lambda n, sixths=2 * tier - 1: integer_divide(
            n * sixths - 1, F.lit(6)
        )
        for tier in TIERS
    }
    return get_values_at_positions(counts, ["category"], "price", positions).select(
        "category",
        *[wide(cents(F.col(f"start_{tier}"))).alias(f"sum_{tier}") for tier in TIERS],
        *[F.lit(1).cast("bigint").alias(f"count_{tier}") for tier in TIERS],
    )


def _nearest_tier() -> Column:
    def is_no_farther(tier: int, other_tier: int) -> Column:
        return F.expr(
            f"abs(cents * count_{tier} - sum_{tier}) * count_{other_tier}"
            f" <= abs(cents * count_{other_tier} - sum_{other_tier}) * count_{tier}"
        )

    return (
        F.when(is_no_farther(1, 2) & is_no_farther(1, 3), 1)
        .when(is_no_farther(2, 3), 2)
        .otherwise(3)
    )


def _update_centroids() -> list[Column]:
    """Build aggregates that update each centroid to its cluster mean. An empty cluster keeps its centroid."""
    aggregates, change_flags = [], []
    for tier in TIERS:
        for name, amount in (
            (f"sum_{tier}", F.col("cents") * F.col("n")),
            (f"count_{tier}", F.col("n")),
        ):
            updated = F.coalesce(
                F.sum(F.when(F.col("tier") == tier, amount)), F.max(name)
            )
            aggregates.append(updated.alias(name))
            change_flags.append(updated != F.max(name))
    return [*aggregates, reduce(or_, change_flags).alias("has_moved")]
