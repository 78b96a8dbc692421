"""Exact statistics from a frequency table: one row per group and distinct value, with its count ``n``.

Prices repeat, so the frequency table is far smaller than its source and one scan serves every statistic.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.exact import cents, integer_divide, wide
from pricelens.sources.scratch import materialize

QUARTILES = {"p25": Decimal("0.25"), "p50": Decimal("0.50"), "p75": Decimal("0.75")}

# Log-scale buckets are about 0.025% wide, so a group has at most a few hundred thousand buckets.
BUCKETS_PER_LOG_UNIT = 4096

PositionFn = Callable[[Column], Column]


def count_values(
    df: DataFrame, keys: Sequence[str], value_col: str = "price"
) -> DataFrame:
    """Count the rows per group and value, and materialize the counts for reuse."""
    return materialize(df.groupBy(*keys, value_col).agg(F.count("*").alias("n")))


def get_values_at_positions(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, PositionFn],
) -> DataFrame:
    """Return each group's size ``n`` and its values at the given positions in ascending order.

    Each position is zero-based and a function of the group size. To avoid sorting whole groups, cumulative
    counts over narrow value buckets identify the buckets containing the positions, and only those are ranked.
    """
    value = F.col(value_col).cast("double")
    bucketed = counts.withColumn(
        "band", F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    )
    group_window = Window.partitionBy(*keys)
    target_positions = {
        name: position_fn(F.col("total")) for name, position_fn in positions.items()
    }
    offset, size = F.col("before"), F.col("size")
    target_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("n").alias("size"))
        .withColumns(
            {
                "before": F.sum(size).over(group_window.orderBy("band")) - size,
                "total": F.sum(size).over(group_window),
            }
        )
        .filter(
            reduce(
                or_,
                [
                    (offset <= pos) & (pos < offset + size)
                    for pos in target_positions.values()
                ],
            )
        )
    )
    cumulative_count = offset + F.sum("n").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    value_aggs = [
        F.min(F.when(F.col("reached") > pos, F.col(value_col))).alias(name)
        for name, pos in target_positions.items()
    ]
    return (
        bucketed.join(target_buckets, [*keys, "band"])
        .withColumn("reached", cumulative_count)
        .groupBy(*keys)
        .agg(F.max("total").alias("n"), *value_aggs)
    )


def compute_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Decimal],
) -> DataFrame:
    """Compute exact quantiles per group using linear interpolation. Decimal values stay decimal."""
    positions = {}
    for name, probability in probabilities.items():
        positions[f"{name}_below"] = lambda n, probability=probability: F.floor(
            (n - 1) * probability
        ).cast("bigint")
        positions[f"{name}_above"] = lambda n, probability=probability: F.ceil(
            (n - 1) * probability
        ).cast("bigint")

    def interpolate(name: str) -> Column:
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        return (
            lower + (upper - lower) * ((F.col("n") - 1) * probabilities[name] % 1)
        ).alias(name)

    return get_values_at_positions(counts, keys, value_col, positions).select(
        *keys, *map(interpolate, probabilities)
    )


def compute_price_moments(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``total_cents`` and the mean, sample standard deviation, min and max price per group.

    The sums are integers and are centred before being cast to double, so the standard deviation is
    numerically stable even when prices are very large and nearly equal.
    """
    price_cents = wide(cents(F.col("price")))
    n = F.col("n")
    total = F.col("total_cents")
    sums = counts.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        F.sum(price_cents * n).alias("total_cents"),
        F.sum(price_cents * price_cents * n).alias("squares"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    remainder = total % n
    sum_sq_deviations = (
        F.col("squares") - integer_divide(total, n) * (total + remainder)
    ).cast("double") - F.pow(remainder, 2) / n
    return sums.withColumns(
        {
            "mean_price": total.cast("double") / (n * 100),
            "std_price": F.sqrt(F.try_divide(sum_sq_deviations, n - 1)) / 100,
        }
    ).drop("squares")
