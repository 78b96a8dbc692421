"""Skew-tolerant ordered operations on groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.schema import order_keys_model_first


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row of each group in ascending ``order``, along with any extra group aggregates.

    Partial aggregation runs before the shuffle, so even a skewed group shuffles only one row per task.
    The order columns must not be null.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    aggregated = df.groupBy(order_keys_model_first(keys)).agg(
        F.min(F.struct(*order, *value_columns)).alias("first_row"), *extra_aggs
    )
    return aggregated.select("*", "first_row.*").drop("first_row")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def with_lag(
    df: DataFrame,
    output_column: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
    stretch: Column,
) -> DataFrame:
    """Add ``value`` from the previous row in the group, without shuffling the whole group to a single task.

    ``stretch`` splits each group into buckets and must be non-decreasing along ``order``. The lag is computed
    per bucket; only the buckets' first and last rows share a window partition, to fill in the lag at the boundaries.
    """
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(*order)
    bucketed = df.withColumn("_stretch", stretch).withColumns(
        {
            output_column: F.lag(value).over(bucket_window),
            "_is_first": F.row_number().over(bucket_window) == 1,
            "_is_last": F.lead(F.lit(False), 1, True).over(bucket_window),
        }
    )
    interior_row_bucket = F.when(
        ~F.col("_is_first") & ~F.col("_is_last"), F.col("_stretch")
    )
    boundary_window = Window.partitionBy(*keys, interior_row_bucket).orderBy(*order)
    lagged_value = F.when(
        F.col("_is_first"), F.lag(value).over(boundary_window)
    ).otherwise(F.col(output_column))
    return bucketed.withColumn(output_column, lagged_value).drop(
        "_stretch", "_is_first", "_is_last"
    )


def with_last_non_null(
    df: DataFrame,
    output_column: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
    stretch: Column,
) -> DataFrame:
    """Add the last non-null ``value`` from the group's preceding rows, without shuffling the group to a single task.

    ``stretch`` splits each group into buckets and must be non-decreasing along ``order``. The last row of each bucket
    looks up the last non-null value from earlier buckets, which is then propagated to the rest of its bucket.
    """
    bucket_window = Window.partitionBy(*keys, "_stretch")
    ordered_window = bucket_window.orderBy(*order)
    last_non_null = F.last(value, ignorenulls=True)
    bucketed = df.withColumn("_stretch", stretch).withColumns(
        {
            output_column: last_non_null.over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_is_last": F.lead(F.lit(False), 1, True).over(ordered_window),
        }
    )
    non_last_row_bucket = F.when(~F.col("_is_last"), F.col("_stretch"))
    preceding_buckets_window = (
        Window.partitionBy(*keys, non_last_row_bucket)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_last_value = F.when(
        F.col("_is_last"), F.coalesce(value, F.col(output_column))
    )
    return (
        bucketed.withColumn(
            "_inherited",
            F.last(bucket_last_value, ignorenulls=True).over(preceding_buckets_window),
        )
        .withColumn(
            output_column,
            F.coalesce(
                F.col(output_column),
                F.first("_inherited", ignorenulls=True).over(bucket_window),
            ),
        )
        .drop("_stretch", "_is_last", "_inherited")
    )


def split_by_id_range(df: DataFrame, id_column: str, parts: int) -> list[DataFrame]:
    """Split a table into incremental batches by equal-width ranges of an ID that increases in append order."""
    if parts < 1:
        raise ValueError("At least one part is needed.")
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return [df]
    boundaries = [
        min_id + (max_id - min_id + 1) * part // parts for part in range(parts + 1)
    ]
    return [
        df.filter(F.col(id_column).between(start, end - 1))
        for start, end in zip(boundaries, boundaries[1:])
    ]
