"""Aggregation on high-cardinality keys with bounded memory per task."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import HOT_KEY_SAMPLE

ROWS_PER_TASK = 500_000


def repartition_and_aggregate(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(...)`` with at most about ``ROWS_PER_TASK`` groups per task.

    With nearly unique keys, map-side aggregation would load each input split into memory and barely shrink the
    shuffle, so rows are repartitioned by key first. Only the few hot keys are aggregated map-side.
    """
    n_tasks = ceil(df.count() / ROWS_PER_TASK)
    if n_tasks <= 1:
        return df.groupBy(*keys).agg(*aggregates)
    n_tasks = max(n_tasks, df.sparkSession.sparkContext.defaultParallelism)
    is_hot = _is_hot_key(df, keys)
    non_hot_groups = (
        df.filter(~is_hot).repartition(n_tasks, *keys).groupBy(*keys).agg(*aggregates)
    )
    return non_hot_groups.union(df.filter(is_hot).groupBy(*keys).agg(*aggregates))


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return whether a row's key would fill over a quarter of a task. At most about four keys per task qualify."""
    key_hash = F.xxhash64(*keys)
    sample_counts = df.sample(HOT_KEY_SAMPLE, seed=1).groupBy(key_hash).count()
    hot_hashes = [
        hash_value
        for hash_value, _ in sample_counts.filter(
            F.col("count") > HOT_KEY_SAMPLE * ROWS_PER_TASK / 4
        ).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else F.lit(False)
